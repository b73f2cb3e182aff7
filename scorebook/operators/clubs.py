"""Club lineage across team renames.

A successor mapping links each team name to the next. Following the chain to its end gives the
club's current name, which is used to aggregate its statistics.
"""

from pyspark.sql import DataFrame

from scorebook.functions.sql import to_named_columns, totals
from scorebook.operators.joins import look_up
from scorebook.operators.teams import DATE_RANGE_AGGS, TEAM_RATES
from scorebook.session import materialize


def resolve_successors(
    lookups: DataFrame, inferred: DataFrame | None = None
) -> DataFrame:
    """Return at most one ``successor`` per ``team``, with the ``basis`` for the mapping.

    An ``alias`` in ``lookups`` takes precedence; a null or self-referencing alias means no successor.
    Other teams fall back to the output of :func:`infer_successors`, if given, with basis ``squad``.
    """
    aliases_df = (
        lookups.filter("kind = 'team_alias'")
        .groupBy(*to_named_columns(team="term"))
        .agg(*to_named_columns(successor="min(target)"))
    )
    explicit_df = aliases_df.filter("successor != team").selectExpr(
        "*", "'alias' AS basis"
    )
    if inferred is None:
        return explicit_df
    return explicit_df.unionByName(
        inferred.join(aliases_df, "team", "left_anti").selectExpr(
            "*", "'squad' AS basis"
        )
    )


def infer_successors(renamed_teams: DataFrame, min_similarity: float) -> DataFrame:
    """Return the mutual, untied best matches from ``renames.detect_renamed_teams`` with at least ``min_similarity``."""
    similar_df = renamed_teams.filter(f"similarity >= {float(min_similarity)}D")
    pairs_df = similar_df.selectExpr(
        "old_team AS team", "new_team AS successor", "similarity"
    )

    def find_unique_best_match(key_col: str, match_col: str) -> DataFrame:
        best_match_aggs = to_named_columns(
            last=f"max(struct(similarity, {match_col}))",
            first=f"min(struct(-similarity, {match_col}))",
        )
        untied_df = (
            pairs_df.groupBy(key_col)
            .agg(*best_match_aggs)
            .filter(f"first.{match_col} = last.{match_col}")
        )
        return untied_df.select(key_col, f"first.{match_col}")

    return find_unique_best_match("team", "successor").join(
        find_unique_best_match("successor", "team"), ["team", "successor"]
    )


def resolve_successor_chains(successors: DataFrame) -> DataFrame:
    """Resolve each ``team`` to the ``club`` at the end of its successor chain, and count the ``renames``.

    Uses pointer jumping, so the number of iterations is logarithmic in the chain length. Both
    columns are null for a chain that leads into a cycle.
    """
    chains_df = materialize(
        successors.selectExpr(
            "team", "successor AS club", "1L AS renames", "true AS is_moving"
        )
    )
    for _ in range(chains_df.count().bit_length() + 1):
        next_hop_df = chains_df.selectExpr(
            "team AS club", "club AS next_club", "renames AS further"
        )
        updated_df = look_up(chains_df, next_hop_df, "club").selectExpr(
            "team",
            "coalesce(next_club, club) AS club",
            "renames + coalesce(further, 0) AS renames",
            "next_club IS NOT NULL AS is_moving",
        )
        chains_df = materialize(updated_df)
        if chains_df.filter("is_moving").isEmpty():
            break
    return chains_df.selectExpr(
        "team",
        *(f"if(is_moving, NULL, {name}) AS {name}" for name in ("club", "renames")),
    )


def build_lineages(team_matches: DataFrame, successors: DataFrame) -> DataFrame:
    """Return the ``club`` and date range of every team in ``teams.team_matches``.

    ``successors`` is the stored output of :func:`resolve_successors`. ``basis`` comes from the team's
    own mapping. It is ``current`` if the team has no successor and ``circular`` if its chain leads
    into a cycle. In both cases the team is its own club, with 0 ``renames``.
    """
    date_ranges_df = team_matches.groupBy("team").agg(
        *to_named_columns(**DATE_RANGE_AGGS)
    )
    return date_ranges_df.join(
        successors.join(resolve_successor_chains(successors), "team"), "team", "left"
    ).selectExpr(
        "team",
        "coalesce(club, team) AS club",
        "coalesce(renames, 0) AS renames",
        "CASE WHEN basis IS NULL THEN 'current' WHEN club IS NULL THEN 'circular' ELSE basis END AS basis",
        *DATE_RANGE_AGGS,
    )


def aggregate_club_stats(team_matches: DataFrame, lineage: DataFrame) -> DataFrame:
    """Aggregate each club's statistics across all its ``names``.

    A match between two names of the same club counts once, and includes both sides' totals.
    """
    sum_aggs = totals(
        "runs", "balls_faced", "wickets_taken", "runs_conceded", "legal_balls"
    )
    club_matches_df = look_up(
        team_matches, lineage.select("team", "club"), "team", "inner"
    )
    stats_df = club_matches_df.groupBy("club").agg(
        *to_named_columns(
            matches="count(DISTINCT match_id)", **DATE_RANGE_AGGS, **sum_aggs
        )
    )
    return (
        lineage.groupBy("club")
        .agg(*to_named_columns(names="count(*)"))
        .join(stats_df, "club")
        .selectExpr("*", *TEAM_RATES)
    )
