"""Detect renamed teams from squad overlap, using a set-similarity join with prefix filtering.

Each squad is ordered by the number of teams its players have played for, rarest first. Two squads
that meet the similarity threshold must then share a player in their prefixes (Chaudhuri, Ganti and
Kaushik, 2006). Only the prefixes are joined, so the most frequent players generate no candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from scorebook.functions.sql import to_named_columns
from scorebook.functions.text import trim_to_null
from scorebook.operators.joins import look_up
from scorebook.operators.links import with_player_id
from scorebook.operators.ordering import Series, with_running_columns
from scorebook.operators.teams import DATE_RANGE_AGGS, TRIMMED_TEAMS
from scorebook.operators.tiles import ROWS_PER_TILE, join_in_tiles
from scorebook.session import materialize

MIN_SIMILARITY = Fraction(1, 20)

_TEAM_PAIR_KEY = ["old", "new"]


def detect_renamed_teams(
    matches: DataFrame,
    team_sheets: DataFrame,
    links: DataFrame,
    lookups: DataFrame,
    min_similarity: Fraction = MIN_SIMILARITY,
) -> DataFrame:
    """Rank each team's successors by the Jaccard similarity of their squads, keeping those of at least ``min_similarity``.

    A successor's first dated match is after the old team's last. Squads are the linked players from
    ``facts.build_team_sheets``. ``known_alias`` flags pairs that are already in ``lookups``.
    """
    team_matches = matches.selectExpr("match_date", *TRIMMED_TEAMS).selectExpr(
        "*", "explode(array(team1, team2)) AS team"
    )
    date_ranges = (
        team_matches.dropna(subset=["team", "match_date"])
        .groupBy("team")
        .agg(*to_named_columns(**DATE_RANGE_AGGS))
    )
    squads = (
        with_player_id(team_sheets, links, "name")
        .selectExpr(f"{trim_to_null('team')} AS team", "player_id")
        .distinct()
    )
    pairs = find_similar_successors(
        materialize(look_up(squads, date_ranges, "team", "inner")), min_similarity
    )

    aliases = lookups.filter("kind = 'team_alias'").selectExpr(
        "term AS old_team", "target AS new_team", "1 AS listed"
    )
    return pairs.join(aliases.distinct(), ["old_team", "new_team"], "left").selectExpr(
        *pairs.columns,
        "row_number() OVER (PARTITION BY old_team ORDER BY similarity DESC, new_team) AS rank",
        "listed IS NOT NULL AS known_alias",
    )


def find_similar_successors(
    squads: DataFrame, min_similarity: Fraction, tile_rows: int = ROWS_PER_TILE
) -> DataFrame:
    """Find similar team pairs, given distinct rows of ``team``, ``first_date``, ``last_date`` and ``player_id``."""

    def meets_threshold(overlap: str) -> str:
        union_size = f"old.size + new.size - {overlap}"
        return f"{overlap} * {min_similarity.denominator} >= ({union_size}) * {min_similarity.numerator}"

    def alias_squad(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(f"squad AS {alias}", "player_id")

    prefix_index = materialize(_build_prefix_index(squads, min_similarity))
    prefixes = prefix_index.filter("in_prefix")
    suffixes = prefix_index.filter("NOT in_prefix")
    prefix_pairs = join_in_tiles(
        alias_squad(prefixes, "old"),
        alias_squad(prefixes, "new"),
        ["player_id"],
        tile_rows,
    )
    eligible_pairs = prefix_pairs.filter(
        f"old.last_date < new.first_date AND {meets_threshold('least(old.size, new.size)')}"
    )
    prefix_overlaps = eligible_pairs.groupBy(*_TEAM_PAIR_KEY).agg(
        *to_named_columns(shared="count(*)")
    )
    # Any remaining shared player must be in the suffix of the squad whose prefix ends first.
    candidates = materialize(
        prefix_overlaps.filter(
            meets_threshold("(shared + greatest(old.suffix, new.suffix))")
        )
    )

    def find_shared_suffix_players(suffix_side: str, other_side: str) -> DataFrame:
        suffix_players = candidates.join(
            alias_squad(suffixes, suffix_side), suffix_side
        )
        return look_up(
            suffix_players,
            alias_squad(prefix_index, other_side),
            [other_side, "player_id"],
            "left_semi",
        ).select(*_TEAM_PAIR_KEY, "player_id")

    shared_suffix_players = (
        find_shared_suffix_players("old", "new")
        .union(find_shared_suffix_players("new", "old"))
        .distinct()
    )
    total_overlaps = (
        candidates.union(shared_suffix_players.selectExpr(*_TEAM_PAIR_KEY, "1L"))
        .groupBy(*_TEAM_PAIR_KEY)
        .agg(*to_named_columns(shared="sum(shared)"))
    )
    return total_overlaps.filter(meets_threshold("shared")).selectExpr(
        "old.team AS old_team",
        "new.team AS new_team",
        "old.last_date AS old_last_date",
        "new.first_date AS new_first_date",
        "shared AS shared_players",
        "shared / (old.size + new.size - shared) AS similarity",
    )


def _build_prefix_index(squads: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return each ``squad``'s multi-team players, flagged ``in_prefix``. The suffix length is the minimum overlap minus one."""
    min_overlap = f"(count(*) * {min_similarity.numerator} - 1) DIV {min_similarity.denominator} + 1"
    squad_sizes = squads.groupBy("team").agg(
        *to_named_columns(size="count(*)", suffix=f"greatest({min_overlap} - 1, 0)")
    )
    multi_team_players = (
        squads.groupBy("player_id")
        .agg(*to_named_columns(rarity="-count(*)"))
        .filter("rarity < -1")
    )
    members = look_up(
        look_up(squads, multi_team_players, "player_id", "inner"),
        squad_sizes,
        "team",
        "inner",
    )
    frequency_rank_spec = Series(["team"], ["rarity", "player_id"], position="from_end")
    return with_running_columns(
        members, ["team"], frequency_rank_spec, sized_by=squads
    ).selectExpr(
        "struct(team, first_date, last_date, size, suffix) AS squad",
        "player_id",
        "from_end > suffix AS in_prefix",
    )
