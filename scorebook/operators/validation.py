"""Cricket-specific data quality checks: invalid deliveries, invalid player metadata and run reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scorebook.functions import scoring
from scorebook.functions.parsing import exact_date
from scorebook.functions.scoring import BALL_KEY, OVER
from scorebook.functions.sql import (
    matching_labels,
    to_named_columns,
    is_in,
    quote,
    total,
    totals,
)
from scorebook.functions.text import (
    ALL_NULL_MARKERS,
    is_blank,
    outside_id,
    concat_sorted_distinct,
    squeezed,
    trimmed,
)
from scorebook.operators.checks import find_orphan_keys, count_duplicate_key_variants
from scorebook.operators.joins import broadcast_if_small, look_up, union_by_name
from scorebook.operators.links import with_player_id
from scorebook.operators.ordering import first_per_key, find_oversized_groups
from scorebook.operators.players import appearances
from scorebook.operators.profiling import unpivot_expr
from scorebook.operators.repeats import split_duplicate_candidates
from scorebook.operators.roles import ROLES
from scorebook.session import materialize
from scorebook.sources.schemas import PROFILE_ATTRIBUTES

NATURAL_KEYS = {
    "ball_by_ball": BALL_KEY,
    "match_people": ("match_id", "short_name"),
    "people_registry": ("identifier",),
    "identity_decisions": ("person_uuid",),
    "style_feeds": ("player_id", "feed"),
}
# Each entry is (table, column, referenced table, referenced column).
FOREIGN_KEYS = (
    ("ball_by_ball", "match_id", "dim_match", "match_id"),
    ("match_people", "match_id", "dim_match", "match_id"),
    ("match_people", "final_player_id", "dim_player", "player_id"),
    ("match_people", "person_uuid", "people_registry", "identifier"),
    ("identity_decisions", "person_uuid", "match_people", "person_uuid"),
    ("identity_decisions", "new_player_id", "dim_player", "player_id"),
    ("enrichment_preview", "player_id", "dim_player", "player_id"),
    ("style_feeds", "player_id", "dim_player", "player_id"),
)
FOREIGN_KEY_TABLES = sorted(
    {name for table, _, ref_table, _ in FOREIGN_KEYS for name in (table, ref_table)}
)


def check_deliveries(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing the checks each delivery fails. It is empty for valid deliveries."""
    numeric_columns = (
        "over_no",
        "ball",
        "runs_batter",
        "runs_extras",
        "runs_total",
        "wicket",
    )
    missing_conditions = [f"{name} IS NULL" for name in numeric_columns] + [
        is_blank(name) for name in ("batting_team", "batter", "bowler")
    ]
    reasons_expr = matching_labels(
        repeated="delivery_seq > original_seq AND over_no IS NOT NULL AND ball IS NOT NULL",
        missing_value=" OR ".join(missing_conditions),
        runs_mismatch="runs_total != bigint(runs_batter) + runs_extras",
        incomplete_wicket=f"wicket = 1 AND ({is_blank('wicket_type')} OR {is_blank('player_out')})",
        unknown_match="match_is_known IS NULL",
    )
    duplicate_candidates, unique_balls = split_duplicate_candidates(balls)
    with_original_seq = union_by_name(
        [unique_balls, _with_first_delivery_seq(materialize(duplicate_candidates))]
    )
    known_matches = broadcast_if_small(
        matches.selectExpr("match_id", "true AS match_is_known")
    )
    return with_original_seq.join(known_matches, "match_id", "left").selectExpr(
        *balls.columns, f"{reasons_expr} AS reasons"
    )


def _with_first_delivery_seq(balls: DataFrame) -> DataFrame:
    """Add the minimum ``delivery_seq`` per ball key, using a window unless an over is too large for one task."""
    if find_oversized_groups(balls, OVER).isEmpty():
        return balls.selectExpr(
            "*",
            f"min(delivery_seq) OVER (PARTITION BY {', '.join(BALL_KEY)}) AS original_seq",
        )
    return look_up(
        balls,
        balls.groupBy(*BALL_KEY)
        .agg(*to_named_columns(original_seq="min(delivery_seq)"))
        .hint("merge"),
        BALL_KEY,
    )


def deduplicate_deliveries(balls: DataFrame) -> DataFrame:
    """Drop the rows :func:`check_deliveries` flags as ``repeated``, keeping first occurrences and unnumbered rows."""
    unnumbered_key = "if(over_no IS NULL OR ball IS NULL, delivery_seq, NULL)"
    duplicate_candidates, unique_balls = split_duplicate_candidates(balls)
    return unique_balls.union(
        first_per_key(
            duplicate_candidates, [*BALL_KEY, unnumbered_key], ["delivery_seq"]
        )
    )


def find_duplicate_natural_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate :data:`NATURAL_KEYS` in the given raw tables. ``variants = 1`` means exact duplicates."""

    def find_duplicates(table: str, df: DataFrame) -> DataFrame:
        key = NATURAL_KEYS[table]
        candidates = _filter_overs_with_duplicates(df) if key == BALL_KEY else df
        return count_duplicate_key_variants(
            candidates.drop("delivery_seq", "source_order"), key
        ).selectExpr(
            f"{quote(table)} AS table_name",
            f"concat_ws('|', {', '.join(key)}) AS key_text",
            "row_count",
            "variants",
        )

    return union_by_name(find_duplicates(table, df) for table, df in tables.items())


def _filter_overs_with_duplicates(balls: DataFrame) -> DataFrame:
    """Keep the deliveries of overs with more rows than distinct ball numbers, which covers every duplicate.

    Ball numbers are aggregated into a bitmask, so the search shuffles one row per over instead of one per ball.
    """
    has_duplicates = "count(ball) > bit_count(bit_or(shiftleft(1L, ball)))"
    candidate_overs = (
        balls.groupBy(*OVER)
        .agg(*to_named_columns(surplus=has_duplicates))
        .filter("surplus")
        .drop("surplus")
    )
    return balls.join(materialize(candidate_overs), list(OVER), "left_semi")


def find_orphaned_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphaned :data:`FOREIGN_KEYS` values and count the rows an inner join would drop for each."""
    return union_by_name(
        find_orphan_keys(
            tables[table], column, tables[ref_table], ref_column
        ).selectExpr(
            f"{quote(table)} AS table_name",
            f"{quote(column)} AS column_name",
            f"string({column}) AS value",
            f"{quote(ref_table)} AS missing_from",
            "row_count",
        )
        for table, column, ref_table, ref_column in FOREIGN_KEYS
    )


def compute_id_coverage(
    table_names: Sequence[str],
    tables: Mapping[str, tuple[DataFrame, str]],
    players: DataFrame,
    split_ids: DataFrame,
) -> DataFrame:
    """Return one row per table with player id resolution counts and the runs and wickets linked to an id.

    ``tables`` maps each available table to its DataFrame and id column. A metric is null if the table
    or its column is missing. Each table is pre-aggregated by player before the join to the dimension.
    """
    stat_columns = ("runs", "wickets")

    def aggregate_by_player(name: str, df: DataFrame, id_column: str) -> DataFrame:
        group_keys = to_named_columns(
            table_name=quote(name),
            player_id=f"bigint({id_column if id_column in df.columns else 'NULL'})",
        )
        sum_aggs = {
            stat: f"bigint(sum({stat if stat in df.columns else 0}))"
            for stat in stat_columns
        }
        return df.groupBy(*group_keys).agg(
            *to_named_columns(rows="count(*)", **sum_aggs)
        )

    def format_metadata_row(name: str) -> str:
        columns, id_column = (
            (tables[name][0].columns, tables[name][1]) if name in tables else ((), None)
        )
        column_flags = (
            id_column in columns,
            *({id_column, stat} <= set(columns) for stat in stat_columns),
        )
        return f"({quote(name)}, {name in tables}, {len(columns)}, {', '.join(map(str, column_flags))})"

    metrics = {
        "row_count": ("present", "sum(rows)"),
        "players": ("has_id", "count(player_id)"),
        "unlinked_rows": ("has_id", "sum(rows) FILTER (WHERE player_id IS NULL)"),
        "unknown_rows": (
            "has_id",
            "sum(rows) FILTER (WHERE player_id IS NOT NULL AND is_known IS NULL)",
        ),
        "split_rows": ("has_id", "sum(rows) FILTER (WHERE is_split)"),
        **{
            stat: (f"has_{stat}", f"sum({stat}) FILTER (WHERE player_id IS NOT NULL)")
            for stat in stat_columns
        },
    }
    empty_df = aggregate_by_player("", players.limit(0), "player_id")
    table_metrics = (
        union_by_name(
            [
                empty_df,
                *(aggregate_by_player(name, *table) for name, table in tables.items()),
            ]
        )
        .join(
            players.selectExpr("player_id", "true AS is_known").distinct(),
            "player_id",
            "left",
        )
        .join(
            split_ids.selectExpr("player_id", "true AS is_split"), "player_id", "left"
        )
        .groupBy("table_name")
        .agg(
            *to_named_columns(
                **{name: agg_expr for name, (_, agg_expr) in metrics.items()}
            )
        )
    )
    metadata_columns = (
        "table_name, present, column_count, has_id, has_runs, has_wickets"
    )
    table_metadata = players.sparkSession.sql(
        f"VALUES {', '.join(map(format_metadata_row, table_names))} AS headings({metadata_columns})"
    )
    row_count_expr, *other_exprs = (
        f"if({flag}, coalesce({name}, 0), NULL) AS {name}"
        for name, (flag, _) in metrics.items()
    )
    return table_metadata.join(table_metrics, "table_name", "left").selectExpr(
        "table_name",
        "present",
        row_count_expr,
        "if(present, column_count, NULL) AS column_count",
        *other_exprs,
    )


def find_shared_values(players: DataFrame) -> DataFrame:
    """Find players who share an external id, photo URL or name with at least one other player."""
    id_columns = ("key_profile", "key_alt")
    text_columns = ("photo_url", "short_name", "full_name")
    normalized_exprs = [f"{outside_id(name)} AS {name}" for name in id_columns] + [
        f"{trimmed(name)} AS {name}" for name in text_columns
    ]
    values = (
        players.selectExpr("player_id", *normalized_exprs)
        .selectExpr("player_id", unpivot_expr([*id_columns, *text_columns]))
        .filter(f"NOT {ALL_NULL_MARKERS.matches('value')}")
    )
    shared_values = (
        values.groupBy("column_name", "value")
        .agg(*to_named_columns(players="count(*)", first_player_id="min(player_id)"))
        .filter("players > 1")
    )
    return look_up(values, shared_values, ["column_name", "value"], "inner").selectExpr(
        "column_name", "player_id", "value", "players", "first_player_id"
    )


def find_invalid_metadata(players: DataFrame) -> DataFrame:
    """Return one row per player and violated ``rule``, with the invalid value. Missing values are not violations."""
    normalized = players.selectExpr(
        "player_id",
        "career_start",
        "career_end",
        f"{ALL_NULL_MARKERS.to_null('date_of_birth')} AS born",
        f"{ALL_NULL_MARKERS.to_null('role')} AS role",
    )
    rules = {
        "bad_birth_date": f"if({exact_date('born')} IS NULL, born, NULL)",
        "born_after_debut": f"if({exact_date('born')} > career_start, born, NULL)",
        "start_after_end": "if(career_start > career_end, string(career_start), NULL)",
        "unknown_role": f"if({is_in('role', ROLES)}, NULL, role)",
    }
    rule_results = normalized.select("player_id", *to_named_columns(**rules))
    return rule_results.selectExpr(
        "player_id", unpivot_expr(list(rules), "rule")
    ).filter("value IS NOT NULL")


def extract_source_claims(players: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the normalized ``value`` per player, ``attribute`` and ``source``.

    The sources are each provider's latest profile and the player's dimension row, whose ``source`` is null.
    """
    profile_id_expr = f"{outside_id('key_profile')} AS profile_id"
    keyed_profiles = profiles.selectExpr("*", profile_id_expr).filter(
        "profile_id IS NOT NULL"
    )
    latest_profiles = first_per_key(
        keyed_profiles,
        ["profile_id", "provider"],
        ["fetched_at DESC NULLS LAST", "source_order DESC"],
    )
    matched_profiles = players.selectExpr("player_id", profile_id_expr).join(
        latest_profiles, "profile_id"
    )
    source_records = union_by_name(
        [
            players.selectExpr("player_id", *PROFILE_ATTRIBUTES),
            matched_profiles.selectExpr(
                "player_id", "coalesce(provider, '') AS source", *PROFILE_ATTRIBUTES
            ),
        ]
    )
    return (
        source_records.selectExpr(
            "player_id", "source", unpivot_expr(PROFILE_ATTRIBUTES, "attribute")
        )
        .selectExpr(
            "player_id", "attribute", "source", f"lower({squeezed('value')}) AS value"
        )
        .filter(f"NOT {ALL_NULL_MARKERS.matches('value')}")
    )


def find_source_conflicts(players: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find attributes with conflicting values across a player's dimension row and each provider's latest profile."""
    # Each group has one value per provider, regardless of how many times the profile was fetched.
    aggs = {
        "sources": "count(*)",
        "distinct_values": "bigint(size(collect_set(value)))",
        "value_list": concat_sorted_distinct("value"),
        "own_value": "max(if(source IS NULL, value, NULL))",
    }
    attribute_summary = (
        extract_source_claims(players, profiles)
        .groupBy("player_id", "attribute")
        .agg(*to_named_columns(**aggs))
    )
    return attribute_summary.filter("distinct_values > 1")


def find_unresolved_names(
    balls: DataFrame, people: DataFrame, players: DataFrame
) -> DataFrame:
    """Find batter and bowler names that do not resolve to a player, with the reason and the affected totals."""
    name_lookup = (
        people.groupBy("match_id", *to_named_columns(name="short_name"))
        .agg(
            *to_named_columns(
                is_listed="true",
                player_id="min(final_player_id)",
                highest_id="max(final_player_id)",
            )
        )
        .join(players.selectExpr("player_id", "true AS is_known"), "player_id", "left")
    )
    reason = """CASE WHEN is_listed IS NULL THEN 'not_listed'
                     WHEN player_id IS NULL THEN 'no_id'
                     WHEN player_id < highest_id THEN 'ambiguous'
                     WHEN is_known IS NULL THEN 'unknown_id' END"""
    impact_aggs = {
        "appearances": "sum(balls_faced + balls_bowled)",
        "matches": "count(*)",
        "first_match_id": "min(match_id)",
        "runs": "sum(runs)",
    }
    return (
        appearances(balls)
        .join(name_lookup, ["match_id", "name"], "left")
        .selectExpr("*", f"{reason} AS reason")
        .filter("reason IS NOT NULL")
        .groupBy("name", "reason")
        .agg(*to_named_columns(**impact_aggs))
    )


def reconcile_runs(balls: DataFrame, links: DataFrame) -> DataFrame:
    """Reconcile runs per match: totals against components, both runs-conceded rules, and runs with no player id."""
    sum_aggs = {
        "total_runs": total("runs_total"),
        "batter_runs": total("runs_batter"),
        "extras": total("runs_extras"),
        "gap": f"{total('runs_total')} - {total('runs_batter')} - {total('runs_extras')}",
        "innings_rule": total(scoring.INNINGS_RUNS_CONCEDED),
        "over_rule": total(scoring.OVER_RUNS_CONCEDED),
    }
    batter_totals = balls.groupBy("match_id", "batter").agg(
        *to_named_columns(**sum_aggs)
    )
    return (
        with_player_id(batter_totals, links, "batter", keep_unlinked=True)
        .groupBy("match_id")
        .agg(
            *to_named_columns(
                **totals(*sum_aggs),
                unlinked_runs=total("nvl2(player_id, 0, batter_runs)"),
            )
        )
        .selectExpr(
            "*",
            "gap = 0 AND unlinked_runs = 0 AND innings_rule = over_rule AS balanced",
        )
    )
