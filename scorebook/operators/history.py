"""Profile version history with validity periods (SCD Type 2), and point-in-time lookups against it.

The data is skewed: some keys are fetched far more often than others. Rows are only aggregated,
equi-joined or passed to ``ordering.with_running_columns``, so no key has to fit in a single task.
"""

from pyspark.sql import DataFrame

from scorebook.functions.sql import to_named_columns
from scorebook.functions.text import ALL_NULL_MARKERS, outside_id, trimmed
from scorebook.operators.checks import repeated_keys
from scorebook.operators.facts import with_match_columns
from scorebook.operators.joins import look_up, union_by_name
from scorebook.operators.ordering import MAX_GROUP_ROWS, Series, with_running_columns
from scorebook.session import materialize
from scorebook.sources.schemas import PROFILE_ATTRIBUTES

PROFILE_KEY = "key_profile"
VERSION_COLUMNS = ("version_no", "valid_from", "valid_to", *PROFILE_ATTRIBUTES)


def merge_fetched_values(fetches: DataFrame, *previous_results: DataFrame) -> DataFrame:
    """Return the last non-null value of each attribute, with its ``source_order``, per key and fetch time.

    ``previous_results`` of this function are merged in, and fetches present in both are deduplicated.
    """
    value_exprs = (
        f"if({ALL_NULL_MARKERS.matches(name)}, NULL, struct(source_order, {trimmed(name)} AS value)) AS {name}"
        for name in PROFILE_ATTRIBUTES
    )
    cleaned = fetches.selectExpr(
        f"{outside_id(PROFILE_KEY)} AS {PROFILE_KEY}", "fetched_at", *value_exprs
    )
    valid = cleaned.dropna(subset=[PROFILE_KEY, "fetched_at"]).filter(
        f"coalesce({', '.join(PROFILE_ATTRIBUTES)}) IS NOT NULL"
    )
    latest_aggs = to_named_columns(
        **{name: f"max({name})" for name in PROFILE_ATTRIBUTES}
    )
    return (
        union_by_name([valid, *previous_results])
        .groupBy(PROFILE_KEY, "fetched_at")
        .agg(*latest_aggs)
    )


def build_profile_versions(
    fetched_values: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build one version for each fetch time in :func:`merge_fetched_values` at which a key's attributes change.

    Attributes are forward-filled until a new value is fetched. The current version has a null ``valid_to``.
    """
    last_value_exprs = {
        f"last_{name}": f"nvl2({name}, struct(fetched_at, {name}.value), NULL)"
        for name in PROFILE_ATTRIBUTES
    }
    forward_fill_spec = Series(
        [PROFILE_KEY], ["fetched_at"], "step", highest=last_value_exprs
    )
    filled = with_running_columns(
        fetched_values, [PROFILE_KEY], forward_fill_spec, max_group_rows=max_group_rows
    )
    profile_expr = f"struct({', '.join(f'last_{name}.value AS {name}' for name in PROFILE_ATTRIBUTES)}) AS profile"
    snapshots = materialize(
        filled.selectExpr(PROFILE_KEY, "step", "fetched_at AS valid_from", profile_expr)
    )

    changed = snapshots.join(
        snapshots.selectExpr(PROFILE_KEY, "step + 1 AS step", "profile"),
        [PROFILE_KEY, "step", "profile"],
        "left_anti",
    )
    version_spec = Series([PROFILE_KEY], ["valid_from"], "version_no")
    versions = materialize(
        with_running_columns(
            changed,
            [PROFILE_KEY],
            version_spec,
            sized_by=snapshots,
            max_group_rows=max_group_rows,
        )
    )
    with_valid_to = versions.join(
        _get_next_valid_from(versions, "valid_to"), [PROFILE_KEY, "version_no"], "left"
    )
    return with_valid_to.selectExpr(
        PROFILE_KEY,
        "int(version_no) AS version_no",
        "valid_from",
        "valid_to",
        "profile.*",
    )


def check_validity_periods(history: DataFrame) -> dict[str, DataFrame]:
    """Check that each key's validity periods have no gaps or overlaps, and return the violations by check name."""
    with_next_from = history.join(
        _get_next_valid_from(history, "next_from"), [PROFILE_KEY, "version_no"], "left"
    )
    return {
        "repeated versions": repeated_keys(history, [PROFILE_KEY, "version_no"]),
        "keys with several open periods": repeated_keys(
            history.filter("valid_to IS NULL"), [PROFILE_KEY]
        ),
        "periods that do not end where the next begins": with_next_from.filter(
            "valid_to IS DISTINCT FROM next_from OR valid_to <= valid_from"
        ),
    }


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    timestamp_column: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Join each row of ``df`` to the version of its key that was valid at ``timestamp_column``, if any.

    Lookup timestamps and version start times are sorted into one timeline. A running count of the
    starts then gives the version number for each lookup, which avoids a range join.
    """
    lookups = (
        df.selectExpr(PROFILE_KEY, timestamp_column, "0 AS starts").dropna().distinct()
    )
    events = materialize(
        lookups.union(history.selectExpr(PROFILE_KEY, "valid_from", "1")).selectExpr(
            "*", "-starts AS turn"
        )
    )
    timeline_spec = Series(
        [PROFILE_KEY], [timestamp_column, "turn"], totals={"version_no": "starts"}
    )
    resolved = with_running_columns(
        events, [PROFILE_KEY], timeline_spec, max_group_rows=max_group_rows
    ).filter("starts = 0")
    version_numbers = resolved.selectExpr(
        PROFILE_KEY, timestamp_column, "int(version_no) AS version_no"
    )
    matched_versions = look_up(
        version_numbers, history, [PROFILE_KEY, "version_no"], "inner"
    )
    return look_up(df, matched_versions, [PROFILE_KEY, timestamp_column])


def get_profiles_as_of_match_date(
    people: DataFrame, matches: DataFrame, players: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each match's linked players with the profile version valid at 00:00 UTC on the match date, if any."""
    match_players = (
        people.selectExpr("match_id", "final_player_id AS player_id")
        .dropna()
        .distinct()
    )
    with_key = look_up(
        match_players,
        players.selectExpr("player_id", f"{outside_id(PROFILE_KEY)} AS {PROFILE_KEY}"),
        "player_id",
    )
    with_date = with_match_columns(with_key, matches, ["match_date"])
    lookups = materialize(
        with_date.selectExpr(
            "*", "timestamp_seconds(unix_date(match_date) * 86400L) AS midnight"
        )
    )
    return join_as_of(lookups, history, "midnight").select(
        "match_id", "player_id", "match_date", *VERSION_COLUMNS
    )


def _get_next_valid_from(versions: DataFrame, alias: str) -> DataFrame:
    return versions.selectExpr(
        PROFILE_KEY, "version_no - 1 AS version_no", f"valid_from AS {alias}"
    )
