"""Apply identity decisions to the player dimension: add ids, retire merged ids and apply survivorship rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.sql import to_named_columns
from scorebook.functions.text import ALL_NULL_MARKERS, trimmed
from scorebook.operators import links
from scorebook.operators.checks import changes, repeated_keys
from scorebook.operators.joins import look_up, union_by_name
from scorebook.session import materialize
from scorebook.sources.schemas import TABLE_SCHEMAS


def apply_to_dimension(
    players: DataFrame, people: DataFrame, decisions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return ``players`` plus the ids that ``decisions`` assign to ``people``, with ``status`` and ``merged_into``.

    An assigned id missing from the dimension is ``added``. A player is ``retired`` once canonical ids
    have remapped all their rows to a single other id. Usable values are never overwritten. Missing
    values are filled from the players merged into this one, lowest id first. Added players then fall
    back to the names and registry entries of their own ``people`` rows.
    """
    attributes = _get_attribute_columns(players)
    players = players.drop("status", "merged_into")
    id_mapping = materialize(_build_id_mapping(people, decisions))
    assigned_ids = id_mapping.filter("is_decided").select("player_id").distinct()
    added_ids = materialize(look_up(assigned_ids, players, "player_id", "left_anti"))
    existing_players = materialize(
        look_up(players, _find_retired_ids(id_mapping), "player_id")
    )

    added_people = look_up(id_mapping, added_ids, "player_id", "left_semi")
    registry_entries = registry.selectExpr(
        f"{trimmed('identifier')} AS person_uuid", "source_order AS turn", "key_profile"
    )
    candidate_values = union_by_name(
        [
            existing_players.dropna(subset="merged_into").selectExpr(
                "merged_into AS heir", "player_id AS turn", *attributes
            ),
            added_people.selectExpr(
                "player_id AS heir",
                "true AS is_own",
                f"{trimmed('short_name')} AS short_name",
            ),
            added_people.selectExpr(
                "player_id AS heir", "true AS is_own", "person_uuid"
            ).join(registry_entries, "person_uuid"),
        ]
    )
    priority_exprs = {
        name: f"if({_is_usable_expr(name)}, struct(is_own, turn, {name}), NULL)"
        for name in attributes
    }
    survivorship_aggs = {
        f"_{name}": f"min({priority_expr}).{name}"
        for name, priority_expr in priority_exprs.items()
    }
    fill_values = candidate_values.groupBy(*to_named_columns(player_id="heir")).agg(
        *to_named_columns(**survivorship_aggs)
    )

    status_expr = "nvl2(merged_into, 'retired', 'kept') AS status"
    all_players = union_by_name(
        [
            existing_players.selectExpr("*", status_expr),
            added_ids.selectExpr("*", "'added' AS status"),
        ]
    )
    filled_columns = {
        name: F.expr(f"if({_is_usable_expr(name)}, {name}, coalesce(_{name}, {name}))")
        for name in attributes
    }
    return (
        look_up(all_players, fill_values, "player_id")
        .withColumns(filled_columns)
        .select(*players.columns, "status", "merged_into")
    )


def build_decision_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return an audit row for each ``added`` id, each ``retired`` id with its merge target, and each ``filled`` value."""
    id_changes = after.filter("status != 'kept'").selectExpr(
        "player_id",
        "'player_id' AS column_name",
        "string(merged_into) AS new_value",
        "status AS change",
    )
    before_with_added = after.select("player_id").join(before, "player_id", "left")
    filled_values = _diff_attributes(before_with_added, after).withColumn(
        "change", F.lit("filled")
    )
    return union_by_name([filled_values, id_changes])


def check_dimension_changes(
    before: DataFrame, after: DataFrame
) -> dict[str, DataFrame]:
    """Return the violating rows for each check that :func:`apply_to_dimension` made only additive changes."""
    diff = _diff_attributes(before, after)
    return {
        "repeated player ids": repeated_keys(after, ["player_id"]),
        "players lost": diff.filter("change = 'player_lost'"),
        "usable values changed": diff.filter(_is_usable_expr("old_value")),
    }


def _get_attribute_columns(players: DataFrame) -> list[str]:
    return [
        name
        for name in TABLE_SCHEMAS["dim_player"]
        if name in players.columns and name != "player_id"
    ]


def _is_usable_expr(value: str) -> str:
    return f"NOT {ALL_NULL_MARKERS.matches(f'string({value})')}"


def _diff_attributes(before: DataFrame, after: DataFrame) -> DataFrame:
    return changes(
        before,
        after,
        ["player_id"],
        _get_attribute_columns(before),
        "player",
        exact=True,
    )


def _build_id_mapping(people: DataFrame, decisions: DataFrame) -> DataFrame:
    """Map each distinct name, UUID and ``old_id`` to its ``player_id`` after applying the decisions."""
    id_mapping = people.selectExpr(
        "short_name", "person_uuid", "final_player_id AS old_id"
    ).distinct()
    for id_col, action in (
        ("split_id", links.SPLIT_ACTION),
        ("canonical_id", links.CANONICAL_ACTION),
    ):
        id_mapping = look_up(
            id_mapping,
            links.decided_ids(decisions, action).toDF("person_uuid", id_col),
            "person_uuid",
        )
    is_decided = "coalesce(canonical_id, split_id) IS NOT NULL AS is_decided"
    return id_mapping.selectExpr(
        "*", "coalesce(canonical_id, split_id, old_id) AS player_id", is_decided
    )


def _find_retired_ids(id_mapping: DataFrame) -> DataFrame:
    is_fully_merged = (
        "count(canonical_id) = count(*) AND min(canonical_id) = max(canonical_id)"
    )
    merge_targets = id_mapping.groupBy(*to_named_columns(player_id="old_id")).agg(
        *to_named_columns(merged_into="min(canonical_id)", whole=is_fully_merged)
    )
    return look_up(
        merge_targets.filter("whole").drop("whole"),
        id_mapping.select("player_id").distinct(),
        "player_id",
        "left_anti",
    )
