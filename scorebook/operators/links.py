"""Resolve the names recorded by scorers to player ids. Ambiguous names are left unresolved.

A link table has one row per ``match_id`` and ``fact_name``, with its ``player_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.sql import to_named_columns, is_in, quote
from scorebook.functions.text import without_namesake_suffix
from scorebook.operators.joins import (
    clear_partitioning,
    look_up,
    disable_broadcast,
    union_by_name,
    get_unambiguous_values,
)
from scorebook.operators.profiling import compute_metrics

# Decision actions that assign an id: split players who share a name, or merge one person's duplicate ids.
SPLIT_ACTION = "CREATE_NEW_ID"
CANONICAL_ACTION = "USE_CANONICAL_ID"

LINK_KEY = ("match_id", "fact_name")
IDENTITY_MAP_KEY = ("match_id", "short_name", "person_uuid", "final_player_id")


def build_match_links(people: DataFrame) -> DataFrame:
    """Build the link table from the unmodified names that map to exactly one player id within their match."""
    candidates = people.selectExpr(
        "match_id", "short_name AS fact_name", "final_player_id AS player_id"
    )
    return get_unambiguous_values(candidates, LINK_KEY, "player_id")


def with_player_id(
    df: DataFrame,
    links: DataFrame,
    name_column: str,
    id_column: str = "player_id",
    *,
    keep_unlinked: bool = False,
) -> DataFrame:
    """Add the id of the player in ``name_column``. This shuffles ``df``, so aggregate deliveries first."""
    player_ids = links.selectExpr(
        "match_id", f"fact_name AS {name_column}", f"player_id AS {id_column}"
    )
    return look_up(
        df,
        disable_broadcast(player_ids),
        ["match_id", name_column],
        "left" if keep_unlinked else "inner",
    )


def apply_decisions(
    people: DataFrame, decisions: DataFrame, *actions: str
) -> DataFrame:
    """Override ``final_player_id`` where the person's UUID has a decision with one of the given ``actions``."""
    joined = look_up(people, decided_ids(decisions, *actions), "person_uuid")
    return joined.withColumn(
        "final_player_id", F.expr("coalesce(decided_id, final_player_id)")
    ).drop("decided_id")


def decided_ids(decisions: DataFrame, *actions: str) -> DataFrame:
    """Return the latest non-null id decided for each UUID. A canonical id takes precedence over a split in any order."""
    decided_id_expr = f"max_by(new_player_id, struct(action = {quote(CANONICAL_ACTION)}, source_order))"
    applicable = decisions.filter(
        f"{is_in('action', actions)} AND new_player_id IS NOT NULL"
    )
    return applicable.groupBy("person_uuid").agg(
        *to_named_columns(decided_id=decided_id_expr)
    )


def merge_landed_people(
    people: DataFrame, landed_people: DataFrame, players: DataFrame
) -> DataFrame:
    """Merge ``landed_people`` into ``people``, replacing existing rows by match and recording the ``basis`` of each id.

    A landed person is resolved by UUID if it maps to exactly one id in ``people``, and otherwise by
    name if exactly one player has that name.
    """
    ids_by_uuid = get_unambiguous_values(people, ["person_uuid"], "final_player_id")
    ids_by_name = get_unambiguous_values(players, ["short_name"], "player_id")
    linked = look_up(
        look_up(landed_people, ids_by_uuid, "person_uuid"), ids_by_name, "short_name"
    ).selectExpr(
        *landed_people.columns,
        "coalesce(final_player_id, player_id) AS final_player_id",
        "nvl2(final_player_id, 'uuid', nvl2(player_id, 'name', 'unresolved')) AS basis",
    )
    unchanged = look_up(
        people, landed_people.selectExpr("match_id").distinct(), "match_id", "left_anti"
    )
    return union_by_name(
        [
            unchanged.selectExpr(
                *IDENTITY_MAP_KEY,
                "nvl2(final_player_id, 'stored', 'unresolved') AS basis",
            ),
            linked,
        ]
    )


def resolve_people(people: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply splits and canonical ids, which override any other id, to :func:`merge_landed_people` rows and deduplicate."""
    resolved = look_up(
        people, decided_ids(decisions, SPLIT_ACTION, CANONICAL_ACTION), "person_uuid"
    ).selectExpr(
        "match_id",
        "short_name",
        "person_uuid",
        "coalesce(decided_id, final_player_id) AS final_player_id",
        "nvl2(decided_id, 'decision', basis) AS basis",
    )
    return clear_partitioning(resolved).distinct()


def build_safe_crosswalk(people: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build the link table with canonical ids applied and namesake suffixes removed.

    ``X`` and ``X (2)`` in one match normalize to the same name, so both are excluded unless they
    resolve to the same player.
    """
    return get_unambiguous_values(
        _build_crosswalk_rows(people, decisions), LINK_KEY, "player_id"
    )


def get_crosswalk_candidates(people: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return every candidate id per match and name, before :func:`build_safe_crosswalk` drops the ambiguous ones."""
    return _build_crosswalk_rows(people, decisions).distinct()


def _build_crosswalk_rows(people: DataFrame, decisions: DataFrame) -> DataFrame:
    resolved = apply_decisions(
        people.filter("final_player_id IS NOT NULL"), decisions, CANONICAL_ACTION
    )
    fact_name_expr = f"{without_namesake_suffix('short_name')} AS fact_name"
    return resolved.selectExpr(
        "match_id", fact_name_expr, "final_player_id AS player_id"
    )


def apply_splits(people: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate ``people`` and apply confirmed splits, keeping the previous id as ``old_player_id``."""
    with_old_id = people.distinct().selectExpr("*", "final_player_id AS old_player_id")
    return apply_decisions(with_old_id, decisions, SPLIT_ACTION).selectExpr(
        "match_id",
        "short_name",
        "person_uuid",
        "old_player_id",
        "final_player_id",
        "old_player_id IS DISTINCT FROM final_player_id AS changed",
    )


def apply_all_decisions(people: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply splits and canonical ids to ``people``. If a UUID has both, the canonical id takes precedence."""
    return apply_decisions(people, decisions, SPLIT_ACTION, CANONICAL_ACTION)


def find_relinked_players(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Return the player ids that gain or lose a link between two link tables."""
    changed_links = (
        old_links.unionByName(new_links)
        .groupBy(*LINK_KEY, "player_id")
        .count()
        .filter("count = 1")
    )
    return changed_links.selectExpr("player_id").distinct()


def propose_canonical_ids(people: DataFrame) -> DataFrame:
    """For each UUID mapped to several player ids, list those ids and propose the lowest as canonical."""
    match_counts = (
        people.filter("final_player_id IS NOT NULL")
        .groupBy("person_uuid", *to_named_columns(player_id="final_player_id"))
        .agg(*to_named_columns(match_count="count(DISTINCT match_id)"))
    )
    proposals = (
        people.groupBy("person_uuid")
        .agg(
            *to_named_columns(
                canonical_player_id="min(final_player_id)",
                highest="max(final_player_id)",
            )
        )
        .filter("canonical_player_id < highest")
    )
    return look_up(match_counts, proposals, "person_uuid", "inner").selectExpr(
        "person_uuid", "player_id", "canonical_player_id", "match_count"
    )


def split_ids(decisions: DataFrame) -> DataFrame:
    """Return the distinct ``player_id`` values created by splits."""
    return (
        decisions.filter(f"action = {quote(SPLIT_ACTION)}")
        .selectExpr("new_player_id AS player_id")
        .distinct()
    )


def filter_rows_with_split_ids(people: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``people`` whose player id was created by a split."""
    return look_up(
        people,
        split_ids(decisions).toDF("final_player_id"),
        "final_player_id",
        "left_semi",
    )


def compute_resolution_metrics(people: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compute id resolution coverage and split impact for ``people``, as ``metric`` and ``value`` rows."""
    coverage_metrics = {
        "link_matches": "count(DISTINCT match_id)",
        "link_uuids": "count(DISTINCT person_uuid)",
        "resolved_rows": "count(final_player_id)",
        "resolved_players": "count(DISTINCT final_player_id)",
    }
    split_metrics = {
        "split_rows": "count(*)",
        "split_matches": "count(DISTINCT match_id)",
        "split_ids": "count(DISTINCT final_player_id)",
    }
    return compute_metrics(people, **coverage_metrics).union(
        compute_metrics(filter_rows_with_split_ids(people, decisions), **split_metrics)
    )
