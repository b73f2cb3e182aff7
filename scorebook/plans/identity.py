"""Jobs that prepare and apply identity decisions. Only ``apply_decisions_to_dimension`` modifies the dimension."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators import (
    facts,
    identity,
    links,
    namesakes,
    survivorship,
    validation,
)
from scorebook.operators.checks import enforce, collect_failures, repeated_keys
from scorebook.operators.joins import union_by_name
from scorebook.operators.profiling import count_rows_by, compute_metrics
from scorebook.plans.identity_map import RESOLVED_MAP_TABLE
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize
from scorebook.sources.tables import TableReader

# Input tables of a rebuild, mapped to the name of their row count metric.
REBUILD_INPUTS = {
    "dim_player": "player_rows",
    "dim_match": "match_rows",
    "ball_by_ball": "delivery_rows",
    "identity_decisions": "decision_rows",
    "match_people": "link_rows",
}

# Tables that a rebuild replaces or depends on, mapped to their player ID column.
BUILT_TABLE_ID_COLUMNS = {
    RESOLVED_MAP_TABLE: "final_player_id",
    **dict.fromkeys(
        ("dim_player", "dim_match", "fact_batting", "fact_bowling"), "player_id"
    ),
    **dict.fromkeys(
        ("player_match_batting", "player_match_bowling", "player_summary"), "player_id"
    ),
    **dict.fromkeys(
        (
            "player_by_season",
            "player_career_by_format",
            "player_vs_team",
            "player_vs_format",
        ),
        "player_id",
    ),
}

_IDENTITY_TABLES = ("match_people", "dim_player", "people_registry")


def build_multi_uuid_audit(workspace: Workspace) -> JobResult:
    """Write a per-match audit of uniquely named players who map to multiple person UUIDs."""
    audit = identity.multi_uuid_matches(*workspace.inputs.read_all(*_IDENTITY_TABLES))
    sorted_audit = audit.orderBy("player_id", "short_name", "person_uuid", "match_id")
    return JobResult(workspace.store.write("multi_uuid_audit", sorted_audit))


def resolve_identity_candidates(workspace: Workspace) -> JobResult:
    """Score each player-to-UUID link and route it to the safe queue or the review queue."""
    candidates = materialize(
        identity.score_candidates(*workspace.inputs.read_all(*_IDENTITY_TABLES))
    )
    safe_queue = candidates.filter("action = 'CANDIDATE_ONLY'").orderBy(
        "player_id", F.desc("score"), F.desc("match_count")
    )
    review_queue = candidates.filter("action = 'MANUAL_REVIEW'").orderBy(
        "player_id", F.desc("match_count")
    )
    workspace.side_by_side(
        partial(workspace.store.write, "identity_safe_queue", safe_queue, "csv"),
        partial(workspace.store.write, "identity_review_queue", review_queue, "csv"),
    )
    player_metrics = {
        "players": "count(DISTINCT player_id)",
        "players_with_several_uuids": "count(DISTINCT if(multi_uuid, player_id, NULL))",
    }
    return JobResult(
        identity.without_details(candidates),
        reports={
            "classifications": lambda: count_rows_by(candidates, "classification"),
            "players": lambda: compute_metrics(candidates, **player_metrics),
        },
    )


def apply_identity_splits(workspace: Workspace) -> JobResult:
    """Publish the match-level identity map with the confirmed splits applied, for use by downstream jobs.

    The result rows are the unresolved people, including those from landed documents, with their IDs
    before and after the splits. Canonical IDs already applied to the stored map are preserved.
    """
    identities = workspace.identities
    split_map = identities.publish("splits")
    if identities.scope != "splits":
        split_map = materialize(
            links.apply_splits(
                identities.unresolved(), workspace.inputs.read("identity_decisions")
            )
        )
    return JobResult(
        split_map, reports={"changed": lambda: count_rows_by(split_map, "changed")}
    )


def apply_decisions_to_dimension(workspace: Workspace) -> JobResult:
    """Insert split players into the dimension, retire duplicate IDs and fill missing values in surviving records.

    No ID is deleted and no valid value is overwritten. The dimension is replaced only after checks
    confirm this, and the previous version is retained. An audit table records the changes.
    """
    decisions, registry = workspace.inputs.read_all(
        "identity_decisions", "people_registry"
    )
    people = workspace.identities.unresolved()
    before = workspace.backed_up("dim_player")
    staged = workspace.store.stage(
        "dim_player",
        survivorship.apply_to_dimension(before, people, decisions, registry),
    )
    enforce(survivorship.check_dimension_changes(before, staged.rows))
    audit = workspace.store.write(
        "dimension_decision_audit",
        survivorship.build_decision_audit(before, staged.rows),
        "csv",
    )
    after = workspace.store.publish(staged).rows
    return JobResult(
        after,
        reports={"changes": lambda: count_rows_by(audit, "change", "column_name")},
    )


def assign_match_namesakes(workspace: Workspace) -> JobResult:
    """Write the most likely player for each ambiguous name in a match, for review. No identities are modified."""
    table_names = "ball_by_ball", "dim_match", "match_people", "identity_decisions"
    balls, matches, people, decisions = workspace.inputs.read_all(*table_names)
    candidates = materialize(links.get_crosswalk_candidates(people, decisions))
    proposals = namesakes.assign_namesakes(
        facts.build_team_sheets(balls, matches), candidates
    )
    stored = workspace.store.write("namesake_proposals", proposals, "csv")
    return JobResult(
        stored, reports={"statuses": lambda: count_rows_by(stored, "status")}
    )


def propose_canonical_ids(workspace: Workspace) -> JobResult:
    """Write a proposed canonical ID for each person with multiple IDs, for review."""
    proposal = links.propose_canonical_ids(workspace.inputs.read("match_people"))
    return JobResult(workspace.store.write("canonical_id_proposal", proposal, "csv"))


def identity_rebuild_precheck(workspace: Workspace) -> JobResult:
    """Report input availability, identity resolution coverage and the impact of splits before a rebuild.

    This job is read-only. A missing input is treated as empty and reported in ``refusals``.
    """
    read_tasks = (
        partial(workspace.inputs.read_optional, table) for table in REBUILD_INPUTS
    )
    tables = dict(zip(REBUILD_INPUTS, workspace.side_by_side(*read_tasks)))
    people = tables["match_people"]
    decisions = tables["identity_decisions"]
    row_counts = [
        compute_metrics(tables[table], **{metric: "count(*)"})
        for table, metric in REBUILD_INPUTS.items()
    ]
    return JobResult(
        union_by_name(
            [*row_counts, links.compute_resolution_metrics(people, decisions)]
        ),
        reports={
            "inputs": lambda: union_by_name(
                _describe(workspace.inputs, table) for table in REBUILD_INPUTS
            ),
            "repeated_player_ids": lambda: repeated_keys(
                tables["dim_player"], ["player_id"]
            ),
            "split_ids_in_use": lambda: count_rows_by(
                links.filter_rows_with_split_ids(people, decisions), "final_player_id"
            ),
        },
        refusals=[
            f"missing input: {table}"
            for table in REBUILD_INPUTS
            if not workspace.inputs.find(table)
        ],
    )


def precheck_built_tables(workspace: Workspace) -> JobResult:
    """Report which facts and player marts exist in the store, their ID coverage and the impact of splits.

    This job is read-only. Missing tables are reported and skipped. All tables aggregate the same
    deliveries, so the check fails if their run or wicket totals differ.
    """
    reader = TableReader(workspace.spark, workspace.store.root)
    tables = {
        name: (reader.read_as_stored(name), id_column)
        for name, id_column in BUILT_TABLE_ID_COLUMNS.items()
        if reader.find(name)
    }
    players = reader.read_optional("dim_player")
    decisions = workspace.inputs.read_optional("identity_decisions")
    coverage = materialize(
        validation.compute_id_coverage(
            list(BUILT_TABLE_ID_COLUMNS), tables, players, links.split_ids(decisions)
        )
    )
    bounds_by_check = {
        f"tables whose {metric} differ": coverage.selectExpr(
            f"min({metric}) AS lowest", f"max({metric}) AS highest"
        )
        for metric in ("runs", "wickets")
    }
    return JobResult(
        coverage,
        reports={
            "missing_tables": lambda: coverage.filter("NOT present").select(
                "table_name"
            )
        },
        refusals=collect_failures(
            {
                check: bounds.filter("lowest < highest")
                for check, bounds in bounds_by_check.items()
            }
        ),
    )


def _describe(inputs: TableReader, table: str) -> DataFrame:
    exists = inputs.find(table) is not None
    df = inputs.read_as_stored(table) if exists else inputs.spark.range(0).select()
    return df.selectExpr(
        f"'{table}' AS table_name",
        f"{exists} AS present",
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
    )
