"""Data quality jobs for the raw tables."""

from scorebook.operators import enrichment, validation
from scorebook.operators.checks import collect_failures
from scorebook.operators.profiling import count_rows_by
from scorebook.plans.workspace import JobResult, Workspace


def validate_deliveries(workspace: Workspace) -> JobResult:
    """Validate deliveries and quarantine the invalid ones with all their columns and failure reasons.

    Writes the ``verdict=accepted`` and ``verdict=quarantined`` partitions of ``checked_deliveries``.
    Every delivery is written to exactly one partition. The result has one row per violation.
    """
    checked = validation.check_deliveries(
        *workspace.inputs.read_all("ball_by_ball", "dim_match")
    )
    partitions = {
        "accepted": checked.filter("size(reasons) = 0"),
        "quarantined": checked.filter("size(reasons) > 0"),
    }
    stored = workspace.store.publish(
        workspace.store.stage_partitions("checked_deliveries", "verdict", partitions)
    )
    quarantined = stored.rows.filter("verdict = 'quarantined'")
    violations = quarantined.selectExpr(
        "delivery_seq", "explode(reasons) AS reason", "match_id"
    )
    return JobResult(
        violations,
        reports={
            "reasons": lambda: count_rows_by(violations, "reason"),
            "verdicts": lambda: count_rows_by(stored.rows, "verdict"),
        },
    )


def check_natural_keys(workspace: Workspace) -> JobResult:
    """Store the repeated natural keys of the raw tables, and refuse to pass if there are any."""
    tables = dict(
        zip(
            validation.NATURAL_KEYS, workspace.inputs.read_all(*validation.NATURAL_KEYS)
        )
    )
    duplicates = workspace.store.write(
        "duplicate_keys", validation.find_duplicate_natural_keys(tables)
    )
    return JobResult(
        duplicates,
        reports={"tables": lambda: count_rows_by(duplicates, "table_name")},
        refusals=collect_failures({"repeated natural keys": duplicates}),
    )


def check_protected_columns(workspace: Workspace) -> JobResult:
    """Write the changes an unconditional overwrite from the preview would make, and report a failure if there are any."""
    impact = enrichment.compute_preview_impact(
        *workspace.inputs.read_all("dim_player", "enrichment_preview")
    )
    stored = workspace.store.write("protected_changes", impact)
    return JobResult(
        stored,
        reports={"changes": lambda: count_rows_by(stored, "column_name", "change")},
        refusals=collect_failures(
            {"changes to protected values or to the set of players": stored}
        ),
    )
