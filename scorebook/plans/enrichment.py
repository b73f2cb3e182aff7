"""Jobs that update the player dimension.

Each job reads the stored dimension, falling back to the input if none exists yet, so updates are cumulative.
A pass is published as the current version only if it makes no changes beyond those it declares.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise, takewhile
from typing import Literal

from pyspark.sql import DataFrame

from scorebook.errors import MissingInputError
from scorebook.functions.sql import quote
from scorebook.functions.text import (
    PROFILE_NULL_MARKERS,
    ROLE_NULL_MARKERS,
    NOT_AVAILABLE,
)
from scorebook.operators import enrichment, roles, styles
from scorebook.operators.checks import (
    enforce,
    enforce_unique,
    repeated_keys,
    check_equal_row_counts,
    check_row_count,
)
from scorebook.operators.enrichment import EnrichmentResult
from scorebook.operators.joins import union_by_name
from scorebook.operators.profiling import count_rows_by, coverage, compute_metrics
from scorebook.plans.facts import build_career_span
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize
from scorebook.sources.exports import conform_deliveries
from scorebook.sources.inbox import fingerprint
from scorebook.sources.store import TableVersion

PLAYER_DIMENSION_TABLE = "dim_player"

ConfidenceLevel = Literal["LOW", "MEDIUM", "HIGH"]
# Either the reviewed preview supplied as an input or the one written by ``build_metadata_preview``.
PreviewTable = Literal["enrichment_preview", "metadata_preview"]


def _validate_and_publish(
    workspace: Workspace,
    pass_name: str,
    before: DataFrame,
    result: EnrichmentResult,
    run_id: str | None,
    extra_checks: Callable[[EnrichmentResult], Mapping[str, DataFrame]] | None = None,
    other_audits: Sequence[TableVersion] = (),
) -> EnrichmentResult:
    """Stage, validate and publish a pass's dimension and audit tables, and return the stored result."""
    dimension, audit = workspace.side_by_side(
        partial(workspace.store.stage, PLAYER_DIMENSION_TABLE, result.players),
        partial(workspace.store.stage, f"{pass_name}_audit", result.audit),
    )
    staged = replace(result, players=dimension.rows, audit=audit.rows)
    enforce(
        {
            f"player ids repeated by the {pass_name} pass": repeated_keys(
                staged.players, ["player_id"]
            ),
            f"changes that the {pass_name} pass may not make": enrichment.find_forbidden_changes(
                before, staged.players, result.may_change
            ),
            **(extra_checks(staged) if extra_checks else {}),
        }
    )
    # Publish the dimension last, because publishing it marks the pass as complete.
    for version in (*other_audits, audit, dimension):
        workspace.store.publish(version, run=run_id, step=pass_name)
    return staged


def _load_dimension_and_preview(
    workspace: Workspace, preview_table: PreviewTable = "enrichment_preview"
) -> tuple[DataFrame, DataFrame]:
    players, preview = workspace.side_by_side(
        partial(workspace.maintained, PLAYER_DIMENSION_TABLE),
        partial(workspace.inputs.read, preview_table),
    )
    enforce_unique(
        ["player_id"], **{PLAYER_DIMENSION_TABLE: players, preview_table: preview}
    )
    return players, preview


def _compute_fill_stats(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the net number of newly filled values and the resulting coverage for each column."""
    baseline = coverage(before, columns, PROFILE_NULL_MARKERS).selectExpr(
        "column_name", "filled AS filled_before"
    )
    comparison = coverage(after, columns, PROFILE_NULL_MARKERS).join(
        baseline, "column_name"
    )
    return comparison.selectExpr(
        "column_name",
        "filled - filled_before AS fills",
        "filled",
        "missing",
        "coverage",
    )


def apply_country_career_enrichment(
    workspace: Workspace, *, run_id: str | None = None
) -> JobResult:
    """Overwrite country and career dates from the reviewed preview."""
    players, preview = _load_dimension_and_preview(workspace)
    result = enrichment.overwrite_attributes(players, preview)
    published = _validate_and_publish(
        workspace, "country_career", players, result, run_id
    ).players
    return JobResult(
        published,
        reports={
            "coverage": lambda: coverage(published, list(enrichment.REVIEWED_COLUMNS))
        },
    )


def apply_profile_enrichment(
    workspace: Workspace,
    *,
    preview: PreviewTable = "enrichment_preview",
    run_id: str | None = None,
) -> JobResult:
    """Fill missing full names, roles and styles from the preview without overwriting existing values."""
    players, preview_df = _load_dimension_and_preview(workspace, preview)
    published = _validate_and_publish(
        workspace,
        "profile",
        players,
        enrichment.fill_profile(players, preview_df),
        run_id,
    )
    output = published.audit.selectExpr(
        "player_id", *enrichment.PROFILE_FIELDS, "fields_filled", "match_method"
    )
    return JobResult(
        output,
        reports={
            "fills": partial(
                _compute_fill_stats,
                players,
                published.players,
                enrichment.PROFILE_FIELDS,
            )
        },
    )


def apply_birth_date_enrichment(
    workspace: Workspace,
    *,
    preview: PreviewTable = "enrichment_preview",
    expected_players: int | None = None,
    expected_fills: int | None = None,
    run_id: str | None = None,
) -> JobResult:
    """Fill missing or unparseable birth dates from sourced metadata, publishing only if any expected counts match."""

    def build_count_checks(staged: EnrichmentResult) -> dict[str, DataFrame]:
        filled = staged.audit.filter(f"dob_status = {quote(enrichment.DATE_FILLED)}")
        expectations = {
            "players": (staged.players, expected_players),
            "filled dates": (filled, expected_fills),
        }
        return {
            f"unexpected number of {label}": check_row_count(df, expected)
            for label, (df, expected) in expectations.items()
            if expected is not None
        }

    players, preview_df = _load_dimension_and_preview(workspace, preview)
    result = enrichment.fill_birth_dates(players, preview_df)
    audit = _validate_and_publish(
        workspace, "birth_date", players, result, run_id, build_count_checks
    ).audit
    return JobResult(
        audit.selectExpr(
            "player_id", "date_of_birth", "date_of_birth_new", "dob_status"
        ),
        reports={"statuses": lambda: count_rows_by(audit, "dob_status")},
    )


def infer_roles(
    workspace: Workspace,
    *,
    apply: bool = False,
    min_confidence: ConfidenceLevel = "LOW",
) -> JobResult:
    """Propose a role for each player who lacks one. Without ``apply`` this is a dry run.

    The deliveries may be Parquet or CSV, with any of the column aliases that scorers use.
    """
    if apply:
        return apply_inferred_roles(workspace, min_confidence=min_confidence)
    proposals = _store_role_proposals(
        workspace, workspace.maintained(PLAYER_DIMENSION_TABLE)
    )
    return JobResult(
        proposals.selectExpr(
            "player_id",
            "matches",
            "bat_innings",
            "bowl_innings",
            "inferred_role",
            "confidence",
            "evidence",
        ),
        reports={
            "roles": lambda: count_rows_by(proposals, "inferred_role"),
            "confidence": lambda: count_rows_by(proposals, "confidence"),
        },
    )


def _store_role_proposals(workspace: Workspace, players: DataFrame) -> DataFrame:
    balls = conform_deliveries(workspace.inputs.read_as_stored("ball_by_ball"))
    proposals = workspace.store.write(
        "role_inference_audit", roles.propose_roles(balls, players)
    )
    workspace.store.write(
        "role_inference_unresolved",
        proposals.filter(f"inferred_role = {quote(NOT_AVAILABLE)}"),
    )
    return proposals


def apply_inferred_roles(
    workspace: Workspace,
    *,
    min_confidence: ConfidenceLevel = "LOW",
    run_id: str | None = None,
) -> JobResult:
    """Write the inferred roles that have at least ``min_confidence`` into the dimension.

    Validation only allows a missing role to be replaced by a known one, so the number of missing
    roles cannot increase. The previous version of the dimension is retained.
    """
    players = workspace.backed_up(PLAYER_DIMENSION_TABLE)
    result = roles.apply_roles(
        players, _store_role_proposals(workspace, players), min_confidence
    )
    audit = _validate_and_publish(workspace, "role", players, result, run_id).audit
    count_aggs = {
        "missing_before": f"count_if({ROLE_NULL_MARKERS.matches('old_role')})",
        "applied": "count_if(applied)",
        "missing_after": f"count_if({ROLE_NULL_MARKERS.matches('role')})",
    }
    return JobResult(
        audit, reports={"missing_roles": lambda: compute_metrics(audit, **count_aggs)}
    )


def finalize_bowling_style(
    workspace: Workspace, *, run_id: str | None = None
) -> JobResult:
    """Fill missing bowling styles from the available feeds, normalize spellings and mark unknown styles."""
    players, feeds, lookups = workspace.side_by_side(
        partial(workspace.backed_up, PLAYER_DIMENSION_TABLE),
        partial(workspace.inputs.read_optional, "style_feeds"),
        partial(workspace.inputs.read, "name_lookups"),
    )
    resolved = materialize(styles.resolve_styles(players, feeds, lookups))
    published = _validate_and_publish(
        workspace, "bowling_style", players, styles.finalize_styles(resolved), run_id
    )
    return JobResult(
        resolved.selectExpr("player_id", "bowling_style", "source"),
        reports={
            "rules_fired": lambda: count_rows_by(published.audit, "source"),
            "styles": lambda: count_rows_by(published.players, "bowling_style"),
        },
    )


def enrich_dimension_in_passes(
    workspace: Workspace,
    *,
    min_confidence: ConfidenceLevel = "LOW",
    run_id: str | None = None,
) -> JobResult:
    """Run all five enrichment passes, each publishing a validated dimension version and its own audit table.

    More reliable sources take precedence, so the preview is applied before inference. Roles come before
    styles because wicketkeepers are not assigned a style from a feed. A rerun with the same ``run_id``
    skips completed passes, unless another job has since changed the dimension. By default the id is
    derived from the input files and options.
    """
    passes = {
        "country_career": apply_country_career_enrichment,
        "profile": apply_profile_enrichment,
        "birth_date": apply_birth_date_enrichment,
        "role": partial(apply_inferred_roles, min_confidence=min_confidence),
        "bowling_style": finalize_bowling_style,
    }
    required_inputs = ("enrichment_preview", "name_lookups", "ball_by_ball")
    workspace.inputs.require(*required_inputs)
    if run_id is None:
        run_id = f"{fingerprint(workspace.spark, workspace.inputs.paths(*required_inputs, 'style_feeds'))}-{min_confidence}"

    workspace.backed_up(PLAYER_DIMENSION_TABLE)
    run_versions = takewhile(
        lambda version: version.labels.get("run") == run_id,
        workspace.store.history(PLAYER_DIMENSION_TABLE),
    )
    completed_passes = {version.labels["step"] for version in run_versions}
    reports = {}
    for pass_name, run_pass in passes.items():
        if pass_name not in completed_passes:
            result = run_pass(workspace, run_id=run_id)
            reports |= {
                f"{pass_name}_{report_name}": report
                for report_name, report in result.reports.items()
            }
    return JobResult(workspace.store.read(PLAYER_DIMENSION_TABLE), reports)


def enrich_from_provider_profiles(workspace: Workspace) -> JobResult:
    """Build previews from provider profiles and match history, and enrich the dimension from them.

    Names, roles, styles and birth dates are filled as in their standalone passes. Career dates are overwritten
    from the matches played. The three updates are validated together and published as one version.
    """
    players, preview, career_spans = workspace.side_by_side(
        partial(workspace.backed_up, PLAYER_DIMENSION_TABLE),
        lambda: build_metadata_preview(workspace).rows,
        lambda: build_career_span(workspace).rows,
    )
    profile_result = enrichment.fill_profile(players, preview)
    dob_result = enrichment.fill_birth_dates(profile_result.players, preview)
    career_result = enrichment.overwrite_attributes(
        dob_result.players, career_spans, enrichment.CAREER_COLUMNS
    )
    profile_audit, dob_audit = audits = workspace.side_by_side(
        partial(workspace.store.stage, "profile_audit", profile_result.audit),
        partial(workspace.store.stage, "birth_date_audit", dob_result.audit),
    )
    result = replace(
        career_result,
        may_change={
            **profile_result.may_change,
            **dob_result.may_change,
            **career_result.may_change,
        },
    )
    published = _validate_and_publish(
        workspace, "provider_profiles", players, result, None, other_audits=audits
    ).players

    output = (
        published.selectExpr("player_id", *result.may_change)
        .join(
            profile_audit.rows.selectExpr(
                "player_id", "metadata_source", "fields_filled"
            ),
            "player_id",
        )
        .join(dob_audit.rows.selectExpr("player_id", "dob_status"), "player_id")
    )
    return JobResult(
        output,
        reports={
            "fills": partial(
                _compute_fill_stats, players, published, list(result.may_change)
            ),
            "birth_dates": lambda: count_rows_by(dob_audit.rows, "dob_status"),
        },
    )


def trace_dimension_changes(workspace: Workspace) -> JobResult:
    """Write a change log of every value that differs between consecutive dimension versions, with the pass responsible."""
    versions = list(workspace.store.history(PLAYER_DIMENSION_TABLE))
    if len(versions) < 2:
        raise MissingInputError(
            f"{workspace.store.root} holds no two versions of {PLAYER_DIMENSION_TABLE} to compare"
        )
    diffs = (
        enrichment.diff_players(previous.rows, current.rows, exact=True).selectExpr(
            f"{version_number} AS version",
            f"{quote(current.labels.get('step', 'unknown'))} AS step",
            "*",
        )
        for version_number, (previous, current) in enumerate(
            pairwise(reversed(versions)), start=2
        )
    )
    change_log = workspace.store.write("dimension_changes", union_by_name(diffs))
    return JobResult(
        change_log,
        reports={
            "changes": lambda: count_rows_by(
                change_log, "step", "column_name", "change"
            )
        },
    )


def build_player_dimension(workspace: Workspace) -> JobResult:
    """Append every new player name in the deliveries to the dimension, leaving existing players unchanged."""
    players = workspace.maintained(PLAYER_DIMENSION_TABLE)
    balls = workspace.inputs.read(
        "ball_by_ball", ("batter", "non_striker", "bowler", "player_out")
    )
    first_new_id = players.selectExpr("coalesce(max(player_id), 0) + 1").first()[0]
    all_players = union_by_name(
        [players, enrichment.new_players(balls, players, first_new_id)]
    )
    published = workspace.publish_unique(
        PLAYER_DIMENSION_TABLE, all_players, ["player_id"], step="new_names"
    )
    output = published.selectExpr(
        "player_id", "short_name", f"player_id >= {first_new_id} AS is_new"
    )
    return JobResult(
        output, reports={"new_players": lambda: output.filter("is_new").drop("is_new")}
    )


def build_metadata_preview(workspace: Workspace) -> JobResult:
    """Write one row of proposed metadata per player from the provider profiles matching their external id."""
    players, profiles = workspace.inputs.read_all(
        PLAYER_DIMENSION_TABLE, "provider_profiles"
    )
    staged = workspace.store.stage(
        "metadata_preview", enrichment.metadata_preview(players, profiles)
    )
    enforce(
        {
            "players with several preview rows": repeated_keys(
                staged.rows, ["player_id"]
            ),
            "players without a preview row": check_equal_row_counts(
                players, staged.rows
            ),
        }
    )
    preview = workspace.store.publish(staged).rows
    return JobResult(
        preview, reports={"sources": lambda: count_rows_by(preview, "metadata_source")}
    )
