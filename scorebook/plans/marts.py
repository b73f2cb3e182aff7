"""Jobs that incrementally maintain the stored facts and marts.

Match-level tables are bucketed by match, and player-level tables by player. An update finds the
matches whose document or links have changed, then reads and writes only the buckets for those
matches and their players.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from scorebook.operators import facts, marts, players
from scorebook.operators.checks import enforce_unique, collect_failures
from scorebook.operators.joins import union_by_name
from scorebook.operators.links import build_match_links
from scorebook.operators.marts import FramesByName, Mart
from scorebook.operators.profiling import count_rows_by
from scorebook.plans import merging
from scorebook.plans.facts import sum_innings
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize
from scorebook.sources.editions import SnapshotUpdate, AffectedKeys
from scorebook.sources.shelves import MATCH_BUCKET_EXPR, read_buckets, build_bucket_expr

MART_CHANGES_TABLE = "mart_changes"
# Lineage for each match's rows: its player links and its document digest, if it has a document.
MART_SOURCES_TABLE = "mart_sources"
# A copy of the linked innings stats bucketed by player, since form trends need a player's full career.
PLAYER_INNINGS_TABLE = "player_lines"

_MATCH_DATA_TABLES = ("ball_by_ball", "dim_match")
_FORM_COLUMNS = (
    "match_date",
    "batted",
    "runs",
    "balls_faced",
    "dismissed",
    "legal_balls",
    "runs_conceded",
    "wickets",
)
# Teams and competitions have low cardinality, so their marts use a single bucket.
_SINGLE_PARTITION = AffectedKeys(key="true", shelf="0")


def build_marts(workspace: Workspace) -> JobResult:
    """Build both fact tables, the per-match tables, the form trends and all thirteen marts from scratch.

    The matches and deliveries are also stored, as merge targets for later documents.
    """
    _build_marts_from_deliveries(
        workspace, merging.on_shelves(workspace, "ball_by_ball").rows
    )
    return JobResult(workspace.store.read("player_summary"))


def update_marts_incrementally(workspace: Workspace) -> JobResult:
    """Apply new documents and identity decisions to the stored facts and marts, and return the changed mart rows.

    The documents are merged and the identity map is updated first. A match is recomputed only if its
    document or links differ from the recorded lineage, regardless of which job changed them. If the
    store has no marts, they are first built from the current tables. The job is idempotent and can be
    rerun after an interruption.
    """
    store = workspace.store
    workspace.inputs.require(*_MATCH_DATA_TABLES, "dim_player", "identity_decisions")
    # Until the merge has stored the deliveries, their input may change, so marts built from it cannot be reused.
    if store.latest(MART_CHANGES_TABLE) is None or store.latest("ball_by_ball") is None:
        _build_marts_from_deliveries(workspace, workspace.maintained("ball_by_ball"))
    merge_result = merging.upsert_match_corrections(workspace, skip_linking=True)
    identity_result = merging.update_identity_map(workspace)

    snapshot = SnapshotUpdate(store, MART_CHANGES_TABLE)
    sources = materialize(_build_source_snapshot(workspace, identity_result.rows))
    symmetric_diff = (
        sources.union(snapshot.held(MART_SOURCES_TABLE, sources))
        .groupBy(sources.columns)
        .count()
        .filter("count = 1")
    )
    changed = AffectedKeys.by(symmetric_diff, "match_id", MATCH_BUCKET_EXPR)
    if changed.shelves or not snapshot.previous_is_shown:
        bucket_dfs = (
            *(
                read_buckets(merging.on_shelves(workspace, table), changed.shelves)
                for table in _MATCH_DATA_TABLES
            ),
            sources,
        )
        changed_inputs = workspace.side_by_side(
            *(partial(materialize, changed.inside(df)) for df in bucket_dfs)
        )
        changes = snapshot.publish(
            marts.diff_marts(
                *_stage_changed_matches(workspace, snapshot, changed, *changed_inputs)
            ),
            derived=True,
        )
    else:
        changes = store.read(MART_CHANGES_TABLE).limit(0)
    reports = {
        "changes": lambda: count_rows_by(changes, "mart", "action"),
        "quarantined": merge_result.reports["quarantined"],
    }
    return JobResult(changes, reports | identity_result.reports)


def reconcile_marts(workspace: Workspace, *, repair: bool = False) -> JobResult:
    """Reconcile the incrementally maintained marts against the stored facts and return the drifted rows.

    Updates only apply deltas, so an incorrect row (for example, after a lost file) stays incorrect.
    This job recomputes every mart from the facts and other match-level tables without reading deliveries.
    Drift is reported as a failure. With ``repair``, only the buckets with drift are rewritten instead.
    """
    snapshot = SnapshotUpdate(workspace.store, MART_CHANGES_TABLE)
    stored = snapshot.previous()
    bucket_columns = {
        name: column for column, group in marts.ADDITIVE_MARTS.items() for name in group
    }

    def reconcile_mart(
        name: str, mart: Mart, sources: FramesByName
    ) -> tuple[DataFrame, DataFrame]:
        expected = materialize(mart.summarise(sources))
        drift = materialize(marts.find_drifted_rows(stored[name], expected, mart.key))
        if repair and not drift.isEmpty():
            bucket_column = bucket_columns.get(name)
            drifted_keys = (
                AffectedKeys.by(drift, bucket_column, build_bucket_expr(bucket_column))
                if bucket_column
                else _SINGLE_PARTITION
            )
            snapshot.stage({name: drifted_keys.on_shelves(expected)}, drifted_keys)
        key_expr = f"{marts.key_to_json_expr(mart.key)} AS key"
        return expected, drift.selectExpr(
            f"'{name}' AS mart", key_expr, "fault", "columns"
        )

    def reconcile_group(
        group: Mapping[str, Mart], sources: FramesByName
    ) -> tuple[FramesByName, tuple[DataFrame, ...]]:
        expected, drifts = zip(
            *workspace.side_by_side(
                *(partial(reconcile_mart, *item, sources) for item in group.items())
            )
        )
        return dict(zip(group, expected)), drifts

    aggregates, additive_drifts = reconcile_group(
        {
            name: marts.ADDITIVE_MARTS[column][name]
            for name, column in bucket_columns.items()
        },
        stored,
    )
    rollups, rollup_drifts = reconcile_group(marts.ROLLUP_MARTS, aggregates)
    drift = union_by_name(additive_drifts + rollup_drifts)
    failures = collect_failures({"mart rows that disagree with the facts": drift})
    if failures and repair:
        snapshot.keep_the_rest()
        snapshot.publish(marts.diff_marts(stored, aggregates | rollups), derived=True)
    return JobResult(
        drift,
        {"faults": lambda: count_rows_by(drift, "mart", "fault")},
        () if repair else failures,
    )


def _build_marts_from_deliveries(workspace: Workspace, balls: DataFrame) -> None:
    matches, sources = workspace.side_by_side(
        partial(merging.on_shelves, workspace, "dim_match"),
        lambda: materialize(
            _build_source_snapshot(workspace, workspace.inputs.read("match_people"))
        ),
    )
    snapshot = SnapshotUpdate(workspace.store, MART_CHANGES_TABLE, afresh=True)
    empty_marts, _ = _stage_changed_matches(
        workspace,
        snapshot,
        AffectedKeys("match_id", MATCH_BUCKET_EXPR),
        balls,
        matches.rows,
        sources,
    )
    snapshot.publish(marts.diff_marts(empty_marts, empty_marts), derived=True)


def _build_source_snapshot(workspace: Workspace, people: DataFrame) -> DataFrame:
    links = build_match_links(people).selectExpr("*", "bigint(NULL) AS digest")
    merged_documents = merging.load_merged_documents(workspace)
    return (
        links
        if merged_documents is None
        else union_by_name([links, merged_documents.select("match_id", "digest")])
    )


def _stage_changed_matches(
    workspace: Workspace,
    edition: SnapshotUpdate,
    changed: AffectedKeys,
    balls: DataFrame,
    matches: DataFrame,
    sources: DataFrame,
) -> tuple[FramesByName, FramesByName]:
    """Stage updates to every table for the ``changed`` matches. Return the affected mart buckets before and after."""
    innings, _ = workspace.side_by_side(
        partial(sum_innings, workspace, balls, matches),
        partial(enforce_unique, ["match_id"], dim_match=matches),
    )
    match_tables = marts.build_match_tables(
        balls, matches, sources.filter("digest IS NULL").drop("digest"), innings
    )
    inserted, deleted = edition.replace(
        {MART_SOURCES_TABLE: sources, **match_tables}, changed
    )

    affected = AffectedKeys("player_id", build_bucket_expr("player_id"))
    if changed.values is not None:
        affected = AffectedKeys.by(
            union_by_name(map(marts.lines_of, (inserted, deleted))),
            affected.key,
            affected.shelf,
        )

    def stage_additive_marts(
        bucket_column: str | None, group: Mapping[str, Mart]
    ) -> tuple[FramesByName, FramesByName]:
        mart_keys = (
            AffectedKeys(
                bucket_column,
                build_bucket_expr(bucket_column),
                shelves=affected.shelves,
            )
            if bucket_column
            else _SINGLE_PARTITION
        )
        before, updated = {}, {}
        for name, mart in group.items():
            added = mart.summarise(inserted)
            before[name] = edition.held(name, added, mart_keys.shelves)
            counts = marts.apply_deltas(
                before[name], added, mart.summarise(deleted), mart.key
            )
            updated[name] = counts.selectExpr("*", *mart.rates).select(added.columns)
        return before, edition.stage(updated, mart_keys)

    *staged, _ = workspace.side_by_side(
        *(
            partial(stage_additive_marts, *item)
            for item in marts.ADDITIVE_MARTS.items()
        ),
        partial(
            _stage_form_trends, edition, changed, affected, marts.lines_of(inserted)
        ),
    )
    before, after = (
        {name: df for group in groups for name, df in group.items()}
        for groups in zip(*staged)
    )
    rollups = {name: mart.summarise(after) for name, mart in marts.ROLLUP_MARTS.items()}
    before |= {name: edition.held(name, df) for name, df in rollups.items()}
    return before, after | edition.stage(rollups, _SINGLE_PARTITION)


def _stage_form_trends(
    edition: SnapshotUpdate,
    changed: AffectedKeys,
    affected: AffectedKeys,
    new_lines: DataFrame,
) -> None:
    """Recompute the affected players' form trends in full, since a changed match affects all later rows of a career."""
    new_lines = new_lines.select(*facts.PLAYER_MATCH_KEY, *_FORM_COLUMNS)
    unchanged = changed.outside(
        edition.held(PLAYER_INNINGS_TABLE, new_lines, affected.shelves)
    )
    careers = affected.inside(
        edition.stage({PLAYER_INNINGS_TABLE: unchanged.union(new_lines)}, affected)[
            PLAYER_INNINGS_TABLE
        ]
    )
    trends = {
        "batting_form_trend": players.batting_form(careers),
        "bowling_form_trend": players.bowling_form(careers),
    }
    edition.replace(trends, affected)
