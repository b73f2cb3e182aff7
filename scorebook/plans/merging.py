"""Jobs that upsert new and corrected match documents into the stored tables.

The store tracks every file that a merge has processed. As a result, no file is parsed twice, the
inbox can be cleared at any time, and a document that arrives after a newer version is ignored.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators import corrections
from scorebook.operators.checks import find_orphan_keys
from scorebook.operators.joins import broadcast_if_small, union_by_name
from scorebook.operators.profiling import count_rows_by
from scorebook.plans.identity_map import MERGED_PEOPLE_TABLE
from scorebook.plans.ingestion import QUARANTINE_TABLE, compute_inbox_fingerprint
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize
from scorebook.sources import documents
from scorebook.sources.inbox import find_raw_folder, read_inbox
from scorebook.sources.shelves import read_buckets, collect_bucket_ids, stage_buckets
from scorebook.sources.store import TableStore, TableVersion

MERGED_FILES_TABLE = "merged_files"


@dataclass(frozen=True)
class _PendingBatch:
    """Validation results for unprocessed files (``judged``) and the ``documents`` among them that change a match."""

    inbox: str
    judged: DataFrame
    documents: DataFrame


def preview_match_corrections(workspace: Workspace) -> JobResult:
    """Write a delivery-level diff of the pending documents against the stored matches, without merging them."""
    incoming = unmerged_documents(workspace, "innings")
    balls = workspace.maintained("ball_by_ball")
    stored_ids = _get_stored_match_ids(
        workspace.inputs.read_optional("dim_match"), balls
    )
    replacements = incoming.join(stored_ids, "match_id", "left_semi")
    changes = corrections.diff_balls(
        balls,
        materialize(replacements.select("match_id")),
        documents.deliveries(incoming),
    )
    preview = workspace.store.write("match_correction_preview", changes)
    return JobResult(
        preview,
        reports={"changes": lambda: count_rows_by(preview, "column_name", "change")},
    )


def upsert_match_corrections(
    workspace: Workspace, *, skip_linking: bool = False
) -> JobResult:
    """Upsert the documents into the stored ``dim_match`` and ``ball_by_ball``, replacing whole matches.

    Each document is a full snapshot of its match, so deliveries missing from it are deleted. After the
    first merge, only the buckets of changed matches are rewritten. If ``match_people`` is available, the
    identity map is republished with the people from the documents, unless ``skip_linking`` is set.

    Every match with a document, from this merge or an earlier one, is reported as ``replaced`` if it
    was in the tables when the job started, and as ``inserted`` otherwise.
    """
    store = workspace.store
    batch, matches, balls = workspace.side_by_side(
        partial(_load_pending_batch, workspace),
        partial(workspace.maintained, "dim_match"),
        partial(workspace.maintained, "ball_by_ball"),
    )
    incoming = materialize(batch.documents)
    processed = store.latest(MERGED_FILES_TABLE)
    incoming_ids = broadcast_if_small(incoming.select("match_id"))
    max_retained_seq = corrections.exclude_received_matches(
        balls, incoming_ids
    ).selectExpr("coalesce(max(delivery_seq), 0)")
    last_seq = (
        processed.labels["last_seq"] if processed else max_retained_seq.first()[0]
    )

    if not (processed and incoming.isEmpty()):
        new_balls = materialize(
            corrections.assign_delivery_seq(documents.deliveries(incoming), last_seq)
        )
        new_matches = documents.matches(incoming).drop("file_no")
        new_people = documents.extract_registry_people(incoming)
        stage_upsert = partial(
            _stage_match_upsert, store, incoming_ids, collect_bucket_ids(incoming)
        )
        *staged, new_ball_count = workspace.side_by_side(
            partial(stage_upsert, "ball_by_ball", balls, new_balls),
            partial(stage_upsert, "dim_match", matches, new_matches),
            partial(
                stage_upsert,
                MERGED_PEOPLE_TABLE,
                get_latest_document_people(workspace, incoming.limit(0)),
                new_people,
            ),
            new_balls.count,
        )
        last_seq += new_ball_count
        for version in staged:
            store.publish(version)
        if not skip_linking and workspace.received.find("match_people"):
            workspace.identities.publish()
    # Record the processed files last, so that an interrupted merge is redone with the same sequence numbers.
    if not (processed and processed.labels["inbox"] == batch.inbox):
        _add_to_quarantine(workspace, documents.get_malformed_files(batch.judged))
        store.write(
            MERGED_FILES_TABLE,
            _upsert_processed_files(batch.judged, processed),
            inbox=batch.inbox,
            last_seq=last_seq,
        )

    merged_tables = store.read("dim_match"), store.read("ball_by_ball")
    summary = corrections.summarise_merge(
        _get_stored_match_ids(matches, balls),
        load_merged_documents(workspace),
        *merged_tables,
    )
    return JobResult(
        summary,
        reports={
            "actions": lambda: count_rows_by(summary, "action"),
            "quarantined": lambda: count_rows_by(
                store.read(QUARANTINE_TABLE), "reason"
            ),
        },
    )


def update_identity_map(workspace: Workspace) -> JobResult:
    """Publish the identity map with people from landed documents linked to players and all decisions applied.

    Later jobs on the same store use this map instead of ``match_people``. The map is always rebuilt
    from that input, so withdrawing a decision reverts it. The player dimension is not modified.
    """
    players, decisions = workspace.inputs.read_all("dim_player", "identity_decisions")
    workspace.identities.land(
        get_latest_document_people(
            workspace, _load_pending_batch(workspace, "info").documents
        )
    )
    resolved_map = workspace.identities.publish("all")
    return JobResult(
        resolved_map,
        reports={
            "bases": lambda: count_rows_by(resolved_map, "basis"),
            "ids_not_in_dimension": lambda: find_orphan_keys(
                resolved_map, "final_player_id", players, "player_id"
            ),
        },
    )


def on_shelves(workspace: Workspace, table: str) -> TableVersion:
    """Return the bucketed version of the match or delivery table, publishing one first if needed."""
    current = workspace.store.latest(table)
    if current and "shelves" in current.labels:
        return current
    return workspace.store.publish(
        stage_buckets(
            workspace.store, table, None, workspace.maintained(table), emptied=()
        )
    )


def load_merged_documents(workspace: Workspace) -> DataFrame | None:
    """Return the source file and ``digest`` of each merged match's document, or None before the first merge."""
    processed = workspace.store.latest(MERGED_FILES_TABLE)
    return processed and documents.get_latest_versions(processed.rows)


def unmerged_documents(workspace: Workspace, *parts: str) -> DataFrame:
    """Return the given sections of the documents that the next merge would apply."""
    return materialize(_load_pending_batch(workspace, *parts).documents)


def get_latest_document_people(workspace: Workspace, received: DataFrame) -> DataFrame:
    """Return the people listed in each match's latest document, whether already merged or newly ``received``."""
    new_people = documents.extract_registry_people(received)
    merged_people = workspace.store.latest(MERGED_PEOPLE_TABLE)
    return (
        union_by_name(
            [
                corrections.exclude_received_matches(merged_people.rows, received),
                new_people,
            ]
        )
        if merged_people
        else new_people
    )


def _load_pending_batch(workspace: Workspace, *parts: str) -> _PendingBatch:
    # Compute the fingerprint before reading, so that a file arriving in between is never recorded as merged.
    inbox_fingerprint = compute_inbox_fingerprint(workspace)
    files = read_inbox(workspace.inputs)
    processed = workspace.store.latest(MERGED_FILES_TABLE)
    if processed and processed.labels["inbox"] == inbox_fingerprint:
        files = files.limit(0)
    elif processed:
        join_keys = ["match_id", "modified_at", "digest", "file_no"]
        if find_raw_folder(workspace.inputs):
            # Files in a folder are renumbered on every run, so offset them to sort after all processed files.
            last_file_no = processed.rows.selectExpr(
                "coalesce(max(file_no), 0)"
            ).first()[0]
            files = files.withColumn("file_no", F.col("file_no") + last_file_no)
            join_keys = join_keys[:-1]
        hashed_files = documents.match_files(files).selectExpr(
            "*", f"{documents.BODY_HASH_EXPR} AS digest"
        )
        unprocessed = materialize(
            hashed_files.join(processed.rows, join_keys, "left_anti").select("file_no")
        )
        files = files.join(unprocessed, "file_no", "left_semi")

    validated_files = materialize(documents.judge(files))
    latest = documents.get_latest_versions(validated_files)
    if processed:
        version_expr = "struct(modified_at, file_no)"
        merged_versions = documents.get_latest_versions(processed.rows).selectExpr(
            "match_id", f"{version_expr} AS merged", "digest AS held"
        )
        latest = latest.join(merged_versions, "match_id", "left")
        latest = latest.filter(
            f"merged IS NULL OR {version_expr} >= merged AND digest != held"
        )
    return _PendingBatch(
        inbox_fingerprint,
        validated_files,
        documents.parse_selected_versions(
            files, broadcast_if_small(latest.select("file_no")), *parts
        ),
    )


def _upsert_processed_files(
    validated_files: DataFrame, processed: TableVersion | None
) -> DataFrame:
    """Add the batch to the processed files. A valid file replaces any record with the same match, timestamp and number."""
    version_key = ["match_id", "modified_at", "file_no"]
    retained = (
        [
            processed.rows.join(
                validated_files.filter("reason IS NULL"), version_key, "left_anti"
            )
        ]
        if processed
        else []
    )
    return union_by_name([validated_files.drop("body"), *retained])


def _get_stored_match_ids(matches: DataFrame, balls: DataFrame) -> DataFrame:
    return matches.select("match_id").union(balls.select("match_id")).distinct()


def _stage_match_upsert(
    store: TableStore,
    received: DataFrame,
    touched: list[int],
    table: str,
    held: DataFrame,
    added: DataFrame,
) -> TableVersion:
    """Stage ``held`` with the ``received`` matches replaced by ``added``. If bucketed, read only the ``touched`` buckets."""
    current = store.latest(table)
    if current and "shelves" in current.labels:
        held = read_buckets(current, touched)
    return stage_buckets(
        store,
        table,
        current,
        union_by_name([corrections.exclude_received_matches(held, received), added]),
        touched,
    )


def _add_to_quarantine(workspace: Workspace, malformed_files: DataFrame) -> None:
    existing = workspace.store.latest(QUARANTINE_TABLE)
    retained = (
        [
            existing.rows.join(
                malformed_files, ["file_name", "modified_at", "body"], "left_anti"
            )
        ]
        if existing
        else []
    )
    workspace.store.write(QUARANTINE_TABLE, union_by_name([malformed_files, *retained]))
