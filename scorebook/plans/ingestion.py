"""Jobs that ingest raw files into tables. Each reads ``landing_files`` or a folder of raw files."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame

from scorebook.functions.scoring import INNINGS
from scorebook.operators import corrections, identity
from scorebook.operators.checks import enforce_unique
from scorebook.operators.profiling import count_rows_by
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize
from scorebook.sources import documents, exports
from scorebook.sources.inbox import fingerprint, find_raw_folder, read_inbox

QUARANTINE_TABLE = "quarantined_files"


def compute_inbox_fingerprint(workspace: Workspace) -> str:
    """Return a fingerprint that changes whenever the inbox files change."""
    folder = find_raw_folder(workspace.inputs)
    return fingerprint(
        workspace.spark, [folder] if folder else workspace.inputs.paths("landing_files")
    )


def _ingest(
    workspace: Workspace,
    table: str,
    section: str,
    flatten: Callable[[DataFrame], DataFrame],
) -> JobResult:
    """Validate each file once, parse only the latest valid version of each match and quarantine malformed files."""
    files = read_inbox(workspace.inputs)
    validated_files = materialize(documents.judge(files))
    stored, quarantined = workspace.side_by_side(
        lambda: workspace.store.write(
            table, flatten(documents.parse_latest(files, validated_files, section))
        ),
        partial(
            workspace.store.write,
            QUARANTINE_TABLE,
            documents.get_malformed_files(validated_files),
        ),
    )
    return JobResult(
        stored, reports={"quarantined": lambda: count_rows_by(quarantined, "reason")}
    )


def ingest_matches(workspace: Workspace) -> JobResult:
    """Write the match table from the latest valid document for each match."""
    return _ingest(workspace, "document_matches", "info", documents.matches)


def ingest_deliveries(workspace: Workspace) -> JobResult:
    """Write one row per delivery, in playing order, from the latest valid document for each match."""
    return _ingest(workspace, "document_deliveries", "innings", documents.deliveries)


def conform_delivery_exports(workspace: Workspace) -> JobResult:
    """Conform the scorers' CSV exports to one typed schema, regardless of source column names, and write them."""
    files = read_inbox(workspace.inputs)
    conformed = workspace.store.write(
        "conformed_deliveries", exports.parse_export_deliveries(files)
    )
    return JobResult(
        conformed,
        reports={"rejected_files": lambda: exports.get_rejected_exports(files)},
    )


def build_match_uuid_map(workspace: Workspace) -> JobResult:
    """Write the people listed in each match document and an audit of how their names map to players."""
    players = workspace.inputs.read(
        "dim_player", ("player_id", "short_name", "key_profile")
    )
    enforce_unique(["player_id"], dim_player=players)
    registry_people = documents.extract_registry_people(
        documents.get_latest_documents(read_inbox(workspace.inputs), "info")
    )
    uuid_map = workspace.store.write(
        "match_player_uuid_map", identity.with_linked_players(registry_people, players)
    )
    audit = workspace.store.write(
        "match_player_uuid_audit",
        identity.uuid_audit(uuid_map, players, list_uuids=False),
    )
    return JobResult(
        uuid_map,
        reports={
            "name_conflicts": lambda: identity.name_conflicts(uuid_map),
            "players_without_link": lambda: audit.filter("uuid_count = 0").selectExpr(
                "player_id", "short_name"
            ),
            "uuids_per_player": lambda: count_rows_by(audit, "uuid_count"),
            "largest_collisions": lambda: identity.rank_collisions(audit).filter(
                "collision_rank IS NOT NULL"
            ),
        },
    )


def rebuild_from_documents(
    workspace: Workspace, *, run_id: str | None = None
) -> JobResult:
    """Build career totals per registry identity from raw documents, validating and persisting each stage.

    Rerunning with the same ``run_id`` resumes after the last completed stage. The ID defaults to
    the fingerprint of the input files, so changing them starts a new run.
    """
    run_id = run_id or compute_inbox_fingerprint(workspace)

    def make_stage(
        table: str, key: tuple[str, ...], build: Callable, *inputs: DataFrame
    ) -> Callable[[], DataFrame]:
        return partial(
            workspace.publish_once, run_id, table, partial(build, *inputs), key
        )

    files = read_inbox(workspace.inputs)
    get_validated_files = cache(lambda: materialize(documents.judge(files)))
    quarantined = make_stage(
        QUARANTINE_TABLE,
        ("file_no",),
        lambda: documents.get_malformed_files(get_validated_files()),
    )()
    latest_documents = make_stage(
        "match_documents",
        ("match_id",),
        lambda: documents.parse_latest(files, get_validated_files()),
    )()
    _, deliveries, uuid_map = workspace.side_by_side(
        make_stage(
            "document_matches", ("match_id",), documents.matches, latest_documents
        ),
        make_stage(
            "document_deliveries",
            ("match_id", "seq"),
            documents.deliveries,
            latest_documents,
        ),
        make_stage(
            "document_uuid_map",
            ("match_id", "name"),
            documents.uuids_by_exact_name,
            latest_documents,
        ),
    )
    batting, bowling = workspace.side_by_side(
        make_stage(
            "person_batting",
            (*INNINGS, "batter"),
            corrections.person_batting,
            deliveries,
            uuid_map,
        ),
        make_stage(
            "person_bowling",
            (*INNINGS, "bowler"),
            corrections.person_bowling,
            deliveries,
            uuid_map,
        ),
    )
    careers = make_stage(
        "person_summary", ("person_uuid",), corrections.person_careers, batting, bowling
    )()
    return JobResult(
        careers, reports={"quarantined": lambda: count_rows_by(quarantined, "reason")}
    )
