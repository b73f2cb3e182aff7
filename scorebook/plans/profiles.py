"""Jobs that analyse fetched provider profiles without modifying the player dimension."""

from functools import partial

from pyspark.sql import DataFrame

from scorebook.operators import corrections, history, reliability, validation
from scorebook.operators.checks import enforce
from scorebook.operators.joins import union_by_name
from scorebook.operators.profiling import count_rows_by
from scorebook.plans import merging
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.sources import documents

PROFILE_FETCHES_TABLE = "profile_fetches"
PROFILE_HISTORY_TABLE = "profile_history"


def build_profile_history(workspace: Workspace) -> JobResult:
    """Write the version history of each fetched profile, and each player's profile as of each match date.

    Fetch history is persisted, so later runs accept either a full or an incremental load and order
    late-arriving fetches correctly. Matches and people include those from landed documents, whether
    or not they have been merged, with all identity decisions applied.
    """
    players, matches = workspace.inputs.read_all("dim_player", "dim_match")
    versions, landed_documents = workspace.side_by_side(
        partial(_store_history, workspace),
        partial(merging.unmerged_documents, workspace, "info"),
    )
    people = workspace.identities.resolved(
        merging.get_latest_document_people(workspace, landed_documents)
    )
    all_matches = union_by_name(
        [
            corrections.exclude_received_matches(matches, landed_documents),
            documents.matches(landed_documents),
        ]
    )
    match_day_profiles = history.get_profiles_as_of_match_date(
        people, all_matches, players, versions
    )
    stored = workspace.store.write("match_day_profiles", match_day_profiles)
    return JobResult(
        stored, reports={"versions": lambda: count_rows_by(versions, "version_no")}
    )


def estimate_source_reliability(
    workspace: Workspace, *, rounds: int = reliability.TruthDiscoveryModel.rounds
) -> JobResult:
    """Write a confidence score for each value claimed by a provider or the dimension, and report source reliability.

    The player dimension appears as the unnamed source.
    """
    claims = validation.extract_source_claims(
        *workspace.inputs.read_all("dim_player", "provider_profiles")
    )
    estimates = reliability.estimate_reliability(
        claims, reliability.TruthDiscoveryModel(rounds=rounds)
    )
    stored = workspace.store.write("attribute_beliefs", estimates)
    return JobResult(
        stored,
        reports={"source_reliability": lambda: reliability.summarise_sources(stored)},
    )


def _store_history(workspace: Workspace) -> DataFrame:
    store = workspace.store
    fetches = workspace.inputs.read("provider_profiles")
    previous_version = store.latest(PROFILE_FETCHES_TABLE)
    merged_fetches = store.write(
        PROFILE_FETCHES_TABLE,
        history.merge_fetched_values(
            fetches, *([previous_version.rows] if previous_version else [])
        ),
    )
    staged = store.stage(
        PROFILE_HISTORY_TABLE, history.build_profile_versions(merged_fetches)
    )
    enforce(history.check_validity_periods(staged.rows))
    return store.publish(staged).rows
