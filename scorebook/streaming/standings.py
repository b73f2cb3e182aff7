"""Tournament run and wicket standings, updated incrementally from match documents.

Each match's contribution to each person's totals is stored so that a newer document can retract it.
A batch reads and writes only the buckets of its matches and their tournaments.
"""

from pyspark.sql import DataFrame

from scorebook.functions.sql import to_named_columns, totals
from scorebook.operators import corrections
from scorebook.operators.facts import with_match_columns
from scorebook.operators.joins import look_up, union_by_name
from scorebook.operators.marts import apply_deltas
from scorebook.session import materialize
from scorebook.sources import documents
from scorebook.sources.editions import SnapshotUpdate, AffectedKeys
from scorebook.sources.shelves import MATCH_BUCKET_EXPR, collect_bucket_ids
from scorebook.sources.store import TableStore

LEADERS_TABLE = "tournament_leaders"
# State tables: the applied document per match, its per-person contributions, and the matches the last batch changed.
APPLIED_DOCUMENTS_TABLE = "tournament_documents"
CONTRIBUTIONS_TABLE = "tournament_contributions"
LAST_UPDATE_TABLE = "tournament_update"

STANDINGS_KEY = ("event_name", "season", "person_uuid")
_TOURNAMENT_KEY_EXPR = "struct(event_name, season)"
_TOURNAMENT_BUCKET_EXPR = "pmod(xxhash64(event_name, season), 32)"


def update_standings(
    store: TableStore, files: DataFrame, validated_files: DataFrame
) -> None:
    """Apply the valid ``files`` that are newer than their match's applied document. Replaying a batch is a no-op."""
    update = SnapshotUpdate(store, LAST_UPDATE_TABLE)
    version_expr = "struct(modified_at, file_no)"
    incoming = documents.get_latest_versions(validated_files).select(
        "match_id", "modified_at", "file_no"
    )
    applied = update.held(
        APPLIED_DOCUMENTS_TABLE, incoming, collect_bucket_ids(validated_files)
    ).selectExpr("match_id", f"{version_expr} AS held")
    joined = incoming.join(applied, "match_id", "left")
    new_versions = materialize(
        joined.filter(f"held IS NULL OR {version_expr} > held").drop("held")
    )
    if new_versions.isEmpty() and store.latest(LAST_UPDATE_TABLE):
        return

    contributions = compute_contributions(
        materialize(documents.parse_selected_versions(files, new_versions))
    )
    states = update.replace(
        {APPLIED_DOCUMENTS_TABLE: new_versions, CONTRIBUTIONS_TABLE: contributions},
        AffectedKeys.by(new_versions, "match_id", MATCH_BUCKET_EXPR),
    )
    added, retracted = (state[CONTRIBUTIONS_TABLE].drop("match_id") for state in states)
    tournaments = AffectedKeys.by(
        union_by_name([added, retracted]), _TOURNAMENT_KEY_EXPR, _TOURNAMENT_BUCKET_EXPR
    )
    previous_standings = tournaments.inside(
        update.held(LEADERS_TABLE, added, tournaments.shelves)
    )
    update.replace(
        {
            LEADERS_TABLE: add_tournament_ranks(
                materialize(
                    apply_deltas(previous_standings, added, retracted, STANDINGS_KEY)
                )
            )
        },
        tournaments,
    )
    update.publish(new_versions)


def compute_contributions(parsed: DataFrame) -> DataFrame:
    """Return batting and bowling stats per person and match in the ``parsed`` documents, with the tournament key."""
    deliveries = documents.deliveries(parsed)
    uuids = documents.uuids_by_exact_name(parsed)
    person_stats = corrections.person_batting(
        deliveries, uuids
    ), corrections.person_bowling(deliveries, uuids)
    return with_match_columns(
        corrections.person_careers(*person_stats, "match_id"),
        documents.matches(parsed),
        STANDINGS_KEY[:2],
    )


def add_tournament_ranks(stats: DataFrame) -> DataFrame:
    """Add each person's run and wicket ranks within their tournament to ``stats``; ties share a rank.

    The window sorts only a tournament's distinct totals, regardless of how many people it has.
    """
    stats = ranked = stats.selectExpr(
        "*", f"{_TOURNAMENT_KEY_EXPR} AS tournament", "1L AS people"
    )
    for rank_col, measure in (("run_rank", "runs"), ("wicket_rank", "wickets")):
        value_counts = stats.groupBy("tournament", measure).agg(
            *to_named_columns(**totals("people"))
        )
        people_ahead_expr = f"sum(people) OVER (PARTITION BY tournament ORDER BY {measure} DESC) - people"
        rank_lookup = value_counts.selectExpr(
            "tournament", measure, f"1 + {people_ahead_expr} AS {rank_col}"
        )
        ranked = look_up(ranked, rank_lookup, ["tournament", measure])
    return ranked.select(*stats.columns[:-2], "run_rank", "wicket_rank")
