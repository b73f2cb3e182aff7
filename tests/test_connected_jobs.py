"""Jobs that follow one another in one store, and merges that follow earlier merges."""

import os
from collections import Counter
from functools import partial
from itertools import permutations
from pathlib import Path

import pytest

from scorebook.errors import CheckFailed
from scorebook.operators import players
from scorebook.plans import facts, identity, ingestion, merging, model
from scorebook.plans.identity_map import RESOLVED_MAP_TABLE
from scorebook.plans.workspace import Workspace
from scorebook.queries.definitions import load_query_sql
from scorebook.session import side_by_side
from scorebook.sources import documents
from scorebook.sources.releases import read_release
from scorebook.sources.shelves import MATCH_ID_RANGE_SIZE
from scorebook.sources.tables import Places
from tests.building import deliveries, make_match_document, inbox, collect_sorted_rows
from tests.comparison import assert_matches_sql
from tests.test_jobs import PEOPLE, fail, versions

DISTANT_MATCH_ID = 5 * MATCH_ID_RANGE_SIZE
SPLIT_DECISIONS = [
    {
        "source_order": 1,
        "person_uuid": "u-ada",
        "action": "CREATE_NEW_ID",
        "new_player_id": 8,
    }
]
MERGE_DECISIONS = [
    {
        "source_order": 2,
        "person_uuid": "u-bo",
        "action": "USE_CANONICAL_ID",
        "new_player_id": 9,
    }
]


@pytest.fixture
def space(workspace):
    """One stored match in which Ada scores 4 and Bo bowls a wide, and one landed match in which Ada scores 6."""
    return workspace(
        ball_by_ball=deliveries(
            {"runs_batter": 4}, {"runs_extras": 2, "extras_type": "wides"}
        ),
        dim_match=[{"match_id": 1}],
        match_people=PEOPLE,
        dim_player=[
            {"player_id": 1, "short_name": "Ada"},
            {"player_id": 2, "short_name": "Bo"},
        ],
        identity_decisions=SPLIT_DECISIONS,
        landing_files=inbox(
            (
                f"{DISTANT_MATCH_ID}.json",
                5,
                make_match_document(6, dates=["2026-01-02"]),
            )
        ),
    )


def read_career_totals(space: Workspace) -> list[tuple]:
    return collect_sorted_rows(
        read_release(space.store, model.MODEL_NAME, "player_summary"),
        "player_id",
        "matches",
        "runs",
    )


def log(space: Workspace) -> list[tuple]:
    return collect_sorted_rows(
        space.inputs.read("ball_by_ball"), "delivery_seq", "match_id", "runs_total"
    )


def test_a_split_and_an_inserted_match_reach_the_facts_and_the_model(space):
    merging.upsert_match_corrections(space)
    identity.apply_identity_splits(space)
    assert collect_sorted_rows(
        facts.build_fact_batting(space).rows, "match_id", "player_id"
    ) == [(1, 8), (DISTANT_MATCH_ID, 8)]
    model.publish_model(space, extras=True)
    assert read_career_totals(space) == [(2, 2, 0), (8, 2, 10)]
    assert (
        len(read_release(space.store, model.MODEL_NAME, "player_match_bowling").columns)
        == 17
    )


def test_per_match_tables_from_the_summed_innings_equal_their_sql(
    spark, awkward_folder, tmp_path
):
    space = Workspace(spark, str(awkward_folder), str(tmp_path))
    model.build_player_marts(space)
    for table in (
        "fact_batting",
        "fact_bowling",
        "player_match_batting",
        "player_match_bowling",
    ):
        assert_matches_sql(
            space.store.read(table).toArrow(), awkward_folder, load_query_sql(table)
        )


def test_splits_alone_reach_the_facts_and_can_be_withdrawn(space, workspace):
    for decisions, player_id in ((SPLIT_DECISIONS, 8), ([], 1)):
        identity.apply_identity_splits(workspace(identity_decisions=decisions))
        assert collect_sorted_rows(
            facts.build_fact_batting(space).rows, "player_id"
        ) == [(player_id,)]


def read_match_player_ids(space: Workspace) -> list[tuple]:
    """The match and player of each batting line, and then of each bowling line."""
    built = facts.build_fact_batting(space), facts.build_fact_bowling(space)
    return [
        line
        for fact in built
        for line in collect_sorted_rows(fact.rows, "match_id", "player_id")
    ]


def test_any_order_of_split_merge_and_update_gives_the_same_facts(
    spark, space, workspace, tmp_path
):
    source = workspace(
        identity_decisions=SPLIT_DECISIONS + MERGE_DECISIONS
    ).received.places
    steps = (
        identity.apply_identity_splits,
        merging.upsert_match_corrections,
        merging.update_identity_map,
    )

    def facts_after(number: int, order: tuple) -> list[tuple]:
        own = Workspace(spark, source, str(tmp_path / str(number)))
        for step in order:
            step(own)
        return read_match_player_ids(own)

    runs = (partial(facts_after, *case) for case in enumerate(permutations(steps)))
    assert (
        side_by_side(spark, *runs)
        == [[(1, 8), (DISTANT_MATCH_ID, 8), (1, 9), (DISTANT_MATCH_ID, 9)]] * 6
    )


def test_a_stored_map_hides_neither_a_later_match_nor_a_later_decision(
    space, workspace
):
    identity.apply_identity_splits(space)
    merging.upsert_match_corrections(space, skip_linking=True)
    assert read_match_player_ids(space) == [
        (1, 8),
        (DISTANT_MATCH_ID, 8),
        (1, 2),
        (DISTANT_MATCH_ID, 2),
    ]
    withdrawn = workspace(identity_decisions=MERGE_DECISIONS)
    assert {player_id for _, player_id in read_match_player_ids(withdrawn)} == {
        1,
        2,
    } and versions(space.store, RESOLVED_MAP_TABLE) == 1


def test_splits_and_a_rebuild_report_their_own_changes_after_an_update_of_the_map(
    space, workspace
):
    merging.update_identity_map(
        workspace(identity_decisions=SPLIT_DECISIONS + MERGE_DECISIONS)
    )
    split = identity.apply_identity_splits(space).rows.filter("match_id = 1")
    assert collect_sorted_rows(split, "old_player_id", "final_player_id") == [
        (1, 8),
        (2, 2),
    ]
    assert collect_sorted_rows(
        facts.rebuild_after_identity_splits(space).rows, "player_id"
    ) == [(1,), (2,), (8,), (9,)]


def test_a_tied_correction_in_a_new_folder_wins_and_a_rerun_still_names_it(
    spark, space, tmp_path
):
    def merge(folder: str, **bodies: str) -> list[tuple]:
        for name, body in bodies.items():
            path = tmp_path / folder / name / "1.json"
            path.parent.mkdir(parents=True)
            path.write_text(body)
            os.utime(path, (1000, 1000))
        places = Places(
            space.received.places.folders, {"landing_files": str(tmp_path / folder)}
        )
        merged = merging.upsert_match_corrections(
            Workspace(spark, places, space.store.root), skip_linking=True
        )
        return collect_sorted_rows(merged.rows, "action", "runs")

    assert merge("first", a=make_match_document(2), b=make_match_document(1)) == [
        ("replaced", 1)
    ]
    assert (
        merge("second", c=make_match_document(6))
        == merge("second")
        == [("replaced", 6)]
    )


def test_a_refresh_survives_a_stop_and_follows_new_documents_and_decisions(
    space, workspace, monkeypatch
):
    result = model.refresh_model(space)
    figures = result.rows.selectExpr(
        "player_id", "string(last_match_date)", "extras_conceded", "wides_conceded"
    )
    assert collect_sorted_rows(figures) == [
        (2, "2026-01-02", 2, 2),
        (8, "2026-01-02", 0, 0),
    ]
    assert collect_sorted_rows(result.reports["ids_not_in_dimension"]()) == [(8, 2)]

    # The first document has left the inbox by now.
    later = workspace(
        landing_files=inbox(("1.json", 6, make_match_document(1))),
        identity_decisions=[],
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(players, "career_summary", fail)
        model.refresh_model(later)
    assert read_career_totals(later) == [(2, 2, 0), (8, 2, 10)]
    model.refresh_model(later)
    assert read_career_totals(later) == [(1, 2, 7), (2, 2, 0)]


def test_a_refresh_stops_at_a_repeated_key(space, workspace):
    with pytest.raises(CheckFailed, match="repeated values of match_id"):
        model.refresh_model(workspace(dim_match=[{"match_id": 1}] * 2))
    assert (
        space.store.latest(RESOLVED_MAP_TABLE) is None
        and space.store.latest(model.MODEL_NAME) is None
    )


def test_a_correction_rewrites_only_its_shelf_and_an_older_document_nothing(
    space, workspace, monkeypatch
):
    merging.upsert_match_corrections(space)
    before = set(space.store.read("ball_by_ball").inputFiles())
    first = (
        f"{DISTANT_MATCH_ID}.json",
        5,
        make_match_document(6, dates=["2026-01-02"]),
    )
    correction = (f"{DISTANT_MATCH_ID}.json", 7, make_match_document(6, 6))

    judged = []
    monkeypatch.setattr(
        documents,
        "judge",
        lambda files, judge=documents.judge: judged.append(files) or judge(files),
    )
    merging.upsert_match_corrections(workspace(landing_files=inbox(first, correction)))
    assert [collect_sorted_rows(files, "file_no") for files in judged] == [[(2,)]]
    after = set(space.store.read("ball_by_ball").inputFiles())
    assert [
        {Path(file).parent.name for file in files}
        for files in (after & before, after - before)
    ] == [
        {"shelf=0"},
        {"shelf=5"},
    ]

    # The second file is deliberately broken.
    stale = workspace(
        landing_files=inbox(
            (f"{DISTANT_MATCH_ID}.json", 6, make_match_document(2)), ("1.json", 9, "{")
        )
    )
    assert collect_sorted_rows(
        merging.upsert_match_corrections(stale).rows, "action"
    ) == [("kept",), ("replaced",)]
    assert (
        log(stale)
        == [(1, 1, 4), (2, 1, 2), (4, DISTANT_MATCH_ID, 6), (5, DISTANT_MATCH_ID, 6)]
        and versions(stale.store, "ball_by_ball") == 2
    )

    merging.upsert_match_corrections(
        workspace(
            landing_files=inbox(
                ("1.json", 9, "{}"), (f"{DISTANT_MATCH_ID}.json", 9, "{}")
            )
        )
    )
    assert log(space) == [] and collect_sorted_rows(
        space.store.read(ingestion.QUARANTINE_TABLE), "body"
    ) == [("{",)]


def test_a_merge_that_stopped_after_the_deliveries_ends_up_the_same(space, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(merging, "_add_to_quarantine", fail)
        merging.upsert_match_corrections(space)
    merging.upsert_match_corrections(space)
    assert log(space) == [(1, 1, 4), (2, 1, 2), (3, DISTANT_MATCH_ID, 6)]


def test_the_preview_accounts_for_every_row_that_the_merge_adds_or_removes(
    spark, awkward_folder, tmp_path
):
    space = Workspace(spark, str(awkward_folder), str(tmp_path))
    expected = Counter(match_id for _, match_id, _ in log(space))
    for match_id, change in collect_sorted_rows(
        merging.preview_match_corrections(space).rows, "match_id", "change"
    ):
        expected[match_id] += (change == "ball_added") - (change == "ball_lost")
    merged = merging.upsert_match_corrections(space).rows.filter("action != 'inserted'")
    assert (
        Counter(dict(collect_sorted_rows(merged, "match_id", "deliveries"))) == expected
    )
    assert merging.preview_match_corrections(space).rows.isEmpty()


def test_every_document_job_quarantines_an_empty_file(spark, space, tmp_path):
    folder = tmp_path / "files"
    (folder / "50% sent é").mkdir(parents=True)
    (folder / "1.json").write_text(make_match_document(1))
    (folder / "50% sent é" / "2.json").touch()
    places = Places(space.received.places.folders, {"landing_files": str(folder)})

    def quarantined_by(job) -> list[tuple]:
        own = Workspace(spark, places, str(tmp_path / job.__name__))
        job(own)
        return collect_sorted_rows(
            own.store.read(ingestion.QUARANTINE_TABLE), "file_name", "reason"
        )

    jobs = (
        ingestion.ingest_matches,
        ingestion.ingest_deliveries,
        ingestion.rebuild_from_documents,
    )
    runs = (
        lambda job=job: quarantined_by(job)
        for job in (*jobs, merging.upsert_match_corrections)
    )
    assert side_by_side(spark, *runs) == [[("2.json", "empty")]] * 4
    (folder / "3.json").touch()
    assert quarantined_by(merging.upsert_match_corrections) == [
        ("2.json", "empty"),
        ("3.json", "empty"),
    ]


def test_of_files_written_at_the_same_time_the_last_to_arrive_wins_in_a_later_merge_too(
    space, workspace
):
    files = [("1.json", 0, make_match_document(runs)) for runs in (1, 2, 1)]
    for arrived, runs in ((2, 2), (3, 1)):
        merged = merging.upsert_match_corrections(
            workspace(landing_files=inbox(*files[:arrived])), skip_linking=True
        )
        assert collect_sorted_rows(merged.rows, "runs") == [(runs,)]


def test_the_record_of_merged_files_names_the_document_that_was_applied(
    space, workspace
):
    digests = set()
    for runs in (1, 2):
        sent_anew = workspace(
            landing_files=inbox(("1.json", 0, make_match_document(runs)))
        )
        merging.upsert_match_corrections(sent_anew, skip_linking=True)
        ((digest,),) = collect_sorted_rows(
            space.store.read(merging.MERGED_FILES_TABLE), "digest"
        )
        digests.add(digest)
    assert len(digests) == 2 and [runs for _, _, runs in log(space)] == [2]


def test_the_bowling_table_agrees_with_its_breakdown(spark, awkward_folder, tmp_path):
    space = Workspace(spark, str(awkward_folder), str(tmp_path))
    breakdown = facts.add_bowling_extras_breakdown(space).rows
    stored = space.store.read(facts.BOWLING_TABLE)
    assert (
        collect_sorted_rows(stored, *breakdown.columns)
        == collect_sorted_rows(breakdown)
        != []
    )
    assert stored.filter(
        "extras_conceded != wides_conceded + noballs_conceded"
    ).isEmpty()


def test_a_bowling_table_that_was_built_here_follows_corrections(space, workspace):
    facts.add_bowling_extras_breakdown(space)
    merging.upsert_match_corrections(
        workspace(landing_files=inbox(("1.json", 0, make_match_document(1))))
    )
    facts.add_bowling_extras_breakdown(space)
    assert collect_sorted_rows(
        space.store.read(facts.BOWLING_TABLE), "runs_conceded", "all_extras"
    ) == [(1, 0)]


def test_the_check_of_built_tables_reads_the_store_as_it_is(spark, space):
    assert (
        collect_sorted_rows(
            identity.precheck_built_tables(space).rows, "present", "row_count"
        )
        == [(False, None)] * 12
    )
    assert not Path(space.store.root).exists()

    space.backed_up("dim_player")
    lines = spark.createDataFrame(
        [(1, 4), (1, None), (8, 6), (None, 50)], "player_id long, runs int"
    )
    space.store.write("fact_batting", lines)
    space.store.write("player_summary", lines.limit(0))
    result = identity.precheck_built_tables(space)
    assert collect_sorted_rows(result.rows.filter("present")) == [
        ("dim_player", True, 2, 15, 2, 0, 0, 0, None, None),
        ("fact_batting", True, 4, 2, 2, 1, 1, 1, 10, None),
        ("player_summary", True, 0, 2, 0, 0, 0, 0, 0, None),
    ]
    assert (
        result.reports["missing_tables"]().count() == 9
        and "runs differ" in result.refusals[0]
    )
