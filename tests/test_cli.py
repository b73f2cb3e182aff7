"""Tests for the CLI and the data model's SQL views."""

from functools import partial

import pytest

from scorebook.catalog import JOBS
from scorebook.cli import main
from scorebook.plans.model import register_model_views
from scorebook.session import side_by_side
from scorebook.sources.store import TableStore
from scorebook.sources.tables import TableReader
from tests.building import deliveries, collect_sorted_rows, write_tables


@pytest.fixture
def run(spark, awkward_folder, tmp_path):
    return lambda *args: main(
        [*args, "--input", str(awkward_folder), "--output", str(tmp_path)], spark
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_only_validation_and_store_dependent_jobs_fail_on_edge_case_tables(
    spark, awkward_folder, tmp_path
):
    commands = (
        [job, "--input", str(awkward_folder), "--output", str(tmp_path / job)]
        for job in JOBS
    )
    exit_codes = side_by_side(
        spark, *(partial(main, command, spark) for command in commands)
    )
    failed_jobs = {job for job, exit_code in zip(JOBS, exit_codes) if exit_code}
    validation_jobs = {
        "build_innings_batting",
        "check_natural_keys",
        "check_protected_columns",
    }
    # An empty store has no versions to trace, no pre-aggregated cells to query and no marts to reconcile.
    assert failed_jobs == validation_jobs | {
        "trace_dimension_changes",
        "serve_dashboard_selections",
        "reconcile_marts",
    }
    for job, report in {
        "build_career_span": "appearances_without_date",
        "build_match_uuid_map": "players_without_link",
        "conform_delivery_exports": "rejected_files",
    }.items():
        assert (
            not TableStore(spark, str(tmp_path / job))
            .read(f"reports/{job}/{report}")
            .isEmpty()
        )


def test_job_writes_and_prints_reports(run, store, capsys):
    assert run("build_country_flags") == 0
    assert "countries not ok" in capsys.readouterr().out
    assert not store.read("reports/build_country_flags/countries_not_ok").isEmpty()


def test_cli_options_are_passed_to_job(run, store):
    assert (
        run("answer_selection", "--player-ids", "0", "1", "--team-names", "Reds") == 0
    )
    assert collect_sorted_rows(store.read("selected_batting"), "player_id", "team") == [
        (0, "Reds"),
        (1, "Reds"),
    ]


def test_table_option_overrides_input_path(run, store, tmp_path):
    override_path = (
        write_tables(tmp_path / "elsewhere", ball_by_ball=deliveries({}))
        / "ball_by_ball.parquet"
    )
    assert (
        run("build_bowler_dot_balls", "--table", f"ball_by_ball={override_path}") == 0
    )
    assert collect_sorted_rows(store.read("bowler_dot_balls")) == [(1, "Bo", 1)]


def test_job_requires_only_columns_it_uses(run, tmp_path, capsys):
    (tmp_path / "dates.csv").write_text("match_id,match_date\n1,2020-01-01\n")
    assert (
        run("build_career_span", "--table", f"dim_match={tmp_path / 'dates.csv'}") == 0
    )
    assert (
        run("build_fact_batting", "--table", f"dim_match={tmp_path / 'dates.csv'}") == 1
    )
    assert "`team1`" in capsys.readouterr().err.partition("an input lacks a column")[2]


def test_query_result_is_stored_under_query_name(run, store):
    assert run("query", "top_scores", "--format", "csv") == 0
    assert store.read("top_scores").count() == 20


def test_failed_validation_returns_exit_code_one(run, capsys):
    assert run("apply_birth_date_enrichment", "--expected-players", "5") == 1
    assert run("build_innings_batting") == 1
    stderr = capsys.readouterr().err
    assert "unexpected number of players" in stderr and "two teams" in stderr


def test_model_views_can_be_queried_with_sql(spark, awkward_folder):
    assert len(register_model_views(TableReader(spark, str(awkward_folder)))) == 19
    marts = (
        "player_summary",
        "player_by_season",
        "player_vs_team",
        "player_match_batting",
        "batting_form_trend",
    )
    total_runs_df = spark.sql(
        " UNION ".join(f"SELECT sum(runs) FROM {mart}" for mart in marts)
    )
    assert total_runs_df.count() == 1
