import pytest
from pyspark.sql import DataFrameWriter

from tests.building import deliveries, make_match_document, inbox


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every DataFrame written as Parquet or CSV during the test."""
    written_dfs = []

    def spy_on(write):
        def wrapper(writer, *args, **kwargs):
            written_dfs.append(writer._df)
            return write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return written_dfs


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins so that Spark plans queries as it would for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def one_match(workspace):
    """Return a workspace where Ada scores 4 and 1 off Bo, ball 1 is duplicated, and a document corrects ball 2 to 2 runs."""
    return workspace(
        ball_by_ball=deliveries(
            {"runs_batter": 4}, {"runs_batter": 1}, {"ball": 1, "runs_batter": 4}
        ),
        dim_match=[{"match_id": 1, "format": "T20", "team1": "Reds", "team2": "Blues"}],
        match_people=[
            {
                "match_id": 1,
                "short_name": name,
                "person_uuid": f"u-{name.lower()}",
                "final_player_id": player_id,
            }
            for player_id, name in enumerate(["Ada", "Bo"], start=1)
        ],
        dim_player=[{"player_id": 1}, {"player_id": 2}],
        identity_decisions=[],
        match_reports=[],
        landing_files=inbox(("1.json", 0, make_match_document(4, 2))),
    )
