"""Query plan tests for building the data model tables."""

from scorebook.plans.model import get_model_builders
from tests.growth.plans import (
    get_broadcast_columns,
    get_scan_operator_paths,
    get_delivery_scan_operators,
)


def test_model_tables_do_not_sort_deliveries(one_match, written):
    tables = [build() for build in get_model_builders(one_match.inputs).values()]
    assert len(tables) == 19 and "Sort" not in get_delivery_scan_operators(
        [*written, *tables]
    )


def test_model_tables_do_not_broadcast_links_or_innings(one_match, written, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64m"})
    tables = [build() for build in get_model_builders(one_match.inputs).values()]
    assert not get_broadcast_columns([*written, *tables]) & {"player_id", "innings_no"}


def test_model_tables_share_one_link_table(one_match, written):
    tables = [build() for build in get_model_builders(one_match.inputs).values()]
    assert len(get_scan_operator_paths([*written, *tables], "person_uuid")) == 1
