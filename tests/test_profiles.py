"""Test profile history against a replay of the fetches, and source reliability against a pure-Python reference."""

import math
from collections import defaultdict
from datetime import date
from random import Random

import pytest

from scorebook.operators import history
from scorebook.operators.checks import collect_failures
from scorebook.operators.ordering import MAX_GROUP_ROWS
from scorebook.operators.reliability import (
    TruthDiscoveryModel,
    estimate_reliability,
    summarise_sources,
)
from scorebook.plans import profiles
from scorebook.session import materialize
from tests.building import timestamp_at_hour, collect_sorted_rows
from tests.comparison import assert_same_rows, arrow_to_tuples
from tests.test_scale import NO_COALESCE_CONF

CLAIMS_SCHEMA = "player_id long, attribute string, source string, value string"


def reference_beliefs(claims: list[tuple]) -> list[tuple]:
    claim_groups = defaultdict(dict)
    reliability = defaultdict(lambda: 0.8)
    for player_id, attribute, source, value in claims:
        claim_groups[player_id, attribute][attribute, source] = value

    def compute_beliefs(source_values: dict) -> dict[str, float]:
        weights = dict.fromkeys(source_values.values(), 1.0)
        for source, value in source_values.items():
            weights[value] *= 10 * reliability[source] / (1 - reliability[source])
        return {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }

    for _ in range(10):
        source_beliefs = defaultdict(list)
        for source_values in (
            source_values
            for source_values in claim_groups.values()
            if len(source_values) > 1
        ):
            for source, value in source_values.items():
                source_beliefs[source].append(compute_beliefs(source_values)[value])
        reliability.update(
            {
                source: (4 + math.fsum(scores)) / (5 + len(scores))
                for source, scores in source_beliefs.items()
            }
        )

    rows = []
    for (player_id, _), source_values in claim_groups.items():
        beliefs = compute_beliefs(source_values)
        likeliest_value = min(
            value for value in beliefs if beliefs[value] >= max(beliefs.values()) - 1e-9
        )
        for source, value in source_values.items():
            rows.append(
                (
                    player_id,
                    *source,
                    value,
                    reliability[source],
                    beliefs[value],
                    value == likeliest_value,
                )
            )
    return rows


def test_detects_unreliable_source_and_recovers_true_values(spark):
    rng = Random(1)
    accuracies = {None: 0.75, "almanac": 0.95, "gazette": 0.85, "rumours": 0.3}
    claims = [
        (
            player_id,
            "role",
            source,
            "truth" if rng.random() < accuracy else f"error {rng.randrange(10)}",
        )
        for player_id in range(2000)
        for source, accuracy in rng.sample(list(accuracies.items()), rng.randint(2, 4))
    ]
    estimates_df = materialize(
        estimate_reliability(spark.createDataFrame(claims, CLAIMS_SCHEMA))
    )
    assert dict(
        collect_sorted_rows(summarise_sources(estimates_df), "source", "reliability")
    ) == pytest.approx(accuracies, abs=0.03)
    assert (
        estimates_df.filter("likeliest AND value = 'truth'")
        .select("player_id")
        .distinct()
        .count()
        > 0.92 * 2000
    )


def test_reliability_avoids_overflow_with_many_sources_and_handles_empty_input(spark):
    claims_df = spark.createDataFrame(
        [(1, "role", str(n), "ab"[n % 2]) for n in range(800)], CLAIMS_SCHEMA
    )
    estimates_df = estimate_reliability(
        claims_df, TruthDiscoveryModel(rounds=1)
    ).selectExpr("value", "round(belief, 9)", "likeliest")
    assert collect_sorted_rows(estimates_df.distinct()) == [
        ("a", 0.5, True),
        ("b", 0.5, False),
    ]
    assert (
        estimate_reliability(
            claims_df.limit(0), TruthDiscoveryModel(rounds=1)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "max_group_rows", [10, MAX_GROUP_ROWS], ids=["in slices", "in windows"]
)
def test_as_of_join_matches_fetch_replay(spark, frame, configure, max_group_rows):
    configure(NO_COALESCE_CONF)
    rng = Random(2)
    keys = ["hot"] * 8 + ["a", "b", None]
    fetches = [
        {
            "source_order": order,
            "key_profile": rng.choice(keys),
            "fetched_at": timestamp_at_hour(rng.randrange(0, 200, 2)),
            **{
                name: rng.choice(["Left", "Left", "left", None, "nan"])
                for name in ("role", "batting_style")
            },
        }
        for order in range(120)
    ]
    lookups = [
        (key, timestamp_at_hour(hour))
        for key in ("hot", "a", "unknown", None)
        for hour in range(-1, 203, 3)
    ] * 2

    def replay_fetches(key: str | None, as_of) -> tuple:
        key_fetches = [row for row in fetches if key and row["key_profile"] == key]
        snapshots = [{}]
        for fetched_at in sorted(
            {row["fetched_at"] for row in key_fetches if row["fetched_at"] <= as_of}
        ):
            batch = [row for row in key_fetches if row["fetched_at"] == fetched_at]
            updates = (
                (name, row[name]) for row in batch for name in ("role", "batting_style")
            )
            profile = snapshots[-1] | {
                name: value for name, value in updates if value not in (None, "nan")
            }
            snapshots += [profile] * (profile != snapshots[-1])
        return (
            key,
            as_of,
            len(snapshots) - 1 or None,
            *map(snapshots[-1].get, ("role", "batting_style")),
        )

    fetched_df = history.merge_fetched_values(frame("provider_profiles", fetches))
    versions_df = materialize(
        history.build_profile_versions(fetched_df, max_group_rows)
    )
    lookups_df = spark.createDataFrame(lookups, "key_profile string, day timestamp")
    joined_df = history.join_as_of(lookups_df, versions_df, "day", max_group_rows)
    actual_df = joined_df.select(
        "key_profile", "day", "version_no", "role", "batting_style"
    )
    assert_same_rows(
        arrow_to_tuples(actual_df.toArrow()),
        [replay_fetches(*lookup) for lookup in lookups],
    )
    assert not collect_failures(history.check_validity_periods(versions_df))
    assert (
        "do not end where the next begins"
        in collect_failures(
            history.check_validity_periods(versions_df.filter("version_no != 3"))
        )[0]
    )


def test_late_arriving_fetch_is_inserted_into_history_in_order(workspace, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})

    def make_fetches(*roles_by_hour: tuple[int, str]) -> list[dict]:
        rows = (
            {"source_order": hour, "fetched_at": timestamp_at_hour(hour), "role": role}
            for hour, role in roles_by_hour
        )
        return [row | {"key_profile": "7.0"} for row in rows]

    ws = workspace(
        provider_profiles=make_fetches((0, "Batter"), (25, "Batter"), (72, "Bowler")),
        dim_player=[{"player_id": 1, "key_profile": " 7"}],
        dim_match=[
            {"match_id": day, "match_date": date(2026, 1, day)} for day in (1, 2, 3)
        ],
        match_people=[
            {
                "match_id": n,
                "short_name": "Ada",
                "person_uuid": "u",
                "final_player_id": 1,
            }
            for n in range(4)
        ],
        landing_files=[],
        identity_decisions=[],
    )
    assert collect_sorted_rows(
        profiles.build_profile_history(ws).rows, "version_no"
    ) == [(None,), (1,), (1,), (1,)]
    # The second fetch was originally a no-op. Once the late-arriving fetch precedes it, it starts a new version.
    updated_df = profiles.build_profile_history(
        workspace(provider_profiles=make_fetches((24, "Allrounder")))
    ).rows
    assert collect_sorted_rows(updated_df, "version_no", "role")[1:] == [
        (1, "Batter"),
        (2, "Allrounder"),
        (3, "Batter"),
    ]
    assert (
        ws.store.read(profiles.PROFILE_HISTORY_TABLE).count() == 4
        and ws.store.latest("dim_player") is None
    )
