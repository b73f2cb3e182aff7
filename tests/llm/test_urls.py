"""Test URL rules on hand-written cases and the URL model on held-out hosts. All URLs are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from scorebook.llm.urls import UrlRule, filter_urls, fit_url_model, hash_ngrams
from tests.building import collect_sorted_rows
from tests.llm.prose import TextGenerator, get_executed_plan

RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "a.example.org", "/es/ok"),
    UrlRule("allow", "twice.test"),
    UrlRule("block", "twice.test"),
]


def make_labelled_df(spark, seed: int, count: int):
    generator, rows = TextGenerator(seed), []
    for i in range(count):
        name, page = generator.words(2)
        blocked_urls = (
            f"{name}casino.test/{page}",
            f"pills-{name}.test/{page}",
            f"{name}.test/click/track/{page}",
        )
        allowed_urls = (
            f"{name}.test/{page}",
            f"{name}news.test/casino-history/{page}",
            f"www.{name}.test/a/b/{page}",
        )
        rows.append(
            (
                f"https://{generator.choice(blocked_urls if i % 2 else allowed_urls)}",
                bool(i % 2),
            )
        )
    return spark.createDataFrame(rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def model(spark):
    nulls_df = spark.createDataFrame(
        [(None, False), ("https://unlabelled.test", None)],
        "url string, blocked boolean",
    )
    return fit_url_model(make_labelled_df(spark, 1, 300).union(nulls_df))


def test_classifies_held_out_urls_by_keyword_position(spark, model):
    result_df = filter_urls(make_labelled_df(spark, 2, 400), model)
    assert result_df.filter("blocked = (verdict = 'block')").count() >= 390
    assert "Exchange" not in get_executed_plan(result_df)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    expected = {
        "http://A.Example.ORG/es/X?q=/#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://a.example.org/es/okay": (
            "a.example.org",
            "/es/okay",
            "a.example.org/es/ok",
            "allow",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "a://org/b://c.com/\nd#e?f": ("org", "/b://c.com/\nd", "org/", "allow"),
        "://twice.test/"
        + "é" * 50_000: ("twice.test", "/" + "é" * 50_000, "twice.test/", "block"),
        "http://É.org?/es/": ("É.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    result_df = filter_urls(
        spark.createDataFrame([(url,) for url in expected], "url string"), model, RULES
    )
    for url, *actual in collect_sorted_rows(
        result_df, "url", "host", "path", "rule", "verdict"
    ):
        assert tuple(actual[: len(expected[url])]) == expected[url] and actual[-1] in (
            "allow",
            "block",
        )


def test_hashes_character_ngrams_separately_for_host_and_path():
    features = hash_ngrams(pa.array(["#éé🙂##éé🙂#", "####", "#aaaaa###"]))
    counts_per_url = [
        Counter(features.columns[features.rows == row]) for row in range(3)
    ]
    assert [sorted(counts.values()) for counts in counts_per_url] == [
        [1] * 12,
        [],
        [1] * 7 + [2, 3],
    ]


def test_preserves_duplicates_and_overwrites_conflicting_columns(spark, model):
    pages_df = spark.createDataFrame(
        [("http://x.org/", 1, 2, 3)] * 2,
        "path string, host int, verdict int, other int",
    )
    result_df = filter_urls(pages_df, model, RULES, url="path")
    assert (
        collect_sorted_rows(result_df, "host", "path", "verdict", "other")
        == [("x.org", "/", "allow", 3)] * 2
    )


def test_empty_training_set_allows_all_urls(spark):
    pages_df = make_labelled_df(spark, 3, 4)
    model = fit_url_model(pages_df.limit(0))
    assert (
        collect_sorted_rows(
            filter_urls(pages_df, model), "verdict", "block_probability"
        )
        == [("allow", 0.5)] * 4
    )
    assert filter_urls(pages_df.limit(0), model).collect() == []


def reference_features(url: str | None) -> Counter:
    """Compute hashed n-gram features in pure Python, applying one SplitMix64 step per character."""
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    features = Counter()
    for part_index, part in enumerate(
        (f"#{host.encode().lower().decode()}#", f"#{slash}{path.lower()}#")
    ):
        ngrams = [
            part[i : i + length]
            for length in (3, 4, 5)
            for i in range(len(part) - length + 1)
        ]
        for ngram in ngrams:
            state = part_index << 32
            for character in ngram:
                state = (state + ord(character)) % 2**64
                for shift, factor in (
                    (30, 0xBF58476D1CE4E5B9),
                    (27, 0x94D049BB133111EB),
                    (31, 1),
                ):
                    state = (state ^ state >> shift) * factor % 2**64
            features[state >> 46] += len(ngrams) ** -0.5
    return features


def test_probabilities_match_reference_logistic_regression(spark):
    training_df = make_labelled_df(spark, 7, 24)
    weights = defaultdict(float)
    rows = [
        (reference_features(url), blocked)
        for url, blocked in set(collect_sorted_rows(training_df))
    ]
    bias = math.log(
        (1 + sum(blocked for _, blocked in rows))
        / (1 + sum(not blocked for _, blocked in rows))
    )

    def predict_probability(features: Counter) -> float:
        return 1 / (
            1
            + math.exp(
                -bias
                - sum(weights[bucket] * value for bucket, value in features.items())
            )
        )

    for _ in range(300):
        errors = [predict_probability(features) - blocked for features, blocked in rows]
        weights.update(
            {bucket: weight * (1 - 4 * 0.01) for bucket, weight in weights.items()}
        )
        for (features, _), error in zip(rows, errors):
            for bucket, value in features.items():
                weights[bucket] -= 4 * error * value / len(rows)

    pages_df = make_labelled_df(spark, 8, 30).union(
        spark.createDataFrame([(None, None), ("no url", None)], training_df.schema)
    )
    result_df = filter_urls(
        pages_df, fit_url_model(training_df, penalty=0.01, steps=300)
    )
    for url, actual, verdict in collect_sorted_rows(
        result_df, "url", "block_probability", "verdict"
    ):
        expected = predict_probability(reference_features(url))
        assert actual == pytest.approx(expected, abs=2e-3) and verdict == (
            "block" if expected > 0.5 else "allow"
        )
