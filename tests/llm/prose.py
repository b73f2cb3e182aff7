"""Synthetic languages, documents and insults for tests, plus helpers for inspecting results."""

import re
from collections import defaultdict
from collections.abc import Callable
from random import Random
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorebook.llm.corpus import SCHEMAS

SYLLABLES = {
    "north": "sk vor ul hjo rn dag fe th ø lund bre ka".split(),
    "south": "ña que lla mi do ci ero za bé lo ra ción".split(),
    "east": "жи ко ва ст пре до ль ну ще ми то ра".split(),
}
INSULTS = [
    f"grub{suffix}"
    for suffix in "nik let wad ster face lord heap bag wit pot ling head".split()
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "two words",
    "123 456 ... 789",
    "İstanbul ẞ ΣΑΣ J\u030c e\u0301 \u0301x a\xa0b c\u2003d e\x1cf \x85g",
    "中文没有空格。🙂 🙂 🙂 \x00 nul",
    "it's <|endoftext|> <|ENDOFTEXT|> Cat,. ,cat .., CAT.",
    "x" * 5000,
]

_PYTHON_OPERATOR_PATTERN = re.compile(r"EvalPython|InPandas|InArrow|ExistingRDD")


class TextGenerator(Random):
    def words(self, count: int, language: str = "north") -> list[str]:
        return [
            "".join(self.choices(SYLLABLES[language], k=self.choice((1, 2, 2, 3, 4))))
            for _ in range(count)
        ]

    def prose(self, count: int, language: str = "north") -> str:
        punctuation = self.choices(("", ",", ".", ".\n"), (30, 2, 2, 1), k=count)
        return " ".join(
            map(str.__add__, self.words(count, language), punctuation)
        ).capitalize()

    def junk(self, count: int, language: str = "north") -> str:
        words = self.words(count, language)
        return self.choice(
            (
                " | ".join(words),
                "!! ".join(words).upper(),
                " ".join(words[:2] * (count // 2)),
            )
        )

    def abuse(self, count: int, insults: list[str] = INSULTS) -> str:
        words = self.words(count)
        for index in self.sample(range(count), max(3, count // 40)):
            words[index] = self.choice(insults)
        return " ".join(words)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its doc_id."""
    return spark.createDataFrame(
        make_corpus_table("documents", list(enumerate(texts))).select(
            ["doc_id", "text"]
        )
    )


def make_corpus_table(name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table with the named corpus schema, filling omitted trailing columns with nulls."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "array<double>": pa.list_(pa.float32()),
    }
    schema = pa.schema(
        {column: arrow_types[sql_type] for column, sql_type in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def runs_python(frame: DataFrame) -> bool:
    return bool(_PYTHON_OPERATOR_PATTERN.search(get_executed_plan(frame)))


def reference_calibration(
    labeled_scores: list[tuple[float, int]], min_score: float, max_score: float
) -> Callable[[float], float]:
    """Fit isotonic regression on a 2,000-step grid using the max-min formula over all interval means."""
    step = (max_score - min_score) / 2000
    labels = defaultdict(list)
    for score, label in labeled_scores:
        labels[round(min(max(score, min_score), max_score) / step) * step].append(label)
    grid = sorted(labels)
    means = {
        (a, b): fmean(x for point in grid if a <= point <= b for x in labels[point])
        for a in grid
        for b in grid
        if a <= b
    }
    fitted = [
        max(min(means[a, b] for b in grid if b >= point) for a in grid if a <= point)
        for point in grid
    ]
    return lambda score: np.interp(score, grid, fitted)
