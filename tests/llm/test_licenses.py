"""Test license matching against dense cosine similarity and inheritance against a path walk, using synthetic files."""

import math
import textwrap
from collections import Counter
from functools import cache
from posixpath import dirname, join
from random import Random

import pytest
import regex
from pyspark.sql import DataFrameWriter

from scorebook.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    SEE_LICENSE_FILE,
    TEMPLATES,
    load_full_texts,
)
from scorebook.llm.licenses import (
    TemplateVectors,
    extract_passages,
    extract_candidate_headers,
    match_notices,
    scan_licenses,
)
from scorebook.session import materialize
from tests.building import collect_sorted_rows
from tests.llm.prose import EDGE_CASE_TEXTS, TextGenerator, runs_python

MIT, APACHE, BSD = (
    TEMPLATES[name][-1] for name in ("MIT", "Apache-2.0", "BSD-3-Clause")
)


def files(spark, rows):
    return spark.createDataFrame(rows, "repo string, path string, text string")


@cache
def terms_of(text: str) -> Counter:
    return Counter(regex.findall(r"\p{L}+|\d+(?:\.\d+)?", text.lower()))


def to_line_comments(text: str, prefix: str) -> str:
    return "".join(f"{prefix} {line.strip()}\n" for line in text.splitlines())


def test_every_template_matches_its_own_license(spark):
    rows = [
        (name, f"{index}.txt", text)
        for name, texts in TEMPLATES.items()
        for index, text in enumerate(texts)
    ]
    actual = collect_sorted_rows(
        scan_licenses(files(spark, rows)), "repo", "license", "similarity"
    )
    assert actual == sorted((name, name, 1.0) for name, _, _ in rows)


def test_detects_headers_in_any_position_and_comment_style(spark):
    prose = TextGenerator(1).prose(100_000)
    expected = {
        to_line_comments(f"Copyright 2020 Ann Arden\n\n{APACHE}", "#")
        + "import os\n": "Apache-2.0",
        "/*\n"
        + to_line_comments(f"Copyright (c) Bo Cole\nAll rights reserved.\n{BSD}", " *")
        + " */\nint x;": "BSD-3-Clause",
        "// SPDX-License-Identifier: LGPL-2.1\r\nfn main() {}": "LGPL-2.1",
        f"{prose}\nThis work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "# a comment\n" * 20_000 + "\nLICENSED UNDER CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Mit.\nShe had lost her driving licence on the way to the market in the rain.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    rows = [("r", f"{index:02}", text) for index, text in enumerate(expected)]
    assert [
        name
        for _, name in collect_sorted_rows(
            scan_licenses(files(spark, rows)), "path", "license"
        )
    ] == [*expected.values()]


def test_detects_common_notice_variants(spark):
    copyright_line = "// Copyright (c) 2020 Acme. All rights reserved.\n"
    expected = {
        copyright_line: ALL_RIGHTS_RESERVED,
        f"{copyright_line}// SPDX-License-Identifier: MIT": "MIT",
        f"{copyright_line}// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        f"{copyright_line}// Licensed under the MIT License.": "MIT",
        "Copyright 2019 Ann Arden, Bo Cole and Cy Dunmore of Norland. All rights reserved.": ALL_RIGHTS_RESERVED,
        "Licensed under the MIT License. See License.txt in the project root for license information.": "MIT",
        "Frobnicate widgets quickly! Licensed under\nthe MIT License. Patches are very welcome.": "MIT",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "This dataset is licensed under CC BY-NC-ND 3.0": "CC-BY-NC-ND-3.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License": "CC-BY-NC-ND-4.0",
        "Creative Commons Attribution Non-Commercial Share Alike 4.0 licence": "CC-BY-NC-SA-4.0",
        "<http://creativecommons.org/licenses/by-nc/2.0>": "CC-BY-NC-2.0",
        "# License: GPLv3": "GPL-3.0",
        "# SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL-3.0",
    }
    rows = [("r", f"{index:02}", text) for index, text in enumerate(expected)]
    assert [
        name
        for _, name in collect_sorted_rows(
            scan_licenses(files(spark, rows)), "path", "license"
        )
    ] == [*expected.values()]


def test_long_license_file_matches_on_full_text_not_mentioned_licenses(spark):
    def reformat(text: str) -> str:
        """Replace the license title with a project heading and rewrap the paragraphs."""
        paragraphs = [
            textwrap.fill(" ".join(part.split()), 60)
            for part in regex.split(r"\n\s*\n", text.strip())[1:]
        ]
        return "\n\n".join(
            ["# Frobnicator", "Copyright 2021 Acme. All rights reserved.", *paragraphs]
        )

    texts = {name: text for name, (text,) in load_full_texts().items()}
    rows = [(name, "LICENSE", text) for name, text in texts.items()]
    rows += [(name, "a/COPYING", reformat(text)) for name, text in texts.items()]
    # Only the title distinguishes this AGPL text from the GPL text it is derived from.
    agpl_text = (
        texts["GPL-3.0"]
        .replace("GNU GENERAL", "GNU AFFERO GENERAL")
        .replace("29 June", "19 November")
    )
    rows.append(("AGPL-3.0", "LICENSE", agpl_text))
    assert collect_sorted_rows(
        scan_licenses(files(spark, rows)), "repo", "license"
    ) == sorted((name, name) for name, _, _ in rows)


def test_resolves_reference_to_license_file(spark):
    header = """// Copyright 2015 The Acme Authors. All rights reserved.
        // Use of this source code is governed by an Apache-style
        // license that can be found in the LICENSE file."""
    rows = [("p", "LICENSE", APACHE), ("p", "a/b.go", header), ("q", "a/b.go", header)]
    scanned_df = scan_licenses(files(spark, rows)).filter("path != 'LICENSE'")
    assert collect_sorted_rows(scanned_df, "license", "basis") == [
        ("Apache-2.0", "inherited"),
        (SEE_LICENSE_FILE, "own"),
    ]


def license_by_hand(text: str) -> tuple[str | None, float | None]:
    """Return the best license and its similarity by comparing every passage with every template as dense vectors.

    Assumes the text contains no code comments.
    """
    template_texts = [
        (name, t)
        for name, texts in TEMPLATES.items()
        for t in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    families = {name.split("-")[0] for name in TEMPLATES}
    family_counts = Counter(
        term
        for _, term in {
            (name.split("-")[0], term)
            for name, t in template_texts
            for term in terms_of(t)
        }
    )

    def vectorize(passage: str) -> dict[str, float]:
        idf = {
            term: 1 + math.log(len(families) / max(family_counts[term], 1))
            for term in terms_of(passage)
        }
        return {
            term: (1 + math.log(count)) * idf[term]
            for term, count in terms_of(passage).items()
        }

    templates = [(name, vectorize(t)) for name, t in template_texts]
    notices = [(-1, 0, None, None)]
    blocks = text.split("\n") + text.split("\n\n")
    for vector in map(
        vectorize,
        {
            *blocks,
            *(sentence for block in blocks for sentence in regex.split(r"\.\s", block)),
        },
    ):
        norm, matches = math.hypot(*vector.values()), []
        for name, template in templates:
            if len(shared_terms := vector.keys() & template.keys()) > 1:
                dot_product = sum(
                    vector[term] * template[term] for term in shared_terms
                ) / math.hypot(*template.values())
                matches += [(round(dot_product, 9), name, dot_product / norm)] * (
                    dot_product / norm >= 0.7
                )
        if matches:
            notices.append(
                (
                    {ALL_RIGHTS_RESERVED: 0, SEE_LICENSE_FILE: 1}.get(
                        max(matches)[1], 2
                    ),
                    *max(matches),
                )
            )
    return max(notices)[2:]


def test_selected_notice_matches_reference_implementation(spark):
    generator = TextGenerator(5)
    notices = [" ".join(text.split()) for texts in TEMPLATES.values() for text in texts]

    def make_fragment() -> str:
        words = generator.choice(
            [
                generator.choice(notices),
                generator.choice(notices[-6:]),
                generator.prose(12),
            ]
        ).split()
        noisy_words = [
            word if generator.random() < 0.9 else generator.words(1)[0]
            for word in words
        ]
        return " ".join(noisy_words) + generator.choice((" ", ". ", "\n", "\n\n"))

    texts = [
        "".join(make_fragment() for _ in range(generator.randint(1, 4)))
        for _ in range(80)
    ]
    scanned_df = scan_licenses(
        files(spark, [("r", f"{n:02}", text) for n, text in enumerate(texts)])
    )
    expected = list(map(license_by_hand, texts))
    assert [
        row[1:]
        for row in collect_sorted_rows(scanned_df, "path", "license", "similarity")
    ] == list(map(pytest.approx, expected))
    assert {None, ALL_RIGHTS_RESERVED, SEE_LICENSE_FILE} < {
        name for name, _ in expected
    }


def test_detects_notices_without_license_keyword_and_ignores_incidental_terms(spark):
    notices = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Released under MIT": "MIT",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "// gpl-3.0": "GPL-3.0",
        "# MIT": "MIT",
        "unlicense": "Unlicense",
    }
    non_notices = ["Mit.", "mit mit mit", "2.1", "KOMM DOCH! MIT! UNS!"]
    rows = [("r", "LICENSE", BSD)] + [
        ("r", f"{n}.c", f"int x;\n{line}")
        for n, line in enumerate([*notices, *non_notices])
    ]
    actual = collect_sorted_rows(
        scan_licenses(files(spark, rows)).filter("path != 'LICENSE'"),
        "path",
        "basis",
        "license",
    )
    inherited = [("inherited", "BSD-3-Clause")] * len(non_notices)
    assert [row[1:] for row in actual] == [
        ("own", name) for name in notices.values()
    ] + inherited


@pytest.mark.parametrize("min_similarity", [0.3, 0.7, 1.0])
def test_pre_shuffle_filter_keeps_all_matching_passages(spark, min_similarity):
    rng, vectors, lines = Random(4), TemplateVectors(TEMPLATES), {"nothing known here"}
    for words in (text.split() for texts in TEMPLATES.values() for text in texts):
        for noise_count in range(12):
            unknown_words = ["q" * rng.randint(1, 30) for _ in range(noise_count)]
            lines |= {
                " ".join(variant + unknown_words)
                for variant in (words, words * 3, rng.choices(words, k=5))
            }
    files_df = files(spark, [("r", "a.txt", line) for line in lines])
    candidates_df = materialize(
        extract_candidate_headers(files_df, vectors, min_similarity)
    )
    passages_df = extract_passages(files_df)
    # The candidates are a subset of all passages, so equal match counts imply identical matches.
    candidate_matches, total_matches = (
        match_notices(
            df.selectExpr("xxhash64(text) AS passage", "text"), vectors, min_similarity
        ).count()
        for df in (candidates_df, passages_df)
    )
    assert (
        total_matches
        and candidate_matches == total_matches
        and candidates_df.count() < passages_df.count()
    )


def test_sparse_cosine_similarity_matches_dense(spark):
    rng = Random(2)
    vectors = TemplateVectors(TEMPLATES)
    passages = [
        " ".join(rng.choices(f"{text} some unknown words".split(), k=60))
        for text in (MIT, APACHE, BSD)
    ]
    expected = []
    for index, text in enumerate(passages):
        counts = terms_of(text)
        weights = {
            t: (1 + math.log(n)) * vectors.rarity.get(t, vectors.unknown_rarity)
            for t, n in counts.items()
        }
        for name, template in vectors.vectors:
            cosine = sum(
                w * template.get(t, 0) for t, w in weights.items()
            ) / math.hypot(*weights.values())
            expected += [(index, name, cosine)] * (cosine >= 0.1)
    matches_df = match_notices(
        spark.createDataFrame([*enumerate(passages)] * 2, ["passage", "text"]),
        vectors,
        0.1,
    )
    assert collect_sorted_rows(
        matches_df, "passage", "notice.license", "notice.similarity"
    ) == [
        (index, name, pytest.approx(cosine)) for index, name, cosine in sorted(expected)
    ]


def test_files_inherit_from_nearest_license_file_in_same_repo(spark):
    rng = Random(3)
    license_by_text = {
        MIT: "MIT",
        APACHE: "Apache-2.0",
        "Ask us for a licence in writing.": "NOASSERTION",
    }

    def make_random_location(filename: str) -> tuple[str, str]:
        return rng.choice("pq"), "/".join(
            [*rng.choices(["a", "ab", "b"], k=rng.randrange(4)), filename]
        )

    license_files = {
        make_random_location("LICENSE.md"): rng.choice(list(license_by_text))
        for _ in range(14)
    }
    license_files.pop(("q", "LICENSE.md"), None)
    source_files = {make_random_location("license_checker.py") for _ in range(150)}
    expected = []
    for repo, path in source_files:
        directory = dirname(path)
        while directory and (repo, join(directory, "LICENSE.md")) not in license_files:
            directory = dirname(directory)
        text = license_files.get((repo, join(directory, "LICENSE.md")))
        resolved = (
            ("inherited", license_by_text[text], join(directory, "LICENSE.md"))
            if text
            else ("none", None, None)
        )
        expected.append((repo, path, *resolved))

    rows = [(*location, text) for location, text in license_files.items()] + [
        (*location, "x = 1") for location in source_files
    ]
    scanned_df = scan_licenses(files(spark, rows)).filter("endswith(path, '.py')")
    assert collect_sorted_rows(
        scanned_df, "repo", "path", "basis", "license", "license_path"
    ) == sorted(expected)
    assert {row[3] for row in expected} == {None, *license_by_text.values()}


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, "COPYING", MIT),
        (None, None, None),
        (None, "a/own.c", APACHE),
        (None, "a/own.c", "x"),
    ] * 2
    scanned_df = scan_licenses(
        files(spark, rows).selectExpr(
            "*", "1 AS license", "2 AS notice", "3 AS directory"
        )
    )
    assert collect_sorted_rows(
        scanned_df, "repo", "path", "license", "basis", "notice", "directory"
    ) == [
        *[(None, None, "MIT", "inherited", 2, 3)] * 2,
        *[(None, "COPYING", "MIT", "own", 2, 3)] * 2,
        *[(None, "a/own.c", "Apache-2.0", "own", 2, 3)] * 4,
    ]


def test_scan_uses_no_python_udfs_and_handles_empty_input(spark, monkeypatch):
    empty_df = materialize(files(spark, []))
    written_dfs = []

    def record_write(self, path, original_write=DataFrameWriter.parquet):
        written_dfs.append(self._df)
        original_write(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    scanned_df = scan_licenses(empty_df)
    assert written_dfs and not any(map(runs_python, [*written_dfs, scanned_df]))
    assert scanned_df.collect() == []
