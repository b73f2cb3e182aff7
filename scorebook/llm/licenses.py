"""Detect the licence of every file in a set of repositories, using only Spark SQL.

Headers and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors. A
file that declares no licence inherits it from the licence file in its nearest ancestor directory.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.sql import to_named_columns, quote
from scorebook.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    SEE_LICENSE_FILE,
    TEMPLATES,
    load_full_texts,
)
from scorebook.operators.joins import look_up
from scorebook.session import materialize

UNRECOGNISED = "NOASSERTION"
# Keywords that validate a single-term match, avoiding false positives such as the German "Mit." or a heading "2.1".
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permission|redistribut|domain|cc0"
)

_TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
_FILE_SUFFIX_PATTERN = r"[-_][a-z0-9]++|\.([0-9]++|txt|md|rst|mit|bsd|apache|lesser)"
_LICENSE_FILE_PATTERN = (
    rf"(?i)(^|/)((un)?licen[cs]e|copying)({_FILE_SUFFIX_PATTERN})*+$"
)
_COMMENT_BLOCK_PATTERN = r"(?md)(?:^[ \t]*+(?:#|//|/?\*|--|;).*+\n?)++"
_LINE_BREAK_PATTERN = r"\n"
# Lines that contain only whitespace and comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:[ \t\r\f#/*;-]*+\n)++"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s++"

# Notice precedence: highest rank, then most matching text, then the name that sorts last.
_UNRECOGNISED_RANK, _RESERVED_RANK, _POINTER_RANK, _GRANT_RANK, _LICENSE_FILE_RANK = (
    range(5)
)


class TemplateVectors:
    """L2-normalised TF-IDF vectors of the templates. A term's weight is ``1 + ln(count)`` times its IDF (``rarity``).

    Versions and variants of a licence (identifiers equal up to the first dash) count as one document.
    IDF is not computed from the scanned files, because that would downweight the wording of popular
    licences and make a file's result depend on the other files in the scan.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        counts_by_license = {
            name: [
                Counter(regex.findall(_TERM_PATTERN, text.lower()))
                for text in (*texts, f"SPDX-License-Identifier: {name}")
            ]
            for name, texts in templates.items()
        }
        terms_by_family = defaultdict(set)
        for name, template_counts in counts_by_license.items():
            terms_by_family[name.partition("-")[0]].update(*template_counts)
        doc_freqs = Counter(
            term for terms in terms_by_family.values() for term in sorted(terms)
        )
        self.rarity = {
            term: 1 + math.log(len(terms_by_family) / doc_freq)
            for term, doc_freq in doc_freqs.items()
        }
        self.unknown_rarity = 1 + math.log(len(terms_by_family))
        self.vectors: list[tuple[str, dict[str, float]]] = []
        for name, template_counts in counts_by_license.items():
            for term_counts in template_counts:
                weights = {
                    term: (1 + math.log(count)) * self.rarity[term]
                    for term, count in term_counts.items()
                }
                norm = math.hypot(*weights.values())
                self.vectors.append(
                    (name, {term: weight / norm for term, weight in weights.items()})
                )

    def postings(self, spark: SparkSession) -> DataFrame:
        """Build an inverted index of each ``term``, its IDF (``rarity``) and its weights in the ``templates``."""
        entries = {
            term: {"term": term, "rarity": idf, "templates": []}
            for term, idf in self.rarity.items()
        }
        for template_id, (name, vector) in enumerate(self.vectors):
            for term, weight in vector.items():
                entries[term]["templates"].append(
                    {
                        "template": template_id,
                        "license": name,
                        "template_weight": weight,
                    }
                )
        weights_schema = (
            "array<struct<template: int, license: string, template_weight: double>>"
        )
        schema = (
            f"array<struct<term: string, rarity: double, templates: {weights_schema}>>"
        )
        return spark.range(0, 1, 1, 1).select(
            F.inline(F.from_json(F.lit(json.dumps(list(entries.values()))), schema))
        )

    def may_reach(self, text_col: str, min_similarity: float) -> str:
        """Build a SQL prefilter on ``text_col`` that passes every text with at least ``min_similarity`` to a template.

        Cosine similarity is bounded by the fraction of a text's norm that comes from template terms. The filter
        overestimates it: ``(1 + ln(count)) ** 2`` is at most ``count * 4 / e`` for those terms and at least 1 for others.
        """
        terms_by_idf = defaultdict(list)
        for term, idf in self.rarity.items():
            terms_by_idf[idf].append(quote(term))
        cases = (
            f"WHEN term IN ({', '.join(terms_by_idf[idf])}) THEN {idf * idf * 4 / math.e}D"
            for idf in sorted(terms_by_idf)
        )
        known_sq_norm = (
            f"aggregate(known, 0D, (total, term) -> total + CASE {' '.join(cases)} END)"
        )
        unknown_sq_norm = (
            f"size(array_except(terms, known)) * {self.unknown_rarity**2}D"
        )
        min_fraction = max(min_similarity, 0) ** 2
        meets_threshold = f"{known_sq_norm} * {1 - min_fraction + 1e-6}D > {unknown_sq_norm} * {min_fraction}D"
        known_terms = (
            f"filter(terms, term -> term IN ({', '.join(map(quote, self.rarity))}))"
        )
        # A single-element array binds an expression to a lambda variable, so it is evaluated only once.
        return f"exists(array({_extract_terms(f'lower({text_col})')}), terms -> exists(array({known_terms}), known -> {meets_threshold}))"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.7,
    header_pattern: str = LICENSE_KEYWORD_PATTERN,
    long_texts: Mapping[str, Sequence[str]] | None = None,
    min_long_similarity: float = 0.85,
) -> DataFrame:
    """Add ``license``, ``similarity``, ``basis`` and ``license_path`` to rows of ``repo``, ``path`` and ``text``.

    ``basis`` is ``own`` if the file declares the licence, ``inherited`` if it comes from the licence
    file at ``license_path``, and otherwise ``none``, with the other columns null. A licence file that
    matches no template is ``NOASSERTION``, which its directory inherits.

    For a licence file, the better match of its full text and its title takes precedence over other
    passages. Its full text is also compared with ``long_texts``, which share so much legal vocabulary
    that they need ``min_long_similarity``. Other notices rank in this order: the grant with the most
    matching text, a reference to the licence file (which is followed), then "all rights reserved".
    Ties, including those between licence files, go to the name that sorts last.

    A passage that shares only one term with a template matches only if it contains ``header_pattern``,
    or if it spans at least a full line and contains an exact identifier, such as ``MIT``.

    Texts are never truncated. A null repository, path or text is treated as empty, and empty input
    returns no rows. Rows with the same repository and path are treated as one file and get the same
    result. ``text`` is dropped, the four output columns are overwritten, and other columns pass through.
    """
    key_cols = {
        "_repo": F.expr("ifnull(string(repo), '')"),
        "_path": F.expr("ifnull(path, '')"),
    }
    keyed_df = files.withColumns(key_cols)
    texts_df = keyed_df.selectExpr("_repo AS repo", "_path AS path", "text")
    identifiers = f"array({', '.join(map(quote, templates))})"
    has_identifier = F.expr(
        f"part != 'sentence' AND arrays_overlap({_extract_terms('text')}, {identifiers})"
    )
    is_explicit = F.col("text").rlike(header_pattern) | has_identifier
    vectors = TemplateVectors(templates)
    passage_cols = {"passage": F.xxhash64("text"), "is_explicit": is_explicit}
    candidates_df = materialize(
        extract_candidate_headers(texts_df, vectors, min_similarity).withColumns(
            passage_cols
        )
    )

    matches_df = match_notices(candidates_df, vectors, min_similarity)
    if long_texts := load_full_texts() if long_texts is None else long_texts:
        whole_files_df = candidates_df.filter("part = 'whole'")
        matches_df = matches_df.union(
            match_notices(
                whole_files_df, TemplateVectors(long_texts), min_long_similarity
            )
        )
    notices_df = materialize(_select_file_notices(candidates_df, matches_df))

    own_df = notices_df.selectExpr(
        "repo AS _repo", "path AS _path", "struct(notice, path) AS _own"
    )
    inherited_df = find_nearest_license_files(texts_df, notices_df).toDF(
        "_repo", "_directory", "_inherited"
    )
    with_directory_df = keyed_df.drop("text", "_own", "_inherited").withColumn(
        "_directory", F.expr(_directory("_path"))
    )
    joined_df = look_up(
        look_up(with_directory_df, own_df, list(key_cols)),
        inherited_df,
        ["_repo", "_directory"],
    )
    is_inherited = f"_inherited IS NOT NULL AND (_own IS NULL OR _own.notice.rank = {_POINTER_RANK})"
    source = f"if({is_inherited}, _inherited, _own)"
    output_exprs = {
        "license": f"{source}.notice.license",
        "similarity": f"{source}.notice.similarity",
        "basis": f"CASE WHEN {is_inherited} THEN 'inherited' WHEN _own IS NOT NULL THEN 'own' ELSE 'none' END",
        "license_path": f"{source}.path",
    }
    result_df = joined_df.withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    )
    return result_df.drop(*key_cols, "_directory", "_own", "_inherited")


def extract_candidate_headers(
    files: DataFrame, templates: TemplateVectors, min_similarity: float
) -> DataFrame:
    """Return whole licence files and passages that may match a template, so that only these are shuffled."""
    return extract_passages(files).filter(
        f"part = 'whole' OR {templates.may_reach('text', min_similarity)}"
    )


def extract_passages(files: DataFrame) -> DataFrame:
    """Split files into passages, returning ``repo``, ``path``, ``text`` and ``part`` for each.

    A header can appear anywhere in a file, so every line, paragraph and comment block is a passage
    (``part`` is ``block``), as is every ``sentence`` within them. A licence file also yields its
    ``whole`` text and its ``title``.
    """

    def split_on(*patterns: str) -> str:
        """Split on each pattern, trimming punctuation so that a full-line sentence deduplicates with its line."""
        splits = ", ".join(f"split(text, {quote(pattern)})" for pattern in patterns)
        return f"transform(concat({splits}), cut -> btrim(cut, '.!?'))"

    comments = f"regexp_extract_all(text, {quote(_COMMENT_BLOCK_PATTERN)}, 0)"
    blocks = f"array_union({split_on(_LINE_BREAK_PATTERN, _PARAGRAPH_BREAK_PATTERN)}, {comments}) AS blocks"
    sentences = split_on(
        f"{_SENTENCE_BREAK_PATTERN}|{_LINE_BREAK_PATTERN}",
        f"{_SENTENCE_BREAK_PATTERN}|{_PARAGRAPH_BREAK_PATTERN}",
    )
    title = rf"split(regexp_replace(text, '^\\s+', ''), {quote(_PARAGRAPH_BREAK_PATTERN)}, 2)[0]"
    license_file_passages = f"if(path RLIKE {quote(_LICENSE_FILE_PATTERN)}, array(text, {title}), array(NULL, NULL))"
    all_passages = f"posexplode(concat({license_file_passages}, blocks, array_except({sentences}, blocks))) AS (place, text)"
    part = "decode(place, 0, 'whole', 1, 'title', if(place < first_sentence, 'block', 'sentence')) AS part"
    return (
        files.selectExpr("repo", "path", "ifnull(text, '') AS text")
        .selectExpr("*", blocks)
        .selectExpr("*", "2 + size(blocks) AS first_sentence")
        .selectExpr("repo", "path", "first_sentence", all_passages)
        .filter("text IS NOT NULL")
        .selectExpr("repo", "path", "text", part)
    )


def match_notices(
    passages: DataFrame, templates: TemplateVectors, min_similarity: float
) -> DataFrame:
    """Return a ``notice`` for each pair of ``passage`` (the ID of a ``text``) and template with at least ``min_similarity``.

    ``shared_terms`` counts the terms that the two have in common. Passages are deduplicated, so a
    header shared by many files is compared once, and all aggregations reuse a single shuffle.
    """
    deduplicated_df = passages.groupBy("passage").agg(F.min("text").alias("text"))
    terms = f"explode({_extract_terms('lower(text)')}) AS term"
    term_counts_df = (
        deduplicated_df.selectExpr("passage", terms).groupBy("passage", "term").count()
    )
    weighted_df = term_counts_df.join(
        F.broadcast(templates.postings(deduplicated_df.sparkSession)), "term", "left"
    ).selectExpr(
        "passage",
        "templates",
        f"(1 + ln(count)) * ifnull(rarity, {templates.unknown_rarity}D) AS weight",
    )
    with_norms_df = weighted_df.selectExpr(
        "*",
        "sqrt(sum(weight * weight) OVER (PARTITION BY passage)) AS length",
        "sqrt(sum(nvl2(templates, weight * weight, 0)) OVER (PARTITION BY passage)) AS known_length",
    )
    # Prune early: cosine similarity is bounded by the fraction of a passage's norm that comes from template terms.
    candidates_df = with_norms_df.filter(
        f"known_length / length + 1e-9 >= {min_similarity}D"
    )
    weight_pairs_df = candidates_df.selectExpr(
        "passage", "weight", "length", "inline(templates)"
    )
    # Round the sums so that floating-point summation order cannot affect tie-breaking.
    sum_exprs = {
        "evidence": "weight * template_weight",
        "similarity": "weight * template_weight / length",
    }
    similarities_df = weight_pairs_df.groupBy("passage", "template", "license").agg(
        *to_named_columns(
            shared_terms="count(*)",
            **{name: f"round(sum({expr}), 9)" for name, expr in sum_exprs.items()},
        )
    )
    matches_df = similarities_df.filter(F.col("similarity") >= min_similarity)
    return matches_df.selectExpr(
        "passage", "shared_terms", "struct(evidence, license, similarity) AS notice"
    )


def _select_file_notices(passages: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return ``repo``, ``path`` and the top-ranked ``notice`` for every licence file and every file with a match."""
    best_notice = "max_by(notice, struct(notice.similarity, notice.license))"
    best_matches_df = matches_df.groupBy("passage").agg(
        *to_named_columns(
            on_any_terms=best_notice,
            on_several_terms=f"{best_notice} FILTER (WHERE shared_terms > 1)",
        )
    )
    passage_notices_df = look_up(passages, best_matches_df, "passage").selectExpr(
        "repo",
        "path",
        "part",
        "inline(array(if(is_explicit, on_any_terms, on_several_terms)))",
    )
    rank = f"""CASE WHEN license IS NULL THEN {_UNRECOGNISED_RANK}
                    WHEN license = {quote(ALL_RIGHTS_RESERVED)} THEN {_RESERVED_RANK}
                    WHEN license = {quote(SEE_LICENSE_FILE)} THEN {_POINTER_RANK}
                    WHEN part IN ('whole', 'title') THEN {_LICENSE_FILE_RANK} ELSE {_GRANT_RANK} END AS rank"""
    strength = f"if(rank = {_LICENSE_FILE_RANK}, similarity, evidence) AS strength"
    notice = f"max(struct(rank, {strength}, ifnull(license, '{UNRECOGNISED}') AS license, similarity))"
    ranked_df = passage_notices_df.filter(
        "license IS NOT NULL OR part = 'whole'"
    ).selectExpr("*", rank)
    return ranked_df.groupBy("repo", "path").agg(*to_named_columns(notice=notice))


def find_nearest_license_files(files: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Return ``repo``, ``directory`` and the ``nearest`` licence file's notice and path, where one exists.

    Ancestors are expanded once per directory rather than once per file.
    """
    license_files_df = notices_df.filter(
        F.col("path").rlike(_LICENSE_FILE_PATTERN)
    ).groupBy("repo", *to_named_columns(ancestor=_directory("path")))
    license_files_df = license_files_df.agg(
        *to_named_columns(license_file="max(struct(notice, path))")
    )
    directories_df = files.selectExpr(
        "repo", f"{_directory('path')} AS directory"
    ).distinct()
    depths = "sequence(0, length(directory) - length(replace(directory, '/')))"
    ancestors_df = directories_df.selectExpr(
        "*", f"explode({depths}) AS depth"
    ).selectExpr(
        "*",
        "if(depth = 0, '', concat(substring_index(directory, '/', depth), '/')) AS ancestor",
    )
    ancestor_licenses_df = look_up(
        ancestors_df, license_files_df, ["repo", "ancestor"], "inner"
    )
    return ancestor_licenses_df.groupBy("repo", "directory").agg(
        *to_named_columns(nearest="max_by(license_file, depth)")
    )


def _extract_terms(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, {quote(_TERM_PATTERN)}, 0)"


def _directory(path_col: str) -> str:
    """Build a SQL expression for the path up to and including its last slash."""
    return f"left({path_col}, length({path_col}) - length(substring_index({path_col}, '/', -1)))"
