"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): split a text in three and move the middle to the end.

Split points fall on token boundaries and are located using cached chunk summaries (see ``chunks``).
The Python UDF returns only three integers per text. Spark does the reordering, with no shuffle.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.sql import quote_identifier
from scorebook.llm.chunks import CACHE_CAPACITY_BYTES, ChunkCache
from scorebook.llm.texts import map_texts, sanitize_text


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the fill-in-the-middle transform.

    ``percent`` of the documents are transformed, and ``suffix_first_percent`` of those put the suffix
    first. ``markers`` are the sentinel tokens that precede the prefix, suffix and middle. All random
    choices derive from the SHA-256 of ``seed`` and the document id, so change the seed to generate
    examples for another epoch.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    memo_bytes: int = CACHE_CAPACITY_BYTES

    def __post_init__(self):
        has_nested_marker = any(
            left in right for left, right in permutations(self.markers, 2)
        )
        pairs = product(self.markers, repeat=2)
        if has_nested_marker or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError(
                "markers that overlap could not be told apart in an example"
            )


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add the token count ``n``, the FIM ``form`` and the example text ``output`` to rows of ``doc_id`` and ``text``.

    The form is ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle), with segment lengths
    in ``prefix_chars`` and ``middle_chars``. Both split points are sampled uniformly from the token
    boundaries, including the start and end; if they are equal, the middle is empty. A document that is
    not sampled, is null or empty, or contains a marker has form ``plain``, unchanged text and null lengths.

    Texts are never truncated. A null id is treated as an empty string, duplicate rows produce identical
    examples, and an empty input returns no rows. Existing columns named like the five new ones are replaced.
    """
    cache = ChunkCache(config.memo_bytes)

    def find_split_points(texts: pa.Array, *random_values: pa.Array) -> pa.Array:
        chunked = cache.chunk(texts)
        token_counts = chunked.token_counts()
        split_points = np.sort(
            [values.to_numpy() % (token_counts + 1) for values in random_values], axis=0
        )
        return pa.StructArray.from_arrays(
            [token_counts, *map(chunked.chars_in_first, split_points)],
            ["n", "first", "second"],
        )

    digest = F.sha2(
        F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    hashed = documents.select(
        F.struct("*").alias("row"),
        sanitize_text("text").alias("text"),
        digest.alias("digest"),
    )
    random_values = (
        F.expr(f"bigint(conv(substr(digest, {start}, 8), 16, 10))")
        for start in (1, 9, 17, 25)
    )
    *split_rands, sample_rand, order_rand = random_values

    text = F.col("text")
    is_plain = (text == "") | (sample_rand % 100 >= config.percent)
    for marker in config.markers:
        is_plain |= text.contains(marker)
    form = (
        F.when(is_plain, "plain")
        .when(order_rand % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    split_points = map_texts(
        text, find_split_points, "n long, first int, second int", *split_rands
    )
    with_splits = hashed.select(
        "row", "text", form.alias("form"), split_points.alias("cuts")
    )

    form = F.col("form")
    middle_start = F.col("cuts.first")
    middle_end = F.col("cuts.second")
    parts = (
        F.left(text, middle_start),
        F.substr(text, middle_end + 1),
        F.substr(text, middle_start + 1, middle_end - middle_start),
    )
    prefix, suffix, middle = (
        F.concat(F.lit(marker), part) for marker, part in zip(config.markers, parts)
    )
    fim_text = F.when(form == "psm", F.concat(prefix, suffix, middle)).otherwise(
        F.concat(suffix, prefix, middle)
    )
    output_cols = {
        "n": F.col("cuts.n"),
        "form": form,
        "prefix_chars": F.when(form != "plain", middle_start).cast("long"),
        "middle_chars": F.when(form != "plain", middle_end - middle_start).cast("long"),
        "output": F.when(form == "plain", text).otherwise(fim_text),
    }
    passthrough_cols = (
        F.expr(f"row.{quote_identifier(name)} AS {quote_identifier(name)}")
        for name in documents.drop(*output_cols).columns
    )
    return with_splits.select(
        *passthrough_cols, *(column.alias(name) for name, column in output_cols.items())
    )


def restore_original_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text of a FIM example from its markers, without using the stored lengths."""
    prefix_marker, suffix_marker, middle_marker = config.markers

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return F.substring_index(
            F.substring_index(output, end_marker, 1), start_marker, -1
        )

    middle = F.substring_index(output, middle_marker, -1)
    from_psm = F.concat(
        extract_between(prefix_marker, suffix_marker),
        middle,
        extract_between(suffix_marker, middle_marker),
    )
    from_spm = F.concat(
        extract_between(prefix_marker, middle_marker),
        middle,
        extract_between(suffix_marker, prefix_marker),
    )
    return (
        F.when(form == "psm", from_psm).when(form == "spm", from_spm).otherwise(output)
    )
