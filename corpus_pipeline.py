"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. The four filters preserve the input schema and never modify rows, and empty input produces
empty output. Null and empty texts are dropped in the first stage, and duplicate rows in the third;
a later stage run on its own handles them as documented by its operator. Every stage loads each text
fully into memory, so a task may need up to fifteen times the size of a very long text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from scorebook.llm.contamination import drop_contaminated
from scorebook.llm.corpus import held_out, read_table, get_training_texts
from scorebook.llm.language import fit_language_model, keep_known_languages
from scorebook.llm.quality import fit_quality_model, keep_high_quality
from scorebook.llm.queries import build_training_pieces
from scorebook.llm.simhash import drop_near_duplicates
from scorebook.session import build_session, materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or do not confidently match any language in the ``lang`` column."""
    return keep_known_languages(docs, fit_language_model(docs.filter(~held_out())))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.7 by a model trained on the labelled ones. Keep all if there are no labels."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "quality")
    return keep_high_quality(
        docs, fit_quality_model(get_training_texts(docs, labels, "quality"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the 5-word shingles of any benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split token ids into pieces that pack into 2,048-token sequences, grouping similar documents together."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "input", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
