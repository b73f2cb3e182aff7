"""Corpus table schemas, a table reader and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.frames import join_lookup
from scorebook.sources.tables import TableReader, conform_to_schema

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read ``columns`` (default: all declared columns) of a table in ``data_dir``, cast to their declared types."""
    schema = {name: SCHEMAS[table][name] for name in columns or SCHEMAS[table]}
    return conform_to_schema(
        TableReader(spark, data_dir).read_as_stored(table), schema, table
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set, which is excluded from training and used for evaluation."""
    return F.expr("crc32(string(doc_id)) % 4 = 2")


def get_training_texts(
    documents: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``text`` and ``label`` for documents outside the holdout set with a non-null ``label_col`` in ``labels``."""
    train_labels = (
        labels.filter(~held_out() & F.col(label_col).isNotNull())
        .select("doc_id", label_col)
        .toDF("listed", "label")
    )
    return join_lookup(
        documents.select("doc_id", "text"), F.col("doc_id"), train_labels
    ).select("text", "label")
