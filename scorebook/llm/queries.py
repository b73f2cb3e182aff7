"""Query entry points that each compute one result from a folder of corpus tables, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.contamination import find_contamination
from scorebook.llm.corpus import held_out, read_table, get_training_texts
from scorebook.llm.divergence import audit_sources
from scorebook.llm.infilling import fill_in_middle, restore_original_text
from scorebook.llm.language import fit_language_model, identify_languages
from scorebook.llm.packing import pack_documents, resolve_tokenizer_path
from scorebook.llm.quality import fit_quality_model, score_quality
from scorebook.llm.sharding import shuffle_into_shards, write_shards
from scorebook.llm.simhash import find_near_duplicate_groups
from scorebook.llm.top_k import quantize, top_k_inner_products
from scorebook.llm.toxicity import fit_toxicity_model, score_toxicity
from scorebook.session import create_scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 40

# DuckDB reference query equivalent to nearest_embeddings.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id != query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a neural network trained on the documents that are not held out."""
    documents = read_table(
        spark, folder, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", held_out())
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labels that are not held out."""
    documents = read_table(spark, folder, "documents", "doc_id", "text").withColumn(
        "held_out", held_out()
    )
    labels = read_table(spark, folder, "labels", "doc_id", "quality")
    model = fit_quality_model(get_training_texts(documents, labels, "quality"))
    return score_quality(documents, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic passages, training on the labels that are not held out."""
    documents = read_table(spark, folder, "documents", "doc_id", "text").withColumn(
        "held_out", held_out()
    )
    labels = read_table(spark, folder, "labels", "doc_id", "toxic")
    model = fit_toxicity_model(get_training_texts(documents, labels, "toxic"))
    return score_toxicity(documents, model).select(
        "doc_id", "held_out", "score", "predicted", "passages"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents", "doc_id", "text")
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item that it contains."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    return find_contamination(documents, read_table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by inner product, with vectors quantized to steps of 1/1024."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return build_training_pieces(
        read_table(spark, folder, "documents", "doc_id", "text")
    ).drop("ids")


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` with the production tokenizer and return the pieces with their ``ids`` and its CRC-32."""
    pieces = pack_documents(
        documents, resolve_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 40 shuffled shards of equal row counts and read back each document's position.

    ``size`` is the record size in bytes: the text length (0 for null) plus a 16-byte header.
    """
    sharded_df = shuffle_into_shards(
        read_table(spark, folder, "documents"), NUM_SHARDS, is_stored=True
    )
    return write_shards(sharded_df, f"{create_scratch_dir(spark)}/shards").selectExpr(
        "doc_id",
        "octet_length(ifnull(text, '')) + 16L AS size",
        "crc32(ifnull(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """For each language, return each source's divergence from the others and its 10 most overrepresented terms."""
    return audit_sources(
        read_table(spark, folder, "documents", "lang", "source", "text")
    )


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points and the SHA-256 of its output and restored text."""
    examples = fill_in_middle(read_table(spark, folder, "documents", "doc_id", "text"))
    text_cols = {
        "output_sha256": F.col("output"),
        "restored_sha256": restore_original_text(F.col("output"), F.col("form")),
    }
    digest_cols = (
        F.sha2(text_col, 256).alias(name) for name, text_col in text_cols.items()
    )
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digest_cols
    )
