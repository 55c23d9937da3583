"""Queries that apply each corpus operator to a full table. Each takes a SparkSession and a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm import bpe
from flowguard.llm.exact_dedup import find_exact_duplicates
from flowguard.llm.execution import text_or_empty
from flowguard.llm.jaccard_join import cluster_near_duplicates
from flowguard.llm.language_id import LanguageModel
from flowguard.llm.main_text import with_main_text
from flowguard.llm.packing import pack_documents
from flowguard.llm.quality import QualityModel
from flowguard.llm.sharding import assign_shards, shard_for_key
from flowguard.llm.token_counts import with_token_counts
from flowguard.llm.tokenizer_files import tokenizer_path
from flowguard.llm.vector_search import VectorIndex
from flowguard.runtime import ensure_min_partitions
from flowguard.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512
NUM_SHARDS = 8
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20
JUNK, TOXIC, CLEAN = range(3)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        _read_documents(spark, folder),
        tokenizer_path(WORD_VOCABULARY),
        END_OF_DOCUMENT_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = with_main_text(ensure_min_partitions(read_table(spark, folder, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    counts_df = with_token_counts(
        _read_documents(spark, folder), tokenizer_path(BYTE_VOCABULARY)
    )
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it passes the quality filter."""
    scored_df = fit_quality_model(spark, folder).rate(
        _read_documents(spark, folder), CLEAN
    )
    return scored_df.select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        (scored_df.tail_probability >= 0.5).alias("keep"),
    )


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a quality model on the labelled documents in ``folder``."""
    return QualityModel.fit(
        read_table(spark, folder, "documents"),
        labels_to_grades(read_table(spark, folder, "labels")),
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to one of three grades: junk, readable but toxic, or clean."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 1, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using Jaccard similarity >= 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, folder), width=4, threshold=0.85
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training for evaluation."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    model = LanguageModel.fit(read_table(spark, folder, "documents").filter(~held_out))
    return model.identify(_read_documents(spark, folder)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after resharding to nine."""
    size = (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    documents = read_table(spark, folder, "documents")
    manifest = documents.select(
        "doc_id",
        size,
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest, "doc_id", NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find its 20 approximate nearest neighbours.

    Neighbours are ranked by inner product and exclude the query embedding itself.
    """
    embeddings = read_table(spark, folder, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NUM_NEIGHBOURS
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(BYTE_VOCABULARY)
    summary_columns = {
        "n_tokens": F.size("ids").cast("bigint"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), ","), 256
        ),
    }
    decoded_df = bpe.decode(
        bpe.encode(_read_documents(spark, folder), tokenizer_file).withColumns(
            summary_columns
        ),
        tokenizer_file,
    )
    return decoded_df.select(
        "doc_id", *summary_columns, F.sha2("text", 256).alias("decoded_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after normalising whitespace."""
    return find_exact_duplicates(_read_documents(spark, folder))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, folder, "documents"))
