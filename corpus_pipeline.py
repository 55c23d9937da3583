"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The two filters fit their models on the labelled
tables in the input folder. See each stage's operator for how null, empty and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.exact_dedup import drop_exact_duplicates
from flowguard.llm.execution import stored
from flowguard.llm.jaccard_join import drop_near_duplicates
from flowguard.llm.language_id import LanguageModel
from flowguard.llm.packing import pack_documents
from flowguard.llm.queries import (
    CLEAN,
    END_OF_DOCUMENT_ID,
    WORD_VOCABULARY,
    fit_quality_model,
)
from flowguard.llm.tokenizer_files import tokenizer_path
from flowguard.runtime import ensure_min_partitions
from flowguard.session import build_session
from flowguard.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match a corpus language."""
    return LanguageModel.fit(read_table(spark, sf_dir, "documents")).select(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely junk or toxic than clean. Keep all if there are no quality labels."""
    return fit_quality_model(spark, sf_dir).select(docs, CLEAN)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return one row per segment with its token ids and their checksum."""
    segments = pack_documents(docs, tokenizer_path(WORD_VOCABULARY), END_OF_DOCUMENT_ID)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_clean),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output in the shared folder."""
    docs = ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
