"""Apply deduplication decisions to documents, including those with duplicate or null ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.llm.execution import stored
from flowguard.operators.ranking import top_n_per_group
from flowguard.runtime import broadcast_if_small, run_with_metrics


def row_key() -> Column:
    """Build the key that identifies and sorts documents: by ``doc_id`` (nulls last), then by text hash."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    )


def doc_id_from_key(key_col: str) -> Column:
    return F.when(~F.col(key_col).unnamed, F.col(key_col).id)


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the deduplicated documents with all their columns.

    ``decisions`` must cover every row in a duplicate group, with its ``key`` and ``first``, the key of the
    group's canonical row. If several rows share the canonical key, the one whose columns sort first is kept.
    """
    key_stats_df = decisions.groupBy("key").agg(
        F.count("*").alias("rows"), F.bool_or(F.expr("key = first")).alias("wins")
    )
    duplicate_keys_df = key_stats_df.filter("NOT wins OR rows > 1").select(
        "key.*", "wins"
    )
    duplicate_keys_df, metrics = run_with_metrics(
        duplicate_keys_df, stored, repeated=F.count_if("wins")
    )

    keyed_df = documents.select(
        F.struct("*").alias("row"), row_key().alias("key")
    ).select("row", "key.*")
    join_keys = ["unnamed", "id", "text_hash"]
    unique_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df, metrics["rows"]), join_keys, "left_anti"
    ).select("row.*")
    if not metrics["repeated"]:
        return unique_df
    tied_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df.filter("wins"), metrics["repeated"]),
        join_keys,
        "left_semi",
    )
    return unique_df.union(
        top_n_per_group(
            tied_df, "rank", join_keys, [F.col("row").cast("string")], 1
        ).select("row.*")
    )
