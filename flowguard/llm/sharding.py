"""Stable sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A row's shard depends only on its key and the number of shards. There is no hash ring to store, and
resharding from n to n + 1 shards moves 1 / (n + 1) of the rows, all of them to the new shard.
"""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.parsing import quoted
from flowguard.operators.ranking import with_row_numbers
from flowguard.runtime import checkpoint

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = (1 << 32) - 1
# A key needs about ln(num_shards) jumps. Exceeding this limit raises an error, but the probability is below 1e-30.
_MAX_JUMPS = 96


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, matching the published jump consistent hash algorithm."""
    if not 1 <= num_shards < 1 << 31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def advance_state(state: Column, _: Column) -> Column:
        high, low = _next_random(state.high, state.low)
        target = (
            (state.target + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        ).cast("bigint")
        return F.when(
            state.target < num_shards, make_state(high, low, state.target, target)
        ).otherwise(state)

    def extract_shard(state: Column) -> Column:
        return (
            F.when(state.target < num_shards, F.raise_error("A key is still jumping."))
            .otherwise(state.shard)
            .cast("int")
        )

    zero = F.lit(0).cast("bigint")
    key = key.cast("bigint")
    initial_state = make_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    return F.aggregate(
        F.array_repeat(zero, min(num_shards, _MAX_JUMPS)),
        initial_state,
        advance_state,
        extract_shard,
    )


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys with the same string form (e.g. int and bigint) share a shard."""
    return jump_hash(_key_hash(key), num_shards)


def assign_shards(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based, gapless position in a deterministic shuffle of its shard.

    Rows with equal keys, including null, share a shard and get consecutive slots in an order determined by their
    content; duplicate rows each get their own slot. Existing ``shard`` and ``slot`` columns are replaced, and all
    others are preserved. Row numbers are computed in slices, so no shard or hot key is processed by a single task.
    """
    data_columns = map(quoted, df.drop("shard", "slot").columns)
    hashed_df = df.select(
        F.struct(*data_columns).alias("row"), _key_hash(key).alias("key_hash")
    )
    sort_columns = {
        "shard": jump_hash(F.col("key_hash"), num_shards),
        "content": F.xxhash64(F.col("row").cast("string")),
        "copy": F.monotonically_increasing_id(),
    }
    sharded_df = checkpoint(hashed_df.withColumns(sort_columns))
    numbered_df = with_row_numbers(
        sharded_df, "number", ["shard"], ["key_hash", "content", "copy"], sys.maxsize
    )
    return numbered_df.select("row.*", "shard", (F.col("number") - 1).alias("slot"))


def write_shards(df: DataFrame, key: str, num_shards: int, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each partition's keys in slot order."""
    sort_columns = [F.col("shard"), _key_hash(key)]
    sharded_df = df.withColumn("shard", shard_for_key(key, num_shards))
    sharded_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    ).write.partitionBy("shard").parquet(path)


def find_reassigned_rows(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when shards are added, with their old ``shard`` and new ``grown_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.filter(F.col("shard") != F.col("grown_shard"))


def _key_hash(key: Column | str) -> Column:
    return F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * _MULTIPLIER + 1`` modulo 2^64 in 32-bit halves, because Spark's ANSI mode raises on overflow."""
    # A negative low factor keeps every product within the signed 64-bit range.
    high_factor = (_MULTIPLIER >> 32) + 1
    low_factor = (_MULTIPLIER & _LOW_32_MASK) - (1 << 32)
    product = low * low_factor + 1
    cross_terms = (high * low_factor).bitwiseAND(_LOW_32_MASK) + (
        low * high_factor
    ).bitwiseAND(_LOW_32_MASK)
    return (cross_terms + F.shiftright(product, 32)).bitwiseAND(
        _LOW_32_MASK
    ), product.bitwiseAND(_LOW_32_MASK)
