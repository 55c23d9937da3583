"""Safe division, row fingerprints and pseudorandom values that are deterministic across task retries."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash a row's keys to a deterministic pseudorandom 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Scale :func:`draw` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(draw(seed, salt, *keys), 11) / float(1 << 53)


def fingerprint_columns(names: Iterable[str]) -> dict[str, Column]:
    """Return a 128-bit hash of the named columns as two columns, to shuffle in place of a wide row.

    Spark's hash skips nulls, so each value is hashed along with a null indicator.
    """
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in names)
    return {
        col_name: F.expr(f"xxhash64('{col_name}', {hash_args})")
        for col_name in ("fingerprint_high", "fingerprint_low")
    }
