"""Hash-based pseudo-random numbers that are deterministic across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

# Default seed for all splits and samples.
DEFAULT_SEED = 5043

_FRACTION_BITS = 52


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), determined only by ``seed`` and ``key_cols``."""
    row_hash = xxhash64(lit(seed).cast("bigint"), *key_cols)
    return (
        shiftrightunsigned(row_hash, 64 - _FRACTION_BITS) + 0.5
    ) / 2.0**_FRACTION_BITS
