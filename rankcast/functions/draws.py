"""Deterministic, hash-based random sampling.

Each value is a hash of the row's key, so it does not depend on row order, partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from rankcast.functions.sql import column

SEED = 42
RANDOM_BITS = 60


def hash_random_int(key_columns: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Return a uniform integer in ``[0, 2**RANDOM_BITS)``. Different salts give independent values."""
    hashed = xxhash64(lit(salt), lit(seed), *map(column, key_columns))
    return shiftrightunsigned(hashed, 64 - RANDOM_BITS)


def hash_bernoulli(
    key_columns: Sequence[str], probability: float, salt: str, seed: int = SEED
) -> Column:
    """Return true with the given probability, independently for each key."""
    return hash_random_int(key_columns, salt, seed) < int(probability * 2**RANDOM_BITS)
