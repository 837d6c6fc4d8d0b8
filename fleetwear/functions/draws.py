"""Deterministic pseudorandom values derived from a row's key.

``rand()`` can return different values after repartitioning or a task retry. These functions
hash the key with a seed and a salt instead, so results are reproducible under any partitioning
and different salts give independent values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwear.schema import SEED

_FRACTION_BITS = 52


def random_key(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit hash. Distinct values of a single bigint key never collide."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *key_cols)


def uniform(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(
        random_key(salt, *key_cols, seed=seed), 64 - _FRACTION_BITS
    )
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def uniform_index(
    salt: str, size: Column | int, *key_cols: Column | str, seed: int = SEED
) -> Column:
    """Sample an integer uniformly from 0 to ``size - 1``."""
    return F.pmod(random_key(salt, *key_cols, seed=seed), F.lit(size)).cast("int")


def standard_normal(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(f"{salt}/radius", *key_cols, seed=seed)))
    return radius * F.cos(math.tau * uniform(f"{salt}/angle", *key_cols, seed=seed))
