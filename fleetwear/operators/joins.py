"""Join DataFrames that have skewed keys to per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a table with one row per key in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small enough. Otherwise it splits
    skewed partitions, but only if both sides come directly from a shuffle, and a table just grouped
    by the join keys is not shuffled again. Adding the key hash as an extra join key forces that shuffle.
    """
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")
