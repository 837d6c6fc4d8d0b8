"""Exact per-group quantiles computed from value counts, without collecting a group's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.operators.ordered import Scan, group_sum, running_sum, scan_groups


def add_cumulative_counts(
    value_counts: DataFrame, keys: Sequence[str], **extra_scans: Scan
) -> DataFrame:
    """Prepare a table with each distinct ``value`` and its count ``n`` for :func:`exact_quantile`.

    Adds ``n_through``, the cumulative count up to and including each value, and ``n_present``, the
    group's total count. Both exclude null values.
    """
    non_null_count = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    scans = {
        "n_through": running_sum(non_null_count),
        "n_present": group_sum(non_null_count),
    }
    return scan_groups(value_counts, keys, ["value"], scans | extra_scans)


def exact_quantile(probability: float) -> Column:
    """Aggregate ranked values into a quantile, interpolating linearly between the two nearest values."""
    rank = probability * (F.col("n_present") - 1)
    lower, upper = (
        F.min(F.when(F.col("n_through") > index, F.col("value")))
        for index in (F.floor(rank), F.ceil(rank))
    )
    return lower + F.max(rank - F.floor(rank)) * (upper - lower)
