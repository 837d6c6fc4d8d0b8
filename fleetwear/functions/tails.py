"""Tail probabilities for the drift tests. Spark has no built-in error function or gamma function."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANCE = 0.05

_MIN_P_VALUE = 1e-12
_NUM_TERMS = 80
_ERFC_SERIES_CUTOFF = 2.0
_KOLMOGOROV_LOWER_CUTOFF = 0.2


def _descending_term_indices() -> Column:
    return F.sequence(F.lit(_NUM_TERMS), F.lit(1))


def _clamp_p_value(p_value: Column) -> Column:
    return (
        F.when(p_value < _MIN_P_VALUE, 0.0).when(p_value > 1.0, 1.0).otherwise(p_value)
    )


def erfc(x: Column) -> Column:
    """Compute the complementary error function for ``x >= 0``: a series near 0, a continued fraction elsewhere."""
    density = F.exp(-x * x) / math.sqrt(math.pi)
    series = F.aggregate(
        _descending_term_indices(),
        F.lit(1.0),
        lambda acc, n: 1.0 + acc * x * x / (n + 0.5),
    )
    fraction = F.aggregate(
        _descending_term_indices(), x, lambda acc, n: x + n / (2.0 * acc)
    )
    return F.when(x < _ERFC_SERIES_CUTOFF, 1.0 - 2.0 * x * density * series).otherwise(
        density / fraction
    )


def normal_two_sided_p_value(z: Column) -> Column:
    """Compute the two-sided p-value of ``z`` under the standard normal distribution."""
    return _clamp_p_value(erfc(F.abs(z) / math.sqrt(2.0)))


def chi_squared_sf(statistic: Column, dof: Column) -> Column:
    """Compute the chi-squared survival function (upper tail) for integer degrees of freedom.

    The series has one term per two degrees of freedom. Terms are computed in log space so that
    underflow in early terms does not propagate to later ones.
    """
    half_stat = statistic / 2.0
    is_odd = dof % 2 == 1
    first_power = F.when(is_odd, 0.5).otherwise(0.0)
    initial = F.struct(
        F.when(is_odd, erfc(F.sqrt(half_stat))).otherwise(0.0).alias("tail"),
        (
            F.when(is_odd, F.log(half_stat) / 2 - math.lgamma(1.5)).otherwise(0.0)
            - half_stat
        ).alias("log_term"),
    )

    def add_term(acc: Column, n: Column) -> Column:
        return F.struct(
            (acc["tail"] + F.exp(acc["log_term"])).alias("tail"),
            (acc["log_term"] + F.log(half_stat / (first_power + n))).alias("log_term"),
        )

    term_indices = F.array_remove(F.sequence(F.lit(0), F.floor(dof / 2)), 0)
    tail = F.aggregate(
        term_indices, initial, add_term, lambda acc: _clamp_p_value(acc["tail"])
    )
    return F.when(statistic <= 0.0, 1.0).otherwise(tail)


def kolmogorov_sf(scaled_statistic: Column) -> Column:
    """Compute the survival function of the Kolmogorov distribution, the limit of the scaled KS statistic."""
    tail = F.aggregate(
        _descending_term_indices(),
        F.lit(0.0),
        lambda acc, k: F.exp(-2.0 * F.pow(k * scaled_statistic, 2)) - acc,
        lambda alternating_sum: _clamp_p_value(2.0 * alternating_sum),
    )
    return F.when(scaled_statistic < _KOLMOGOROV_LOWER_CUTOFF, 1.0).otherwise(tail)


def is_significant(p_value: Column) -> Column:
    """Check whether the p-value is significant at the 5% level; false if it is null."""
    return F.coalesce(p_value < SIGNIFICANCE, F.lit(False))
