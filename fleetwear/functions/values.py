"""Row-level predicates and scalar column helpers."""

import operator
import sys
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwear.schema import DECISION_THRESHOLD, FEATURES, TARGET, Range

# A decimal number with optional sign and exponent. Possessive quantifiers prevent backtracking.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap expensive columns in a generator so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, but Spark cannot push
    a filter below the generator that produces its input.
    """
    return F.inline_outer(F.array(F.struct(*columns)))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, null for null. Uses a range check to allow predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def has_features(features: Iterable[str] = FEATURES) -> Column:
    """Check that every feature is finite, so the row can be scored."""
    return all_of(is_finite(name) for name in features)


def has_label() -> Column:
    """Check that the target is 0 or 1."""
    return F.col(TARGET).isin(0, 1)


def has_probability() -> Column:
    """Check that ``probability`` is in [0, 1]."""
    return F.col("probability").between(0.0, 1.0)


def is_flagged(
    probability: Column | str = "probability", threshold: float = DECISION_THRESHOLD
) -> Column:
    """Check whether the unrounded probability is at or above the replacement threshold."""
    return as_column(probability) >= threshold


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the harmonic mean of precision and recall from confusion matrix counts."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def out_of_range_columns(ranges: Mapping[str, Range]) -> Column:
    """Return the comma-separated names of the columns that are null or out of range."""
    return F.concat_ws(
        ",",
        *(F.when(~bounds.holds(F.col(name)), name) for name, bounds in ranges.items())
    )
