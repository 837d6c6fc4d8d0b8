"""Feature standardisation to zero mean and unit population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.functions.values import finite_or_null, has_features, has_label
from fleetwear.operators.columns import aggregate_columns
from fleetwear.schema import FEATURES


def is_trainable() -> Column:
    """Return whether the row has all features and a label. Never null."""
    return F.coalesce(has_features() & has_label(), F.lit(False))


def filter_trainable(computers: DataFrame) -> DataFrame:
    """Keep the rows that have all features and a label."""
    return computers.filter(has_features() & has_label())


def compute_scaler_stats(
    df: DataFrame, by: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the mean and scale of each feature per group. Constant features get scale 1."""

    def build_aggregates(name: str, value: Column) -> dict[str, Column]:
        is_constant = F.min(value) == F.max(value)
        return {
            "feature_index": F.lit(features.index(name)),
            "n": F.count(value),
            "mean": F.when(is_constant, F.min(value)).otherwise(F.avg(value)),
            "scale": F.when(is_constant | (F.stddev_pop(value) == 0), 1.0).otherwise(
                F.stddev_pop(value)
            ),
        }

    return aggregate_columns(df, by, features, build_aggregates)


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler. Its statistics are inlined in the plan as literals, so applying it needs no join."""

    means: dict[str, float | None]
    scales: dict[str, float | None]
    fitted_rows: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> Self:
        """Fit in one pass. On empty input, means and scales are None and every scaled value is null."""
        stats = compute_scaler_stats(df, features=features).collect()
        means, scales = (
            {row.column_name: row[field] for row in stats}
            for field in ("mean", "scale")
        )
        return cls(means, scales, max(row.n for row in stats))

    def scaled(self, name: str) -> Column:
        """Return the standardised feature, or null where it is missing or not finite."""
        return (
            finite_or_null(name) - F.lit(self.means[name]).cast("double")
        ) / self.scales[name]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace every feature with its standardised value."""
        return df.withColumns({name: self.scaled(name) for name in self.means})
