"""Synthetic cohorts with known drift, used to augment a dataset and validate the drift monitors."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.functions.draws import standard_normal, uniform, uniform_index
from fleetwear.functions.risk import risk
from fleetwear.functions.rounding import round_exact
from fleetwear.functions.values import all_of
from fleetwear.operators.drift import mean_shifts, paired_samples
from fleetwear.schema import (
    CODED_FEATURES,
    COMPUTER_AGE,
    COST,
    HOURS,
    NUMERIC_FEATURES,
    SEED,
    TARGET,
    TRAINING_RANGES,
    USER_AGE,
)
from fleetwear.sources.tables import create_id_range


class Normal(NamedTuple):
    mean: float
    deviation: float
    decimals: int


# A cohort with higher usage hours and lower cost than the original records.
DRIFTED_COHORT = {
    HOURS: Normal(14.8, 6.2, decimals=8),
    COST: Normal(30500.0, 9200.0, decimals=5),
    USER_AGE: Normal(36.637, 16.56, decimals=8),
    COMPUTER_AGE: Normal(29.654, 16.862, decimals=7),
}

# Mean shifts of DRIFTED_COHORT relative to the original records.
KNOWN_SHIFTS = {HOURS: 2.15, COST: -3289.0}


def generate_synthetic_cohort(
    spark: SparkSession,
    num_rows: int,
    distributions: Mapping[str, Normal] = DRIFTED_COHORT,
    seed: int = SEED,
) -> DataFrame:
    """Generate records with clamped normal features, uniform category codes and a label from the risk rule."""
    numeric_cols = {
        name: TRAINING_RANGES[name].clamp(
            dist.mean + dist.deviation * standard_normal(name, "id", seed=seed)
        )
        for name, dist in distributions.items()
    }
    ranges = {name: TRAINING_RANGES[name] for name in CODED_FEATURES}
    categorical_cols = {
        name: bounds.low
        + uniform_index(name, bounds.high - bounds.low + 1, "id", seed=seed)
        for name, bounds in ranges.items()
    }
    return (
        create_id_range(spark, num_rows)
        .withColumns(numeric_cols | categorical_cols)
        .withColumns(
            {
                name: round_exact(F.col(name), dist.decimals)
                for name, dist in distributions.items()
            }
        )
        .withColumn(TARGET, (uniform(TARGET, "id", seed=seed) < risk()).cast("int"))
        .drop("id")
    )


def shift_features(df: DataFrame, shifts: Mapping[str, float]) -> DataFrame:
    """Add a constant to each feature in ``shifts`` and clamp the result to its training range."""
    return df.withColumns(
        {
            name: TRAINING_RANGES[name].clamp(F.col(name) + shift)
            for name, shift in shifts.items()
        }
    )


def run_drift_self_check(
    df: DataFrame, shifts: Mapping[str, float] = KNOWN_SHIFTS
) -> DataFrame:
    """Compare the in-range records with a shifted copy; exactly the shifted features should be flagged."""
    baseline = df.filter(
        all_of(TRAINING_RANGES[name].holds(F.col(name)) for name in NUMERIC_FEATURES)
    )
    is_injected = F.col("column_name").isin(*shifts)
    return (
        mean_shifts(
            paired_samples(baseline, shift_features(baseline, shifts), NUMERIC_FEATURES)
        )
        .filter("n_reference > 0")
        .select(
            "column_name",
            F.col("n_reference").alias("n"),
            is_injected.alias("injected"),
            F.col("shift").alias("realised_shift"),
            "statistic",
            "detected",
            (F.col("detected") == is_injected).alias("passed"),
        )
    )
