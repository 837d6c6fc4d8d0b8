"""Column names, feature groups and valid value ranges for computer records."""

import sys
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS = "hours_used_per_day"
COST = "cost"
USER_AGE = "user_age"
USAGE = "primary_usage"
BRAND = "brand"
COMPUTER_AGE = "computer_age_months"
TARGET = "needs_replacement"

# Feature order expected by the models.
FEATURES = (HOURS, COST, USER_AGE, USAGE, BRAND, COMPUTER_AGE)
CODED_FEATURES = (USAGE, BRAND)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CODED_FEATURES)
CATEGORICAL_COLUMNS = (*CODED_FEATURES, TARGET)
DATA_COLUMNS = (*FEATURES, TARGET)

REFERENCE_COHORT = "reference"
CURRENT_COHORT = "current"

FOREST = "RandomForest"
BOOSTED_TREES = "BoostedTrees"

DECISION_THRESHOLD = 0.5
SEED = 42


@dataclass(frozen=True)
class Range:
    """An inclusive range of finite numbers, optionally restricted to integers."""

    low: float
    high: float = sys.float_info.max
    whole: bool = False

    def holds(self, value: Column) -> Column:
        """Return whether the value is in range; false for null, NaN and infinite values."""
        in_range = value.between(self.low, self.high)
        if self.whole:
            in_range = in_range & (value == F.rint(value))
        return F.coalesce(in_range, F.lit(False))

    def clamp(self, value: Column) -> Column:
        """Clamp a non-missing value to the range bounds."""
        return F.least(F.lit(self.high), F.greatest(F.lit(self.low), value))


# Valid ranges for labelled records.
TRAINING_RANGES = {
    HOURS: Range(1.0, 24.0),
    COST: Range(5000.0, 50000.0),
    USER_AGE: Range(8.0, 65.0),
    USAGE: Range(1, 4, whole=True),
    BRAND: Range(1, 5, whole=True),
    COMPUTER_AGE: Range(1.0, 60.0),
    TARGET: Range(0, 1, whole=True),
}

# Wider ranges accepted at scoring time.
SERVING_RANGES = {
    HOURS: Range(0.0, 24.0),
    COST: Range(0.0),
    USER_AGE: Range(0.0, 120.0),
    USAGE: Range(1, 4, whole=True),
    BRAND: Range(1, 5, whole=True),
    COMPUTER_AGE: Range(0.0),
}
