"""Heuristic estimate of the probability that a computer needs replacement."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwear.functions.values import finite_or_null
from fleetwear.schema import COST, HOURS, USER_AGE


class UsageBand(NamedTuple):
    name: str
    below_hours: float
    base_rate: float


# Heuristic parameters: a base rate per daily usage band, a factor that decreases with cost, a
# factor that increases with user age, and a cap on the product of the three.
USAGE_BANDS = (
    UsageBand("under_12", 12.0, 0.002),
    UsageBand("12_to_16", 16.0, 0.07),
    UsageBand("16_plus", float("inf"), 0.11),
)
LOWEST_COST, COST_SPAN = 5000.0, 45000.0
FACTOR_AT_LOWEST_COST = 2.0
FACTOR_DROP_OVER_SPAN = 1.8
UPLIFT_FROM_AGE, UPLIFT_PER_YEAR = 40.0, 0.01
RISK_CAP = 0.85


def _band_attribute(field: str) -> Column:
    hours = finite_or_null(HOURS)
    return F.coalesce(
        *(
            F.when(hours < band.below_hours, getattr(band, field))
            for band in USAGE_BANDS
        )
    )


def usage_band() -> Column:
    """Return the name of the row's daily usage band."""
    return _band_attribute("name")


def base_rate() -> Column:
    """Return the base replacement rate for the row's daily usage band."""
    return _band_attribute("base_rate")


def cost_factor() -> Column:
    """Return the cost multiplier for the base rate. Cheaper machines wear out sooner."""
    return (
        FACTOR_AT_LOWEST_COST
        - FACTOR_DROP_OVER_SPAN * (finite_or_null(COST) - LOWEST_COST) / COST_SPAN
    )


def age_factor() -> Column:
    """Return the user age multiplier for the base rate."""
    years_over = finite_or_null(USER_AGE) - UPLIFT_FROM_AGE
    return F.when(years_over <= 0, 1.0).otherwise(1.0 + UPLIFT_PER_YEAR * years_over)


def risk() -> Column:
    """Return the capped product of the three factors, or null if any input is null or non-finite."""
    product = base_rate() * cost_factor() * age_factor()
    return F.when(product > RISK_CAP, RISK_CAP).otherwise(product)
