"""Tests for query plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from fleetwear.operators.joins import skew_aware_join
from fleetwear.operators.ordered import add_sorted_array_rank
from fleetwear.plans import drift, preparation, quality, serving
from fleetwear.sources.tables import read_table
from tests.support import configured, get_data_dir, physical_plan

# Lower the AQE thresholds so that kilobytes of test data trigger skew join handling.
SKEW_JOIN_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_skewed_key_is_split_when_joined_with_its_own_aggregate(spark, as_if_large):
    df = spark.range(0, 20_000, 1, 4).selectExpr("id", "if(id % 10 > 0, 0, id) as key")
    with configured(spark, SKEW_JOIN_CONFIG):
        joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in physical_plan(joined_df)


def test_filter_on_array_rank_does_not_duplicate_search_expressions(spark):
    df = spark.range(50).withColumn(
        "evens", F.sequence(F.lit(0), F.col("id") * 20, F.lit(2))
    )
    ranked_df = add_sorted_array_rank(df, "evens", "id", "n", longest=1000).filter(
        "n > 1"
    )
    assert physical_plan(ranked_df).count("evens#") < 40
    assert all(row.n == row.id // 2 + 1 for row in ranked_df.collect())


@pytest.mark.parametrize(
    ("job", "columns", "pushed"),
    [
        (preparation.class_weights, 2, "In(needs_replacement"),
        (quality.rate_by_usage_band, 5, "LessThanOrEqual(cost"),
        (drift.target_drift_z, 3, "In(cohort"),
        (serving.top_risk_computers, 5, "GreaterThanOrEqual(probability"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, job, columns, pushed):
    plan = physical_plan(job(spark, get_data_dir("sf0.001")))
    assert pushed in plan
    assert [
        len(schema.split(","))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [columns]


def test_top_ten_applies_partial_window_group_limit_before_shuffle(spark):
    assert "row_number(), 10, Partial" in physical_plan(
        serving.top_risk_computers(spark, get_data_dir("sf0.001"))
    )
