"""Map between the category codes used by models and their human-readable labels.

The label table is joined without a broadcast hint: Spark broadcasts it automatically based on its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.functions.values import all_of
from fleetwear.schema import CODED_FEATURES


def decode(df: DataFrame, category_labels: DataFrame) -> DataFrame:
    """Add ``<feature>_label`` for both coded features, and flag unmatched codes in ``has_unknown_code``."""
    for name in CODED_FEATURES:
        labels = (
            category_labels.filter(F.col("feature") == name)
            .groupBy(F.col("code").try_cast("int").alias(name))
            .agg(F.min("label_text").alias(f"{name}_label"))
        )
        df = df.join(labels, name, "left")
    is_known = all_of(
        F.isnull(name) | F.isnotnull(f"{name}_label") for name in CODED_FEATURES
    )
    return df.withColumn("has_unknown_code", ~is_known)


def encode(df: DataFrame, category_labels: DataFrame) -> DataFrame:
    """Look up the code for each ``<feature>_label`` by exact match, and set ``encoded`` if both were found."""
    for name in CODED_FEATURES:
        codes = category_labels.filter(F.col("feature") == name).select(
            F.col("label_text").alias(f"{name}_label"),
            F.col("code").try_cast("int").alias(name),
        )
        df = df.join(codes, f"{name}_label", "left")
    return df.withColumn(
        "encoded", all_of(F.isnotnull(name) for name in CODED_FEATURES)
    )
