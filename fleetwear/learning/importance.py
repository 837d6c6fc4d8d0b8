"""Permutation importance: the drop in a model's ROC-AUC when one feature is permuted."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.functions.draws import random_key, uniform_index
from fleetwear.learning.classifiers import Classifier
from fleetwear.operators.metrics import evaluate
from fleetwear.schema import FEATURES, SEED, TARGET
from fleetwear.sources.tables import create_local_dataframe

_ROWS_PER_RING = 1000
_BASELINE = "nothing"


def with_permuted_features(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``donor`` struct with the features of another random row, using each row exactly once.

    Rows are hashed into buckets of about a thousand, and features are cyclically shifted by one row
    within each bucket. This gives a random permutation with one balanced shuffle and no global sort.
    """
    num_buckets = max(1, math.ceil(df.count() / _ROWS_PER_RING))
    window = Window.partitionBy(
        uniform_index("ring", num_buckets, "computer_id", seed=seed)
    ).orderBy(random_key("seat", "computer_id", seed=seed))
    features = F.struct(*FEATURES)
    return df.withColumn(
        "donor",
        F.coalesce(F.lead(features).over(window), F.first(features).over(window)),
    )


def permutation_importance(
    classifier: Classifier, test_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in test ROC-AUC when each feature is permuted, and rank the features by it."""
    permuted_feature = F.col("shuffled")
    variants_df = (
        with_permuted_features(test_df, seed)
        .withColumn("shuffled", F.explode(F.lit([_BASELINE, *FEATURES])))
        .select(
            permuted_feature,
            TARGET,
            *(
                F.when(permuted_feature == name, F.col(f"donor.{name}"))
                .otherwise(F.col(name))
                .alias(name)
                for name in FEATURES
            ),
        )
    )
    auc = dict(
        evaluate(classifier.score(variants_df), ["shuffled"])
        .select(permuted_feature, "roc_auc")
        .collect()
    )
    base_auc = auc.get(_BASELINE)
    importances = {
        name: None if base_auc is None else base_auc - auc[name] for name in FEATURES
    }
    ranked = sorted(FEATURES, key=lambda name: (-(importances[name] or 0.0), name))
    return create_local_dataframe(
        test_df.sparkSession,
        [
            (name, base_auc, importances[name], rank)
            for rank, name in enumerate(ranked, start=1)
        ],
        "column_name string, base_auc double, importance double, importance_rank int",
    )
