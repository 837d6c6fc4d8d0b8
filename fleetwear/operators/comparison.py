"""Compare the ROC-AUC of two models on the same computers using DeLong's test.

A computer's placement value is the fraction of the opposite class that a model ranks correctly against it.
Placements are derived from cumulative counts over the scores, which avoids a pairwise join and lets a run
with a large test fold be distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.functions.tails import normal_two_sided_p_value
from fleetwear.operators.joins import skew_aware_join
from fleetwear.operators.metrics import threshold_sweep
from fleetwear.schema import BOOSTED_TREES, FOREST, TARGET
from fleetwear.session import checkpoint

_MODEL_KINDS = {"forest": FOREST, "boosted": BOOSTED_TREES}
_PAIR_KEYS = ["forest_run_id", "boosted_run_id"]
_EPSILON = 1e-12


def paired_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Pair the scores of forest and boosted runs by joining on cycle, computer and label."""

    def get_model_scores(model: str) -> DataFrame:
        model_runs = runs.filter(F.col("model_name") == _MODEL_KINDS[model]).select(
            "run_id", "cycle_id"
        )
        return scores.join(model_runs, "run_id").withColumnsRenamed(
            {"run_id": f"{model}_run_id", "probability": model}
        )

    return get_model_scores("forest").join(
        get_model_scores("boosted"), ["cycle_id", "computer_id", TARGET]
    )


def compare_candidates(paired_df: DataFrame) -> DataFrame:
    """Compute both models' average precision and ROC-AUC from :func:`paired_scores`, and test the AUC difference.

    Run pairs with fewer than two computers in either class are dropped because their variance is undefined.
    """
    placements = checkpoint(paired_df)
    model_scores = placements.unpivot(
        [*_PAIR_KEYS, TARGET], list(_MODEL_KINDS), "side", "probability"
    )
    sweep_df = checkpoint(threshold_sweep(model_scores, [*_PAIR_KEYS, "side"]))
    is_positive = F.col(TARGET) == 1
    # Ties count as half, so double the counts to keep them integers and make equal placements compare exactly.
    scaled_placement = F.when(
        is_positive, F.expr("2 * (all_neg - fp) + neg")
    ).otherwise(F.expr("2 * tp - pos"))
    for model in _MODEL_KINDS:
        model_sweep_df = sweep_df.filter(F.col("side") == model).withColumnRenamed(
            "probability", model
        )
        placements = skew_aware_join(
            placements, model_sweep_df, [*_PAIR_KEYS, model]
        ).select(
            *placements.columns,
            scaled_placement.alias(f"{model}_halves"),
            F.expr("tp / (tp + fp)").alias(f"{model}_precision"),
        )

    positives = F.count_if(is_positive)
    negatives = F.count_if(~is_positive)
    diff = F.col("boosted_halves") - F.col("forest_halves")
    scale = 2.0 * positives * negatives
    scaled_variance = positives * F.var_samp(
        F.when(is_positive, diff)
    ) + negatives * F.var_samp(F.when(~is_positive, diff))
    std_error = F.try_divide(F.sqrt(scaled_variance), scale)
    pair_metrics = placements.groupBy("cycle_id", *_PAIR_KEYS).agg(
        F.count("*").alias("n"),
        *(
            F.avg(F.when(is_positive, F.col(f"{model}_precision"))).alias(f"{model}_ap")
            for model in _MODEL_KINDS
        ),
        *(
            F.try_divide(
                F.avg(F.when(is_positive, F.col(f"{model}_halves"))), 2 * negatives
            ).alias(f"{model}_auc")
            for model in _MODEL_KINDS
        ),
        F.when(std_error < _EPSILON, 0.0).otherwise(std_error).alias("std_error"),
    )
    z = F.try_divide(F.col("boosted_auc") - F.col("forest_auc"), "std_error")
    return pair_metrics.filter(F.isnotnull("std_error")).withColumn(
        "p_value", normal_two_sided_p_value(z)
    )
