"""Bootstrap confidence intervals for ROC-AUC, average precision and F1.

Resampling rows with replacement is a multinomial draw, which can be done in two stages:
first allocate the draws across blocks of the ranking, then sample within each block.
Blocks can therefore be resampled in parallel, without replicating rows for each resample.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.functions.draws import random_key
from fleetwear.functions.values import f1_score, is_flagged
from fleetwear.operators.metrics import METRICS, summarise_metrics, threshold_sweep
from fleetwear.schema import SEED
from fleetwear.session import checkpoint, get_shuffle_partitions

_MAX_BLOCKS_PER_GROUP = 4096
_PARTIAL_SUMS = ("positives", "negatives", "ordered_pairs", "precision_sum", "tp", "fp")


def bootstrap_intervals(
    scored_df: DataFrame,
    keys: Sequence[str],
    *,
    resamples: int = 250,
    confidence: float = 0.95,
    seed: int = SEED,
    block_positives: int = 4096,
) -> DataFrame:
    """Return each metric's exact point estimate and percentile interval for every group with both classes.

    Resamples that lack a class are skipped. ``block_positives`` is the minimum block size, measured
    in positives; the size is increased as needed to limit each group to 4,096 blocks.
    """
    keys = list(keys)
    sweep_df = checkpoint(
        threshold_sweep(scored_df, keys).where("all_pos > 0 and all_neg > 0")
    )
    partial_sums = _resample(
        _build_blocks(sweep_df, keys, block_positives), keys, resamples, seed
    )
    positives, tp = F.col("positives"), F.col("tp")
    metric_exprs = {
        "roc_auc": F.least(
            F.col("ordered_pairs") / (positives * F.col("negatives")), F.lit(1.0)
        ),
        "avg_precision": F.least(F.col("precision_sum") / positives, F.lit(1.0)),
        "f1": f1_score(tp, F.col("fp"), positives - tp),
    }
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    intervals = (
        partial_sums.groupBy(*keys, "resample")
        .agg(*(F.sum(name).alias(name) for name in _PARTIAL_SUMS))
        .where("positives > 0 and negatives > 0")
        .groupBy(*keys)
        .agg(
            *(
                F.percentile(metric_exprs[name], quantiles).alias(f"{name}_ends")
                for name in METRICS
            )
        )
    )
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).alias("estimate"),
            F.col(f"{name}_ends")[0].alias("ci_low"),
            F.col(f"{name}_ends")[1].alias("ci_high"),
        )
        for name in METRICS
    ]
    return (
        summarise_metrics(sweep_df, keys)
        .join(intervals, keys, "left")
        .select(*keys, F.inline(F.array(*metric_structs)))
    )


def _build_blocks(
    sweep_df: DataFrame, keys: list[str], block_positives: int
) -> DataFrame:
    """Compress each ranking into steps, and group consecutive steps into blocks.

    Negatives between two positives are interchangeable for every metric, provided they are on the
    same side of the decision threshold. A step is therefore a run of negatives (``above``), the
    positives at the next score (``pos``) and the negatives tied with them (``level``).
    """
    pos, neg = F.col("pos"), F.col("neg")
    positives_ahead = F.col("tp") - pos
    block_size = F.greatest(
        F.lit(block_positives), F.floor(F.col("all_pos") / _MAX_BLOCKS_PER_GROUP) + 1
    )
    steps = sweep_df.groupBy(
        *keys,
        F.floor(positives_ahead / block_size).alias("block"),
        (F.col("all_pos") < block_size).alias("is_only_block"),
        positives_ahead.alias("positives_ahead"),
        (~is_flagged()).alias("is_cleared"),
    ).agg(
        F.sum(F.when(pos == 0, neg).otherwise(0)).alias("above"),
        F.sum(pos).alias("pos"),
        F.sum(F.when(pos > 0, neg).otherwise(0)).alias("level"),
    )
    step = F.array(
        "positives_ahead", F.col("is_cleared").cast("bigint"), "above", "pos", "level"
    )
    return steps.groupBy(*keys, "block", "is_only_block").agg(
        F.flatten(F.sort_array(F.collect_list(step))).alias("steps"),
        F.sum("pos").alias("positives"),
        F.sum(F.col("above") + F.col("level")).alias("negatives"),
    )


def _resample(
    blocks: DataFrame, keys: list[str], resamples: int, seed: int
) -> DataFrame:
    """Return the partial sums for the metrics, with one row per block and resample."""

    @F.pandas_udf("array<array<bigint>>")
    def allocate_draws_udf(sizes: pd.Series, entropy: pd.Series) -> pd.Series:
        return pd.Series(
            [
                list(_allocate_draws(counts.reshape(-1, 2), resamples, [key]))
                for counts, key in zip(sizes, entropy, strict=True)
            ]
        )

    @F.pandas_udf("array<double>")
    def resample_blocks_udf(batch: pd.DataFrame) -> pd.Series:
        partial_sums = []
        for row in batch.itertuples():
            draws = (
                _allocate_draws(row.sizes[None], resamples, [row.entropy])[0]
                if row.draws is None
                else row.draws
            )
            rng = np.random.default_rng([row.entropy, row.block + 1])
            partial_sums.append(
                _resample_block(
                    row.steps.reshape(-1, 5), draws.reshape(-1, 4), rng
                ).ravel()
            )
        return pd.Series(partial_sums)

    entropy = F.shiftrightunsigned(random_key("bootstrap", *keys, seed=seed), 1).alias(
        "entropy"
    )
    sizes = F.array("positives", "negatives").alias("sizes")
    allocations = (
        blocks.where("not is_only_block")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("block", sizes))).alias("blocks"))
        .select(
            *keys,
            "blocks.block",
            allocate_draws_udf(F.flatten("blocks.sizes"), entropy).alias("draws"),
        )
        .select(*keys, F.inline_outer(F.arrays_zip("block", "draws")))
    )
    # Blocks are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
    partitioned_df = blocks.join(allocations, [*keys, "block"], "left").repartition(
        get_shuffle_partitions(blocks.sparkSession), *keys, "block"
    )
    offset = F.col("resample") * len(_PARTIAL_SUMS)
    return (
        partitioned_df.select(
            *keys,
            resample_blocks_udf(
                F.struct("block", "steps", "draws", sizes, entropy)
            ).alias("sums"),
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))))
        .select(
            *keys,
            "resample",
            *(
                F.get("sums", offset + i).alias(name)
                for i, name in enumerate(_PARTIAL_SUMS)
            ),
        )
    )


def _allocate_draws(
    sizes: np.ndarray, resamples: int, entropy: list[int]
) -> np.ndarray:
    """Allocate each resample's draws across a group's blocks, given their positive and negative counts.

    Returns one row per block with four values per resample: the positives and negatives drawn in
    that block, followed by those drawn in all preceding blocks.
    """
    draws = np.random.default_rng(entropy).multinomial(
        sizes.sum(), sizes.ravel() / sizes.sum(), resamples
    )
    block_draws = draws.reshape(resamples, -1, 2).swapaxes(0, 1)
    return np.concatenate(
        [block_draws, block_draws.cumsum(axis=0) - block_draws], axis=2
    ).reshape(len(sizes), -1)


def _resample_block(
    steps: np.ndarray, draws: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return one row of partial sums per resample. Resamples of large blocks are batched to limit memory use."""
    _, is_predicted_neg, neg_above, pos, neg_tied = steps.T
    negatives = np.concatenate([neg_above, neg_tied])
    partial_sums = []
    for batch in np.array_split(
        draws, min(len(draws), 1 + len(draws) * len(steps) // 2**20)
    ):
        pos_within, neg_within, pos_before, neg_before = batch.T
        sampled_pos = rng.multinomial(pos_within, pos / max(pos.sum(), 1)).astype(float)
        sampled_above, sampled_tied = np.hsplit(
            rng.multinomial(neg_within, negatives / max(negatives.sum(), 1)), 2
        )
        sampled_neg = sampled_above + sampled_tied
        tp = pos_before[:, None] + sampled_pos.cumsum(axis=1)
        fp = neg_before[:, None] + sampled_neg.cumsum(axis=1)
        step_terms = [
            sampled_pos,
            sampled_neg,
            sampled_above * (tp - sampled_pos) + sampled_tied * (tp - sampled_pos / 2),
            sampled_pos * tp / np.maximum(tp + fp, 1),
            sampled_pos * (1 - is_predicted_neg),
            sampled_neg * (1 - is_predicted_neg),
        ]
        partial_sums.append(np.column_stack([term.sum(axis=1) for term in step_terms]))
    return np.concatenate(partial_sums)
