"""Mix data sources to target weights with a golden-ratio schedule, using only built-in functions.

Each source's documents are shuffled per epoch and concatenated into a stream of words, which is
split into fixed-size blocks. Slot ``k`` of the mix maps to the point ``k / golden ratio`` modulo one
and takes the next block of the source whose cumulative weight interval contains that point. Any
contiguous range of slots therefore matches the target proportions to within a few blocks.

No source is sorted or ranked in a single task, and the sources table is never collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.llm.frames import join_results, row_key, unique_column_name
from fleetwear.llm.text import WORD_PATTERN
from fleetwear.operators.ordered import (
    group_max,
    group_sum,
    running_count,
    running_sum,
    scan_groups,
)
from fleetwear.schema import SEED
from fleetwear.session import checkpoint, get_shuffle_partitions
from fleetwear.sources.tables import create_id_range

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_RANGES_PER_PARTITION = 4
_MAX_CELL_POINTS = 4096


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a mix of sources.

    ``schedule`` has one row per document segment in a slot: the ``slot``, the document's ``key``,
    ``doc_id`` and ``source``, the zero-based ``epoch``, and the segment's ``first_word`` and ``words``.
    """

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and its sampled words (``taken``)."""
        sampled_words = self.schedule.groupBy("key").agg(F.sum("words").alias("taken"))
        documents = (
            self.sizes.join(self.sources, "origin")
            .join(sampled_words, "key", "left")
            .fillna({"taken": 0})
        )
        return documents.select(
            F.col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch that samples at least half of its words."""
        doc_epochs = self.schedule.groupBy("key", "epoch").agg(
            (2 * F.sum("words") >= F.max("size")).alias("counts")
        )
        selected_epochs = (
            doc_epochs.filter("counts")
            .groupBy("key")
            .agg(F.collect_list("epoch").alias("epochs"))
        )
        epochs_col = unique_column_name(docs, "_epochs")
        selected_docs = join_results(
            docs,
            _document_key(),
            selected_epochs,
            lambda result: {epochs_col: result["epochs"]},
            how="inner",
            once=True,
        )
        return selected_docs.withColumn(epochs_col, F.explode(epochs_col)).drop(
            epochs_col
        )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    *,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = SEED,
) -> Mix:
    """Plan a mix of ``fraction`` times the total word count of ``docs`` (``doc_id``, ``source``, ``text``).

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a list assigned cyclically to the
    sources in name order. Each source is capped at ``max_epochs`` times its size, and the excess is
    redistributed to the others by weight. Each source contributes its target, rounded to a whole
    word. Sources without a positive weight contribute nothing.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0 and are
    never sampled; long texts span multiple blocks. Rows are deduplicated by id, source and text, and
    a null id is treated like any other id. Other columns are not read. Empty input yields an empty
    mix. Ties in the random order are broken by id, so the mix depends on the seed but not on the
    partitioning.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    sizes = checkpoint(
        docs.select(_document_key().alias("key"), source_key, word_count).distinct()
    )
    source_sizes = checkpoint(
        sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    sources = checkpoint(
        _with_blocks(
            _with_targets(_with_weights(source_sizes, weights), fraction, max_epochs),
            block_words,
        )
    )
    schedule = _split_into_blocks(sizes, sources, block_words, seed).join(
        _assign_slots(sources), ["origin", "block"]
    )
    columns = (
        "slot",
        "key",
        F.col("key.id").alias("doc_id"),
        "origin.source",
        "size",
        "epoch",
        "first_word",
        "words",
    )
    return Mix(sizes, sources, schedule.select(*columns))


def _document_key() -> Column:
    return row_key("doc_id", F.struct(F.isnull("source"), "source", "text"))


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
            F.max("weight").alias("weight")
        )
        weighted = sources.join(source_weights, "origin", "left")
    else:
        ranked = scan_groups(
            sources,
            [],
            [F.isnull("origin.source"), "origin"],
            {"place": running_count()},
        )
        weighted = ranked.withColumn(
            "weight", F.array(*map(F.lit, weights))[(F.col("place") - 1) % len(weights)]
        )
    return weighted.select(
        "origin", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight")
    )


def _with_targets(sources: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Compute word targets by water-filling: equal words per unit of weight, up to each source's cap.

    Sources saturate in order of cap-to-weight ratio. Assuming that only the sources before a given
    one are saturated yields a lower bound on the fill level, and the largest of these bounds is exact.
    """
    capped = sources.withColumn(
        "cap",
        F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0),
    )
    aggregations = {
        "caps_so_far": running_sum("cap"),
        "weight_so_far": running_sum("weight"),
        "all_weight": group_sum("weight"),
        "all_words": group_sum("source_size"),
    }
    with_totals = scan_groups(
        capped, [], [F.try_divide("cap", "weight"), "origin"], aggregations
    )
    remaining_words = fraction * F.col("all_words") - (
        F.col("caps_so_far") - F.col("cap")
    )
    fill_level = F.try_divide(
        remaining_words, F.col("all_weight") - F.col("weight_so_far") + F.col("weight")
    )
    with_level = scan_groups(
        with_totals, [], ["origin"], {"level": group_max(fill_level)}
    )
    target = F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))
    return with_level.select("origin", "source_size", target.alias("target"))


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, block count (``blocks``) and cumulative block count (``end_point``)."""
    with_quota = sources.withColumn("quota", F.round("target").cast("long"))
    block_counts = with_quota.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    return scan_groups(
        block_counts, [], ["origin"], {"end_point": running_sum("blocks")}
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a source and a ``block``, which is its rank among that source's slots.

    The golden-ratio step is rounded to an integer coprime with the total number of points. Every
    point is then visited exactly once, so each source gets as many slots as it has blocks.
    """
    spark = sources.sparkSession
    num_slots = sources.agg(F.max("end_point")).first()[0] or 1
    step = next(
        step
        for step in count(round(num_slots * _INVERSE_GOLDEN_RATIO))
        if math.gcd(step, num_slots) == 1
    )
    points = create_id_range(spark, num_slots).select(
        F.col("id").alias("slot"),
        (F.col("id").cast("decimal(19, 0)") * step % num_slots)
        .cast("long")
        .alias("point"),
    )
    # Bin the points into cells to turn the range join on cumulative weights into an equi-join.
    range_width = math.ceil(num_slots / _num_ranges(sources))
    cell_width = min(range_width, _MAX_CELL_POINTS)
    source_cells = sources.filter("blocks > 0").withColumn(
        "cell",
        F.explode(
            F.expr(
                f"sequence((end_point - blocks) div {cell_width}, (end_point - 1) div {cell_width})"
            )
        ),
    )
    assigned_slots = (
        points.withColumn("cell", F.expr(f"point div {cell_width}"))
        .join(source_cells, "cell")
        .filter("point >= end_point - blocks AND point < end_point")
        .select("origin", "slot", F.expr(f"slot div {range_width}").alias("range"))
    )
    return _with_prefix_sum(assigned_slots, ["slot"], F.lit(1), "block")


def _split_into_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document segments in each ``block`` of a source's word stream, up to its quota."""
    doc_epochs = (
        sizes.filter("size > 0")
        .join(
            sources.filter("quota > 0").select("origin", "source_size", "quota"),
            "origin",
        )
        .withColumn(
            "epoch", F.explode(F.expr("sequence(0, int((quota - 1) div source_size))"))
        )
        .withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64("key", "epoch", F.lit(seed)), 1)
        )
        .withColumn(
            "range",
            F.struct(
                "epoch",
                F.expr(f"draw div {(2**63 - 1) // _num_ranges(sizes)}").alias("draws"),
            ),
        )
    )
    return (
        _with_prefix_sum(doc_epochs, ["draw", "key"], F.col("size"), "start")
        .filter("start < quota")
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .withColumn(
            "block",
            F.explode(
                F.expr(
                    f"sequence(start div {block_words}, (stop - 1) div {block_words})"
                )
            ),
        )
        .withColumn("first_word", F.expr(f"greatest(block * {block_words} - start, 0)"))
        .withColumn(
            "words",
            F.expr(f"least(stop, (block + 1) * {block_words}) - start - first_word"),
        )
    )


def _num_ranges(df: DataFrame) -> int:
    return _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _with_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per source, ordered by ``range`` and then ``order_cols``.

    Each window partition holds either the rows of one range or the range totals of one source.
    """

    def exclusive_sum(
        column: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(column).over(window) - column

    range_totals = df.groupBy("origin", "range").agg(F.sum(value).alias("total"))
    range_offsets = range_totals.select(
        "origin",
        "range",
        exclusive_sum(F.col("total"), ["origin"], ["range"]).alias("carried"),
    )
    prefix_sum = F.col("carried") + exclusive_sum(
        value, ["origin", "range"], order_cols
    )
    return (
        df.join(range_offsets, ["origin", "range"])
        .withColumn(output_col, prefix_sum)
        .drop("range", "carried")
    )
