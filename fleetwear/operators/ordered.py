"""Running aggregates over ordered groups that scale to heavily skewed keys.

A window sorts each group in a single task, which fails when one key holds a large part of the
data or key cardinality is low. :func:`scan_groups` gives the same result as the window, but
range-partitions the rows into evenly sized slices, scans each slice in its own task and merges in
the aggregates of the group's preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetwear.functions.values import as_column, pushdown_barrier
from fleetwear.schema import SEED
from fleetwear.session import (
    checkpoint,
    is_small_input,
    get_setting,
    get_shuffle_partitions,
    estimate_source_bytes,
)

MAX_SLICES = 2**16

_SLICES_PER_PARTITION = 4
_SAMPLE_PER_SLICE = 16


@dataclass(frozen=True)
class Scan:
    """An aggregate over a row's group: up to and including the row, or over the whole group."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(
        self, window: WindowSpec, value: Column, through: int = Window.currentRow
    ) -> Column:
        end = Window.unboundedFollowing if self.whole_group else through
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )


def running_sum(value: Column | str) -> Scan:
    """Return a scan for the cumulative sum."""
    return Scan(
        as_column(value),
        F.sum,
        lambda offset, local: F.coalesce(offset + local, offset, local),
    )


def running_max(value: Column | str) -> Scan:
    """Return a scan for the cumulative maximum. Nulls are ignored; structs compare field by field."""
    return Scan(as_column(value), F.max, F.greatest)


def running_count() -> Scan:
    """Return a scan for the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> Scan:
    """Return a scan for the sum over the whole group."""
    return Scan(as_column(value), F.sum, F.coalesce, whole_group=True)


def group_max(value: Column | str) -> Scan:
    """Return a scan for the maximum over the whole group."""
    return Scan(as_column(value), F.max, F.coalesce, whole_group=True)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    scans: Mapping[str, Scan],
    *,
    cheap_to_reread: bool = False,
    split_ties: bool = False,
) -> DataFrame:
    """Add one column per scan, computed within each group of ``keys`` sorted ascending by ``order_by``.

    ``order_by`` must be unique within a group, since tied rows stay in one slice. Large inputs are
    read more than once, so they are checkpointed first unless ``cheap_to_reread`` is set (e.g. for
    a plain table scan).

    With ``split_ties``, tied rows are processed in arbitrary order, so many ties can be spread
    across slices without adding a tie-breaker column to the shuffle.
    """
    columns, order_by = df.columns, [as_column(column) for column in order_by]
    if is_small_input(df):
        return _scan_partitions(df, keys, order_by, scans)
    slice_by = order_by
    if split_ties:
        # Checkpoint so that the generated IDs are stable across passes.
        df, slice_by = checkpoint(
            df.withColumn("_tie", F.monotonically_increasing_id())
        ), [*order_by, F.col("_tie")]
    elif not cheap_to_reread:
        df = checkpoint(df)

    group = F.struct(*keys) if keys else F.lit(0)
    sort_key = F.struct(
        F.xxhash64(group).alias("group_hash"),
        *(c.alias(f"by_{i}") for i, c in enumerate(slice_by)),
    )
    boundaries, num_boundaries = _compute_slice_boundaries(
        df.select(sort_key.alias("position"))
    )
    if not num_boundaries:
        return _scan_partitions(df.select(*columns), keys, order_by, scans)

    # Only groups that contain a boundary span slices, so MAX_SLICES bounds both broadcasts: one row
    # per boundary, and at most two slices per boundary. Other groups skip the search and get slice 0.
    split_groups = boundaries.select(
        F.explode(F.array_distinct("cuts.group_hash")).alias("_cut_group")
    )
    flagged = df.join(
        F.broadcast(split_groups), F.xxhash64(group) == F.col("_cut_group"), "left"
    )
    is_split = F.isnotnull("_cut_group")
    with_boundaries = flagged.withColumns(
        {"_cuts": F.when(is_split, boundaries.scalar()), "_position": sort_key}
    )
    sliced = add_sorted_array_rank(
        with_boundaries, "_cuts", "_position", "_slice", num_boundaries
    )
    offsets = _compute_slice_offsets(
        sliced.filter(is_split).withColumn("_group", group), scans
    )

    # The window's implicit shuffle would also include every computed sort key and value. Set the partition
    # count explicitly, or Spark would coalesce these smaller partitions and sort more rows per task.
    repartitioned = sliced.select(*columns, "_slice").repartition(
        get_shuffle_partitions(df.sparkSession), *keys, "_slice"
    )
    scanned = _scan_partitions(repartitioned, [*keys, "_slice"], order_by, scans)
    joined = scanned.withColumn("_group", group).join(
        F.broadcast(offsets), ["_group", "_slice"], "left"
    )
    return joined.select(
        *columns,
        *(
            scan.merge(F.col(f"_carried_{name}"), F.col(name)).alias(name)
            for name, scan in scans.items()
        ),
    )


def should_split(df: DataFrame, fan_out: int) -> bool:
    """Return whether the input size justifies :func:`split_by_group_size` (``fan_out`` times the tasks and buffers)."""
    return estimate_source_bytes(df) > fan_out * int(
        get_setting(df.sparkSession, "smallInputBytes")
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], fan_out: int
) -> tuple[DataFrame, DataFrame]:
    """Split the input into groups that fit in one slice, partitioned by ``keys``, and larger groups.

    The first result can be aggregated and passed to :func:`scan_small_groups` without another shuffle.
    Groups and partitions are sized assuming each row expands to ``fan_out`` rows. Group sizes are
    estimated from a sample, which only affects which of the two results a group goes to.
    """
    spark, df = df.sparkSession, checkpoint(df)
    key_hash = F.xxhash64(*keys)
    rows_per_slice = max(
        int(get_setting(spark, "sliceRows")) // fan_out, _SAMPLE_PER_SLICE
    )
    sample = df.select(key_hash.alias("_large_group")).sample(
        _SAMPLE_PER_SLICE / rows_per_slice, SEED
    )
    sizes = sample.groupBy("_large_group").count()
    # The limit bounds the broadcast. Any group beyond it has under 1/MAX_SLICES of the rows, one slice's worth.
    largest = (
        sizes.filter(F.col("count") > _SAMPLE_PER_SLICE)
        .orderBy(F.desc("count"))
        .limit(MAX_SLICES)
    )
    large_groups = F.broadcast(checkpoint(largest.select("_large_group")))
    small, large = (
        df.join(large_groups, key_hash == F.col("_large_group"), how)
        for how in ("left_anti", "left_semi")
    )
    return small.repartition(fan_out * get_shuffle_partitions(spark), *keys), large


def scan_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Like :func:`scan_groups`, for groups known to fit in one task. Preserves the input partitioning."""
    return _scan_partitions(df, keys, [as_column(column) for column in order_by], scans)


def add_sorted_array_rank(
    df: DataFrame, array_col: str, value_col: str, output_col: str, longest: int
) -> DataFrame:
    """Add the number of elements in a sorted array column that are less than or equal to the row's value.

    Uses a binary search with one projection per bit of ``longest``, the maximum array length.
    Unlike a higher-order function over the array, this stays in whole-stage codegen.
    """
    ranked = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(longest.bit_length())):
        probe = f"get({array_col}, {output_col} + {2**bit - 1})"
        ranked = ranked.withColumn(
            output_col,
            F.expr(f"{output_col} + if({probe} <= {value_col}, {2**bit}, 0)"),
        )
    return ranked.select(*df.columns, pushdown_barrier(output_col))


def _scan_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: list[Column],
    scans: Mapping[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: scan.over(window, scan.value) for name, scan in scans.items()}
    )


def _compute_slice_boundaries(sort_keys: DataFrame) -> tuple[DataFrame | None, int]:
    """Return a single-row DataFrame with the sorted array of slice start keys, and the array's length.

    Boundaries come from a bounded sample and only affect how work is distributed, never the result.
    They are checkpointed so that retried tasks see the same boundaries.
    """
    spark = sort_keys.sparkSession
    rows_per_slice = max(int(get_setting(spark, "sliceRows")), _SAMPLE_PER_SLICE)
    sample = checkpoint(sort_keys.sample(_SAMPLE_PER_SLICE / rows_per_slice, SEED))
    sample_size = sample.count()
    num_slices = min(
        sample_size // _SAMPLE_PER_SLICE,
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark),
        MAX_SLICES,
    )
    if num_slices < 2:
        return None, 0
    subsample = sample.sample(num_slices * _SAMPLE_PER_SLICE / sample_size, SEED + 1)
    sorted_sample = subsample.agg(
        F.sort_array(F.collect_list("position")).alias("sample")
    )
    boundaries = F.transform(
        F.sequence(F.lit(1), F.lit(num_slices - 1)),
        lambda i: F.get("sample", (F.size("sample") / num_slices * i).cast("int")),
    )
    return checkpoint(sorted_sample.select(boundaries.alias("cuts"))), num_slices - 1


def _compute_slice_offsets(sliced: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
    """For each slice of a group, aggregate the preceding slices (all slices for whole-group scans)."""
    totals = sliced.groupBy("_group", "_slice").agg(
        *(scan.aggregate(scan.value).alias(name) for name, scan in scans.items())
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    return totals.select(
        "_group",
        "_slice",
        *(
            scan.over(window, F.col(name), through=-1).alias(f"_carried_{name}")
            for name, scan in scans.items()
        ),
    )
