"""Reshape tables to long format so that one aggregation covers all columns in a single scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.functions.values import finite_or_null, is_finite
from fleetwear.session import checkpoint
from fleetwear.sources.tables import create_local_dataframe


def unpivot_values(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    *,
    partitioned: bool = False
) -> DataFrame:
    """Unpivot to one row per cell, with ``id_columns``, ``column_name`` and ``value`` cast to double.

    Set ``partitioned`` if the input is partitioned by id columns. This uses ``stack`` instead,
    because Spark loses track of the partitioning after ``unpivot``.
    """
    numeric_df = df.select(
        *id_columns, *(F.col(name).cast("double") for name in columns)
    )
    if partitioned:
        stack_args = (expr for name in columns for expr in (F.lit(name), F.col(name)))
        return numeric_df.select(
            *id_columns,
            F.stack(F.lit(len(columns)), *stack_args).alias("column_name", "value"),
        )
    return numeric_df.unpivot(list(id_columns), list(columns), "column_name", "value")


def unpivot_finite_values(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    *,
    partitioned: bool = False
) -> DataFrame:
    """Apply :func:`unpivot_values` and drop null, NaN and infinite values."""
    return unpivot_values(df, columns, id_columns, partitioned=partitioned).filter(
        is_finite("value")
    )


def aggregate_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    build_aggregates: Callable[[str, Column], dict[str, Column]],
) -> DataFrame:
    """Return one row per group and column, with the aggregates from ``build_aggregates(name, value)``.

    Non-finite values are treated as null. Columns are aggregated in wide format, and only the result is unpivoted.
    """
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                expr.alias(alias)
                for alias, expr in build_aggregates(name, F.col(name)).items()
            ),
        )
        for name in columns
    ]
    finite_df = df.withColumns({name: finite_or_null(name) for name in columns})
    return (
        finite_df.groupBy(*keys)
        .agg(F.array(*column_structs).alias("figures"))
        .select(*keys, F.inline("figures"))
    )


def fill_missing_column_stats(
    stats: DataFrame, columns: Sequence[str], count_columns: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each column missing from ``stats``, with 0 in ``count_columns`` and nulls elsewhere."""
    column_names = create_local_dataframe(
        stats.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names.join(F.broadcast(stats), "column_name", "left").fillna(
        0, list(count_columns)
    )


def with_column_totals(counts: DataFrame, **totals: Column) -> DataFrame:
    """Add per-``column_name`` aggregates to each row. The broadcast side has only one row per column.

    ``counts`` is used twice, so it is checkpointed to avoid rescanning the source table.
    """
    counts = checkpoint(counts)
    column_totals = counts.groupBy("column_name").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return counts.join(F.broadcast(column_totals), "column_name")
