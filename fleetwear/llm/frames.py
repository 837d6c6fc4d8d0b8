"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.schema import SEED
from fleetwear.session import checkpoint


def row_key(id_column: str, content: Column | str) -> Column:
    """Build a non-null key that sorts by id, nulls last, with a content hash to distinguish rows sharing an id."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(content).alias("content"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(rows, "_fields")
    struct_df = rows.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_results(
    rows: DataFrame,
    key: Column,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    *,
    how: str = "left",
    once: bool = False,
) -> DataFrame:
    """Join ``results_df`` (one row per ``key``) and add the columns ``build_columns`` derives from the matched row.

    Temporary columns never collide with input columns. If ``once`` is set, the output is deduplicated by key.
    """
    key_col = unique_column_name(rows, "_key")
    result_col = unique_column_name(rows, "_found")
    lookup_df = results_df.select(
        F.col("key").alias(key_col),
        F.struct(*results_df.drop("key").columns).alias(result_col),
    )
    joined_df = rows.withColumn(key_col, key).join(lookup_df, key_col, how)
    if once:
        joined_df = joined_df.dropDuplicates([key_col])
    return joined_df.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and delete its upstream shuffle files without waiting for garbage collection."""
    checkpointed_df = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels. Only the sampled ids
    and their labels are broadcast, so no text is shuffled.
    """
    valid_labels_df = checkpoint(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "label")
    )
    num_labelled = valid_labels_df.count()
    if num_labelled > max_rows:
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(num_labelled))
        valid_labels_df = checkpoint(
            valid_labels_df.filter(bucket < 2 * max_rows)
            .orderBy(bucket, "doc_id")
            .limit(max_rows)
        )
    return docs.select("doc_id", "text").join(F.broadcast(valid_labels_df), "doc_id")
