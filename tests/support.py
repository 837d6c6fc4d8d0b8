"""Shared test helpers for managing input data, querying DuckDB and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwear.definitions import sql_definition
from fleetwear.schema import FEATURES, TARGET
from fleetwear.sources.tables import SCHEMAS

# Force the large-input code paths: treat no input as small and slice every group of more than 16 rows.
LARGE_INPUT_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.fleetwear.smallInputBytes": "-1",
    "spark.fleetwear.sliceRows": "16",
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_table(
    data_dir: Path, name: str, rows: Iterable[dict] | pa.Table, part: str = "part-0"
) -> None:
    """Write a Parquet part file to an input table. Columns missing from a row are null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores names with a leading underscore, so a running stream never reads a partially written file.
    pq.write_table(rows, table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{part}.parquet")


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create(name)
        return connection.sql(query).to_arrow_table()


def read_trainable_computers(data_dir: str | Path) -> pd.DataFrame:
    """Return the computers with finite features and a valid label, indexed by ID."""
    computers = (
        run_sql(data_dir, "SELECT * FROM computers")
        .to_pandas()
        .set_index("computer_id")
    )
    return computers[
        np.isfinite(computers[list(FEATURES)]).all(axis=1)
        & computers[TARGET].isin([0, 1])
    ]


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def average_precision(labels, scores) -> float:
    """Compute the mean precision over positive rows, using each row's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(left.type) or left.type == right.type
        ), f"{left} is not {right}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for left, right in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert _is_close(left, right), f"\n{left}\nis not\n{right}"


def assert_matches_definition(job, result_df: DataFrame, data_dir: str | Path) -> None:
    """Assert that a job's result matches the output of its SQL definition in DuckDB."""
    assert_same_rows(result_df, run_sql(data_dir, sql_definition(job)))


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, dict) and isinstance(theirs, dict):
        return ours.keys() == theirs.keys() and all(
            _is_close(ours[key], theirs[key]) for key in ours
        )
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
