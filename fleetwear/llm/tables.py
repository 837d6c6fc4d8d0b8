"""Corpus table schemas and reader. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fleetwear.session import is_small_input, estimate_source_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema.

    Text processing is expensive per byte, so a single file that would be scanned by one task is
    repartitioned across all cores unless the input is small.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    if (
        is_small_input(df)
        or estimate_source_bytes(df) > spark._jconf.filesMaxPartitionBytes()
        or len(df.inputFiles()) > 1
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
