"""File I/O helpers for tasks using storage shared by all executors."""

import uuid
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from fleetwear.session import ensure_checkpoint_dir


def new_directory_uri(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique, fully qualified directory URI under ``parent`` (default: the checkpoint directory)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{parent or ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    return (
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def local_path(uri: str) -> str | None:
    """Return the local filesystem path for a URI, or None if it points to remote storage."""
    path = uri.removeprefix("file://").removeprefix("file:")
    return path if path.startswith("/") else None


def create_file(directory_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file and return its URI and output stream. The name is unique, so task attempts never collide."""
    if local_dir := local_path(directory_uri):
        Path(local_dir).mkdir(parents=True, exist_ok=True)
    uri = f"{directory_uri}/{uuid.uuid4().hex}{suffix}"
    filesystem, path = _resolve_filesystem(uri)
    return uri, filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if path := local_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
