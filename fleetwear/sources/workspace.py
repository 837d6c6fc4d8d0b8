"""The output directory where jobs store their tables, reports, models and run metadata."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetwear.session import map_concurrently, ensure_checkpoint_dir

log = logging.getLogger(__name__)


class MissingArtifactError(FileNotFoundError):
    """Raised when an artifact from an upstream job is missing."""


@dataclass(frozen=True)
class Workspace:
    """A directory on any file system accessible to Spark. Artifact names are relative to its root."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None = None) -> Self:
        """Open a workspace at ``output_dir``, defaulting to a new path under the shared checkpoint directory."""
        root = (
            output_dir or f"{ensure_checkpoint_dir(spark)}/fleetwear-{uuid.uuid4().hex}"
        )
        return cls(spark, str(root).rstrip("/"))

    def path(self, name: str) -> str:
        """Return the full path for ``name``."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> "Workspace":
        """Return a workspace rooted at the given subdirectory."""
        return Workspace(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        path = self._hadoop_path(name)
        return self._file_system().exists(path)

    def require(self, name: str) -> str:
        """Return an artifact's full path, raising :class:`MissingArtifactError` if it does not exist."""
        if not self.exists(name):
            raise MissingArtifactError(
                f"{self.path(name)} is missing; run the job that saves it first."
            )
        return self.path(name)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern."""
        matches = self._file_system().globStatus(self._hadoop_path(pattern))
        return sorted(match.getPath().toString() for match in matches or [])

    def publish(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads it back."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path(name), partitionBy=list(partition_by)
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def publish_all(
        self, tables: Mapping[str, DataFrame], subdir: str
    ) -> dict[str, DataFrame]:
        """Publish several tables concurrently under one subdirectory."""
        published = map_concurrently(
            self.spark,
            lambda name: self.publish(tables[name], f"{subdir}/{name}"),
            tables,
        )
        return dict(zip(tables, published, strict=True))

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document atomically, so readers never see a partial file."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        tmp = self._hadoop_path(f"{name}.{uuid.uuid4().hex}.draft")
        target = self._hadoop_path(name)
        stream = self._file_system().create(tmp)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            self._file_system().getUri(), self._conf()
        ).rename(tmp, target, options)

    def read_json(self, name: str) -> Any:
        """Read a small JSON document."""
        self.require(name)
        stream = self._file_system().open(self._hadoop_path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def record(self, job: str, **metadata: Any) -> dict[str, Any]:
        """Log a job's run metadata and save it to ``records/<job>.json``."""
        log.info("%s: %s", job, metadata)
        self.write_json(f"records/{job}.json", metadata)
        return metadata

    def once(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return a cached JSON result, computing and saving it first if it does not exist."""
        if not self.exists(name):
            self.write_json(name, compute())
        return self.read_json(name)

    def _hadoop_path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))

    def _conf(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    def _file_system(self):
        return self._hadoop_path("").getFileSystem(self._conf())


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next write, avoiding an extra scan."""
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )
