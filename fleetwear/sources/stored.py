"""Parquet tables that jobs append to or update incrementally.

Each commit is written to its own numbered directory and becomes visible once Spark writes the
``_SUCCESS`` marker. An interrupted job therefore leaves the previous version readable, and a
replayed micro-batch is skipped because its commit already exists. A :class:`WeeklyLog` is
partitioned by time instead and is read only by its own stream. Each table assumes a single writer.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwear.functions.times import week_start
from fleetwear.sources.workspace import MissingArtifactError, Workspace

_COMMIT_COLUMN = "commit_no"
_WEEK_COLUMN = "week"


class AppendTable:
    """An append-only table."""

    def __init__(
        self, workspace: Workspace, name: str, partition_by: Sequence[str] = ()
    ):
        self.workspace = workspace
        self.name = name
        self.partition_by = list(partition_by)

    def commits(self, before: int | None = None) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        markers = self.workspace.find(f"{self.name}/{_COMMIT_COLUMN}=*/_SUCCESS")
        commits = sorted(
            int(marker.split("/")[-2].removeprefix(f"{_COMMIT_COLUMN}="))
            for marker in markers
        )
        return [commit for commit in commits if before is None or commit < before]

    def last_commit(self, before: int | None = None) -> int | None:
        """Return the latest completed commit, if any. Checks ``before - 1`` first so streams avoid a listing."""
        if before is not None and self._is_finished(before - 1):
            return before - 1
        return max(self.commits(before), default=None)

    def write(self, df: DataFrame, commit: int | None = None) -> None:
        """Write the rows as the given commit (by default the next one), unless it is already complete."""
        if commit is not None and self._is_finished(commit):
            return
        last_commit = self.last_commit(commit)
        if commit is None:
            commit = 0 if last_commit is None else last_commit + 1
        if last_commit is None:
            self.workspace.write_json(
                f"{self.name}/_schema.json", df.schema.jsonValue()
            )
        (
            self._content(df, commit, last_commit)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self._folder(commit), partitionBy=self.partition_by)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the version preceding commit ``before``."""
        return self._scan(self.commits(before)).drop(_COMMIT_COLUMN)

    def read_commit(self, commit: int) -> DataFrame:
        """Read the rows written by a single commit."""
        return self._scan([commit]).drop(_COMMIT_COLUMN)

    def _content(
        self, df: DataFrame, commit: int, last_commit: int | None
    ) -> DataFrame:
        return df

    def _is_finished(self, commit: int) -> bool:
        return self.workspace.exists(f"{self.name}/{_COMMIT_COLUMN}={commit}/_SUCCESS")

    def _folder(self, commit: int) -> str:
        return self.workspace.path(f"{self.name}/{_COMMIT_COLUMN}={commit}")

    def _scan(self, commits: list[int]) -> DataFrame:
        location = self.workspace.path(self.name)
        if not commits:
            raise MissingArtifactError(f"Nothing has been written to {location} yet.")
        schema = StructType.fromJson(
            self.workspace.read_json(f"{self.name}/_schema.json")
        ).add(_COMMIT_COLUMN, "long")
        reader = self.workspace.spark.read.schema(schema).option("basePath", location)
        return reader.parquet(*map(self._folder, commits)).select(*schema.names)


class GroupOverwriteTable(AppendTable):
    """A table of row groups, such as deliveries. Rewriting a group overwrites all of its rows."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        group: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(workspace, name, partition_by)
        self.group = group

    def read(self, before: int | None = None) -> DataFrame:
        commits = self.commits(before)
        df = self._scan(commits)
        if len(commits) > 1:
            latest_commits_df = df.groupBy(self.group).agg(
                F.max(_COMMIT_COLUMN).alias(_COMMIT_COLUMN)
            )
            df = df.join(
                latest_commits_df, [self.group, _COMMIT_COLUMN], "left_semi"
            ).select(*df.columns)
        return df.drop(_COMMIT_COLUMN)


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key. Each write must contain at most one row per key.

    Reads return the row with the highest ``newest_by`` values for each key, breaking ties by the
    latest commit. A write stores only the changed rows. A full snapshot is written once every
    ``snapshot_every`` commits, so a read never merges more than that many commits.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        snapshot_every: int = 32,
    ):
        super().__init__(workspace, name)
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self.snapshot_every = snapshot_every

    def read(self, before: int | None = None) -> DataFrame:
        commits = self._since_snapshot(self.last_commit(before))
        df = self._scan(commits)
        return df.drop(_COMMIT_COLUMN) if len(commits) == 1 else self._resolved(df)

    def superseded(self) -> list[str]:
        """Return the commit directories older than the latest snapshot, for a retention policy to expire."""
        commits = self.commits()
        return [
            self._folder(commit)
            for commit in commits
            if not self._same_snapshot(commit, commits[-1])
        ]

    def _content(
        self, df: DataFrame, commit: int, last_commit: int | None
    ) -> DataFrame:
        if last_commit is None or self._same_snapshot(commit, last_commit):
            return df
        existing_df = self._scan(self._since_snapshot(last_commit))
        return self._resolved(
            df.withColumn(_COMMIT_COLUMN, F.lit(commit)).unionByName(existing_df)
        )

    def _same_snapshot(self, commit_a: int, commit_b: int) -> bool:
        return commit_a // self.snapshot_every == commit_b // self.snapshot_every

    def _since_snapshot(self, last_commit: int | None) -> list[int]:
        if last_commit is None:
            return []
        return list(
            filter(
                self._is_finished,
                range(last_commit - last_commit % self.snapshot_every, last_commit + 1),
            )
        )

    def _resolved(self, df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*self.keys).orderBy(
            *map(F.desc, [*self.newest_by, _COMMIT_COLUMN])
        )
        return (
            df.withColumn("_age", F.row_number().over(window_spec))
            .filter("_age = 1")
            .drop("_age", _COMMIT_COLUMN)
        )


@dataclass(frozen=True)
class WeeklyLog:
    """A log of the rows a stream has ingested, partitioned by week of the ``time`` column.

    A micro-batch lists only the partitions it requests, however long the stream has been running.
    A replayed micro-batch appends its rows again, so readers must handle duplicates.
    """

    folder: Workspace
    time: str

    def exists(self) -> bool:
        """Return whether anything has been written yet."""
        return self.folder.exists("")

    def write(self, df: DataFrame, commit: int) -> None:
        """Append a micro-batch's rows, tagged with its commit number."""
        tagged_df = df.withColumns(
            {
                _COMMIT_COLUMN: F.lit(commit).cast("bigint"),
                _WEEK_COLUMN: week_start(self.time),
            }
        )
        tagged_df.write.mode("append").partitionBy(_WEEK_COLUMN).parquet(
            self.folder.root
        )

    def read(
        self, schema: StructType, weeks: Iterable[date], before: int
    ) -> DataFrame | None:
        """Read earlier commits for the weeks starting on the given Mondays; return None if no partition exists."""
        paths = [
            self.folder.path(name)
            for week in set(weeks)
            if self.folder.exists(name := f"{_WEEK_COLUMN}={week}")
        ]
        if not paths:
            return None
        log_df = self.folder.spark.read.schema(
            StructType([*schema]).add(_COMMIT_COLUMN, "long")
        ).parquet(*paths)
        return log_df.filter(F.col(_COMMIT_COLUMN) < before).drop(_COMMIT_COLUMN)
