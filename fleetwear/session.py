"""Spark session setup, library settings and the shared checkpoint directory."""

import operator
import tempfile
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Defaults for the settings read from the session config as "spark.fleetwear.<name>".
_DEFAULTS = {
    "smallInputBytes": str(4 * 2**20),
    "sliceRows": "100000",
    "maxBytesPerTrigger": str(256 * 2**30),
    "triggerInterval": "",
    "maxTrainingRows": "1000000",
    "concurrentJobs": "8",
}

# Boosting runs thousands of short jobs, each of which allocates a full block per broadcast. In a
# single JVM, smaller blocks and a throughput-oriented garbage collector reduce that overhead.
_LOCAL_SETTINGS = {
    "spark.broadcast.blockSize": "256k",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``config`` extends or overrides them."""
    default_config = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The next three settings reduce per-query planning and compilation overhead.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    if master and _is_local(master):
        default_config |= _LOCAL_SETTINGS
    builder = SparkSession.builder.appName("fleetwear").config(
        map=default_config | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> str:
    """Return a library setting from the session config, or its default if unset."""
    return spark.conf.get(f"spark.fleetwear.{name}", _DEFAULTS[name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Enable checkpointing and return the checkpoint directory shared by all executors.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode, where all
    executors share one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not _is_local(sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="fleetwear-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources in bytes. Unknown sizes are treated as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).computeStats().sizeInBytes())
        for i in range(leaf_nodes.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's sources is within the broadcast threshold."""
    return estimate_source_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def is_small_input(df: DataFrame) -> bool:
    """Return whether the DataFrame's sources are so small that skew mitigation costs more than it saves."""
    return estimate_source_bytes(df) <= int(
        get_setting(df.sparkSession, "smallInputBytes")
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(int(get_setting(spark, "concurrentJobs"))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, operator.call, steps)


def _is_local(master: str) -> bool:
    return master.split("[")[0] == "local"
