"""Spark session setup, configuration and shared storage for intermediate results."""

import sys
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotelake.folders import Folder

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For large datasets, write larger files and keep streaming state on disk instead of on the heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "quotelake",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session in local mode if `local_cores` is set, else use spark-submit's master."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(
                "spark.sql.sources.parallelPartitionDiscovery.parallelism", local_cores
            )
            .config("spark.sql.artifact.isolation.enabled", "false")
        )
        if sys.platform == "linux":
            # Without its native library, Hadoop spawns `chmod` for every local file and folder.
            jvm_option = "-Djdk.lang.Process.launchMechanism=vfork"
            builder = builder.config("spark.driver.extraJavaOptions", jvm_option)
    else:
        builder = builder.config(map=CLUSTER_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that makes each task list or read many small files."""
    listing_tasks = str(shuffle_partitions(spark))
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
        "spark.sql.files.openCostInBytes": "64k",
    }
    return session_settings(spark, settings)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    location = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not location:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-"))
        location = context.getCheckpointDir()
    return Folder(spark, location)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that lasts until the application ends."""
    return get_shared_folder(spark).new_scratch_child("quotelake").location


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to Parquet on shared storage and read it back.

    Unlike a cache, the result survives executor loss without recomputation, and the optimizer
    gets accurate size statistics.
    """
    return _write_and_read(frame, create_scratch_folder(frame.sparkSession))


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` like `materialize`, deleting the files when the context exits."""
    with get_shared_folder(frame.sparkSession).temporary_child("quotelake") as folder:
        yield _write_and_read(frame, folder.location)


def _write_and_read(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for reuse within the context and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
