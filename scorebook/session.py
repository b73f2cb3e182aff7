"""Spark session setup, shared scratch storage, and concurrent execution of independent actions."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.files import FileSystemClient

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of matches and players, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing a Python call site for every column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every stage, and only the Spark UI uses the verbose form.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_SPARK_CONF`. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("scorebook").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _get_checkpoint_root(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark_context.master == "local" or spark_context.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    scratch_dir = (
        f"{_get_checkpoint_root(spark).rstrip('/')}/scorebook-{uuid.uuid4().hex}"
    )
    FileSystemClient(spark, scratch_dir).create_temporary_folder(scratch_dir)
    return scratch_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage as Parquet and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and gives downstream joins accurate size statistics.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def side_by_side(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
