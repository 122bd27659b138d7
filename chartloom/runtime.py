"""Cluster utilities: shared scratch storage, materialization and concurrent actions."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT_BYTES = 16 * 2**20

# Intermediate table directories created by this process. Only these are ever deleted.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chartloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    Unlike :func:`materialize`, this allows column pruning, and the planner sees the actual size
    rather than an estimate that compounds with every pass of an iterative job.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize_as_table` results that are no longer needed.

    Other DataFrames are ignored, including those derived from a materialized result.
    """
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            sc = df.sparkSession.sparkContext
            hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size so tasks can sort their splits in memory.

    In-memory rows are at least ten times their Parquet size, so sorting a default 128 MB split
    spills to disk.
    """
    original_size = spark.conf.get(MAX_PARTITION_BYTES_CONF)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(original_size) <= SMALL_SPLIT_BYTES:
        yield
        return
    spark.conf.set(MAX_PARTITION_BYTES_CONF, SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(MAX_PARTITION_BYTES_CONF, original_size)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so none keeps writing in the background.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
