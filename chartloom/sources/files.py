"""Batch and streaming Parquet readers with explicit schemas."""

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chartloom.schemas import INPUT_TABLES, Schema, to_ddl
from chartloom.sources.tables import LIVE_FEED, RAW_TRACKS

# Cap the micro-batch size so a backlog is processed and committed incrementally.
MAX_BYTES_PER_BATCH = 64 * 2**30

_BASE_TABLES = {spec.name: spec for spec in (RAW_TRACKS, LIVE_FEED)}


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def read_parquet(
    spark: SparkSession, path: str, schema: Schema, missing_ok: bool = False
) -> DataFrame:
    """Read a Parquet file or directory. With ``missing_ok``, a missing path returns no rows."""
    try:
        return spark.read.schema(to_ddl(schema)).parquet(path)
    except AnalysisException as error:
        if missing_ok and error.getCondition() == "PATH_NOT_FOUND":
            return empty_frame(spark, schema)
        raise


def stream_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or landing directory as a stream."""
    # A plain path must be an existing directory; a glob can also match one file, or nothing yet.
    parent, name = posixpath.split(path.rstrip("/"))
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``; base tables fall back to their warehouse path."""
    path = f"{data_dir}/{name}.parquet"
    if name in _BASE_TABLES:
        try:
            return read_parquet(spark, path, INPUT_TABLES[name])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            path = f"{data_dir}/{_BASE_TABLES[name].namespace}/{name}"
    return read_parquet(spark, path, INPUT_TABLES[name], missing_ok)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` as a stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])
