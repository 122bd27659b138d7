"""Export pre-sorted marts for external consumers that cannot sort the data themselves."""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.marts import display_order
from chartloom.runtime import run_concurrently
from chartloom.sources.tables import EXPORTS, MARTS
from chartloom.sources.warehouse import Table, TableSpec, Warehouse


def _get_export_table(warehouse: Warehouse, mart: str) -> Table:
    return warehouse.table(TableSpec(EXPORTS, mart, MARTS[mart].schema))


def _export_mart(warehouse: Warehouse, mart: str) -> None:
    df = warehouse.table(MARTS[mart]).read()
    _get_export_table(warehouse, mart).overwrite_in_order(df, display_order(mart))


def export_marts(warehouse: Warehouse) -> None:
    """Write each stored mart to ``exports/<mart>``, overwriting the previous export.

    Reading the Parquet files in file name order yields the rows in display order. The files are
    sorted and written in parallel.
    """
    run_concurrently(
        warehouse.spark, *(partial(_export_mart, warehouse, mart) for mart in MARTS)
    )


def read_export(warehouse: Warehouse, mart: str) -> DataFrame:
    """Read an export and add a one-based ``position``, ordered by file name and row index.

    Only per-file row counts are collected to the driver.
    """
    spark = warehouse.spark
    df = _get_export_table(warehouse, mart).read()
    with_metadata = df.select("*", "_metadata.file_name", "_metadata.row_index")
    row_counts = sorted(with_metadata.groupBy("file_name").count().collect())
    offsets = accumulate((count for _, count in row_counts), initial=1)
    file_offsets = [
        (name, offset) for (name, _), offset in zip(row_counts, offsets, strict=False)
    ]
    offsets_df = spark.createDataFrame(file_offsets, "file_name string, first bigint")
    position = (F.col("first") + F.col("row_index")).alias("position")
    return with_metadata.join(F.broadcast(offsets_df), "file_name").select(
        position, *df.columns
    )
