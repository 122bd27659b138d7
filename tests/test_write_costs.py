"""Tests for the shuffle and I/O costs of jobs that write tables."""

import re
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chartloom import schemas
from chartloom.plans.marts import rebuild_marts, refresh_marts
from chartloom.sources import tables
from chartloom.sources.warehouse import Table
from tests.support import DAY, history

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
YESTERDAY = DAY - timedelta(days=1)


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of each written DataFrame, keyed by table name."""
    plans_by_table = defaultdict(list)
    original_write = Table._write

    def capture_plan_and_write(table, target, df):
        plans_by_table[table.spec.name].append(
            df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(table, target, df)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    return plans_by_table


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def write_history_files(spark, base_dir, days_back_expr):
    """Write and read back four 50,000-row files, deriving fetch_date from an expression on id."""
    template_df = history(spark, "track_id", ["a"]).drop("id", "fetch_date")
    history_df = spark.range(200_000, numPartitions=4).crossJoin(
        F.broadcast(template_df)
    )
    fetch_date = F.date_sub(F.lit(DAY), F.expr(days_back_expr).cast("int"))
    history_df.withColumn("fetch_date", fetch_date).write.parquet(f"{base_dir}/history")
    return spark.read.parquet(f"{base_dir}/history").select(*schemas.RAW_TRACKS)


@pytest.mark.parametrize(("given", "used"), [("1g", str(16 * 2**20)), ("1m", "1m")])
def test_rebuild_marts_caps_and_restores_max_partition_bytes(
    spark, warehouse, monkeypatch, given, used
):
    def failing_write(*_):
        raise OSError(spark.conf.get(MAX_PARTITION_BYTES_KEY))

    monkeypatch.setattr(Table, "_write", failing_write)
    spark.conf.set(MAX_PARTITION_BYTES_KEY, given)
    try:
        with pytest.raises(OSError, match=f"^{used}$"):
            rebuild_marts(warehouse, DAY)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == given
    finally:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)
