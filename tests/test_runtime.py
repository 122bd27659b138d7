"""Tests for scratch storage and concurrent step execution."""

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from chartloom.operators.graph import connected_components
from chartloom.runtime import (
    CHECKPOINT_DIR_CONF,
    delete_materialized,
    materialize_as_table,
    run_concurrently,
    new_scratch_path,
    get_checkpoint_dir,
)


def list_scratch_tables(spark):
    return set(Path(get_checkpoint_dir(spark)).glob("table-*"))


def session_without_setting(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert Path(first_path).parent == Path(spark.conf.get(CHECKPOINT_DIR_CONF))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(session_without_setting(master))


def test_local_mode_defaults_to_temp_checkpoint_dir():
    session = session_without_setting("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_delete_materialized_removes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    tables_before = list_scratch_tables(spark)
    materialized_df = materialize_as_table(input_df)
    delete_materialized(input_df, materialized_df.select("id"))
    assert input_df.count() == materialized_df.count() == 3
    delete_materialized(materialized_df, materialized_df)
    assert list_scratch_tables(spark) == tables_before


def test_connected_components_deletes_intermediate_tables(spark):
    tables_before = list_scratch_tables(spark)
    nodes_df = spark.range(60).toDF("node")
    edges_df = nodes_df.filter("node > 0").selectExpr("node AS src", "node - 1 AS dst")
    components_df = connected_components(nodes_df, edges_df)
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert components_df.select("component", "size").distinct().collect() == [(0, 60)]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed_steps = []

    def slow_step():
        time.sleep(0.2)
        completed_steps.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed_steps == ["slow"]
