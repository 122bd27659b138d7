"""Tests for table write modes and registering existing tables in a later session."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartloom.sources.warehouse import TableSpec, Warehouse
from tests.support import create_df, collect_rows

SPEC = TableSpec(
    "staging", "scores", {"part": "int", "key": "string", "score": "int"}, "part"
)
EXISTING_ROWS = [(1, "a", 10), (1, None, 11), (2, "b", 20)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(SPEC)
    table.append(create_df(spark, SPEC.schema, EXISTING_ROWS))
    return table


def scores(table, *rows):
    return create_df(table.spark, SPEC.schema, rows)


def test_upsert_matches_null_keys_and_preserves_other_partitions(table):
    files_before = table.read([2]).select(F.input_file_name()).collect()
    table.upsert(scores(table, (1, None, 12), (3, "c", 30)), ["key"])
    assert collect_rows(table.read()) == [
        (1, "a", 10),
        (1, None, 12),
        (2, "b", 20),
        (3, "c", 30),
    ]
    assert table.read([2]).select(F.input_file_name()).collect() == files_before


def test_append_missing_is_idempotent(table):
    for _ in range(2):
        table.append_missing(scores(table, (1, None, 99), (2, "c", 30)), ["key"])
    assert collect_rows(table.read()) == [*EXISTING_ROWS, (2, "c", 30)]


def test_overwrite_drops_partitions_absent_from_input(table):
    table.overwrite(scores(table, (2, "z", 1)))
    assert collect_rows(table.read()) == [(2, "z", 1)]
    assert table.partitions() == {"2"}


def test_replace_groups_deletes_groups_without_replacement_rows(table):
    group_keys_df = scores(table, (1, "a", 0), (2, "b", 0)).drop("score")
    table.replace_groups(group_keys_df, scores(table, (1, "a", 1), (1, "a", 2)))
    assert collect_rows(table.read()) == [(1, "a", 1), (1, "a", 2), (1, None, 11)]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read([1]).withColumn(
        "score", F.raise_error(F.lit("lost")).cast("int")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(failing_df)
    assert collect_rows(table.read()) == EXISTING_ROWS


def test_reopened_warehouse_registers_existing_files_in_catalog(
    spark, warehouse, table
):
    table.clear_partitions([2])
    reopened = Warehouse(spark, warehouse.location, f"again_{warehouse.prefix}").table(
        SPEC
    )
    reopened.upsert(scores(table, (1, "a", 0), (3, "c", 30)), ["key"])
    assert collect_rows(reopened.read()) == [(1, "a", 0), (1, None, 11), (3, "c", 30)]
    reopened.clear_partitions([1])
    reopened_again = Warehouse(
        spark, warehouse.location, f"third_{warehouse.prefix}"
    ).table(SPEC)
    assert collect_rows(reopened_again.read()) == [(3, "c", 30)]


def test_rejects_namespace_registered_at_another_location(
    spark, warehouse, table, tmp_path
):
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).table(table.spec)


def test_special_characters_are_allowed_in_location_but_not_prefix(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "it's here"), "quoted_").table(SPEC)
    table.append(scores(table, *EXISTING_ROWS))
    assert collect_rows(table.read()) == EXISTING_ROWS
    with pytest.raises(ValueError, match="identifier"):
        Warehouse(spark, str(tmp_path), "it's")


def test_overwrite_evaluates_input_once(spark, table):
    evaluations = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluations.add(batch.num_rows)
            yield batch

    input_df = scores(table, (2, "z", 1))
    table.overwrite(input_df.mapInArrow(count_rows, input_df.schema))
    assert evaluations.value == 1
