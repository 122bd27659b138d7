"""Tests that compare each query expressible in SQL with its reference SQL."""

import pytest

from chartloom.queries.index import QUERIES
from chartloom.queries.sql import list_sql_queries, build_statement
from tests.support import assert_matches_sql, make_chart_rows, write_tables

# These queries add or multiply floats, so their last digits depend on evaluation order.
INEXACT_QUERIES = {"artist_collab_rank", "chart_survival"}


@pytest.mark.parametrize(
    "name", ["snapshot_slice", "artist_timeline_country", "report_readiness"]
)
def test_no_artist_is_selected_when_all_names_are_null(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, raw_tracks=make_chart_rows("artist_name", [(None,), (None,)])
    )
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, build_statement(name))
