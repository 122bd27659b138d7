"""Helpers for building small test inputs and comparing results."""

import json
import uuid
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartloom import schemas

DAY = date(2024, 1, 30)
NOON = datetime(2024, 1, 30, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def _row_to_dict(columns, values):
    return dict(zip(columns, values, strict=True))


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples in ``schema`` order or dicts (missing columns become null)."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    records = [
        row if isinstance(row, dict) else _row_to_dict(schema, row) for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows), schemas.to_ddl(schema)
    )


def write_tables(folder, **rows_by_table):
    """Write every input table to ``folder`` as Parquet. Unspecified tables are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        table = create_arrow_table(schema, rows_by_table.get(name, []))
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def land(folder, table):
    """Write ``table`` as a new Parquet file in a streaming source directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, Path(folder) / f"{uuid.uuid4().hex}.parquet")


def make_chart_rows(columns, rows):
    """Build chart history rows from the named ``columns``, using defaults for the rest."""
    defaults = {
        "track_name": "Song",
        "artist_name": "Ann",
        "country": "FR",
        "popularity": 80,
    }
    time_defaults = {"fetch_date": DAY, "fetched_at": NOON}
    return [
        {
            "id": n,
            "track_id": f"t{n}",
            **defaults,
            **time_defaults,
            **_row_to_dict(columns.split(), row),
        }
        for n, row in enumerate(rows, start=1)
    ]


def history(spark, columns, rows):
    return create_df(spark, schemas.RAW_TRACKS, make_chart_rows(columns, rows))


def terms(spark, *texts):
    """Create a DataFrame of search terms indexed from 0."""
    return create_df(spark, schemas.SEARCH_TERMS, enumerate(texts))


def list_data_files(table, *partitions):
    """Return the files containing a table's rows, optionally limited to the given partitions."""
    return {
        uri
        for (uri,) in collect_rows(table.read(partitions or None), F.input_file_name())
    }


def corrupt_files(files):
    """Overwrite files with zeros so that any job that reads one fails."""
    for uri in files:
        path = Path(unquote(urlparse(uri).path))
        path.write_bytes(bytes(path.stat().st_size))


def make_response_body(*items):
    """Build a JSON response body. A string is shorthand for an item with that id."""
    track_items = [{"id": item} if isinstance(item, str) else item for item in items]
    return json.dumps({"tracks": {"items": track_items}})


def make_run_responses(*bodies, country="FR", run_at=NOON):
    """Build the response rows for one run, pairing bodies with search terms indexed from 0."""
    return [(country, run_at, query_idx, body) for query_idx, body in enumerate(bodies)]


def make_message(**overrides):
    defaults = {
        "track_id": "a",
        "track_name": "Alpha",
        "artist_name": "Ann",
        "country": "FR",
    }
    return json.dumps({**defaults, "popularity": 90, **overrides}).encode()


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _to_sorted_tuples(table):
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sql_rows(data_dir, statement):
    return _to_sorted_tuples(run_sql(data_dir, statement))


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def assert_matches_sql(df, data_dir, statement, exact=True):
    """Assert that ``df`` matches the SQL result's column names, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        assert actual_row == (
            expected_row if exact else tuple(map(_approx_if_float, expected_row))
        )
