"""End-to-end CLI tests, from the initial fetch to the dashboard, using a fake search client."""

import re
import shlex

import pytest

from chartloom import cli
from chartloom.schemas import SEARCH_RESPONSES
from chartloom.sources.topic import FolderTopic, KafkaTopic
from tests.support import (
    DAY,
    NOON,
    create_arrow_table,
    make_chart_rows,
    history,
    land,
    make_response_body,
    collect_rows,
    make_run_responses,
    write_tables,
)


def make_client():
    def search(term, country, limit):
        items = [
            {"id": f"{term} {n}", "artists": [{"name": country}]} for n in range(limit)
        ]
        return {"tracks": {"items": items}}

    return search


def test_hourly_pipeline_from_fetch_to_dashboard(spark, warehouse, tmp_path):
    warehouse_args = f"--warehouse {warehouse.location} --prefix {warehouse.prefix}"
    run_args = f"--responses {tmp_path}/responses --run-at 2024-01-30T12:00"
    topic_args = f"--topic {tmp_path}/topic"
    for command in (
        f"init {warehouse_args}",
        f"fetch {run_args} --client {__name__}:make_client --max-requests 0",
        f"hourly {warehouse_args} {run_args} {topic_args} --noise 0",
        f"consume {warehouse_args} {topic_args}",
        f"monitor daily-sightings {warehouse_args} {topic_args} --lateness '3 days'",
        f"archive {warehouse_args}",
        f"dashboard {warehouse_args} --today 2024-01-30",
    ):
        cli.main(shlex.split(command), spark)

    def read_table(name):
        return spark.table(f"{warehouse.prefix}analytics.{name}")

    assert collect_rows(read_table("panel_kpis")) == [(1, 5, 5)]
    assert collect_rows(read_table("panel_market_means"))[0] == ("BR", "Brazil", 70.7)
    assert (
        read_table("live_feed").count() == read_table("daily_sightings").count() == 250
    )
    assert read_table("panel_latest_feed").count() == 15


def test_jdbc_import_stream_and_batch_load_write_to_same_history(
    spark, warehouse, tmp_path
):
    url = "jdbc:derby:memory:legacy;create=true"
    legacy_df = history(spark, "country", [("US",)])
    legacy_df.toDF(*map(str.upper, legacy_df.columns)).write.jdbc(url, "charts")
    write_tables(
        tmp_path,
        search_terms=[(0, "only")],
        search_responses=make_run_responses(make_response_body("a"), country="JP"),
        load_batches=[(1, "FR", DAY, NOON)],
        batch_tracks=[{"row_id": 1, "batch_id": 1, "track_id": "b", "popularity": 60}],
    )
    batch_args = f"--batches {tmp_path}/load_batches.parquet --rows {tmp_path}/batch_tracks.parquet"
    for command in (
        f"import-history --url {url} --table charts",
        f"stream-ingest --noise 0 --responses {tmp_path}/search_responses.parquet"
        f" --terms {tmp_path}/search_terms.parquet",
        f"load {batch_args}",
        f"load {batch_args} --merge",
        "rebuild track-catalog",
    ):
        warehouse_args = [
            "--warehouse",
            warehouse.location,
            "--prefix",
            warehouse.prefix,
        ]
        cli.main([*command.split(), *warehouse_args], spark)
    mart_df = spark.table(f"{warehouse.prefix}analytics.mart_top_tracks")
    assert collect_rows(mart_df, "country", "popularity") == [
        ("FR", 60),
        ("JP", 95),
        ("US", 80),
    ]
    assert spark.table(f"{warehouse.prefix}analytics.track_catalog").count() == 3

    output = str(tmp_path / "kpis")
    cli.main(
        ["query", "daily_kpis", "--data-dir", warehouse.location, "--output", output],
        spark,
    )
    assert collect_rows(spark.read.parquet(output)) == [(2, 2, 3)]


def test_hourly_exits_when_failed_fetch_leaves_empty_directory(spark, tmp_path):
    command = (
        f"hourly --warehouse {tmp_path}/w --topic {tmp_path}/t --responses {tmp_path}"
    )
    with pytest.raises(SystemExit, match="fetch them first"):
        cli.main([*command.split(), "--run-at", "2024-01-30T12:00"], spark)
    assert not list(tmp_path.iterdir())


def test_named_query_writes_to_output_path(spark, data_dirs, tmp_path):
    output = str(tmp_path / "result")
    path_args = ["--data-dir", data_dirs["sf0.001"], "--output", output]
    cli.main(["query", "latest_feed", *path_args], spark)
    assert spark.read.parquet(output).count() == 15


def test_hourly_with_fetch_followed_by_repair_export_and_compact(
    spark, warehouse, tmp_path
):
    warehouse_args = f"--warehouse {warehouse.location} --prefix {warehouse.prefix}"
    fetch_args = (
        f"--responses {tmp_path}/r --client {__name__}:make_client --max-requests 0"
    )
    hourly_command = f"hourly {warehouse_args} {fetch_args} --run-at 2024-01-30T12:00 --topic {tmp_path}/topic"
    cli.main(hourly_command.split(), spark)
    land(
        tmp_path / "r",
        create_arrow_table(SEARCH_RESPONSES, make_run_responses(None, country="DE")),
    )
    for command in (f"repair {fetch_args}", "export", "compact latest-scores"):
        cli.main(f"{command} {warehouse_args}".split(), spark)
    assert ("fetch",) in collect_rows(
        spark.table(f"{warehouse.prefix}staging.run_log"), "task"
    )
    assert spark.read.parquet(f"{warehouse.location}/exports/top_tracks").count() == 60


def test_query_filters_by_market_and_artist_and_prints_sorted_mart(
    spark, tmp_path, capsys
):
    rows = [("FR", "Ann", 60), ("FR", "Ann", 60), ("US", "Ann", 70), ("US", "Bo", 90)]
    write_tables(
        tmp_path, raw_tracks=make_chart_rows("country artist_name popularity", rows)
    )

    def get_printed_means(command):
        cli.main(["query", *command.split(), "--data-dir", str(tmp_path)], spark)
        return re.findall(r"\d+(?=\.0)", capsys.readouterr().out)

    assert get_printed_means("artist_timeline_country") == ["60"]
    assert get_printed_means("artist_timeline_country --market US --artist Bo") == [
        "90"
    ]
    assert get_printed_means("artist_daily_stats") == ["90", "70", "60"]
    assert get_printed_means("artist_daily_stats --artist Ann") == ["70", "60"]
    with pytest.raises(SystemExit, match="one country"):
        get_printed_means("daily_kpis --market US")


def test_topic_uri_scheme_selects_transport():
    assert cli.open_topic("kafka://a:9092,b:9092/tracks") == KafkaTopic(
        "a:9092,b:9092", "tracks"
    )
    assert cli.open_topic("hdfs:///charts/topic") == FolderTopic("hdfs:///charts/topic")


@pytest.mark.parametrize(
    "command",
    [
        "",
        "archive",
        "query no_such_query --data-dir x",
        "consume --warehouse x --topic kafka://broker",
        "fetch --responses x --run-at 2024-01-30 --client no_such:client",
        "--conf no_value archive --warehouse x",
    ],
)
def test_invalid_arguments_exit_before_spark_starts(command):
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())
