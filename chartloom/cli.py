"""Command-line interface, with one subcommand per scheduled or manually run job."""

import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chartloom import schemas
from chartloom.operators.marts import display_order
from chartloom.operators.reports import FEED_ROWS_LIMIT
from chartloom.operators.runs import DEFAULT_NOISE, Noise
from chartloom.operators.selection import get_distinct_days, snapshot_slice
from chartloom.plans import history, loads, marts
from chartloom.plans.dashboard import refresh_dashboard
from chartloom.plans.export import export_marts
from chartloom.plans.feed import archive_feed, read_latest_feed_days
from chartloom.plans.hourly import HourlyRun
from chartloom.plans.repair import repair_runs
from chartloom.queries.index import QUERIES
from chartloom.session import build_session
from chartloom.sources import search, tables
from chartloom.sources.files import read_parquet, stream_parquet
from chartloom.sources.jdbc import JdbcTable
from chartloom.sources.topic import FolderTopic, KafkaTopic, Topic
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming import monitors, sequences
from chartloom.streaming.consumer import consume_feed, to_feed_rows
from chartloom.streaming.ingest import ingest_stream

KAFKA_SCHEME = "kafka://"

DERIVED_TABLES = {
    "momentum-history": marts.backfill_momentum,
    "reach-summaries": marts.summarize_reach,
    "track-catalog": loads.build_catalog,
}
TOPIC_MONITORS = {
    "hourly-market-stats": monitors.track_hourly_market_stats,
    "latest-scores": monitors.track_latest_scores,
}
FEED_MONITORS = {
    "daily-sightings": monitors.track_daily_sightings,
    "top-artists": monitors.track_top_artists,
    "live-momentum": monitors.track_live_momentum,
    "publish-bursts": sequences.track_publish_bursts,
    "score-jumps": sequences.track_score_jumps,
}
MERGED_VIEWS = {
    "track-catalog": loads.TRACK_CATALOG,
    "latest-scores": monitors.LATEST_SCORES,
    "last-readings": sequences.LAST_READINGS,
}
# Maps each query name to the mart it returns.
MART_QUERIES = {
    "daily_top_tracks": "top_tracks",
    "artist_daily_stats": "top_artists",
    "incremental_mart_refresh": "top_artists",
    "artist_momentum": "artist_momentum",
}


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://servers/name``, or a folder topic for any other path."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ArgumentTypeError(f"expected {KAFKA_SCHEME}servers/name")
    return KafkaTopic(servers, name)


def _importable(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _read_search_terms(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.terms is None:
        params = {"terms": list(schemas.DEFAULT_TERMS)}
        return spark.sql(
            "SELECT bigint(pos) query_idx, col term FROM posexplode(:terms)", params
        )
    return read_parquet(spark, args.terms, schemas.SEARCH_TERMS)


def _read_markets(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.markets is None:
        national_markets = list(schemas.NATIONAL_MARKETS.items())
        return spark.createDataFrame(national_markets, schemas.to_ddl(schemas.MARKETS))
    return read_parquet(spark, args.markets, schemas.MARKETS)


def _policy(args: Namespace) -> search.FetchPolicy:
    return search.FetchPolicy(max_requests=args.max_requests or None)


def _build_fetch(spark: SparkSession, args: Namespace) -> search.Fetch:
    requests = search.build_requests(
        _read_markets(spark, args), _read_search_terms(spark, args), args.run_at
    )
    return search.Fetch(requests, args.client, args.responses, _policy(args))


def _read_completed_fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the responses of a completed fetch, exiting if any are missing.

    A run on partial responses would be logged as complete and then skipped on retry.
    """
    responses = search.read_responses(spark, args.responses, missing_ok=True)
    if (
        responses.isEmpty()
        or not search.find_unanswered_requests(spark, args.responses).isEmpty()
    ):
        raise SystemExit(f"Answers are missing in {args.responses}; fetch them first.")
    return responses


def init(spark: SparkSession, args: Namespace) -> None:
    """Create the namespaces and base tables, optionally loading them from Parquet."""
    warehouse = _get_warehouse(spark, args)
    history.init_tables(warehouse)
    if args.history:
        history.load_history(
            warehouse, read_parquet(spark, args.history, schemas.RAW_TRACKS)
        )
    if args.live_feed:
        history.load_live_feed(
            warehouse, read_parquet(spark, args.live_feed, schemas.LIVE_FEED)
        )


def import_history(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the stored history with a table read over JDBC."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    history.import_history(
        _get_warehouse(spark, args), JdbcTable(args.url, args.table, properties)
    )


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Search every term in every market and land the responses."""
    _build_fetch(spark, args).land()


def repair(spark: SparkSession, args: Namespace) -> None:
    """Retry the failed searches in each day's latest runs and store the repaired runs."""
    warehouse = _get_warehouse(spark, args)
    terms = _read_search_terms(spark, args)
    noise = Noise(args.noise)
    repaired = repair_runs(
        warehouse, args.responses, terms, args.client, _policy(args), noise
    )
    marts.refresh_marts(warehouse, get_distinct_days(repaired), args.today)


def hourly(spark: SparkSession, args: Namespace) -> None:
    """Fetch (if given a client), ingest, update the marts and publish. Resumes a failed run."""
    HourlyRun(
        warehouse=_get_warehouse(spark, args),
        topic=args.topic,
        responses=(
            _build_fetch(spark, args)
            if args.client
            else _read_completed_fetch(spark, args)
        ),
        terms=_read_search_terms(spark, args),
        today=args.run_at.date(),
        run_id=args.run_at.isoformat(),
        score_noise=Noise(args.noise),
        incremental=args.incremental,
    ).start()


def load(spark: SparkSession, args: Namespace) -> None:
    """Load scored batches into the history and refresh the marts for the affected days."""
    warehouse = _get_warehouse(spark, args)
    batches = read_parquet(spark, args.batches, schemas.LOAD_BATCHES)
    batch_tracks = read_parquet(spark, args.rows, schemas.BATCH_TRACKS)
    if args.merge:
        days = get_distinct_days(loads.merge_batches(warehouse, batches, batch_tracks))
    else:
        days = loads.apply_batches(warehouse, batches, batch_tracks)
    marts.refresh_marts(warehouse, days, args.today)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild derived tables from the full stored history."""
    warehouse = _get_warehouse(spark, args)
    if args.target == "marts":
        marts.rebuild_marts(warehouse, args.today)
    else:
        DERIVED_TABLES[args.target](
            warehouse, warehouse.table(tables.RAW_TRACKS).read()
        )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh all dashboard panels."""
    warehouse = _get_warehouse(spark, args)
    raw = warehouse.table(tables.RAW_TRACKS).read()
    feed = read_latest_feed_days(warehouse, FEED_ROWS_LIMIT)
    refresh_dashboard(warehouse, raw, _read_markets(spark, args), feed, args.today)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the marts, in display order, to the warehouse's exports folder."""
    export_marts(_get_warehouse(spark, args))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a keyed table by merging its appended row versions to speed up reads."""
    MERGED_VIEWS[args.view].compact(_get_warehouse(spark, args))


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move completed days from the live feed to the archive."""
    archive_feed(_get_warehouse(spark, args))


def consume(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the live feed."""
    messages = args.topic.subscribe(spark)
    consume_feed(
        _get_warehouse(spark, args), messages, args.interval
    ).awaitTermination()


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Update the snapshots as search responses land."""
    responses = stream_parquet(spark, args.responses, schemas.SEARCH_RESPONSES)
    warehouse = _get_warehouse(spark, args)
    terms = _read_search_terms(spark, args)
    ingest_stream(
        warehouse, responses, terms, Noise(args.noise), args.interval
    ).awaitTermination()


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates one of the live tables from the topic."""
    messages = args.topic.subscribe(spark)
    if args.job in TOPIC_MONITORS:
        job, stream = TOPIC_MONITORS[args.job], messages
    else:
        job = FEED_MONITORS[args.job]
        stream = to_feed_rows(messages)
    if args.lateness:
        if "lateness" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{args.job} keeps no state by period, so --lateness does not apply."
            )
        job = partial(job, lateness=args.lateness)
    job(_get_warehouse(spark, args), stream, interval=args.interval).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    query_fn, filters = QUERIES[args.name], {
        "country": args.market,
        "artist": args.artist,
    }
    filters = {name: value for name, value in filters.items() if value is not None}
    query_params = inspect.signature(query_fn).parameters.keys() & filters.keys()
    result = query_fn(
        spark, args.data_dir, **{name: filters.pop(name) for name in query_params}
    )
    # Filters that the query does not accept as parameters are applied to its result.
    for name, column in (("country", "country"), ("artist", "artist_name")):
        if name in filters and column not in result.columns:
            raise SystemExit(f"{args.name} cannot be narrowed down to one {name}.")
    result = snapshot_slice(result, **filters)
    if args.name in MART_QUERIES:
        result = result.orderBy(*display_order(MART_QUERIES[args.name]))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _options() -> dict[str, dict]:
    return {
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "job": {"choices": [*TOPIC_MONITORS, *FEED_MONITORS]},
        "target": {"choices": ["marts", *DERIVED_TABLES]},
        "view": {"choices": list(MERGED_VIEWS)},
        "--warehouse": {"required": True, "help": "folder that holds the tables"},
        "--prefix": {"default": "", "help": "put before the namespace names"},
        "--history": {"help": "Parquet rows that replace the history"},
        "--live-feed": {"help": "Parquet rows that replace the live feed"},
        "--url": {"required": True, "help": "JDBC address of the database"},
        "--table": {"default": "staging.raw_tracks", "help": "table to import"},
        "--properties": {
            "type": Path,
            "help": "JSON file of JDBC options, such as the login",
        },
        "--markets": {"help": "Parquet table of markets (default: the national ones)"},
        "--terms": {
            "help": "Parquet table of search terms (default: the built-in five)"
        },
        "--client": {
            "required": True,
            "type": _importable,
            "help": "module:function that makes a search client",
        },
        "--max-requests": {
            "type": int,
            "default": search.DEFAULT_POLICY.max_requests,
            "help": "per 30 seconds; 0 for no limit",
        },
        "--responses": {"required": True, "help": "folder of landed answers"},
        "--run-at": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "start of the run",
        },
        "--noise": {
            "type": int,
            "default": DEFAULT_NOISE.spread,
            "help": "spread of score noise",
        },
        "--incremental": {
            "action": "store_true",
            "help": "refresh only the days with answers",
        },
        "--batches": {"required": True, "help": "Parquet table of load requests"},
        "--rows": {"required": True, "help": "Parquet table of their rows"},
        "--merge": {
            "action": "store_true",
            "help": "add new tracks instead of replacing slices",
        },
        "--today": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "YYYY-MM-DD",
        },
        "--topic": {
            "required": True,
            "type": open_topic,
            "help": "folder or kafka://servers/name",
        },
        "--interval": {
            "help": "keep running, such as '10 seconds' (default: catch up and end)"
        },
        "--lateness": {
            "help": "forget periods older than this, such as '3 days' (default: never)"
        },
        "--data-dir": {
            "required": True,
            "help": "folder of NAME.parquet tables, or a warehouse",
        },
        "--market": {"help": "code of the one market to report on"},
        "--artist": {"help": "name of the one artist to report on"},
        "--output": {
            "help": "new folder for the result (default: print its first rows)"
        },
    }


# Options accepted by each command. Brackets make a normally required option optional.
COMMANDS = {
    init: "--warehouse --prefix --history --live-feed",
    import_history: "--warehouse --prefix --url --table --properties",
    fetch: "--responses --run-at --client --markets --terms --max-requests",
    hourly: (
        "--warehouse --prefix --responses --run-at --topic --terms --noise --incremental"
        " [--client] --markets --max-requests"
    ),
    repair: "--warehouse --prefix --responses --client --terms --max-requests --noise --today",
    load: "--warehouse --prefix --batches --rows --merge --today",
    rebuild: "target --warehouse --prefix --today",
    dashboard: "--warehouse --prefix --markets --today",
    export: "--warehouse --prefix",
    compact: "view --warehouse --prefix",
    archive: "--warehouse --prefix",
    consume: "--warehouse --prefix --topic --interval",
    stream_ingest: "--warehouse --prefix --responses --terms --noise --interval",
    monitor: "job --warehouse --prefix --topic --interval --lateness",
    query: "name --data-dir --market --artist --output",
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with a subcommand for each entry in ``COMMANDS``."""
    parser = ArgumentParser(
        prog="chartloom", description="Music chart analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, which overrides the built-in ones",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    options = _options()
    for command, option_names in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subcommands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for token in option_names.split():
            option = token.strip("[]")
            overrides = {} if option == token else {"required": False}
            subparser.add_argument(option, **options[option] | overrides)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if ``spark`` is not provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartloom").setLevel(logging.INFO)
    app_name = f"chartloom-{args.command.__name__}"
    args.command(spark or build_session(app_name, overrides=dict(args.conf)), args)
