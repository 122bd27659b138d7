"""Streaming jobs whose results depend on event-time order.

A late row can merge two bursts or fall between two scores, invalidating earlier results. Bounded
state cannot handle arbitrarily late rows, so these jobs store the few columns they need in
day-partitioned tables and recompute only from each micro-batch's earliest row onward.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartloom.functions.clock import day_of
from chartloom.operators.arrivals import (
    BURST_GAP_SECONDS,
    detect_publish_bursts,
    detect_score_jumps,
)
from chartloom.operators.ranking import first_row_per_key
from chartloom.operators.trends import MARKET_TRACK_KEY
from chartloom.runtime import materialize
from chartloom.sources.merged import MergedView
from chartloom.sources.tables import ANALYTICS, STAGING
from chartloom.sources.warehouse import Table, TableSpec, Warehouse
from chartloom.streaming.runner import IdempotentAppender, start_stream

_ARRIVAL_SCHEMA = {
    "day": "date",
    "id": "bigint",
    "country": "string",
    "track_id": "string",
    "received_at": "timestamp_ntz",
}
_READING_SCHEMA = {**_ARRIVAL_SCHEMA, "popularity": "int"}

ARRIVALS = TableSpec(STAGING, "feed_arrivals", _ARRIVAL_SCHEMA, partition_by="day")
READINGS = TableSpec(STAGING, "score_readings", _READING_SCHEMA, partition_by="day")

LAST_READINGS = MergedView(
    "last_readings",
    _READING_SCHEMA,
    MARKET_TRACK_KEY,
    """
    SELECT country, track_id, latest.*
    FROM (
        SELECT country, track_id, max(struct(received_at, id, day, popularity)) AS latest
        FROM {versions}
        GROUP BY country, track_id
    )
    """,
)

# Bursts are partitioned by end date, so an open burst is never in an old partition.
PUBLISH_BURSTS = TableSpec(
    ANALYTICS,
    "publish_bursts",
    {
        "day": "date",
        "country": "string",
        "burst_start": "timestamp_ntz",
        "burst_end": "timestamp_ntz",
        "n_messages": "bigint",
        "n_tracks": "bigint",
    },
    partition_by="day",
)

SCORE_JUMPS = TableSpec(
    ANALYTICS,
    "score_jumps",
    {
        **_ARRIVAL_SCHEMA,
        "prev_popularity": "int",
        "popularity": "int",
        "change": "bigint",
    },
    partition_by="day",
)


def _get_min_timestamp(df: DataFrame, time_col: str) -> datetime | None:
    return df.agg(F.min(time_col)).first()[0]


def _read_since(table: Table, time_col: str, start_time: datetime) -> DataFrame:
    """Read rows at or after ``start_time``, pruning earlier partitions and skipping older files."""
    lower_bound = F.lit(start_time.isoformat()).cast("timestamp_ntz")
    return table.read().filter(
        (F.col("day") >= start_time.date()) & (F.col(time_col) >= lower_bound)
    )


def _join_recompute_bounds(df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Add each market's ``since`` bound to ``df`` using a null-safe inner join on country."""
    markets_df = bounds_df.select(F.col("country").alias("market"), "since")
    return df.join(markets_df, F.col("country").eqNullSafe(F.col("market"))).drop(
        "market"
    )


def _get_burst_recompute_bounds(batch_df: DataFrame, bursts_df: DataFrame) -> DataFrame:
    """Return the start of the earliest burst that ``batch_df`` can affect in each of its markets."""
    earliest_df = batch_df.groupBy("country").agg(F.min("received_at").alias("since"))
    gap_end = F.col("burst_end") + timedelta(seconds=BURST_GAP_SECONDS)
    affected_df = _join_recompute_bounds(bursts_df, earliest_df).filter(
        gap_end >= F.col("since")
    )
    starts_df = earliest_df.union(affected_df.select("country", "burst_start"))
    return starts_df.groupBy("country").agg(F.min("since").alias("since"))


def track_publish_bursts(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain publish bursts per market to help detect incomplete or duplicate deliveries."""
    arrivals_table = warehouse.table(ARRIVALS)
    bursts_table = warehouse.table(PUBLISH_BURSTS)
    appender = IdempotentAppender(arrivals_table, ["id"])

    def write_batch(batch_df: DataFrame) -> None:
        appender.append(batch_df)
        min_received_at = _get_min_timestamp(batch_df, "received_at")
        if min_received_at is None:
            return
        existing_df = _read_since(
            bursts_table,
            "burst_end",
            min_received_at - timedelta(seconds=BURST_GAP_SECONDS),
        )
        bounds_df = materialize(_get_burst_recompute_bounds(batch_df, existing_df))
        since = F.col("since")
        arrivals_df = _join_recompute_bounds(
            _read_since(
                arrivals_table, "received_at", _get_min_timestamp(bounds_df, "since")
            ),
            bounds_df,
        )
        recomputed_df = detect_publish_bursts(
            arrivals_df.filter(F.col("received_at") >= since)
        )
        recomputed_df = materialize(
            recomputed_df.withColumn("day", day_of("burst_end"))
        )
        stale_df = _join_recompute_bounds(existing_df, bounds_df).filter(
            F.col("burst_start") >= since
        )
        keys = ("day", "country", "burst_start")
        bursts_table.replace_groups(
            stale_df.select(*keys).union(recomputed_df.select(*keys)), recomputed_df
        )

    stream_df = feed.withColumn("day", day_of("received_at")).select(*_ARRIVAL_SCHEMA)
    return start_stream(
        warehouse, bursts_table.spec.name, stream_df, write_batch, interval=interval
    )


def _event_order_key() -> Column:
    return F.struct("received_at", "id")


def _get_latest_readings(readings_df: DataFrame) -> DataFrame:
    return first_row_per_key(
        readings_df, MARKET_TRACK_KEY, (F.desc("received_at"), F.desc("id"))
    )


def _recompute_late_jumps(
    readings_table: Table,
    jumps_table: Table,
    late_tracks_df: DataFrame,
    start_time: datetime,
) -> None:
    """Recompute score jumps for each track in ``late_tracks_df`` from its ``since`` bound onward.

    Partitions before ``start_time`` are read only if a track has no prior reading in the later ones.
    """
    keys = list(MARKET_TRACK_KEY)
    is_before_bound = _event_order_key() < F.col("since")
    recent_df = materialize(
        readings_table.read()
        .filter(F.col("day") >= start_time.date())
        .join(late_tracks_df, keys)
    )
    prior_df = recent_df.filter(is_before_bound)
    affected_df = recent_df.filter(~is_before_bound)
    missing_prior_df = materialize(late_tracks_df.join(prior_df, keys, "left_anti"))
    if not missing_prior_df.isEmpty():
        older_df = readings_table.read().filter(F.col("day") < start_time.date())
        prior_df = prior_df.unionByName(older_df.join(missing_prior_df, keys))
    jumps_df = detect_score_jumps(
        affected_df.unionByName(materialize(_get_latest_readings(prior_df)))
    )
    jumps_table.replace_groups(affected_df.select("day", "id"), materialize(jumps_df))


def track_score_jumps(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Record feed rows whose score changed by more than the expected noise.

    In-order rows need only their track's latest stored reading, and their jumps are appended.
    The reading history is scanned only for tracks with late-arriving rows.
    """
    readings_table = warehouse.table(READINGS)
    jumps_table = warehouse.table(SCORE_JUMPS)
    readings_appender = IdempotentAppender(readings_table, ["id"])
    jumps_appender = IdempotentAppender(jumps_table, ["id"])
    keys = list(MARKET_TRACK_KEY)

    def write_batch(batch_df: DataFrame) -> None:
        readings_appender.append(batch_df)
        bounds_df = batch_df.groupBy(*keys).agg(
            F.min(_event_order_key()).alias("since")
        )
        latest_df = materialize(
            LAST_READINGS.read(warehouse).join(bounds_df, keys, "left_semi")
        )
        late_tracks_df = latest_df.join(bounds_df, keys).filter(
            F.col("since") <= _event_order_key()
        )
        late_tracks_df = materialize(late_tracks_df.select(*keys, "since"))
        in_order_df = materialize(
            batch_df.unionByName(latest_df).join(late_tracks_df, keys, "left_anti")
        )
        jumps_appender.append(materialize(detect_score_jumps(in_order_df)))
        if (
            start_time := _get_min_timestamp(late_tracks_df, "since.received_at")
        ) is not None:
            _recompute_late_jumps(
                readings_table, jumps_table, late_tracks_df, start_time
            )
        # This must run last: a micro-batch replayed after this write treats all its rows as late.
        LAST_READINGS.add(warehouse, _get_latest_readings(batch_df))

    valid_df = feed.dropna(subset=[*MARKET_TRACK_KEY, "popularity"])
    stream_df = valid_df.withColumn("day", day_of("received_at")).select(
        *_READING_SCHEMA
    )
    compact = partial(LAST_READINGS.compact, warehouse, min_growth=1.0)
    job = jumps_table.spec.name
    return start_stream(
        warehouse, job, stream_df, write_batch, interval=interval, upkeep=compact
    )
