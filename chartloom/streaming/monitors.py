"""Streaming metrics over the topic and the live feed.

Each job is a streaming aggregation in update mode: rows are combined on the map side, Spark's
state store holds the aggregates, and only changed aggregates are written. They replace the stored
values rather than increment them, so a replayed micro-batch does not double count.

By default there is no watermark. A ``lateness`` such as ``"3 days"`` sets one, which lets Spark
evict the state of older windows and drop rows that arrive late for them.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartloom.functions.clock import ntz_to_timestamp, timestamp_to_ntz, day_of
from chartloom.functions.numeric import momentum, rounded_mean, rounded_ratio
from chartloom.operators.marts import MARKET_ARTIST_KEY, stg_tracks
from chartloom.operators.messages import decode_valid_messages
from chartloom.operators.ranking import top_n
from chartloom.operators.selection import get_distinct_days
from chartloom.operators.trends import MARKET_TRACK_KEY
from chartloom.schemas import MESSAGE, Schema
from chartloom.sources.merged import MergedView
from chartloom.sources.tables import ANALYTICS, RAW_TRACKS, STAGING
from chartloom.sources.warehouse import TableSpec, Warehouse
from chartloom.streaming.runner import IdempotentAppender, start_stream

ONE_DAY = timedelta(days=1)
WINDOW_HOURS = 6
TOP_ARTISTS_PER_WINDOW = 5


def _daily_table_spec(namespace: str, name: str, schema: Schema) -> TableSpec:
    return TableSpec(namespace, name, {"day": "date", **schema}, partition_by="day")


HOURLY_MARKET_STATS = _daily_table_spec(
    ANALYTICS,
    "hourly_market_stats",
    {
        "hour_start": "timestamp_ntz",
        "country": "string",
        "n_messages": "bigint",
        "max_pop": "int",
        "avg_pop": "double",
    },
)

# A track's message count only increases, so the version with the highest count is the latest.
LATEST_SCORES = MergedView(
    "latest_scores",
    {**MESSAGE, "sent_at": "timestamp_ntz", "n_messages": "bigint"},
    MARKET_TRACK_KEY,
    """
    SELECT country, track_id, latest.*
    FROM (
        SELECT country, track_id,
               max(struct(n_messages, sent_at, track_name, artist_name, popularity)) AS latest
        FROM {versions}
        GROUP BY country, track_id
    )
    """,
)

DAILY_SIGHTINGS = _daily_table_spec(
    ANALYTICS, "daily_sightings", {"country": "string", "track_id": "string"}
)

ARTIST_HOURS = _daily_table_spec(
    STAGING,
    "artist_hours",
    {
        "hour_start": "timestamp_ntz",
        "artist_name": "string",
        "n_messages": "bigint",
        "total": "bigint",
    },
)

LIVE_TOP_ARTISTS = _daily_table_spec(
    ANALYTICS,
    "live_top_artists",
    {
        "window_start": "timestamp_ntz",
        "rank": "bigint",
        "artist_name": "string",
        "n_messages": "bigint",
        "avg_pop": "double",
    },
)

LIVE_MOMENTUM = _daily_table_spec(
    ANALYTICS,
    "live_momentum",
    {
        "country": "string",
        "artist_name": "string",
        "pop_live": "double",
        "pop_yesterday": "double",
        "momentum_score": "double",
    },
)


def _group_by_time_window(
    stream_df: DataFrame,
    time_col: str,
    window_duration: str,
    keys: tuple[str, ...],
    lateness: str | None,
) -> GroupedData:
    events_df = stream_df.withColumn("event_time", ntz_to_timestamp(F.col(time_col)))
    if lateness:
        events_df = events_df.withWatermark("event_time", lateness)
    return events_df.groupBy(F.window("event_time", window_duration), *keys)


def _flatten_window(windowed_df: DataFrame) -> DataFrame:
    start = timestamp_to_ntz(F.col("window.start"))
    return windowed_df.withColumns(
        {"hour_start": start, "day": start.cast("date")}
    ).drop("window")


def track_hourly_market_stats(
    warehouse: Warehouse,
    messages: DataFrame,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain valid message counts and popularity statistics per market and ``sent_at`` hour."""
    table = warehouse.table(HOURLY_MARKET_STATS)
    stats_df = _group_by_time_window(
        decode_valid_messages(messages), "sent_at", "1 hour", ("country",), lateness
    ).agg(
        F.count("*").alias("n_messages"),
        F.max("popularity").alias("max_pop"),
        rounded_mean("popularity").alias("avg_pop"),
    )

    def write_batch(batch_df: DataFrame) -> None:
        table.upsert(batch_df, ("hour_start", "country"))

    return start_stream(
        warehouse,
        table.spec.name,
        _flatten_window(stats_df),
        write_batch,
        "update",
        interval,
    )


def track_latest_scores(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest message per market and track. Late older ones only add to the count."""
    recency_cols = (
        "sent_at",
        "msg_offset",
        F.bitwise_not("partition_no").alias("lowest_partition"),
    )
    latest_message = F.max(
        F.struct(*recency_cols, "track_name", "artist_name", "popularity")
    )
    scores_df = (
        decode_valid_messages(messages)
        .dropna(subset=list(MARKET_TRACK_KEY))
        .groupBy(*MARKET_TRACK_KEY)
        .agg(latest_message.alias("newest"), F.count("*").alias("n_messages"))
        .select(*MARKET_TRACK_KEY, "newest.*", "n_messages")
    )
    LATEST_SCORES.read(warehouse)
    job = LATEST_SCORES.name
    write_batch = partial(LATEST_SCORES.add, warehouse)
    compact = partial(LATEST_SCORES.compact, warehouse, min_growth=1.0)
    return start_stream(
        warehouse, job, scores_df, write_batch, "update", interval, upkeep=compact
    )


def track_daily_sightings(
    warehouse: Warehouse,
    feed: DataFrame,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Append one row for the first occurrence of each track per market and day.

    ``dropDuplicates`` would send every duplicate of a hot key to one task, whereas an aggregation
    combines them before the shuffle. A key is new if all its rows come from a single micro-batch.
    """
    appender = IdempotentAppender(
        warehouse.table(DAILY_SIGHTINGS), ("day", *MARKET_TRACK_KEY)
    )
    timestamped_df = feed.dropna(subset=list(MARKET_TRACK_KEY)).withColumn(
        "batch_time", F.current_timestamp()
    )
    sightings_df = _group_by_time_window(
        timestamped_df, "received_at", "1 day", MARKET_TRACK_KEY, lateness
    ).agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    first_seen_df = _flatten_window(sightings_df.filter("is_new"))
    return start_stream(
        warehouse,
        DAILY_SIGHTINGS.name,
        first_seen_df,
        appender.append,
        "update",
        interval,
    )


def _explode_window_starts() -> Column:
    """Explode ``hour_start`` into the start times of all sliding windows that contain it."""
    window_starts = (
        F.expr(f"hour_start - INTERVAL {offset} HOURS")
        for offset in range(WINDOW_HOURS)
    )
    return F.explode(F.array(*window_starts))


def _top_artists_per_window(artist_hours_df: DataFrame) -> DataFrame:
    total, count = F.sum("total"), F.sum("n_messages")
    means_df = (
        artist_hours_df.withColumn("window_start", _explode_window_starts())
        .groupBy(day_of("window_start").alias("day"), "window_start", "artist_name")
        .agg(
            count.alias("n_messages"),
            (total / count).alias("mean"),
            rounded_ratio("sum(total)", "sum(n_messages)").alias("avg_pop"),
        )
    )
    return top_n(
        means_df,
        TOP_ARTISTS_PER_WINDOW,
        (F.desc("mean"), "artist_name"),
        ("day", "window_start"),
    )


def track_top_artists(
    warehouse: Warehouse,
    feed: DataFrame,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain the top five artists by mean popularity per six-hour window, sliding hourly.

    State is stored per hour rather than per window, making it a sixth of the size. A top artist's
    mean can drop, so an affected day's windows are re-ranked from all artists' hourly aggregates.
    """
    hourly_table = warehouse.table(ARTIST_HOURS)
    top_artists_table = warehouse.table(LIVE_TOP_ARTISTS)
    valid_df = feed.dropna(subset=["artist_name", "popularity"])
    totals_df = _group_by_time_window(
        valid_df, "received_at", "1 hour", ("artist_name",), lateness
    ).agg(F.count("*").alias("n_messages"), F.sum("popularity").alias("total"))

    def write_batch(batch_df: DataFrame) -> None:
        hourly_table.upsert(batch_df, ("hour_start", "artist_name"))
        days = get_distinct_days(
            batch_df.select(_explode_window_starts().alias("start")), "start"
        )
        artist_hours_df = hourly_table.read({*days, *(day + ONE_DAY for day in days)})
        top_artists_table.replace_partitions(
            days,
            _top_artists_per_window(artist_hours_df).filter(F.col("day").isin(days)),
        )

    stream_df = _flatten_window(totals_df)
    return start_stream(
        warehouse,
        top_artists_table.spec.name,
        stream_df,
        write_batch,
        "update",
        interval,
    )


def track_live_momentum(
    warehouse: Warehouse,
    feed: DataFrame,
    interval: str | None = None,
    lateness: str | None = None,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain artist momentum: daily mean popularity in the feed vs. the previous day's snapshot.

    Snapshots come from ``history`` if given, or are re-read from the warehouse on each micro-batch.
    Only the day before each day in the micro-batch is scanned, and only its artists are averaged.
    """
    table = warehouse.table(LIVE_MOMENTUM)
    keys = ["day", *MARKET_ARTIST_KEY]
    cleaned_df = feed.dropna(subset=["track_id", *MARKET_ARTIST_KEY]).withColumn(
        "artist_name", F.trim("artist_name")
    )
    live_df = _group_by_time_window(
        cleaned_df, "received_at", "1 day", MARKET_ARTIST_KEY, lateness
    ).agg(rounded_mean("popularity").alias("pop_live"))

    def write_batch(batch_df: DataFrame) -> None:
        previous_days = [day - ONE_DAY for day in get_distinct_days(batch_df, "day")]
        raw_df = warehouse.table(RAW_TRACKS).read() if history is None else history
        # The history is sorted by market, so this range filter lets the scan skip other markets.
        market_filter = F.col("country").between(
            *batch_df.agg(F.min("country"), F.max("country")).first()
        )
        previous_day_df = (
            stg_tracks(
                raw_df.filter(F.col("fetch_date").isin(previous_days) & market_filter)
            )
            .withColumn("day", F.date_add("fetch_date", 1))
            .join(batch_df.select(*keys), keys, "left_semi")
            .groupBy(*keys)
            .agg(rounded_mean("popularity").alias("pop_yesterday"))
        )
        score = momentum("pop_live", "pop_yesterday")
        table.upsert(
            batch_df.join(previous_day_df, keys, "left").withColumn(
                "momentum_score", score
            ),
            keys,
        )

    return start_stream(
        warehouse,
        table.spec.name,
        _flatten_window(live_df),
        write_batch,
        "update",
        interval,
    )
