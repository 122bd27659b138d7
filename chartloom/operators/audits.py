"""Data quality audits for the history table, the live feed and the topic log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.clock import day_of, epoch_micros
from chartloom.functions.numeric import int_divide
from chartloom.functions.text import is_valid_name
from chartloom.operators.selection import get_distinct_days
from chartloom.schemas import MAX_SCORE, MIN_SCORE, SNAPSHOT_KEY

OFFSETS_PER_BLOCK = 20_000


def snapshot_quality_audit(raw: DataFrame, markets: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check, per snapshot."""
    title = F.col("track_name")
    artist = F.col("artist_name")
    score = F.col("popularity")
    duration = F.col("duration_ms")
    failure_conditions = {
        "n_null_id": F.isnull("track_id"),
        "n_unnamed": ~(is_valid_name(F.trim(title)) & is_valid_name(F.trim(artist))),
        "n_padded": (F.trim(title) != title) | (F.trim(artist) != artist),
        "n_bad_score": score.isNull() | ~score.between(MIN_SCORE, MAX_SCORE),
        "n_no_duration": duration.isNull() | (duration <= 0),
        "n_late": day_of("fetched_at") > F.col("fetch_date"),
    }
    counts = raw.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    listed_markets = markets.select("country", F.lit(True).alias("listed"))
    return counts.join(listed_markets, "country", "left").fillna(False, ["listed"])


def snapshot_gaps(raw: DataFrame, markets: DataFrame) -> DataFrame:
    """Find the date ranges within the history for which a listed market has no rows.

    Gaps are derived from the dates that are present, which avoids a market-by-date cross join.
    """
    min_date, max_date = raw.agg(F.min("fetch_date"), F.max("fetch_date")).first()
    # A sentinel row on the day after the history ends closes each market's trailing gap.
    sentinel_date = (
        F.lit(max_date and max_date + timedelta(days=1))
        .cast("date")
        .alias("fetch_date")
    )
    snapshots = (
        raw.select(*SNAPSHOT_KEY).distinct().join(markets, "country", "left_semi")
    )
    prev_date = F.lag("fetch_date").over(
        Window.partitionBy("country").orderBy("fetch_date")
    )
    return (
        snapshots.unionByName(markets.select("country", sentinel_date))
        .select(
            "country",
            F.coalesce(F.date_add(prev_date, 1), F.lit(min_date)).alias("gap_start"),
            F.date_sub("fetch_date", 1).alias("gap_end"),
        )
        .withColumn("n_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("n_days") > 0)
    )


def feed_reconciliation(live_feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the tracks found in the feed, the snapshot or both, per market and feed date."""
    feed_rows = live_feed.select(
        day_of("received_at").alias("day"),
        "country",
        "track_id",
        F.lit(True).alias("is_message"),
    )
    snapshot_rows = raw.filter(
        F.col("fetch_date").isin(get_distinct_days(live_feed, "received_at"))
    ).select(
        F.col("fetch_date").alias("day"),
        "country",
        "track_id",
        F.lit(False).alias("is_message"),
    )
    tracks = (
        feed_rows.unionByName(snapshot_rows)
        .groupBy("day", "country", "track_id")
        .agg(
            F.count_if("is_message").alias("messages"),
            F.bool_or(~F.col("is_message")).alias("in_snapshot"),
        )
    )
    has_track_id = F.isnotnull("track_id")
    in_feed = F.col("messages") > 0
    in_snapshot = F.col("in_snapshot")
    return tracks.groupBy("day", "country").agg(
        F.sum("messages").alias("n_messages"),
        F.count_if(has_track_id & in_feed & in_snapshot).alias("n_matched"),
        F.count_if(has_track_id & ~in_feed).alias("n_undelivered"),
        F.count_if(has_track_id & ~in_snapshot).alias("n_feed_only"),
    )


def topic_log_audit(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report missing offsets and out-of-order messages for each topic partition.

    A topic partition is too large for one task, so it is processed in blocks of offsets. Each block
    only needs the maximum offset and send timestamp of the preceding blocks.
    """
    offset = F.col("msg_offset")
    sent_micros = F.col("sent")
    log = messages.select(
        "partition_no",
        int_divide(offset, offsets_per_block).alias("block"),
        offset,
        epoch_micros(F.col("sent_at")).alias("sent"),
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_blocks = preceding_rows.partitionBy("partition_no").orderBy("block")
    carryover_rows = log.groupBy("partition_no", "block").agg(
        F.max(F.max(offset)).over(preceding_blocks).alias("msg_offset"),
        F.max(F.max(sent_micros)).over(preceding_blocks).alias("sent"),
        F.lit(True).alias("is_carried"),
    )
    preceding_in_block = preceding_rows.partitionBy("partition_no", "block").orderBy(
        offset
    )
    skipped, delay = F.col("skipped"), F.col("delay")
    return (
        log.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumns(
            {
                "skipped": offset - F.max(offset).over(preceding_in_block) - 1,
                "delay": F.greatest(
                    F.max(sent_micros).over(preceding_in_block) - sent_micros, F.lit(0)
                ),
            }
        )
        .filter(F.isnull("is_carried"))
        .groupBy("partition_no")
        .agg(
            F.count("*").alias("n_messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.coalesce(F.sum(skipped), F.lit(0)).alias("n_missing"),
            F.count_if(skipped > 0).alias("n_gaps"),
            F.count_if(delay > 0).alias("n_late"),
            int_divide(F.max(delay), 1000).alias("max_delay_ms"),
        )
    )
