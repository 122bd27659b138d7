"""Data quality and entity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators import audits, identity, marts
from chartloom.queries import inputs
from chartloom.sources.files import read_table


def snapshot_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in each stored snapshot before the marts and reports use it."""
    markets = read_table(spark, data_dir, "markets")
    return audits.snapshot_quality_audit(inputs.history(spark, data_dir), markets)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a monitored market has no snapshot, which results in zero momentum."""
    markets = read_table(spark, data_dir, "markets")
    return audits.snapshot_gaps(inputs.history(spark, data_dir), markets)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live feed against the stored snapshot for each market and day."""
    live_feed = read_table(spark, data_dir, "live_feed")
    return audits.feed_reconciliation(live_feed, inputs.history(spark, data_dir))


def topic_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic partition for offset gaps and out-of-order timestamps."""
    return audits.topic_log_audit(read_table(spark, data_dir, "feed_messages"))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants, which reports count as separate artists, to a canonical name."""
    return identity.artist_name_variants(inputs.history(spark, data_dir))


def track_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each track's title and artist, since reports group by name."""
    return identity.track_name_history(inputs.read_cleaned_history(spark, data_dir))


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group track ids that refer to the same song so that its versions can be deduplicated."""
    return identity.song_identity_groups(inputs.read_cleaned_history(spark, data_dir))


def top_songs_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank today's top ten songs across all markets, counting all versions of a song as one."""
    todays_tracks = marts.stg_tracks(inputs.read_latest_day(spark, data_dir))
    return identity.top_songs(todays_tracks, song_identity_groups(spark, data_dir))
