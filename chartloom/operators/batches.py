"""Validate incoming rows against the history table's length limits and unique key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import first_overlong_column
from chartloom.operators.combine import union_by_name
from chartloom.operators.ranking import first_row_per_key
from chartloom.operators.selection import get_distinct_days
from chartloom.runtime import materialize
from chartloom.schemas import BATCH_TRACKS, CHART_ENTRY_KEY, RAW_TRACKS, SNAPSHOT_KEY


def with_batch_metadata(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Inner join rows to their batch to add its snapshot key and load time (``fetched_at``)."""
    return rows.join(batches.withColumnRenamed("loaded_at", "fetched_at"), "batch_id")


def conform_rows(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the snapshot key and load time to every row, plus an ``error`` if it is invalid.

    The error is ``no_batch`` or the name of the first column that exceeds its length limit.
    """
    enriched = rows.join(
        batches.withColumnRenamed("loaded_at", "fetched_at"), "batch_id", "left"
    )
    error = F.when(F.isnull("fetched_at"), "no_batch").otherwise(
        first_overlong_column(RAW_TRACKS)
    )
    return enriched.withColumn("error", error)


def deduplicate_tracks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row by ``order_by`` per track and snapshot, and all null track id rows."""
    null_id_discriminator = F.when(F.isnull("track_id"), F.col("row_id"))
    return first_row_per_key(df, (*CHART_ENTRY_KEY, null_id_discriminator), order_by)


def insert_ignore(
    existing: DataFrame, incoming: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate ``incoming`` using ``order_by`` and drop rows whose key is in ``existing``."""
    return deduplicate_tracks(incoming, order_by).join(
        existing, list(CHART_ENTRY_KEY), "left_anti"
    )


def validate_batches(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` naming an overlong column, or null if the batch is valid."""
    violations = (
        rows.select("batch_id", first_overlong_column(BATCH_TRACKS).alias("offence"))
        .filter(F.isnotnull("offence"))
        .groupBy("batch_id")
        .agg(F.min("offence").alias("offence"))
    )
    reason = F.concat(
        F.coalesce(first_overlong_column(["country"]), "offence"), F.lit("_too_long")
    )
    return (
        batches.join(violations, "batch_id", "left")
        .withColumn("reason", reason)
        .drop("offence")
    )


def get_latest_valid_batches(validated_batches: DataFrame) -> DataFrame:
    """Return the latest valid batch per snapshot, since it would overwrite all earlier ones."""
    accepted = validated_batches.filter(F.isnull("reason")).drop("reason")
    return first_row_per_key(
        accepted, SNAPSHOT_KEY, (F.desc("loaded_at"), F.desc("batch_id"))
    )


def ingest_summary(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the input row count and maximum score of each batch, both defaulting to 0."""
    batch_stats = rows.groupBy("batch_id").agg(
        F.count("*").alias("n_tracks"), F.max("popularity").alias("max_popularity")
    )
    return (
        batches.select("batch_id", *SNAPSHOT_KEY)
        .join(batch_stats, "batch_id", "left")
        .fillna(0)
    )


def load_impact(raw: DataFrame, batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Count the track ids that would change in each snapshot the batches would overwrite.

    This is a dry run: only the batch dates are read from ``raw``, and nothing is written to it.
    """
    latest_batches = materialize(
        get_latest_valid_batches(validate_batches(batches, rows))
    )
    incoming = deduplicate_tracks(with_batch_metadata(latest_batches, rows), ["row_id"])
    existing = raw.filter(
        F.col("fetch_date").isin(get_distinct_days(latest_batches))
    ).join(latest_batches, list(SNAPSHOT_KEY))
    # Replace null scores with an out-of-range sentinel so they compare like any other value.
    score = F.coalesce(F.col("popularity").cast("bigint"), F.lit(2**32))
    before, after = F.col("before"), F.col("after")
    changes = (
        union_by_name(
            existing.withColumn("before", score), incoming.withColumn("after", score)
        )
        .filter(F.isnotnull("track_id"))
        .groupBy("batch_id", "track_id")
        .agg(F.max(before).alias("before"), F.max(after).alias("after"))
        .groupBy("batch_id")
        .agg(
            F.count_if(before.isNull()).alias("n_added"),
            F.count_if(after.isNull()).alias("n_removed"),
            F.count_if(before != after).alias("n_rescored"),
            F.count_if(before == after).alias("n_unchanged"),
        )
    )
    return (
        latest_batches.select("batch_id", *SNAPSHOT_KEY)
        .join(changes, "batch_id", "left")
        .fillna(0)
    )
