"""Entity resolution for artist names and track ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.spelling import folded
from chartloom.functions.text import is_valid_name
from chartloom.operators.combine import with_group_aggregates
from chartloom.operators.graph import connected_components
from chartloom.operators.marts import TOP_TRACKS_LIMIT
from chartloom.operators.ranking import first_row_per_key, top_n
from chartloom.runtime import materialize, materialize_as_table
from chartloom.schemas import UNKNOWN

NAME_COLUMNS = ("track_name", "artist_name")


def _filter_complete_names(stg: DataFrame) -> DataFrame:
    return stg.filter(
        is_valid_name(F.col("track_name")) & is_valid_name(F.col("artist_name"))
    )


def artist_name_variants(raw: DataFrame) -> DataFrame:
    """Map spellings that differ only in case, whitespace or Unicode form to the most frequent one.

    Rows are aggregated first, so only distinct spellings are normalized.
    """
    spellings = materialize(
        raw.filter(F.isnotnull("artist_name"))
        .groupBy("artist_name")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("folded", folded("artist_name"))
    )
    most_frequent = F.min(F.struct(-F.col("n_rows"), "artist_name"))["artist_name"]
    aggregates = (most_frequent.alias("usual_name"), F.count("*").alias("n_spellings"))
    return (
        with_group_aggregates(
            spellings.filter(F.col("folded") != ""), ["folded"], *aggregates
        )
        .filter(F.col("n_spellings") > 1)
        .select("artist_name", "usual_name", "n_rows", "n_spellings")
    )


def track_name_history(stg: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each track's title and artist.

    Each day uses the names reported by the most markets. ``valid_to`` is exclusive: it is the
    next version's first day.
    """
    name_counts = (
        _filter_complete_names(stg)
        .groupBy("track_id", "fetch_date", *NAME_COLUMNS)
        .count()
    )
    daily_names = first_row_per_key(
        name_counts, ("track_id", "fetch_date"), (F.desc("count"), *NAME_COLUMNS)
    )
    track_window = Window.partitionBy("track_id").orderBy("fetch_date")
    name_struct = F.struct(*NAME_COLUMNS)
    return (
        daily_names.withColumn(
            "unchanged", name_struct.eqNullSafe(F.lag(name_struct).over(track_window))
        )
        .filter(~F.col("unchanged"))
        .select(
            "track_id",
            F.row_number().over(track_window).alias("version_no"),
            *NAME_COLUMNS,
            F.col("fetch_date").alias("valid_from"),
            F.lead("fetch_date").over(track_window).alias("valid_to"),
        )
    )


def song_identity_groups(stg: DataFrame) -> DataFrame:
    """Assign a song id to each track id by transitively matching on title and artist.

    Matching ids are linked to the minimum id of their group rather than pairwise.
    """
    track_names = materialize_as_table(stg.select("track_id", *NAME_COLUMNS).distinct())
    linked = with_group_aggregates(
        _filter_complete_names(track_names),
        NAME_COLUMNS,
        F.min("track_id").alias("dst"),
    )
    edges = linked.select(F.col("track_id").alias("src"), "dst")
    nodes = track_names.select(F.col("track_id").alias("node")).distinct()
    return connected_components(nodes, edges).toDF("track_id", "song_id", "n_ids")


def top_songs(stg: DataFrame, songs: DataFrame, n: int = TOP_TRACKS_LIMIT) -> DataFrame:
    """Return the top ``songs`` by points in one day's rows, named from their highest-scoring row.

    Only a song's highest-scoring track id counts in each market, so multiple editions neither
    split nor inflate its points.
    """
    best_row = F.min(F.struct(F.bitwise_not("popularity"), *NAME_COLUMNS))
    totals = (
        stg.filter(F.isnotnull("popularity"))
        .fillna(UNKNOWN, list(NAME_COLUMNS))
        .join(songs, "track_id")
        .groupBy("song_id", "n_ids", "country")
        .agg(F.max("popularity").alias("score"), best_row.alias("best"))
        .groupBy("song_id", "n_ids")
        .agg(
            F.min("best").alias("best"),
            F.count("*").alias("n_markets"),
            F.sum("score").alias("points"),
        )
    )
    return top_n(totals, n, (F.desc("points"), "song_id")).select(
        "rank",
        "song_id",
        "best.track_name",
        "best.artist_name",
        "n_ids",
        "n_markets",
        "points",
    )
