"""Artist and collaboration metrics from search result credits, including guest artists.

All operators take the output of :func:`chartloom.operators.responses.explode_credits`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.graph import connected_components, page_rank
from chartloom.runtime import materialize

# Artist sets are split into blocks of this size to distribute pair generation across tasks.
ARTISTS_PER_BLOCK = 200


def credited_artist_stats(credits: DataFrame) -> DataFrame:
    """Count each artist's distinct lead tracks, guest tracks and markets."""
    distinct_credits = (
        credits.filter(F.isnotnull("track_id"))
        .select(
            "country", "track_id", F.posexplode("artists").alias("place", "artist_name")
        )
        .filter(F.col("artist_name") != "")
        .select(
            "artist_name", "country", "track_id", (F.col("place") == 0).alias("leads")
        )
        .distinct()
    )
    is_lead = F.col("leads")
    track_id = F.col("track_id")
    return distinct_credits.groupBy("artist_name").agg(
        F.count_distinct(F.when(is_lead, track_id)).alias("n_lead_tracks"),
        F.count_distinct(F.when(~is_lead, track_id)).alias("n_guest_tracks"),
        F.count_distinct("country").alias("n_markets"),
    )


def _distinct_artist_sets(credits: DataFrame) -> DataFrame:
    """Return one row per distinct set of co-credited artists, however often it occurs."""
    names = F.sort_array(
        F.array_distinct(F.array_remove(F.array_compact("artists"), ""))
    )
    return materialize(credits.select(names.alias("artists")).distinct())


def _build_block_pairs(artist_sets: DataFrame) -> DataFrame:
    """Build and repartition all (``sources``, ``targets``) block pairs of each artist set."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("artists"), F.lit(1)), F.lit(ARTISTS_PER_BLOCK)
    )
    blocks = F.transform(
        starts, lambda start: F.slice("artists", start, ARTISTS_PER_BLOCK)
    )
    # An explicit count stops Spark from coalescing small partitions that fan out when exploded.
    n_partitions = int(
        artist_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        artist_sets.select(blocks.alias("blocks"))
        .select(F.explode("blocks").alias("sources"), "blocks")
        .select("sources", F.explode("blocks").alias("targets"))
        .repartition(n_partitions, "sources", "targets")
    )


def _build_collab_edges(artist_sets: DataFrame) -> DataFrame:
    """Build edges in both directions between artists credited on the same track."""
    return (
        _build_block_pairs(artist_sets)
        .select(F.explode("sources").alias("src"), "targets")
        .select("src", F.explode("targets").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def artist_collab_groups(credits: DataFrame) -> DataFrame:
    """Return each artist's connected component and partner count in the collaboration graph."""
    artist_sets = _distinct_artist_sets(credits)
    star_edges = artist_sets.select(
        F.explode("artists").alias("src"), F.get("artists", 0).alias("dst")
    )
    artists = star_edges.select(F.col("src").alias("node")).distinct()
    groups = connected_components(artists, star_edges).toDF(
        "artist_name", "group_name", "group_size"
    )
    partner_counts = (
        _build_collab_edges(artist_sets)
        .groupBy("src")
        .count()
        .toDF("artist_name", "n_partners")
    )
    return groups.join(partner_counts, "artist_name", "left").fillna(0, ["n_partners"])


def artist_collab_rank(credits: DataFrame) -> DataFrame:
    """Compute PageRank for every artist with at least one partner in the collaboration graph."""
    edges = materialize(_build_collab_edges(_distinct_artist_sets(credits)))
    return page_rank(edges).toDF("artist_name", "n_partners", "centrality")
