"""K-means clustering of markets by their artist profiles.

There are too many artists to store a centroid as a local vector, so MLlib only computes the
initial assignments, on profiles feature-hashed to a fixed length. The exact iterations that follow
keep profiles and centroids as tables with one row per artist.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numeric import hash_bucket
from chartloom.functions.text import is_valid_name
from chartloom.operators.combine import with_group_aggregates
from chartloom.runtime import delete_materialized, materialize, materialize_as_table

NUM_CLUSTERS = 5
NUM_HASH_FEATURES = 512
MARKETS_PER_TASK = 500
MAX_TASKS = 20_000
# Stop iterating once at most this fraction of markets is closer to another cluster's centroid.
CONVERGENCE_THRESHOLD = 0.02
# Round squared distances to drop the digits that depend on floating-point summation order.
ROUNDING_DIGITS = 12


def build_market_profiles(stg: DataFrame) -> DataFrame:
    """Return each market's row count per valid artist name as an L2-normalized ``weight``."""
    counts = (
        stg.filter(is_valid_name(F.col("artist_name")))
        .groupBy("country", "artist_name")
        .count()
    )
    l2_norm = F.sqrt(F.sum(F.pow("count", 2))).alias("length")
    return with_group_aggregates(
        materialize_as_table(counts), ["country"], l2_norm
    ).select(
        "country", "artist_name", (F.col("count") / F.col("length")).alias("weight")
    )


def _initialize_clusters(
    profiles: DataFrame, n_markets: int, k: int, seed: int
) -> DataFrame:
    if n_markets <= k:
        return profiles.select("country", F.lit(0).alias("cluster_id")).distinct()
    sign = hash_bucket(2, F.lit("sign"), "artist_name") * 2 - 1
    feature_index = hash_bucket(NUM_HASH_FEATURES, "artist_name").alias("slot")
    hashed_features = profiles.groupBy("country", feature_index).agg(
        F.sum(F.col("weight") * sign).alias("value")
    )
    dense_features = F.transform(
        F.sequence(F.lit(0), F.lit(NUM_HASH_FEATURES - 1)),
        lambda index: F.coalesce(F.try_element_at("slots", index), F.lit(0.0)),
    )
    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    n_partitions = min(math.ceil(n_markets / MARKETS_PER_TASK), MAX_TASKS)
    vectors = materialize(
        hashed_features.repartition(n_partitions, "country")
        .groupBy("country")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("slots")
        )
        .sortWithinPartitions("country")
        .select("country", array_to_vector(dense_features).alias("features"))
    )
    # The default solver fails when there are fewer distinct vectors than clusters.
    model = KMeans(k=k, seed=seed, solver="row", predictionCol="cluster_id").fit(
        vectors
    )
    return materialize(model.transform(vectors).drop("features"))


def _compute_dot_products(
    profiles: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Materialize each market's dot ``products`` with the summed profiles of every cluster."""
    cluster = F.col("cluster_id")
    weight = F.col("weight")
    members = profiles.join(assignments, "country")
    sums = F.array(
        *(F.sum(F.when(cluster == c, weight).otherwise(0)) for c in range(k))
    )
    artist_sums = materialize_as_table(
        members.groupBy("artist_name").agg(sums.alias("sums"))
    )
    dot_products = materialize_as_table(
        members.join(artist_sums, "artist_name")
        .groupBy("country", cluster)
        .agg(
            F.count("*").alias("n_artists"),
            F.array(*(F.sum(weight * F.get("sums", c)) for c in range(k))).alias(
                "products"
            ),
        )
    )
    delete_materialized(artist_sums)
    return dot_products


def _compute_centroid_distances(
    dot_products: DataFrame, k: int
) -> tuple[DataFrame, set[int]]:
    """Return each market's squared centroid distances and the IDs of the non-empty clusters.

    ``own`` is the squared distance to the assigned centroid, and ``nearest`` to the closest one.
    For a unit-length profile ``x`` and the sum ``s`` of a cluster's ``n`` profiles, the squared
    distance is ``1 - 2 x.s / n + s.s / n^2``, where ``s.s`` is the sum of the members' ``x.s``.
    """
    cluster = F.col("cluster_id")
    own_product = F.get("products", cluster)
    cluster_stats = (
        dot_products.groupBy(cluster).agg(F.count("*"), F.sum(own_product)).collect()
    )
    squared_distances = {
        c: F.abs(
            F.round(
                1 - F.get("products", c) * (2 / n) + squared_norm / n**2,
                ROUNDING_DIGITS,
            )
        )
        for c, n, squared_norm in cluster_stats
    }
    distance_array = F.array(
        *(squared_distances.get(c, F.lit(math.inf)) for c in range(k))
    )
    distances = dot_products.withColumn("to_means", distance_array).withColumns(
        {"own": F.get("to_means", cluster), "nearest": F.array_min("to_means")}
    )
    return distances, set(squared_distances)


def cluster_markets(stg: DataFrame, k: int = NUM_CLUSTERS, seed: int = 0) -> DataFrame:
    """Return each market's ``cluster_id``, artist count and ``distance`` to its centroid.

    Produces ``k`` non-empty clusters unless there are fewer distinct profiles. Every iteration
    reduces the sum of squared distances, so the assignments converge without an iteration limit.
    """
    profiles = materialize_as_table(build_market_profiles(stg))
    n_markets = profiles.select("country").distinct().count()
    dot_products = _compute_dot_products(
        profiles, _initialize_clusters(profiles, n_markets, k, seed), k
    )
    cluster = F.col("cluster_id")
    is_misassigned = F.col("nearest") < F.col("own")
    while True:
        distances, nonempty_clusters = _compute_centroid_distances(dot_products, k)
        n_misassigned, outlier = distances.agg(
            F.count_if(is_misassigned),
            F.max(F.when(F.col("own") > 0, F.struct("own", "country"))),
        ).first()
        if len(nonempty_clusters) < k and outlier:
            empty_cluster = min(set(range(k)) - nonempty_clusters)
            new_cluster = F.when(F.col("country") == outlier["country"], empty_cluster)
        elif n_misassigned > CONVERGENCE_THRESHOLD * n_markets:
            new_cluster = F.when(
                is_misassigned,
                F.array_position("to_means", F.col("nearest")).cast("int") - 1,
            )
        else:
            break
        assignments = distances.select(
            "country", new_cluster.otherwise(cluster).alias("cluster_id")
        )
        previous_products = dot_products
        dot_products = _compute_dot_products(profiles, assignments, k)
        delete_materialized(previous_products)
    delete_materialized(profiles)
    return distances.select(
        "country", "n_artists", cluster, F.sqrt("own").alias("distance")
    )
