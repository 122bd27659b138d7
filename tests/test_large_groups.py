"""Tests for operators that split large groups, with thresholds lowered to force splitting."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartloom.operators import audits, credits, graph, ranking
from chartloom.operators.combine import salted_join, with_group_aggregates
from chartloom.operators.similarity import similar_markets
from chartloom.plans import export
from chartloom.plans.marts import rebuild_marts
from chartloom.queries import inputs
from chartloom.queries.sql import build_statement
from chartloom.sources.files import read_table
from tests.support import DAY, assert_matches_sql, create_df, sort_rows, collect_rows

EDGES_SCHEMA = {"src": "string", "dst": "string"}

# These settings make Spark plan small inputs as if they were large.
LARGE_INPUT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    for name, value in LARGE_INPUT_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_INPUT_CONF:
        spark.conf.unset(name)


@pytest.fixture
def groups():
    rng = random.Random(0)
    sizes = {"cold": 1, "hot": 300, "mild": 10, "warm": 11}
    return {key: rng.sample(range(10_000), size) for key, size in sizes.items()}


def create_groups_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_df(spark, {"key": "string", "value": "int"}, rows)


def test_row_numbers_are_contiguous_across_partitions(spark):
    numbered_df = ranking.with_row_number(
        spark.range(500).orderBy("id", ascending=False), "number"
    )
    assert collect_rows(numbered_df) == [(n, 500 - n) for n in range(500)]


def test_splitting_groups_preserves_ranks(spark, groups):
    ranked_df = ranking.with_group_rank(
        create_groups_df(spark, groups), ["key"], ["value"], task_rows=10
    )
    assert collect_rows(ranked_df) == [
        (key, value, rank)
        for key in groups
        for rank, value in enumerate(sorted(groups[key]), 1)
    ]


def test_only_hot_keys_are_selected_for_splitting(spark, groups):
    hot_keys_df = ranking._find_hot_keys(
        create_groups_df(spark, groups), ["key"], task_rows=10
    )
    assert collect_rows(hot_keys_df, "key") == [("hot",)]


def test_lag_crosses_block_boundaries(spark, groups):
    df = create_groups_df(spark, groups)
    lagged_df = ranking.with_lag(
        df, "before", "value", ["key"], ["value"], task_rows=10
    )
    assert collect_rows(lagged_df) == [
        (key, value, previous)
        for key in groups
        for previous, value in pairwise([None, *sorted(groups[key])])
    ]


def test_group_aggregates_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "IF(id < 50, id, -1) AS key"
    )
    result_df = with_group_aggregates(
        skewed_df, ["key"], F.count("*").alias("size")
    ).withColumn("task", F.spark_partition_id())
    hot_key_partitions = {
        (size, partition_id)
        for key, _, size, partition_id in collect_rows(result_df)
        if key == -1
    }
    assert {size for size, _ in hot_key_partitions} == {199_950}
    assert len(hot_key_partitions) >= 4


def test_salted_join_matches_unsalted_join(spark, groups):
    skewed_df = create_groups_df(spark, groups)
    lookup_df = create_df(
        spark, {"key": "string", "tag": "int"}, [("hot", 1), ("hot", 2), ("other", 3)]
    )
    assert collect_rows(
        salted_join(skewed_df, lookup_df, ["key"], "value")
    ) == collect_rows(skewed_df.join(lookup_df, "key"))


def test_topic_log_audit_tracks_gaps_and_delays_across_blocks(spark, data_dirs):
    audit_df = audits.topic_log_audit(
        read_table(spark, data_dirs["awkward"], "feed_messages"), 3
    )
    assert_matches_sql(
        audit_df, data_dirs["awkward"], build_statement("topic_log_audit")
    )


def test_connected_components_are_found_across_partitions(spark):
    names = [f"n{n}" for n in random.Random(0).sample(range(1_000), 300)]
    chain = names[:200]
    star = names[200:290]
    clique = names[290:299]
    isolated = names[299:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *combinations(clique, 2),
    ]
    nodes_df = create_df(spark, {"node": "string"}, zip(names))
    components_df = graph.connected_components(
        nodes_df, create_df(spark, EDGES_SCHEMA, edges), chunk_edges=1
    )
    assert collect_rows(components_df) == sort_rows(
        (node, min(component), len(component))
        for component in (chain, star, clique, isolated)
        for node in component
    )


def test_page_rank_matches_reference_when_hub_is_sharded(spark):
    neighbors = defaultdict(set)
    for src, dst in [*(("hub", str(n)) for n in range(30)), *pairwise("0123abc")]:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    expected = dict.fromkeys(neighbors, 1 / len(neighbors))
    for _ in range(6):
        contributions = {
            node: rank / len(neighbors[node]) for node, rank in expected.items()
        }
        expected = {
            node: 0.15 / len(neighbors) + 0.85 * sum(map(contributions.get, adjacent))
            for node, adjacent in neighbors.items()
        }
    edges_df = create_df(
        spark, EDGES_SCHEMA, [(src, dst) for src in neighbors for dst in neighbors[src]]
    )
    ranks_df = graph.page_rank(edges_df, iterations=6, shard_edges=4)
    assert dict(collect_rows(ranks_df, "node", "rank")) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (2, 5, 9, 10)], ids=str
)
def test_similar_markets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    charts = {}
    for number in range(150):
        start, size = rng.choice([0, 5, 40]), rng.choice([1, 2, 3, 6, 12, 24, 40])
        tracks = {n for n in range(start, start + size) if rng.random() < 0.9}
        charts[f"M{number}"] = {*map(str, tracks), "everywhere"}
    rows = [(country, track) for country, tracks in charts.items() for track in tracks]
    entries_df = create_df(spark, {"country": "string", "track_id": "string"}, rows)
    overlaps = (
        (a, b, len(charts[a] & charts[b]), len(charts[a] | charts[b]))
        for a, b in combinations(sorted(charts), 2)
    )
    pairs_df = similar_markets(entries_df, threshold, shard_markets=20).drop(
        "similarity"
    )
    assert collect_rows(pairs_df) == [
        pair for pair in overlaps if Fraction(*pair[2:]) >= threshold
    ]


def test_large_artist_list_is_paired_across_partitions(spark):
    names = [f"n{n}" for n in range(2_000)]
    artist_lists_df = spark.createDataFrame(
        [(names,), (["n0", "guest"],)], "artists array<string>"
    )
    assert (
        len(
            set(
                collect_rows(
                    credits._build_block_pairs(artist_lists_df), F.spark_partition_id()
                )
            )
        )
        == 8
    )
    partner_counts = dict(
        collect_rows(
            credits.artist_collab_groups(artist_lists_df), "artist_name", "n_partners"
        )
    )
    assert partner_counts == {**dict.fromkeys(names, 1_999), "n0": 2_000, "guest": 1}


def test_export_is_sorted_across_files_and_overwrites_previous_export(spark, data_dirs):
    warehouse = inputs.create_warehouse_with_history(spark, data_dirs["sf0.001"])
    rebuild_marts(warehouse, DAY)
    for _ in range(2):
        export.export_marts(warehouse)
    files = sorted(Path(warehouse.location).glob("exports/top_tracks/*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        (-row["fetch_date"].toordinal(), row["country"], row["rank"]) for row in rows
    ]
    assert len(files) > 1
    assert sort_keys == sorted(set(sort_keys))
    numbered_rows = [(n, *row.values()) for n, row in enumerate(rows, start=1)]
    assert collect_rows(export.read_export(warehouse, "top_tracks")) == numbered_rows
