"""Tests for the ML models, evaluated on held-out days and against NumPy and pandas references."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartloom.learning import clusters, next_day, recommend
from chartloom.operators.marts import stg_tracks
from chartloom.operators.selection import get_latest_day
from chartloom.plans import models
from chartloom.queries import inputs
from chartloom.queries import models as queries
from chartloom.sources import tables
from tests.support import DAY, assert_matches_sql, history, collect_rows, run_sql

YESTERDAYS_ENTRIES_SQL = """
WITH entries AS (
    SELECT country, track_id, (SELECT max(fetch_date) FROM raw_tracks) - fetch_date AS age,
           max(popularity) AS popularity
    FROM raw_tracks GROUP BY ALL
)
SELECT y.country, y.track_id, y.popularity AS last_popularity, t.popularity AS actual,
       t.age IS NULL AS exited, y.country IN (SELECT country FROM entries WHERE age = 0) AS fetched
FROM entries y
LEFT JOIN entries t ON t.age = 0 AND t.country = y.country AND t.track_id = y.track_id
WHERE y.age = 1 AND y.track_id IS NOT NULL
"""

ARTIST_ROWS_SQL = """
SELECT country, trim(artist_name, ' ') AS artist,
       fetch_date > (SELECT max(fetch_date) FROM raw_tracks) - 7 AS held_out
FROM raw_tracks WHERE track_id IS NOT NULL AND artist NOT IN ('', 'Unknown')
"""


def read_quality_metrics(warehouse):
    return dict(
        collect_rows(warehouse.table(tables.MODEL_QUALITY).read(), "measure", "value")
    )


def compute_roc_auc(labels, probabilities):
    n_positives = labels.sum()
    u_statistic = (
        probabilities.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    )
    return u_statistic / (n_positives * (len(labels) - n_positives))


@pytest.mark.parametrize("data", ["sf0.001", "awkward", "empty"])
def test_previous_day_scored_entries_get_forecasts_in_range(spark, data_dirs, data):
    result_df = queries.forecast_next_day_score(spark, data_dirs[data])
    expected_sql = f"""
        SELECT country, track_id, last_popularity, actual
        FROM ({YESTERDAYS_ENTRIES_SQL}) WHERE last_popularity IS NOT NULL"""
    assert_matches_sql(result_df.drop("predicted"), data_dirs[data], expected_sql)
    assert all(
        50 <= predicted <= 99 for (predicted,) in collect_rows(result_df, "predicted")
    )


@pytest.mark.parametrize("data", ["sf0.001", "awkward", "empty"])
def test_entries_in_fetched_markets_get_exit_probabilities(spark, data_dirs, data):
    result_df = queries.predict_chart_exit(spark, data_dirs[data])
    expected_sql = f"SELECT country, track_id, exited FROM ({YESTERDAYS_ENTRIES_SQL}) WHERE fetched"
    assert_matches_sql(
        result_df.drop("exit_probability"), data_dirs[data], expected_sql
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_rows(result_df, "exit_probability")
    )


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_forecast_beats_naive_baseline(spark, warehouse, data_dirs, data):
    raw_df = inputs.history(spark, data_dirs[data])
    forecast_pdf = (
        models.forecast_scores(warehouse, raw_df, get_latest_day(raw_df))
        .toPandas()
        .dropna()
    )
    rmse = np.sqrt(((forecast_pdf.predicted - forecast_pdf.actual) ** 2).mean())
    baseline_rmse = np.sqrt(
        ((forecast_pdf.last_popularity - forecast_pdf.actual) ** 2).mean()
    )
    assert rmse < 0.95 * baseline_rmse
    assert read_quality_metrics(warehouse) == pytest.approx(
        {"n_rows": len(forecast_pdf), "rmse": rmse, "no_change_rmse": baseline_rmse}
    )


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_exit_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, warehouse, data_dirs, data
):
    raw_df = inputs.history(spark, data_dirs[data])
    result_pdf = models.predict_exits(
        warehouse, raw_df, get_latest_day(raw_df)
    ).toPandas()
    auc = compute_roc_auc(result_pdf.exited, result_pdf.exit_probability)
    assert auc > 0.78
    assert result_pdf.exit_probability.mean() == pytest.approx(
        result_pdf.exited.mean(), abs=0.05
    )
    assert read_quality_metrics(warehouse)["auc"] == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize(
    ("model", "output"),
    [
        (next_day.forecast_scores, "predicted"),
        (next_day.predict_exits, "exit_probability"),
    ],
)
def test_predictions_are_independent_of_target_day_rows_and_partitioning(
    spark, data_dirs, model, output
):
    raw_df = inputs.history(spark, data_dirs["sf0.01"])
    today = get_latest_day(raw_df)
    is_before_today = F.col("fetch_date") < today
    altered_df = raw_df.repartition(5, "id").withColumns(
        {
            "popularity": F.when(is_before_today, F.col("popularity")).otherwise(51),
            "track_id": F.when(is_before_today, F.col("track_id")).otherwise(
                F.reverse("track_id")
            ),
        }
    )
    columns = ("country", "track_id", output)
    assert collect_rows(model(altered_df, today), *columns) == collect_rows(
        model(raw_df, today), *columns
    )


def test_models_fall_back_to_baselines_with_two_days_of_history(spark):
    yesterday = DAY - timedelta(days=1)
    raw_df = history(
        spark,
        "track_id popularity fetch_date",
        [
            ("a", 70, yesterday),
            ("b", 120, yesterday),
            ("c", None, yesterday),
            ("a", 72, DAY),
        ],
    )
    assert collect_rows(next_day.forecast_scores(raw_df, DAY)) == [
        ("FR", "a", 70, 70.0, 72),
        ("FR", "b", 120, 99.0, None),
    ]
    assert (
        collect_rows(next_day.predict_exits(raw_df, DAY), "exit_probability")
        == [(0.5,)] * 3
    )


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "sf0.1", "awkward"])
def test_clusters_converge_with_exact_centroid_distances(spark, data_dirs, data):
    artists_pdf = run_sql(data_dirs[data], ARTIST_ROWS_SQL).to_pandas()
    counts = pd.crosstab(artists_pdf.country, artists_pdf.artist)
    profiles = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    result_pdf = (
        queries.cluster_markets(spark, data_dirs[data]).toPandas().set_index("country")
    )
    assert sorted(result_pdf.index) == sorted(counts.index)
    result_pdf = result_pdf.loc[counts.index]

    assert set(result_pdf.cluster_id) == set(range(5))
    assert list(result_pdf.n_artists) == list((counts > 0).sum(axis=1))
    centroids = np.array(
        [profiles[result_pdf.cluster_id == c].mean(axis=0) for c in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    n = len(profiles)
    assigned_distances = distances[np.arange(n), result_pdf.cluster_id]
    assert result_pdf.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    if n >= 20:
        total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
        assert (assigned_distances**2).sum() <= 0.9 * (n - 5) / (
            n - 1
        ) * total_sum_of_squares


def test_clusters_are_independent_of_partitioning(spark, data_dirs):
    stg_df = inputs.read_cleaned_history(spark, data_dirs["sf0.01"])
    expected_df, actual_df = map(
        clusters.cluster_markets, (stg_df, stg_df.repartition(7, "track_id"))
    )
    assert collect_rows(expected_df, "country", "cluster_id") == collect_rows(
        actual_df, "country", "cluster_id"
    )


@pytest.mark.parametrize(
    ("artists", "n_clusters"), [("AAAABBC", 3), ("AB", 2), ("A", 1), ("", 0)]
)
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, artists, n_clusters):
    raw_df = history(
        spark,
        "country artist_name",
        [(f"M{n}", name) for n, name in enumerate(artists)],
    )
    result = collect_rows(
        clusters.cluster_markets(stg_tracks(raw_df)), "cluster_id", "distance"
    )
    assert len(result) == len(artists)
    assert len(set(result)) == n_clusters
    assert all(distance == 0 for _, distance in result)


def recommend_by_popularity(artists_pdf):
    train_pdf = artists_pdf[~artists_pdf.held_out].drop_duplicates()
    market_counts = train_pdf.artist.value_counts()
    ranking = sorted(
        market_counts.index, key=lambda artist: (-market_counts[artist], artist)
    )
    return sorted(
        (country, rank, artist)
        for country, known_artists in train_pdf.groupby("country")
        .artist.agg(set)
        .items()
        for rank, artist in enumerate(
            [name for name in ranking if name not in known_artists][:5], 1
        )
    )


@pytest.mark.parametrize("data", ["sf0.001", "awkward", "empty"])
def test_recommendations_exclude_known_artists_and_fill_available_ranks(
    spark, data_dirs, data
):
    artists_pdf = run_sql(data_dirs[data], ARTIST_ROWS_SQL).to_pandas()
    charted = set(artists_pdf.itertuples(index=False, name=None))
    result = collect_rows(queries.recommend_market_artists(spark, data_dirs[data]))
    assert [row[:2] for row in result] == [
        row[:2] for row in recommend_by_popularity(artists_pdf)
    ]
    assert len({(country, artist) for country, _, artist, _ in result}) == len(result)
    for country, _, artist, hit in result:
        assert (country, artist, False) not in charted
        assert artist in set(artists_pdf.artist[~artists_pdf.held_out])
        assert hit == ((country, artist, True) in charted)


def test_recommendations_beat_popularity_baseline(spark, warehouse, data_dirs):
    artists_pdf = run_sql(data_dirs["sf0.1"], ARTIST_ROWS_SQL).to_pandas()
    charted = set(artists_pdf.itertuples(index=False, name=None))
    baseline_rows = recommend_by_popularity(artists_pdf)
    baseline_hit_rate = np.mean(
        [(country, artist, True) in charted for country, _, artist in baseline_rows]
    )
    raw_df = inputs.history(spark, data_dirs["sf0.1"])
    hit_rate = (
        models.recommend_artists(warehouse, raw_df, get_latest_day(raw_df))
        .toPandas()
        .hit.mean()
    )
    assert hit_rate > 3 * baseline_hit_rate
    assert read_quality_metrics(warehouse) == pytest.approx(
        {"hit_share": hit_rate, "baseline_hit_share": baseline_hit_rate}
    )


def test_held_out_days_do_not_leak_into_recommendations(spark, data_dirs):
    stg_df = inputs.read_cleaned_history(spark, data_dirs["sf0.001"])
    today = get_latest_day(stg_df)
    train_df = stg_df.where(
        F.col("fetch_date") <= today - timedelta(days=7)
    ).repartition(3, "track_id")
    actual_df = recommend.recommend(recommend.get_known_artists(stg_df, today))
    expected_df = recommend.recommend(recommend.get_known_artists(train_df, today))
    assert collect_rows(actual_df) == collect_rows(expected_df)
