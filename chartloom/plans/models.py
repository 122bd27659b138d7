"""Evaluate each model on held-out days and record its metrics."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.literals import literal_map
from chartloom.learning import next_day, recommend
from chartloom.operators.marts import stg_tracks
from chartloom.runtime import materialize, run_concurrently
from chartloom.sources import tables
from chartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _record_quality(
    warehouse: Warehouse, model: str, today: date, metrics: Mapping[str, float | None]
) -> None:
    log.info("%s on %s: %s", model, today, metrics)
    rows = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(today).alias("day"),
        F.lit(model).alias("model"),
        F.explode(literal_map(metrics, "string", "double")).alias("measure", "value"),
    )
    warehouse.table(tables.MODEL_QUALITY).upsert(rows, ("day", "model", "measure"))


def forecast_scores(warehouse: Warehouse, raw: DataFrame, today: date) -> DataFrame:
    """Forecast today's scores and record the errors of the model and a no-change baseline."""
    forecasts = materialize(next_day.forecast_scores(raw, today))
    _record_quality(
        warehouse, "next_day_score", today, next_day.evaluate_forecasts(forecasts)
    )
    return forecasts


def predict_exits(warehouse: Warehouse, raw: DataFrame, today: date) -> DataFrame:
    """Predict which of yesterday's entries exit the chart today and record evaluation metrics."""
    predictions = materialize(next_day.predict_exits(raw, today))
    _record_quality(
        warehouse, "chart_exit", today, next_day.evaluate_exit_predictions(predictions)
    )
    return predictions


def recommend_artists(warehouse: Warehouse, raw: DataFrame, today: date) -> DataFrame:
    """Recommend artists for the held-out last week and record model and baseline hit rates."""
    stg = stg_tracks(raw.filter(F.col("fetch_date") <= today))
    known_artists = recommend.get_known_artists(stg, today)
    recs, baseline_hit_rate = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            recommend.with_hits(recommend.recommend(known_artists), stg, today)
        ),
        lambda: recommend.baseline_hit_share(known_artists, stg, today),
    )
    metrics = {
        "hit_share": recommend.hit_share(recs),
        "baseline_hit_share": baseline_hit_rate,
    }
    _record_quality(warehouse, "market_artists", today, metrics)
    return recs
