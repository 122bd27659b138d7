"""Next-day score forecasting and chart exit prediction.

Both models are linear. They are fitted with MLlib on every day before today and then applied as
plain column expressions.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numeric import clamp
from chartloom.learning.features import FEATURES, build_entry_features
from chartloom.operators.marts import stg_tracks
from chartloom.operators.ranking import first_row_per_key
from chartloom.operators.selection import snapshot_slice
from chartloom.operators.trends import MARKET_TRACK_KEY
from chartloom.runtime import materialize_as_table
from chartloom.schemas import MAX_SCORE, MIN_SCORE, SNAPSHOT_KEY

# A small ridge penalty keeps the fit stable, as several features are nearly collinear.
RIDGE_PENALTY = 1e-3
# Every iteration scans the history, and a tighter tolerance does not improve the ranking.
TOLERANCE = 1e-3
# Round coefficients because floating-point sums across tasks vary slightly between runs.
COEFFICIENT_DIGITS = 6


def _build_training_set(examples: DataFrame, label: Column) -> DataFrame:
    vector = array_to_vector(F.array(*FEATURES).cast("array<double>"))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    intercept, *weights = (
        round(float(value), COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    terms = (
        F.col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)
    )
    return sum(terms, F.lit(intercept))


def _with_outcomes(entries: DataFrame, raw: DataFrame, today: date) -> DataFrame:
    """Deduplicate yesterday's entries and add today's ``actual`` score and ``exited`` flag."""
    previous_entries = snapshot_slice(entries, today - timedelta(days=1))
    outcomes = (
        snapshot_slice(raw, today)
        .groupBy(*MARKET_TRACK_KEY)
        .agg(F.max("popularity").alias("actual"), F.lit(False).alias("exited"))
    )
    return (
        first_row_per_key(previous_entries, MARKET_TRACK_KEY, [F.desc("popularity")])
        .join(outcomes, list(MARKET_TRACK_KEY), "left")
        .fillna(True, ["exited"])
    )


def forecast_scores(raw: DataFrame, today: date) -> DataFrame:
    """Return today's ``predicted`` and ``actual`` scores for each entry scored yesterday.

    The model predicts the change in score, and falls back to no change without training data.
    """
    features = build_entry_features(stg_tracks(raw), today)
    entries = materialize_as_table(features.filter(F.isnotnull("popularity")))
    examples = entries.filter(F.isnotnull("next_change"))
    predicted_change = F.lit(0.0)
    if not examples.isEmpty():
        estimator = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
        predicted_change = _linear_predictor(
            estimator.fit(_build_training_set(examples, F.col("next_change")))
        )
    return _with_outcomes(entries, raw, today).select(
        *MARKET_TRACK_KEY,
        F.col("popularity").alias("last_popularity"),
        clamp(F.col("score") + predicted_change, MIN_SCORE, MAX_SCORE).alias(
            "predicted"
        ),
        "actual",
    )


def evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the RMSE of the forecasts and of a no-change baseline."""
    actual = F.col("actual").cast("double")
    prediction_columns = {"rmse": "predicted", "no_change_rmse": "last_popularity"}
    metrics = (
        F.sqrt(F.avg((F.col(column) - actual) ** 2)).alias(name)
        for name, column in prediction_columns.items()
    )
    return forecasts.agg(F.count(actual).alias("n_rows"), *metrics).first().asDict()


def _exit_probability(examples: DataFrame) -> Column:
    n_examples, n_exits = examples.agg(
        F.count("*"), F.count_if(~F.col("stays"))
    ).first()
    if n_exits in (0, n_examples):
        # The training data has at most one class, so fall back to the Laplace-smoothed exit rate.
        return F.lit((n_exits + 1) / (n_examples + 2))
    estimator = LogisticRegression(regParam=RIDGE_PENALTY, tol=TOLERANCE)
    return 1 / (
        1
        + F.exp(
            -_linear_predictor(
                estimator.fit(_build_training_set(examples, ~F.col("stays")))
            )
        )
    )


def predict_exits(raw: DataFrame, today: date) -> DataFrame:
    """Return the ``exit_probability`` and actual ``exited`` flag for each of yesterday's entries.

    Exits cannot be observed on a day when a market was not fetched, so that market's entries from
    the previous day are excluded from both training and the output.
    """
    labeled_snapshots = raw.select(
        "country", F.date_sub("fetch_date", 1).alias("fetch_date")
    ).distinct()
    entries = materialize_as_table(
        build_entry_features(stg_tracks(raw), today).join(
            materialize_as_table(labeled_snapshots), list(SNAPSHOT_KEY)
        )
    )
    probability = _exit_probability(
        entries.filter(F.col("fetch_date") < today - timedelta(days=1))
    )
    return _with_outcomes(entries, raw, today).select(
        *MARKET_TRACK_KEY, probability.alias("exit_probability"), "exited"
    )


def evaluate_exit_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ranking (``auc``) and calibration metrics for the exit probabilities."""
    labeled = predictions.withColumn("label", F.col("exited").cast("double"))
    metrics = labeled.agg(
        F.count("*").alias("n_rows"),
        F.avg("exit_probability").alias("mean_probability"),
        F.avg("label").alias("exit_share"),
    ).first()
    auc = None
    if metrics["exit_share"] not in (None, 0, 1):
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="exit_probability"
        ).evaluate(labeled)
    return {**metrics.asDict(), "auc": auc}
