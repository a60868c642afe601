"""Spark ML models that extend the retention model or serve as challenger models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, log1p

from stillhere.errors import ConvergenceError, InsufficientClientsError
from stillhere.functions.daybits import DayBitmap
from stillhere.functions.terms import quoted
from stillhere.operators.evaluation import Trial
from stillhere.operators.history import History, with_pattern
from stillhere.operators.reports import aggregate
from stillhere.periods import MONTH_DAYS, DayRange, add_days
from stillhere.session import checkpoint, checkpoint_to_parquet
from stillhere.sources.scratch import ScratchSpace

_RECENT_SPANS = (3, 7, 14, 28, 56)
_LEVEL_SLOTS = 4096
_PATTERN_FEATURES = {
    "log_silence": "log1p(n - recency)",
    "root_silence": "sqrt(n - recency)",
    "log_frequency": "log1p(frequency)",
    "log_recency": "log1p(recency)",
    "log_age": "log1p(n)",
    "never_returned": "double(frequency = 0)",
    "usage_rate": "(frequency + 1) / (recency + 2)",
    "log_missed_days": "log1p((n - recency) * (frequency + 1) / (recency + 2))",
}

# Regularisation strength of the logistic regression, as a prior of this many neutral clients per coefficient.
_PRIOR_CLIENTS = 20

# Spark ML requires an iteration limit; with this value, only the convergence tolerance stops training.
_UNLIMITED_ITERATIONS = 2**31 - 1
_CLUSTERING_ATTEMPTS = 10


def recalibrate(bins: DataFrame) -> DataFrame:
    """Add ``calibrated_prob`` to a reliability table by isotonic regression on the observed return rates."""
    bins = checkpoint(bins.select("bin", "n_clients", "n_returned").coalesce(1))
    rates = bins.select(
        "*", F.expr("double(bin) AS position"), F.expr("n_returned / n_clients AS rate")
    )
    regression = IsotonicRegression(
        featuresCol="position",
        labelCol="rate",
        weightCol="n_clients",
        predictionCol="calibrated_prob",
    )
    return regression.fit(rates).transform(rates).drop("position", "rate")


def predict_returns(
    history: History, window: DayRange, horizon: int = MONTH_DAYS
) -> DataFrame:
    """Predict ``prob_return`` per client in ``window``: the probability of activity in the next ``horizon`` days.

    A logistic regression is trained on the window of equal length ending ``horizon`` days earlier, the latest
    one whose labels are known by the end of ``window``. No later data leaks into the model.
    """
    train_window = DayRange.ending(add_days(window.last, -horizon), len(window))
    with ScratchSpace(history.frame.sparkSession, "return-chances") as scratch:
        history = history.saved(scratch)
        dataset = Trial.of(history, train_window)
        labelled = dataset.clients.withColumn(
            "label", (dataset.actual_days(horizon) > 0).cast("double")
        )
        train_df = scratch.save(
            _with_features(labelled, history.bits, train_window, history.dims).select(
                "features", "label"
            )
        )
        if not (n_examples := train_df.count()):
            raise InsufficientClientsError(
                f"there are no clients to learn from in {train_window}"
            )
        regression = LogisticRegression(
            regParam=_PRIOR_CLIENTS / n_examples,
            tol=1e-6,
            maxIter=_UNLIMITED_ITERATIONS,
        )

        window_bits = history.bits.within(window)
        clients = with_pattern(
            history.clients(window).where(window_bits.any()), window_bits
        )
        predictions = regression.fit(train_df).transform(
            _with_features(clients, history.bits, window, history.dims)
        )
        prob_return = vector_to_array(F.col("probability"))[1]
        return scratch.result(
            predictions.select(
                *map(quoted, history.keys), prob_return.alias("prob_return")
            )
        )


def _with_features(
    clients: DataFrame, bits: DayBitmap, window: DayRange, dims: Sequence[str]
) -> DataFrame:
    """Add a ``features`` vector of activity features for ``window``, followed by the separately hashed dimensions."""
    features = {name: F.expr(expr) for name, expr in _PATTERN_FEATURES.items()}
    for days in _RECENT_SPANS:
        recent_bits = bits.within(DayRange.ending(window.last, min(days, len(window))))
        features[f"log_days_in_last_{days}"] = log1p(recent_bits.count())
    df = clients.withColumns(features)
    input_cols = list(features)
    if dims:
        hasher = FeatureHasher(
            inputCols=[*dims],
            categoricalCols=[*dims],
            outputCol="levels",
            numFeatures=_LEVEL_SLOTS,
        )
        df = hasher.transform(df)
        input_cols = [*input_cols, "levels"]
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(df)
        .withMetadata("features", {})
    )


def assign_usage_segments(
    scored: DataFrame,
    feature_cols: Sequence[str] = ("prob_active", "prob_daily_usage"),
    n_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Add a k-means ``segment`` on the unscaled ``feature_cols``, numbered by the product of its centroid coordinates.

    Scores depend only on the pattern, so k-means runs on the distinct points, weighted by client count.
    """
    scored = checkpoint_to_parquet(scored, "scored-clients")
    points = aggregate(scored, feature_cols, weight="double(count(*))")
    points = checkpoint(
        points.withColumn("features", array_to_vector(array(*feature_cols)))
    )
    n_points = points.count()
    if n_points <= n_segments:
        centroids = [list(row) for row in points.select(*feature_cols).collect()] or [
            [0.0] * len(feature_cols)
        ]
    else:
        centroids = _fit_centroids(points, n_segments, seed)
    centroids.sort(key=lambda centroid: (math.prod(centroid), centroid))
    distances = ", ".join(
        " + ".join(
            f"pow({col} - {value!r}D, 2)" for col, value in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    nearest_index = (
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )
    return scored.withColumn("segment", F.expr(nearest_index))


def _fit_centroids(points: DataFrame, n_segments: int, seed: int) -> list[list[float]]:
    """Fit k-means and return the centroids, retrying with a new seed if any cluster is empty."""
    for attempt in range(_CLUSTERING_ATTEMPTS):
        kmeans = KMeans(
            k=n_segments,
            weightCol="weight",
            seed=seed + attempt,
            tol=1e-3,
            maxIter=_UNLIMITED_ITERATIONS,
        )
        kmeans_model = kmeans.fit(points)
        if sum(size > 0 for size in kmeans_model.summary.clusterSizes) == n_segments:
            return [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
    raise ConvergenceError(
        f"each of {_CLUSTERING_ATTEMPTS} clusterings left one of the {n_segments} segments empty"
    )
