"""Spark MLlib models trained on the screen's indicators."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from barsignals.functions.numbers import finite_or_null
from barsignals.operators.indicators import with_rsi, with_stochastic
from barsignals.operators.series import Series
from barsignals.sources.schemas import SIGNAL_KEY, SIGNAL_VALUE_COLUMNS
from barsignals.sources.scratch import cached

SETUP_FEATURES = {
    "z_stoch": "stoch_k",
    "z_macd": "(macd_black - macd_red) / price",
    "z_nvi": "(nvi_black - nvi_red) / nvi_red",
}
SETUP_CLUSTERS = 6
KMEANS_RESTARTS = 4

OSCILLATORS = ("rsi_2", "rsi_14", "stoch_k", "stoch_d")
REBOUND_HORIZON = 5
TRAIN, SCORE = "train", "score"
# Log odds beyond this would round a probability to exactly 0 or 1.
MAX_LOG_ODDS = 30.0


def standardize_setups(signals: DataFrame) -> DataFrame:
    """Compute z-scores of the three setup features for rows with finite values and positive denominators."""
    finite_df = (
        signals.select(*SIGNAL_KEY, *SIGNAL_VALUE_COLUMNS)
        .withColumns(finite_or_null(*SIGNAL_VALUE_COLUMNS))
        .dropna()
    )
    features_df = finite_df.where("price > 0 AND nvi_red > 0").selectExpr(
        *SIGNAL_KEY,
        *(f"{formula} AS {name}" for name, formula in SETUP_FEATURES.items()),
    )
    stats = features_df.selectExpr(
        *(
            f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in SETUP_FEATURES
        )
    ).first()
    return features_df.withColumns(
        {
            name: (
                (F.col(name) - mean) / stddev
                if stddev and math.isfinite(stddev)
                else F.lit(0.0)
            )
            for name, (mean, stddev) in zip(SETUP_FEATURES, stats)
        }
    )


def cluster_setups(
    setups: DataFrame,
    num_clusters: int = SETUP_CLUSTERS,
    num_restarts: int = KMEANS_RESTARTS,
) -> DataFrame:
    """Add `cluster_no` using k-means. The features are heavy-tailed, so the best of several restarts is used."""
    assembled_df = VectorAssembler(
        inputCols=list(SETUP_FEATURES), outputCol="features"
    ).transform(setups)
    with cached(assembled_df.select("features")) as features_df:
        if features_df.isEmpty():
            return setups.withColumn("cluster_no", F.lit(0))

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=100,
                tol=0.02,
                predictionCol="cluster_no",
            ).fit(features_df)

        with ThreadPoolExecutor(num_restarts) as pool:
            models = list(
                pool.map(
                    inheritable_thread_target(setups.sparkSession)(fit_kmeans),
                    range(num_restarts),
                )
            )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(assembled_df)
        .drop("features")
    )


def build_rebound_examples(closes: Series, cutoff: date) -> DataFrame:
    """Return the daily bars with all oscillators defined, setting `label` to 1 if the close is higher five bars later.

    A bar's `fold` is 'train' only if that later bar is dated on or before the cutoff, so prices after the cutoff
    cannot leak into training labels.
    """
    with_exits = closes.shifted(
        REBOUND_HORIZON, exit_close="close", exit_date="bar_date"
    )
    features_df = with_stochastic(with_rsi(with_exits)).rows.dropna(
        subset=list(OSCILLATORS)
    )
    fold = F.when(F.col("exit_date") <= cutoff, TRAIN).otherwise(SCORE)
    label = (F.col("exit_close") > F.col("close")).cast("int")
    return features_df.select(
        "ticker", "bar_date", fold.alias("fold"), label.alias("label"), *OSCILLATORS
    )


def fit_rebound_probability(train_df: DataFrame) -> Column:
    """Fit an unregularized logistic regression of `label` on the oscillators and return its probability expression."""
    label_range = train_df.agg(F.min("label"), F.max("label")).first()
    if label_range[0] == label_range[1]:
        log_odds = F.lit({None: 0.0, 0: -MAX_LOG_ODDS, 1: MAX_LOG_ODDS}[label_range[0]])
    else:
        features_df = VectorAssembler(
            inputCols=list(OSCILLATORS), outputCol="features"
        ).transform(train_df)
        model = LogisticRegression(family="binomial", regParam=0.0).fit(features_df)
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(OSCILLATORS, model.coefficients)
        )
        log_odds = sum(terms, F.lit(model.intercept))
    return 1 / (
        1
        + F.exp(
            -F.greatest(F.least(log_odds, F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS))
        )
    )
