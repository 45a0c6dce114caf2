"""Classifier of channel political leaning, based on the labels of co-shared and linked channels."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.config import LEFT, RIGHT, STUDY, Study
from recgraph.operators.joins import lookup
from recgraph.operators.overlap import add_reverse_pairs
from recgraph.plans.audiences.profiles import audience_profiles
from recgraph.plans.export.edges import CHANNEL_PAIR_KEY, build_edges
from recgraph.plans.export.leanings import latest_leanings
from recgraph.plans.export.shares import filter_known_users, channel_shares
from recgraph.plans.models.evaluation import (
    TRAIN,
    UNLABELLED,
    compute_label_accuracy,
    get_score_table,
    split_labels,
    get_training_labels,
)
from recgraph.scratch import (
    materialize_all,
    materialize_and_measure,
    resolve_output_folder,
)
from recgraph.sources.readers import Sources
from recgraph.sources.tables import store

FEATURES = ["audience_tilt", "neighbour_tilt"]

# Neutral pseudo-count that shrinks the tilt of channels with few observations towards 0.
PRIOR_OBSERVATIONS = 2
REG_PARAM = 0.001

# Floating-point summation order varies between runs, so round off the digits it could affect.
FEATURE_DIGITS = 9
COEFFICIENT_DIGITS = 4


def build_channel_features(
    sharers: DataFrame, pairs: DataFrame, leanings: DataFrame
) -> DataFrame:
    """Compute how far right each channel's co-shared channels and linked channels lean.

    ``sharers`` and ``pairs`` are materialized tables of distinct user-channel pairs and distinct
    recommended channel pairs. Neither feature uses the channel's own label, which avoids label
    leakage and keeps the features consistent between training and prediction.
    """
    audience_tilts = audience_profiles(filter_known_users(sharers), leanings).select(
        "channel_id",
        _compute_smoothed_tilt(F.col("mean_right_share"), F.col("scored_users")).alias(
            "audience_tilt"
        ),
    )
    links = add_reverse_pairs(
        pairs.toDF("channel_id", "subject"), "channel_id", "subject"
    )
    right_share = F.avg((F.col("leaning") == RIGHT).cast("double"))
    neighbour_tilts = (
        lookup(links.filter("channel_id != subject"), leanings, ["channel_id"], "inner")
        .groupBy(F.col("subject").alias("channel_id"))
        .agg(_compute_smoothed_tilt(right_share, F.count("*")).alias("neighbour_tilt"))
    )
    channel_ids = sharers.select("channel_id").union(
        pairs.select(F.explode(F.array(*CHANNEL_PAIR_KEY)))
    )
    return (
        channel_ids.dropna()
        .distinct()
        .join(audience_tilts, "channel_id", "left")
        .join(neighbour_tilts, "channel_id", "left")
        .fillna(0.0, FEATURES)
    )


def classify_channels(
    shares: DataFrame, edges: DataFrame, leanings: DataFrame
) -> DataFrame:
    """Fit a logistic regression to the training channels, and score all channels with it."""
    sharers, pairs, labels = materialize_all(
        shares.select("user_id", "channel_id").distinct(),
        edges.select(*CHANNEL_PAIR_KEY).distinct(),
        split_labels(leanings),
    )
    features = build_channel_features(sharers, pairs, get_training_labels(labels))
    is_training = F.col("split") == TRAIN
    label = (F.col("known_leaning") == RIGHT).cast("double")
    channels, metrics = materialize_and_measure(
        features.join(labels, "channel_id", "left").fillna(UNLABELLED, ["split"]),
        right_share=F.avg(F.when(is_training, label)),
    )
    if metrics["right_share"] is None:
        probability = F.lit(0.5)
    elif metrics["right_share"] in (0, 1):
        probability = F.lit(metrics["right_share"])
    else:
        probability = _fit_logistic_regression(
            channels.filter(is_training).withColumn("label", label)
        )
    return channels.select(
        "channel_id",
        "known_leaning",
        "split",
        probability.alias("right_probability"),
        F.when(probability >= 0.5, RIGHT).otherwise(LEFT).alias("predicted_leaning"),
    )


def predict_channel_leaning(
    spark: SparkSession, data_dir: str, study: Study = STUDY, output: str | None = None
) -> DataFrame:
    """Estimate each channel's probability of being RIGHT from its co-shared and linked channels.

    Returns one row per shared or recommended channel. 20% of the labels are held out, and the
    accuracy on them is stored alongside a majority-class baseline.
    """
    sources = Sources(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    predictions = classify_channels(
        channel_shares(sources, study),
        build_edges(sources, study),
        latest_leanings(sources.classifications, study),
    )
    stored_predictions = store(predictions, folder / "predicted_leanings")
    accuracy = compute_label_accuracy(stored_predictions, F.col("predicted_leaning"))
    get_score_table(folder, "channel_leaning").replace(accuracy)
    return stored_predictions


def _compute_smoothed_tilt(right_share: Column, num_observations: Column) -> Column:
    shrinkage_factor = num_observations / (num_observations + PRIOR_OBSERVATIONS)
    return F.round((2 * right_share - 1) * shrinkage_factor, FEATURE_DIGITS)


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit the model and return the probability of RIGHT as an expression over the features."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        training_df
    )
    model = LogisticRegression(regParam=REG_PARAM).fit(vectors)
    log_odds = F.lit(round(model.intercept, COEFFICIENT_DIGITS))
    for feature, coefficient in zip(FEATURES, model.coefficients.toArray().tolist()):
        log_odds += F.col(feature) * round(coefficient, COEFFICIENT_DIGITS)
    return 1 / (1 + F.exp(-log_odds))
