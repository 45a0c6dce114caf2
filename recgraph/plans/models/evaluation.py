"""Train/test splitting and model evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recgraph.config import LEFT, RIGHT
from recgraph.folders import Folder
from recgraph.sources.tables import Table

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_SPLIT_MODULUS = 5

SCORE_SCHEMA = "measure string, model double, baseline double, cases bigint"


def split_labels(leanings: DataFrame) -> DataFrame:
    """Return each labelled channel's ``known_leaning`` and a deterministic ``split`` by id hash."""
    is_test = F.crc32(F.col("channel_id").cast("binary")) % TEST_SPLIT_MODULUS == 0
    return leanings.select(
        "channel_id",
        F.col("leaning").alias("known_leaning"),
        F.when(is_test, TEST).otherwise(TRAIN).alias("split"),
    )


def get_training_labels(labels: DataFrame) -> DataFrame:
    """Return the training split's labels. Models must use only these to avoid label leakage."""
    train_labels = labels.filter(F.col("split") == TRAIN)
    return train_labels.select("channel_id", F.col("known_leaning").alias("leaning"))


def get_score_table(folder: Folder, model: str) -> Table:
    return Table(folder / "scores" / model, SCORE_SCHEMA)


def score(
    predictions: DataFrame,
    metric_name: str,
    model: Column,
    baseline: Column,
    cases: Column,
) -> DataFrame:
    """Aggregate ``predictions`` into one row for the table returned by ``get_score_table``."""
    return predictions.agg(
        F.lit(metric_name).alias("measure"),
        model.alias("model"),
        baseline.alias("baseline"),
        cases.alias("cases"),
    )


def compute_label_accuracy(
    predictions: DataFrame, predicted_label: Column
) -> DataFrame:
    """Compute test accuracy for the model and a baseline predicting the majority training class."""
    true_label = F.col("known_leaning")

    def compute_accuracy(split: str, label: Column | str) -> Column:
        return F.avg(
            F.when(F.col("split") == split, (true_label == label).cast("double"))
        )

    majority_baseline = F.when(
        compute_accuracy(TRAIN, LEFT) > 0.5, compute_accuracy(TEST, LEFT)
    )
    return score(
        predictions,
        "test_accuracy",
        model=compute_accuracy(TEST, predicted_label),
        baseline=majority_baseline.otherwise(compute_accuracy(TEST, RIGHT)),
        cases=F.count_if(F.col("split") == TEST),
    )
