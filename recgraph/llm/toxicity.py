"""Toxicity scores from a linear classifier over character n-grams with naive Bayes features.

Features are binary indicators for the character n-grams of space-padded words. Each is scaled by
its naive Bayes log-count ratio, which measures how much more likely it is in toxic texts than in
clean ones (Wang and Manning, 2012). The ratios are computed over all labelled texts. A logistic
regression on a bounded sample then learns a coefficient for each feature.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.llm.batches import (
    rebatch_by_size,
    lists,
    map_batches,
    counts_to_offsets,
    run_starts,
)
from recgraph.llm.frames import (
    fetch_texts_by_id,
    held_out,
    read_table,
    materialize_and_release_shuffle,
    select_texts,
)
from recgraph.scratch import scratch_scope

NGRAM_LENGTHS = range(4, 9)
HASH_BITS = 22
BATCH_BYTES = 1 << 16

# Additive smoothing: the pseudocount is split by class prior, shrinking the ratios of rare n-grams
# towards zero. A feature must then exceed both the minimum ratio and the minimum z-score.
SMOOTHING_PSEUDOCOUNT = 20
MIN_LOG_COUNT_RATIO = 0.5
MIN_Z_SCORE = 4

MAX_FEATURES = 1 << 14
SAMPLE_ROWS = 200_000
SAMPLE_VALUES = 4_000_000

THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose logit is ``bias`` plus the ``weights`` of a text's hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps texts to toxicity probabilities."""
        feature_index = _build_feature_index(self.features)

        def score(texts: pa.Array) -> np.ndarray:
            row, feature = _extract_binary_features(texts, feature_index)
            return _sigmoid(
                self.bias + np.bincount(row, self.weights[feature], len(texts))
            )

        return score


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_features: int = MAX_FEATURES,
    sample_rows: int = SAMPLE_ROWS,
    sample_values: int = SAMPLE_VALUES,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels``.

    The regression is fitted on the top ``max_features`` n-grams by z-score, using a hash-based
    sample capped at roughly ``sample_rows`` documents and ``sample_values`` non-zero values.

    Rows with a null id or label are ignored, null texts are treated as empty, and a document is
    toxic if any of its labels is 1. If either class is missing, the model predicts the smoothed
    toxic class prior for every text, which is 1/3 when there are no labels.
    """
    doc_labels = labels.groupBy(F.col(id_column).cast("long").alias("id"))
    doc_labels = doc_labels.agg(
        F.max(F.col(label_column).cast("int") == 1).alias("toxic")
    ).dropna()
    with scratch_scope(documents.sparkSession):
        examples = materialize_and_release_shuffle(
            fetch_texts_by_id(
                select_texts(documents, id_column, text_column),
                materialize_and_release_shuffle(doc_labels),
            )
        )
        return _fit_model(examples, max_features, sample_rows, sample_values)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, toxicity ``score`` from 0 to 1 and ``predicted`` label.

    The score depends only on the text, which is not truncated. Null or empty texts are scored from
    the bias alone, and a score of exactly 0.5 is classified as toxic. Null ids and duplicate rows
    pass through. Empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            yield pa.record_batch(
                {"id": batch["id"], "score": _score_in_batches(scorer, batch["text"])}
            )

    texts = select_texts(documents, id_column, text_column)
    scored = map_batches(texts, score_batches, "id long, score double")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(F.col("id").alias(id_column), "score", predicted)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Filter out documents classified as toxic, preserving all columns. Requires no shuffle."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in rebatch_by_size(batches, 64 * BATCH_BYTES, text_alias):
            yield batch.filter(
                _score_in_batches(scorer, batch[text_alias].fill_null("")) < THRESHOLD
            )

    renamed = documents.toDF(*(f"column_{i}" for i in range(len(documents.columns))))
    text_alias = renamed.columns[documents.columns.index(text_column)]
    return map_batches(renamed, filter_batches, renamed.schema).toDF(*documents.columns)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in ``data_dir``, excluding the 20% held out for testing."""
    return read_table(spark, data_dir, "labels").filter(~held_out("doc_id", 5))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and score every document for toxicity."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, train_toxicity(documents, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "score", "predicted"
    )


def fit_logistic(
    sample: pa.Table, ratios: np.ndarray, l2_penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit an L2 logistic regression on features scaled by ``ratios``; return weights and bias."""
    feature_lists = sample["features"].combine_chunks()
    row = feature_lists.value_parent_indices().to_numpy()
    feature = feature_lists.flatten().to_numpy().astype(np.intp)
    labels = sample["toxic"].to_numpy().astype(float)

    def loss_and_grad(theta: np.ndarray) -> tuple[float, np.ndarray]:
        coef = theta[:-1]
        logits = theta[-1] + np.bincount(row, (coef * ratios)[feature], len(labels))
        errors = _sigmoid(logits) - labels
        grad = (
            np.bincount(feature, errors[row], len(ratios)) * ratios + l2_penalty * coef
        )
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + l2_penalty / 2 * coef @ coef
        return loss, np.append(grad, errors.sum())

    theta = _minimise_lbfgs(loss_and_grad, np.zeros(len(ratios) + 1))
    return theta[:-1] * ratios, float(theta[-1])


def _fit_model(
    examples: DataFrame, max_features: int, sample_rows: int, sample_values: int
) -> ToxicityModel:
    num_toxic, num_clean = examples.agg(
        F.count_if(F.col("toxic")), F.count_if(~F.col("toxic"))
    ).first()
    prior_model = ToxicityModel(
        np.zeros(0, np.int64), np.zeros(0), np.log((num_toxic + 1) / (num_clean + 2))
    )
    if not (num_toxic and num_clean):
        return prior_model
    selected = _select_features(examples, num_toxic, num_clean, max_features)
    features, ratios, doc_freqs = (column.to_numpy() for column in selected.columns)
    if not len(features):
        return prior_model

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(features)
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            row, feature = _extract_binary_features(batch["text"], feature_index)
            feature_lists = lists(
                feature.astype(np.int32), np.bincount(row, minlength=len(batch))
            )
            yield pa.record_batch(
                {"id": batch["id"], "toxic": batch["toxic"], "features": feature_lists}
            )

    fraction = min(
        sample_rows / (num_toxic + num_clean), sample_values / int(doc_freqs.sum())
    )
    sampled = examples.filter(
        F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < fraction * (1 << 40)
    )
    sample = map_batches(
        sampled, vectorise, "id long, toxic boolean, features array<int>"
    ).toArrow()
    return ToxicityModel(features, *fit_logistic(sample.sort_by("id"), ratios))


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for all n-grams of lowercased, space-padded words, in chunks."""
    lowercased = pc.utf8_lower(texts).to_pylist()
    offsets = counts_to_offsets([len(text) + 2 for text in lowercased])
    joined = "".join(f" {text} " for text in lowercased)
    # Treat ASCII punctuation and control characters as spaces.
    ascii_map = np.array(
        [code if chr(code).isalnum() else 32 for code in range(128)], np.uint32
    )
    for chunk_start in range(0, len(joined), 2 * BATCH_BYTES):
        chunk = joined[
            chunk_start : chunk_start + 2 * BATCH_BYTES + max(NGRAM_LENGTHS) - 1
        ]
        codes = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        codes = np.where(codes < 128, ascii_map.take(codes, mode="clip"), codes).astype(
            np.uint64
        )
        row = np.repeat(
            np.arange(len(texts)),
            np.diff(np.clip(offsets, chunk_start, chunk_start + len(chunk))),
        )
        hashes = np.zeros(len(codes) + 1, np.uint64)
        within_word = np.ones(len(codes), bool)
        is_word_char = codes != 32
        for length in range(1, min(max(NGRAM_LENGTHS), len(codes)) + 1):
            hashes = (hashes[:-1] + codes[length - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
            if length > 2:
                within_word = within_word[: len(hashes)] & is_word_char[length - 2 : -1]
            if length in NGRAM_LENGTHS:
                starts = np.flatnonzero(within_word)
                yield row[starts], (hashes[starts] >> 64 - HASH_BITS).view(np.int64)


def _extract_binary_features(
    texts: pa.Array, numbers: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row, n-gram hash) pairs.

    If given, the lookup table ``numbers`` maps hashes to feature indices; unknown ones are dropped.
    """
    pairs = [np.zeros(0, np.int64)]
    for row, feature in _hash_ngrams(texts):
        if numbers is not None:
            feature = numbers.take(feature)
            in_vocab = np.flatnonzero(feature >= 0)
            row, feature = row[in_vocab], feature[in_vocab]
        pairs.append(row << HASH_BITS | feature)
        if len(pairs) > 32:
            pairs = [_sorted_unique(pairs)]
    distinct = _sorted_unique(pairs)
    return distinct >> HASH_BITS, distinct & (1 << HASH_BITS) - 1


def _sorted_unique(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[run_starts(values)]


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    feature_index = np.full(1 << HASH_BITS, -1, np.min_scalar_type(-len(features) - 1))
    feature_index[features] = np.arange(len(features))
    return feature_index


def _score_in_batches(
    scorer: Callable[[pa.Array], np.ndarray], texts: pa.Array
) -> np.ndarray:
    batches = rebatch_by_size([pa.record_batch({"text": texts})], BATCH_BYTES)
    return np.concatenate([np.zeros(0), *(scorer(batch["text"]) for batch in batches)])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 << HASH_BITS, np.int32)
    for batch in rebatch_by_size(batches, BATCH_BYTES):
        row, feature = _extract_binary_features(batch["text"])
        np.add.at(
            counts, 2 * feature + batch["toxic"].to_numpy(False)[row], np.int32(1)
        )
    clean, toxic = counts[::2], counts[1::2]
    for features in np.array_split(np.flatnonzero(clean + toxic), 16):
        yield pa.record_batch(
            {"feature": features, "clean": clean[features], "toxic": toxic[features]}
        )


def _select_features(
    examples: DataFrame, toxic: int, clean: int, max_features: int
) -> pa.Table:
    """Return the top toxic features by z-score.

    The columns are ``feature``, ``ratio`` (log-count ratio) and ``holders`` (document frequency).
    """
    counts = map_batches(
        examples, _count_document_frequencies, "feature long, clean int, toxic int"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("p"), F.sum("clean").alias("q")
    )
    p = F.col("p")
    q = F.col("q")
    toxic_rate = toxic / (toxic + clean)
    ratio = F.log((p + SMOOTHING_PSEUDOCOUNT * toxic_rate) / toxic)
    ratio -= F.log((q + SMOOTHING_PSEUDOCOUNT * (1 - toxic_rate)) / clean)
    z_score = (p - toxic_rate * (p + q)) / F.sqrt(
        (p + q) * toxic_rate * (1 - toxic_rate)
    )
    significant = counts.filter((z_score > MIN_Z_SCORE) & (ratio > MIN_LOG_COUNT_RATIO))
    ranked = significant.orderBy(z_score.desc(), "feature").limit(max_features)
    return ranked.select(
        "feature", ratio.alias("ratio"), (p + q).alias("holders")
    ).toArrow()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    theta: np.ndarray,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise a smooth convex loss by L-BFGS until its relative decrease is within tolerance."""
    loss, grad = loss_and_grad(theta)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while True:
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := loss_and_grad(theta + direction))[0] > loss + 1e-4 * (
            grad @ direction
        ):
            direction = direction / 2
        if loss - trial[0] <= tolerance * max(loss, 1):
            return theta + direction
        history.append((direction, trial[1] - grad))
        theta, (loss, grad) = theta + direction, trial
