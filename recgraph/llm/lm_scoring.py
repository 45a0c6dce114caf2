"""Document scoring with a GRU language model trained on the corpus itself.

The network predicts *units*. Each frequent word has a dedicated unit, and other words are hashed
into shared units by suffix. A word's probability within its unit is proportional to its smoothed
count, so a fixed-size network covers the full vocabulary, which stays in a DataFrame.

Training runs one epoch, split into a few rounds of parameter averaging. In each round, the tasks
start from the same weights and train on their own partitions, and Spark averages the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recgraph.llm.batches import (
    rebatch_by_size,
    flatten_bytes,
    lists,
    split_lowercase_words,
    map_batches,
    counts_to_run_ids,
    splitmix64,
)
from recgraph.llm.frames import (
    held_out,
    select_texts_with_id,
    most_frequent,
    read_table,
    materialize_and_release_shuffle,
    select_texts,
)
from recgraph.llm.gru import END_TOKEN_ID, Network, NetworkConfig, Trainer
from recgraph.operators.joins import salted_lookup

SMOOTHING = 0.1
LEARNING_RATES = (0.05, 0.03, 0.015, 0.005)
BATCH_BYTES = 4 << 20

# Limits on the number and byte length of words whose counts are broadcast; the rest are joined.
COMMON_WORDS = 1 << 18
MAX_COMMON_WORD_BYTES = 64

SUFFIX_BYTES = 3


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps words in ``own`` to dedicated units and all other words to suffix hash buckets.

    ``numbers`` remaps the ids, ``END_TOKEN_ID`` first, so units of similar frequency share a class.
    """

    own: pa.Array
    numbers: np.ndarray

    def of_words(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        suffixes = np.zeros(len(words), np.uint64)
        for i in range(1, SUFFIX_BYTES + 1):
            suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        buckets = splitmix64(suffixes) % np.uint64(
            len(self.numbers) - 1 - len(self.own)
        )
        word_idx = pc.index_in(words, self.own).fill_null(-1).to_numpy()
        return self.numbers[
            1
            + np.where(word_idx < 0, len(self.own) + buckets.astype(np.int64), word_idx)
        ]

    def of_texts(self, words: pa.DictionaryArray, lengths: np.ndarray) -> np.ndarray:
        """Encode concatenated texts of ``lengths`` words, appending ``END_TOKEN_ID`` to each."""
        nonempty_words = pc.if_else(
            pc.equal(words.dictionary, ""), " ", words.dictionary
        )
        units = self.of_words(nonempty_words).astype(np.int32)[words.indices.to_numpy()]
        return np.insert(units, np.cumsum(lengths), END_TOKEN_ID)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        counts: every ``word`` in the training documents with its ``count``.
        documents, tokens, distinct: training set counts; the last two include the end token.
        masses: per unit, the total smoothed count of its words and one out-of-vocabulary word.
    """

    counts: DataFrame
    documents: int
    tokens: int
    distinct: int
    units: UnitVocabulary
    masses: np.ndarray
    shape: NetworkConfig
    weights: np.ndarray


def train_language_model(
    documents: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    learning_rates: Sequence[float] = LEARNING_RATES,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Count words and train on ``documents``, with one round per entry in ``learning_rates``.

    Null text is treated as empty and rows are not deduplicated. With no documents, all units are
    equally likely. Counts are exact; the weights also depend on how the input is partitioned.
    """
    texts = select_texts(documents, id_column, text_column)
    partial_counts = map_batches(texts, _count_words, "word string, count long")
    counts = materialize_and_release_shuffle(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    sort_keys = [("count", "descending"), ("word", "ascending")]
    ranked = _collect_common_words(counts, COMMON_WORDS).sort_by(sort_keys)
    top_words = (
        ranked["word"]
        .take(np.arange(min(config.units // 2, len(ranked))))
        .combine_chunks()
    )
    token_counts, distinct_counts = _count_by_unit(
        counts, UnitVocabulary(top_words, np.arange(config.units))
    )
    token_counts[END_TOKEN_ID] = texts.count()
    distinct_counts[END_TOKEN_ID] = token_counts[END_TOKEN_ID] > 0
    is_hash_bucket = np.arange(config.units) > len(top_words)
    masses = token_counts + SMOOTHING * np.maximum(distinct_counts + is_hash_bucket, 1)
    unit_order = np.concatenate(
        [[END_TOKEN_ID], 1 + np.argsort(-masses[1:], kind="stable")]
    )
    vocab = UnitVocabulary(top_words, np.argsort(unit_order))
    masses = masses[unit_order]

    weights = Network.from_frequencies(config, masses, seed).flat
    assigned_round = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(len(learning_rates)))
    for round_idx, learning_rate in enumerate(learning_rates):
        weights = _train_and_average_weights(
            texts.filter(assigned_round == round_idx),
            vocab,
            config,
            weights,
            learning_rate,
        )
    sizes = (
        int(token_counts[END_TOKEN_ID]),
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )
    return LanguageModel(counts, *sizes, vocab, masses, config, weights)


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Compute the base-10 log-probability of each document's lowercased words and end token.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (smoothed
    unigram baseline) and ``score`` (full model).

    Null or empty text is scored as just the end token. Long texts are not truncated, and the hidden
    state is carried throughout. Each id must identify one text: duplicate rows get the same result,
    and rows with a null id are dropped. Other columns are ignored. Empty input returns no rows.
    """
    common_counts = _collect_common_words(model.counts, common_words).combine_chunks()
    vocab = model.units
    masses = model.masses
    config = model.shape
    weights = model.weights

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(config, weights)
        for batch in rebatch_by_size(batches, 4 * BATCH_BYTES):
            streams, chunk_stats = zip(
                *(
                    _look_up_common_words(chunk, common_counts, vocab, masses)
                    for chunk in rebatch_by_size([batch], BATCH_BYTES)
                )
            )
            doc_stats = pa.concat_batches(chunk_stats)
            log_p = network.log_likelihoods(
                np.concatenate(streams), doc_stats["n_tokens"].to_numpy()
            )
            yield doc_stats.append_column("log_units", pa.array(log_p / math.log(10)))

    schema = """id long, n_tokens long, n_common long, log_common double, rare array<string>,
                 log_masses double, log_units double"""
    texts = select_texts_with_id(documents, id_column, text_column)
    scored = materialize_and_release_shuffle(map_batches(texts, score_batches, schema))
    rare_words = scored.select("id", F.explode("rare").alias("word"))
    gain = F.log10((F.col("count") + SMOOTHING) / SMOOTHING)
    rare_gains = salted_lookup(rare_words, model.counts, ["word"], "inner").select(
        "id", gain.alias("gain")
    )
    # Add one null marker per input row so each id's sums can be divided by its duplicate count.
    gains_with_markers = rare_gains.union(scored.select("id", F.lit(None)))
    rows_per_id = F.count("*") - F.count("gain")
    rare_stats = gains_with_markers.groupBy("id").agg(
        (F.count("gain") / rows_per_id).cast("long").alias("n_rare"),
        F.coalesce(F.sum("gain") / rows_per_id, F.lit(0.0)).alias("gain"),
    )
    log_counts = (
        F.col("log_common") + F.col("gain") + math.log10(model.documents + SMOOTHING)
    )
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    return scored.join(rare_stats, "id").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_common") + F.col("n_rare") + min(model.documents, 1)).alias(
            "n_known"
        ),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts - F.col("log_masses") + F.col("log_units")).alias("score"),
    )


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save a model to a new directory as two Parquet tables, ``counts`` and ``network``."""
    network = {
        "sizes": [(model.documents, model.tokens, model.distinct)],
        "own": pa.array([model.units.own.to_pylist()], pa.list_(pa.string())),
        "numbers": [model.units.numbers],
        "masses": [model.masses],
        "shape": [astuple(model.shape)],
        "weights": [model.weights],
    }
    model.counts.write.parquet(f"{path}/counts")
    model.counts.sparkSession.createDataFrame(pa.table(network)).write.parquet(
        f"{path}/network"
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``. Its scores match the original's."""
    sizes, top_words, unit_ids, masses, config, weights = spark.read.parquet(
        f"{path}/network"
    ).first()
    return LanguageModel(
        spark.read.parquet(f"{path}/counts"),
        *sizes,
        UnitVocabulary(pa.array(top_words, pa.string()), np.array(unit_ids)),
        np.array(masses),
        NetworkConfig(*config),
        np.array(weights, np.float32),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and score all of them."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out("doc_id", 10)
    model = train_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, 4 * BATCH_BYTES):
        words, _ = split_lowercase_words(batch["text"])
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        yield pa.record_batch({"word": words.dictionary, "count": counts}).filter(
            counts > 0
        )


def _collect_common_words(counts: DataFrame, max_words: int) -> pa.Table:
    short_words = counts.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    return most_frequent(short_words, max_words).toArrow()


def _count_by_unit(counts: DataFrame, vocab: UnitVocabulary) -> np.ndarray:
    """Return the token count and distinct word count for each unit."""

    def assign_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"unit": vocab.of_words(batch["word"]), "count": batch["count"]}
            )

    by_unit = map_batches(counts, assign_units, "unit long, count long").groupBy("unit")
    totals = np.zeros((2, len(vocab.numbers)), np.int64)
    for unit, *sums in by_unit.agg(F.sum("count"), F.count("*")).collect():
        totals[:, unit] = sums
    return totals


def _train_and_average_weights(
    texts: DataFrame,
    vocab: UnitVocabulary,
    config: NetworkConfig,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train on each partition and average the resulting parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Network(config, weights), learning_rate)
        n_tokens = 0
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            stream = vocab.of_texts(*split_lowercase_words(batch["text"]))
            trainer.learn(stream)
            n_tokens += len(stream)
        if n_tokens:
            yield pa.record_batch(
                {"tokens": [n_tokens], "weights": [trainer.network.flat]}
            )

    partition_weights = map_batches(
        texts, train_partition, "tokens long, weights array<float>"
    )
    weighted_mean = F.sum(F.col("col").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    averaged = (
        partition_weights.select("tokens", F.posexplode("weights"))
        .groupBy("pos")
        .agg(weighted_mean)
        .toArrow()
    )
    return (
        averaged.sort_by("pos")[1].to_numpy().astype(np.float32)
        if len(averaged)
        else weights
    )


def _look_up_common_words(
    batch: pa.RecordBatch,
    common_counts: pa.Table,
    vocab: UnitVocabulary,
    masses: np.ndarray,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return unit ids and per-document totals; ``rare`` words count as unseen until the join."""
    words, lengths = split_lowercase_words(batch["text"])
    stream = vocab.of_texts(words, lengths)
    counts = common_counts["count"].take(
        pc.index_in(words.dictionary, common_counts["word"])
    )
    counts = counts.fill_null(0).to_numpy()
    word_idx = words.indices.to_numpy()
    row_idx = counts_to_run_ids(lengths)
    is_rare = (counts == 0)[word_idx]
    n_rare = np.bincount(row_idx[is_rare], minlength=len(batch))
    log_common = np.bincount(
        row_idx, np.log10(counts + SMOOTHING)[word_idx], len(batch)
    )
    return stream, pa.record_batch(
        {
            "id": batch["id"],
            "n_tokens": lengths + 1,
            "n_common": lengths - n_rare,
            "log_common": log_common.astype(float),
            "rare": lists(words.dictionary.take(word_idx[is_rare]), n_rare),
            "log_masses": np.bincount(
                counts_to_run_ids(lengths + 1), np.log10(masses)[stream]
            ),
        }
    )
