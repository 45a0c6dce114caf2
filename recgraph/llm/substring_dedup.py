"""Substring deduplication using a suffix array built from a prefix-free parse.

Prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019) splits the text at
triggers: content-defined windows selected by a rolling hash. A phrase runs from one trigger through
the next. Every suffix of the text is then a phrase suffix followed by a parse suffix. Because no
such phrase suffix is a prefix of another, the text's suffixes sort first by their rank in the
phrase dictionary and then by their rank in the parse.

Deduplication only compares the first ``length`` bytes of each suffix. Three changes adapt the
algorithm to that use case and to distributed execution:

* Equal phrase suffixes end in the same trigger, which also starts the following parse suffix. The
  dictionary and parse are therefore sharded by trigger, and each shard is sorted independently.
* A parse *entry* is a phrase plus as much of the following parse as its suffixes need. Entries are
  deduplicated by 128-bit fingerprint before any text is shuffled, so a passage costs the same to
  sort whether it occurs twice or a million times.
* A trigger with only one distinct entry needs no sorting, so all unrepeated text is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from recgraph.llm.batches import (
    rebatch_by_size,
    unflatten_bytes,
    flatten_bytes,
    lists,
    map_batches,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_starts,
    splitmix64,
)
from recgraph.llm.frames import (
    fetch_texts_by_id,
    select_texts_with_id,
    most_frequent,
    read_table,
    materialize_and_release_shuffle,
)
from recgraph.scratch import materialize_and_measure
from recgraph.session import get_shuffle_partitions

MIN_REPEAT_BYTES = 200
GRAM_BYTES = 8
BATCH_BYTES = 4 << 20
SCAN_BYTES = 1 << 16
SHARD_ENTRIES = 1 << 19

# Triggers with more occurrences are hot keys and are spread across all shards to avoid skew. They
# are detected in a sample where this threshold corresponds to about SAMPLED_OCCURRENCES hits.
# Sampling affects only the partitioning, not the result.
HOT_TRIGGER_OCCURRENCES = 2_000
SAMPLED_OCCURRENCES = 40
MAX_HOT_TRIGGERS = 1 << 20

# An entry represents ``suffixes`` consecutive suffixes. The first begins at ``start``, which is
# ``lead`` bytes before the closing trigger.
ENTRY_DTYPE = np.dtype(
    [
        ("trigger", "i8"),
        ("content", "i8"),
        ("id", "i8"),
        ("start", "i4"),
        ("lead", "i2"),
        ("suffixes", "i2"),
        ("role", "i1"),
    ],
    align=True,
)
ALONE, FIRST_OF_SEVERAL, FURTHER_COPY = range(3)

# A span holds the first and last start offsets of its repeated substrings.
SPAN_SCHEMA = "id long, start int, last int"
ENTRY_STATUS_SCHEMA = f"{SPAN_SCHEMA}, lead short, trigger long, repeated boolean, unsorted boolean, crowded boolean"


def find_repeats(
    texts: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    crowded_occurrences: int = HOT_TRIGGER_OCCURRENCES,
) -> DataFrame:
    """Return byte ranges ``id, start, end`` covering all repeated substrings of ``length`` bytes.

    ``texts`` must have non-null ``id`` and ``text`` columns. The ranges may overlap.
    """
    if not GRAM_BYTES < length <= 10_000:
        raise ValueError(f"length must be between {GRAM_BYTES + 1} and 10,000 bytes")
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_entries, hot_triggers = _estimate_parse_stats(
        texts, length, crowded_occurrences
    )
    num_shards = num_partitions * (num_entries // (num_partitions * SHARD_ENTRIES) + 1)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            yield _partition_entries(parse(batch, length), hot_triggers, num_shards)

    def explode_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES // 4):
            yield _partition_entries(
                _build_suffix_entries(batch, length), hot_triggers[:0], num_shards
            )

    def group_by_shard(df: DataFrame) -> GroupedData:
        # Assign shards round-robin; hashing would give some partitions several times their share.
        sharded = df.withColumn("shard", F.col("shard").cast("int"))
        return sharded.repartitionById(num_partitions, "shard").groupBy("shard")

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return group_by_shard(df).applyInArrow(
            lambda shard: _merge_duplicate_entries(shard, hot_triggers),
            ENTRY_STATUS_SCHEMA,
        )

    entry_status = materialize_and_release_shuffle(
        merge_duplicates(
            map_batches(texts, parse_batches, "shard long, entries binary")
        )
    )
    sortable = _with_entry_text(
        texts, entry_status.filter("unsorted AND NOT crowded"), length
    )
    sortable = sortable.withColumn("shard", F.pmod("trigger", F.lit(num_shards))).drop(
        "trigger"
    )
    spans = group_by_shard(sortable).applyInArrow(
        lambda shard: _find_adjacent_repeats(shard, length), SPAN_SCHEMA
    )
    if len(hot_triggers):
        # Hot triggers are too large to sort in one task, so match their suffixes by fingerprint.
        hot_entries = _with_entry_text(
            texts, entry_status.filter("unsorted AND crowded"), length
        )
        suffix_status = merge_duplicates(
            map_batches(hot_entries, explode_suffixes, "shard long, entries binary")
        )
        spans = spans.union(suffix_status.filter("repeated").select(spans.columns))
    spans = materialize_and_release_shuffle(spans).union(
        entry_status.filter("repeated").select(spans.columns)
    )
    return spans.select("id", "start", (F.col("last") + length).alias("end"))


def remove_repeats(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowded_occurrences: int = HOT_TRIGGER_OCCURRENCES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary. Returns the id, ``n_bytes``, the maximal ``removed`` ranges
    and the ``kept`` bytes. Range boundaries may split a multi-byte character.

    Null texts are treated as empty, texts shorter than ``length`` are unchanged, and long texts are
    not truncated. Each id must map to a single text: duplicate rows count as repeats of each other,
    and rows with a null id are dropped. Other columns are ignored. Empty input returns no rows.
    """
    texts = select_texts_with_id(documents, id_column, text_column)
    spans = find_repeats(texts, length, crowded_occurrences).groupBy("id")
    spans = spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_cut, rebatch_by_size(batches, BATCH_BYTES))

    schema = "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    texts_with_spans = texts.join(spans.hint("shuffle_hash"), "id", "left")
    return map_batches(texts_with_spans, remove_spans, schema).withColumnRenamed(
        "id", id_column
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document statistics and checksums."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def max_trigger_bytes(length: int) -> int:
    """Return the largest trigger width that guarantees a trigger in any ``length``-byte string."""
    return (length + GRAM_BYTES + 1) // 2


def find_triggers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the offsets of ``width``-byte windows whose minimum rolling hash is at either end.

    Unlike a hash-modulo test, this rule bounds the phrase length: a window always starts or ends
    at the position of a region's minimum hash.
    """
    trigger_starts = [np.zeros(0, np.int64)]
    num_grams = width - GRAM_BYTES + 1
    for chunk_start in range(0, len(data) - width + 1, SCAN_BYTES):
        chunk = data[chunk_start : chunk_start + SCAN_BYTES + width - 1]
        grams = np.ndarray(len(chunk) - GRAM_BYTES + 1, "<u8", chunk, strides=1)
        window_min = hashes = (grams * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(
            np.uint32
        )
        covered = 1
        while covered < num_grams:
            step = min(covered, num_grams - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        is_trigger = (window_min == hashes[: len(window_min)]) | (
            window_min == hashes[num_grams - 1 :]
        )
        trigger_starts.append(chunk_start + np.flatnonzero(is_trigger))
    return np.concatenate(trigger_starts)


def parse(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """Parse texts into entries. Each suffix of at least ``length`` bytes belongs to exactly one."""
    data, offsets = flatten_bytes(batch["text"])
    width = max_trigger_bytes(length)
    trigger_starts = find_triggers(data, width)
    row = np.searchsorted(offsets, trigger_starts, "right") - 1
    first = np.maximum(np.concatenate([[0], trigger_starts + 1])[:-1], offsets[row])
    last = np.minimum(trigger_starts, offsets[row + 1] - length)
    trigger_starts, row, first, last = (
        column[first <= last] for column in (trigger_starts, row, first, last)
    )
    entries = np.zeros(len(trigger_starts), ENTRY_DTYPE)
    entries["trigger"] = _compute_fingerprints(
        data, trigger_starts, trigger_starts + width, seed=0
    )
    entries["content"] = _compute_fingerprints(data, first, last + length, seed=1)
    entries["id"] = batch["id"].to_numpy()[row]
    entries["start"] = first - offsets[row]
    entries["lead"] = trigger_starts - first
    entries["suffixes"] = last - first + 1
    return entries


def _build_suffix_entries(batch: pa.RecordBatch, length: int) -> np.ndarray:
    data, offsets = flatten_bytes(batch["text"])
    counts = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], counts)
    entries = np.zeros(len(starts), ENTRY_DTYPE)
    entries["trigger"] = _compute_fingerprints(data, starts, starts + length, seed=0)
    entries["content"] = _compute_fingerprints(data, starts, starts + length, seed=1)
    entries["id"] = np.repeat(batch["id"].to_numpy(), counts)
    entries["start"] = concat_ranges(batch["start"].to_numpy(), counts)
    entries["suffixes"] = 1
    return entries


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    raw = data.tobytes()
    hashes = [
        xxh3_64_intdigest(raw[a:b], seed)
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _estimate_parse_stats(
    texts: DataFrame, length: int, hot_threshold: int
) -> tuple[int, np.ndarray]:
    """Estimate the number of parse entries and detect hot triggers from a sample."""

    def extract_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            yield pa.record_batch({"trigger": parse(batch, length)["trigger"]})

    fraction = min(1.0, SAMPLED_OCCURRENCES / hot_threshold)
    sample = texts.filter(
        F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < fraction * (1 << 20)
    )
    counts = (
        map_batches(sample, extract_triggers, "trigger long").groupBy("trigger").count()
    )
    counts, metrics = materialize_and_measure(counts, all=F.sum("count"))
    hot_triggers = most_frequent(
        counts.filter(F.col("count") > fraction * hot_threshold), MAX_HOT_TRIGGERS
    )
    return int((metrics["all"] or 0) / fraction), np.sort(
        hot_triggers.toArrow()["trigger"].to_numpy()
    )


def _partition_entries(
    entries: np.ndarray, hot_triggers: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Pack entries by shard. Among duplicates, only the first is routed to the trigger's shard."""
    entries = entries[np.argsort(entries["content"], kind="stable")]
    is_first = run_starts(entries["trigger"], entries["content"])
    entries["role"] = np.select(
        [~is_first, _in_multi_row_run(is_first)], [FURTHER_COPY, FIRST_OF_SEVERAL]
    )
    shard_key = np.select(
        [~is_first, np.isin(entries["trigger"], hot_triggers)],
        [
            splitmix64(entries["id"].astype(np.uint64)).view(np.int64),
            entries["content"],
        ],
        entries["trigger"],
    )
    order = np.argsort(shard_key % num_shards, kind="stable")
    shard_ids, counts = np.unique(shard_key % num_shards, return_counts=True)
    packed = unflatten_bytes(
        entries[order].view(np.uint8), counts_to_offsets(counts) * ENTRY_DTYPE.itemsize
    )
    return pa.record_batch({"shard": shard_ids, "entries": packed})


def _merge_duplicate_entries(shard: pa.Table, hot_triggers: np.ndarray) -> pa.Table:
    """Flag a shard's duplicate entries as ``repeated`` and those left to compare as ``unsorted``.

    A trigger's distinct entries need comparing if there are several and not all are already
    repeated, or if the trigger is hot.
    """
    entries = np.frombuffer(
        flatten_bytes(shard["entries"].combine_chunks())[0], ENTRY_DTYPE
    )
    duplicates = entries[entries["role"] == FURTHER_COPY]
    entries = entries[entries["role"] != FURTHER_COPY]
    entries = entries[np.lexsort((entries["content"], entries["trigger"]))]
    is_first = run_starts(entries["trigger"], entries["content"])
    is_repeated = _in_multi_row_run(is_first) | (entries["role"] != ALONE)
    trigger_group = np.cumsum(run_starts(entries["trigger"]))
    needs_sort = (np.bincount(trigger_group, is_first) > 1) & (
        np.bincount(trigger_group, ~is_repeated) > 0
    )
    is_unsorted = is_first & (
        needs_sort[trigger_group] | np.isin(entries["trigger"], hot_triggers)
    )

    output_mask = is_repeated | is_unsorted
    entries = np.concatenate([entries[output_mask], duplicates])
    return pa.table(
        {
            "id": entries["id"],
            "start": entries["start"],
            "last": entries["start"] + entries["suffixes"] - 1,
            "lead": entries["lead"],
            "trigger": entries["trigger"],
            "repeated": np.concatenate(
                [is_repeated[output_mask], np.ones(len(duplicates), bool)]
            ),
            "unsorted": np.concatenate(
                [is_unsorted[output_mask], np.zeros(len(duplicates), bool)]
            ),
            "crowded": np.isin(entries["trigger"], hot_triggers),
        }
    )


def _in_multi_row_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in runs longer than one row, given a mask of run starts."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def _with_entry_text(texts: DataFrame, entries: DataFrame, length: int) -> DataFrame:
    """Look up the bytes that each entry covers and add them as a ``text`` column."""
    entries_by_id = entries.groupBy("id").agg(
        F.collect_list(F.struct("start", "last", "lead", "trigger")).alias("entries")
    )
    joined = fetch_texts_by_id(
        texts.withColumn("text", F.col("text").cast("binary")), entries_by_id
    )
    text = F.substring(
        "text", F.col("start") + 1, F.col("last") - F.col("start") + length
    )
    return (
        joined.select("id", "text", F.inline("entries"))
        .withColumn("text", text)
        .drop("last")
    )


def _find_adjacent_repeats(entries: pa.Table, length: int) -> pa.Table:
    """Sort a shard's suffixes and return spans where adjacent ones share a ``length``-byte prefix.

    Phrase suffixes of different lengths are never equal, so each length is sorted separately.
    """
    data, offsets = flatten_bytes(entries["text"].combine_chunks())
    lead = entries["lead"].to_numpy().astype(np.int64)
    trigger_starts = offsets[:-1] + lead
    tail_lengths = offsets[1:] - trigger_starts
    parse_rank, lcp = _parse_suffix_array(data, trigger_starts, length)
    trigger_rank = np.cumsum(lcp < max_trigger_bytes(length))[parse_rank]

    min_distance = np.full(len(lead), length)
    max_distance = np.full(len(lead), -1)
    for distance, rows, phrase_rank in _dictionary_suffix_array(
        data, trigger_starts, lead, trigger_rank
    ):
        is_full_length = distance + tail_lengths[rows] >= length
        rows = rows[is_full_length]
        phrase_rank = phrase_rank[is_full_length]
        order = np.argsort(phrase_rank * len(lead) + parse_rank[rows])
        rows = rows[order]
        phrase_rank = phrase_rank[order]
        tail_rank = np.cumsum(lcp < length - distance)[parse_rank[rows]]
        repeated = rows[_in_multi_row_run(run_starts(phrase_rank, tail_rank))]
        min_distance[repeated] = np.minimum(min_distance[repeated], distance)
        max_distance[repeated] = distance

    # An entry's suffixes start less than ``length`` apart, so its outermost matches cover the rest.
    has_repeat = max_distance >= 0
    trigger_doc_offsets = entries["start"].to_numpy() + lead
    return pa.table(
        {
            "id": entries["id"].filter(has_repeat),
            "start": (trigger_doc_offsets - max_distance)[has_repeat].astype(np.int32),
            "last": (trigger_doc_offsets - min_distance)[has_repeat].astype(np.int32),
        }
    )


def _parse_suffix_array(
    data: np.ndarray, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each parse suffix's rank and the longest common prefix (LCP) array, indexed by rank.

    Suffixes shorter than ``prefix_length`` are padded with arbitrary bytes that the caller ignores.
    """
    padded = np.concatenate([data, np.zeros(prefix_length, np.uint8)])
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, prefix_length)[starts]
    order = np.argsort(prefixes.view(f"S{prefix_length}").ravel())
    mismatches = prefixes[order[1:]] != prefixes[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), prefix_length)
    return np.argsort(order), np.concatenate([[0], lcp])


def _dictionary_suffix_array(
    data: np.ndarray, trigger_starts: np.ndarray, lead: np.ndarray, rank: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distance from the closing trigger, the phrases reaching it and their suffix ranks.

    ``rank`` initially holds the trigger ranks. The rank of each longer suffix is induced from its
    first byte and the rank of the remainder.
    """
    rows = np.arange(len(lead))
    for distance in range(lead.max() + 1):
        yield distance, rows, rank
        is_longer = lead[rows] > distance
        rows, rank = rows[is_longer], rank[is_longer]
        first_byte = data[trigger_starts[rows] - distance - 1].astype(np.int64)
        rank = np.unique(first_byte * (len(lead) + 1) + rank, return_inverse=True)[1]


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["text"])
    spans = batch["spans"].flatten()
    row = counts_to_run_ids(batch["spans"].value_lengths().fill_null(0).to_numpy())
    start = offsets[row] + spans.field("start").to_numpy()
    end = np.maximum.accumulate(offsets[row] + spans.field("end").to_numpy())
    is_range_start = run_starts(row) | (start > np.roll(end, 1))
    row, start, end = (
        row[is_range_start],
        start[is_range_start],
        end[np.roll(is_range_start, -1)],
    )

    kept_bytes = np.concatenate(
        [data[a:b] for a, b in zip([0, *end], [*start, len(data)])]
    )
    removed_lengths = np.bincount(row, end - start, len(batch)).astype(np.int64)
    removed_ranges = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "id": batch["id"],
            "n_bytes": np.diff(offsets),
            "removed": lists(removed_ranges, np.bincount(row, minlength=len(batch))),
            "kept": unflatten_bytes(
                kept_bytes, offsets - counts_to_offsets(removed_lengths)
            ),
        }
    )
