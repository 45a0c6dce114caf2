"""Arrow and NumPy helpers for processing size-bounded batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` on long texts while limiting the memory retained afterwards.

    Spark's default 64 MB batch is copied several times, off-heap and in Python, and neither side
    releases that memory. This sets a smaller batch size unless the session already configures one.
    """
    conf = rows.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)

    def map_and_release_memory(batches: Batches) -> Batches:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(map_and_release_memory, schema)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch to roughly ``target_bytes`` of text per batch. Longer texts are never split."""
    buffer, remaining = [], target_bytes
    for batch in batches:
        # Add a per-row overhead, since even an empty text uses some working memory.
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        offsets, start = counts_to_offsets(sizes), 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            buffer.append(batch[start:end])
            remaining = remaining - (offsets[end] - offsets[start])
            start = end
            if remaining <= 0:
                full_batch = pa.concat_batches(buffer)
                buffer = []
                remaining = target_bytes
                yield full_batch
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input must be sorted by the integer column ``key``."""

    def iter_key_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_starts(keys)).tolist(), len(keys)]
            ):
                yield keys[start], batch.slice(start, end - start)

    for _, slices in groupby(iter_key_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])


def pieces(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Chunk items into index ranges totaling under ``target_size``, excluding each last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return list(pairwise([*np.flatnonzero(run_starts(chunk_ids)).tolist(), len(sizes)]))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Split ``values`` into a list array whose list lengths are given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the ASCII-lowercased words of all texts in order, and the word count per text.

    Words are split on ASCII whitespace: space and the characters from tab to carriage return.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    is_nonempty = (pc.binary_length(words.dictionary).to_numpy() > 0)[
        words.indices.to_numpy()
    ]
    counts = np.diff(counts_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()])
    return words.filter(is_nonempty), counts


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
