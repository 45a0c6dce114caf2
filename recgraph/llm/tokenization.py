"""SentencePiece encoding and decoding of a corpus, with the tokenizers library as the backend."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from recgraph.llm.batches import (
    rebatch_by_size,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    counts_to_offsets,
    pieces,
)
from recgraph.llm.frames import read_table, select_texts
from recgraph.llm.piece_model import BPE, CONTROL, SPACE_MARKER, PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"
THREADS = 2
BATCH_BYTES = 1 << 20
BACKEND_BATCH_BYTES = 1 << 19

# Each task caches the token ids of the first words it sees, up to this many bytes of text.
CACHE_BYTES = 6 << 20


class Codec:
    """Encodes and decodes Arrow arrays within a task.

    If a BPE model allows it, texts are split into words and the backend encodes each distinct word
    once. With ``verify``, all backend output is checked against the SentencePiece library.

    Unigram models encode whole texts. SentencePiece's tie-breaking between segmentations depends on
    the rounding of all earlier scores, so encoding a word in isolation could hide a mismatch.
    """

    def __init__(
        self, model: PieceModel, num_threads: int = THREADS, verify: bool = False
    ) -> None:
        self._backend = model.tokenizer()
        self._threads = num_threads
        self._original = (
            SentencePieceProcessor(model_proto=model.serialized) if verify else None
        )
        can_split_words = (
            model.keeps_words_apart and model.adds_prefix and not model.character_map
        )
        self._by_word = can_split_words and model.algorithm == BPE
        self._trims = model.trims_spaces
        self._surfaces = pa.array(model.surfaces())
        has_space_marker = [
            p[0] == SPACE_MARKER and kind != CONTROL
            for p, kind in zip(model.pieces, model.kinds)
        ]
        self._is_prefixed = np.array(has_space_marker) & (
            model.adds_prefix or model.trims_spaces
        )
        self._known = self._encode_each([])

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and whether they match SentencePiece (true if unchecked)."""
        segments, row_offsets = self._cut(texts)
        segments = segments.dictionary_encode()
        dict_index = pc.index_in(self._known["text"], segments.dictionary)
        cache_index = np.full(len(segments.dictionary), -1)
        cache_index[dict_index.drop_null().to_numpy()] = np.flatnonzero(
            dict_index.is_valid().to_numpy(False)
        )
        cache_misses = pa.record_batch(
            {"text": segments.dictionary.filter(cache_index < 0)}
        )
        cache_index[cache_index < 0] = len(self._known) + np.arange(len(cache_misses))
        new_entries = (
            self._encode_each(batch["text"].to_pylist())
            for batch in rebatch_by_size([cache_misses], BACKEND_BATCH_BYTES)
        )
        cache = pa.concat_batches([self._known, *new_entries])
        if cache["text"].nbytes <= CACHE_BYTES:
            self._known = cache

        encoded = cache.select(["ids", "differs"]).take(
            cache_index[segments.indices.to_numpy()]
        )
        ids = pa.ListArray.from_arrays(
            encoded["ids"].offsets.take(row_offsets), encoded["ids"].values
        )
        return (
            ids,
            np.diff(counts_to_offsets(encoded["differs"].to_numpy(False))[row_offsets])
            == 0,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().to_numpy()
        row_offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        data, offsets = flatten_bytes(self._surfaces.take(flat_ids))
        raw = data.tobytes()
        decoded = []
        for first, end in pairwise(row_offsets.tolist()):
            # Strip the prefix space added by encoding; trimming models strip further ones too.
            start = offsets[first]
            while first < end and offsets[first] == start:
                start += self._is_prefixed[flat_ids[first]]
                if start > offsets[first] and not self._trims:
                    break
                first += 1
            decoded.append(raw[start : offsets[end]].decode(errors="replace"))
        return pa.array(decoded, pa.string())

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable segments and return them with per-text offsets.

        Texts are split at each space that follows a word, unless it ends the text. The space is
        dropped, because the model prepends one to every segment.
        """
        data, offsets = flatten_bytes(texts)
        if not self._by_word:
            return unflatten_bytes(data, offsets).view(pa.string()), np.arange(
                len(offsets)
            )
        is_split = np.append(data == ord(" "), False)
        is_split[1:] &= (data != ord(" ")) & (data != SPACE_MARKER.encode()[-1])
        is_split[offsets] = is_split[offsets - 1] = False
        splits = np.flatnonzero(is_split)
        splits_before = np.searchsorted(splits, offsets)
        starts = np.insert(
            splits - np.arange(len(splits)), splits_before, offsets - splits_before
        )
        segments = unflatten_bytes(data[~is_split[:-1]], starts).view(pa.string())
        return segments, splits_before + np.arange(len(offsets))

    def _encode_each(self, texts: list[str]) -> pa.RecordBatch:
        ids = expected = []
        if texts:
            # The backend sizes its thread pool once, when it is first used.
            os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
            encodings = self._backend.encode_batch_fast(texts, add_special_tokens=False)
            ids = expected = [encoding.ids for encoding in encodings]
            if self._original:
                expected = self._original.encode(texts, num_threads=self._threads)
        return pa.record_batch(
            {
                "text": pa.array(texts, pa.string()),
                "ids": pa.array(ids, pa.list_(pa.int32())),
                "differs": pa.array(
                    [actual != reference for actual, reference in zip(ids, expected)],
                    pa.bool_(),
                ),
            }
        )


def load_model(path: str | None = None) -> PieceModel:
    """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return PieceModel.parse(Path(path).read_bytes())


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    verify: bool = False,
    num_threads: int = THREADS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row without a shuffle, returning its id, ``n_tokens`` and ``token_ids``.

    ``verify`` adds two columns: ``parity`` (SentencePiece produces the same ids) and ``round_trip``
    (the ids decode to the original text). The round trip fails if the model normalises the text or
    the text contains the space marker itself.

    Null texts are treated as empty and have no tokens, and long texts are not truncated. Null ids
    and duplicate rows pass through. Other columns are ignored. Empty input returns no rows.
    """
    codec = Codec(model, num_threads, verify)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            ids, parity = codec.encode(batch["text"])
            columns = {
                "id": batch["id"],
                "n_tokens": ids.value_lengths().cast("int64"),
                "ids": ids,
            }
            if verify:
                columns.update(
                    parity=parity, round_trip=pc.equal(codec.decode(ids), batch["text"])
                )
            yield pa.record_batch(columns)

    verify_fields = ", parity boolean, round_trip boolean" if verify else ""
    texts = select_texts(documents, id_column, text_column)
    encoded = map_batches(
        texts, encode_batches, f"id long, n_tokens long, ids array<int>{verify_fields}"
    )
    return encoded.withColumnsRenamed({"ids": "token_ids", "id": id_column})


def decode_documents(
    encoded: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids, returning its id and ``text``.

    A null list decodes to an empty string. Null token ids and control tokens are skipped, and an
    out-of-vocabulary id raises an error.
    """
    codec = Codec(model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for start, end in pieces(lengths, BATCH_BYTES // 4):
                chunk = batch[start:end]
                yield pa.record_batch(
                    {"id": chunk["id"], "text": codec.decode(chunk["ids"])}
                )

    ids = F.array_compact(F.col(ids_column).cast("array<int>"))
    tokens = encoded.select(F.col(id_column).cast("long"), ids).toDF("id", "ids")
    return map_batches(
        tokens, decode_batches, "id long, text string"
    ).withColumnRenamed("id", id_column)


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, with SentencePiece parity and round-trip checks."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), load_model(), verify=True
    )
