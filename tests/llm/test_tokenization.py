from __future__ import annotations

import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from recgraph.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)
from recgraph.llm.tokenization import (
    Codec,
    decode_documents,
    encode_documents,
    load_model,
    sentencepiece_tokens,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sample_rows
from tests.support import (
    collect_values_by_key,
    make_df,
    collect_rows,
    get_sample_data_dir,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "▁",
    "a",
    "b",
    "ab",
    "é",
    "😀",
    "\n",
    "<s>",
    "<unk>",
    "<0x41>",
    "Á",
]
SYMBOLS = dict.fromkeys(["<m>", "<m>b", "[a]", "ba", "\n"], USER_DEFINED)
EDGE_CASE_FRAGMENTS += [*SYMBOLS, "aaa"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map("".join),
    max_size=6,
)


def field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number) + encode_varint(value)


def build_test_model(
    algorithm: int,
    byte_fallback: bool,
    remove_extra_whitespaces: bool,
    extra_pieces: dict[str, int] | None = None,
) -> bytes:
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    piece_types = dict.fromkeys(
        ["▁", "a", "b", "é", "▁a", "ab", "▁ab", "bé", "abé"], NORMAL
    )
    piece_types |= extra_pieces or {}
    pieces += [
        (piece, -((rank + 2) ** 0.53), piece_types[piece])
        for rank, piece in enumerate(piece_types)
    ]
    entries = (
        field(1, field(1, piece.encode()) + field(2, score) + field(3, piece_type))
        for piece, score, piece_type in pieces
    )
    trainer_spec = field(3, algorithm) + field(35, byte_fallback)
    return (
        b"".join(entries)
        + field(2, trainer_spec)
        + field(3, field(4, remove_extra_whitespaces))
    )


MODELS = {
    "published": None,
    "unigram with bytes": (UNIGRAM, True, False),
    "trimming unigram": (UNIGRAM, False, True),
    "trimming BPE": (BPE, False, True),
    "unigram with symbols and an unused piece": (
        UNIGRAM,
        True,
        False,
        SYMBOLS | {"ab": UNUSED},
    ),
    "BPE with symbols and an unreachable piece": (
        BPE,
        True,
        False,
        SYMBOLS | {"aaa": NORMAL},
    ),
    "BPE with a symbol of spaces": (BPE, False, False, {"▁▁": USER_DEFINED}),
}


@pytest.fixture(scope="module", params=MODELS.values(), ids=MODELS.keys())
def codecs(request):
    model = (
        PieceModel.parse(build_test_model(*request.param))
        if request.param
        else load_model()
    )
    return Codec(model, verify=True), SentencePieceProcessor(
        model_proto=model.serialized
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None, max_examples=300, derandomize=True)
def test_encode_and_decode_match_sentencepiece(codecs, texts):
    codec, reference = codecs
    ids, parity = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert parity.all()
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


def test_rebuilds_normalizer_character_map():
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    whitespace_options = field(3, field(3, True) + field(4, True) + field(5, True))
    model = PieceModel.parse(
        build_test_model(UNIGRAM, True, True) + normalizer_proto + whitespace_options
    )
    codec = Codec(model, verify=True)
    ids, parity = codec.encode(pa.array(["ＡＢ\tÉ ", "ﬁ ①\u3000\u3000b", ""]))
    assert parity.all()
    assert codec.decode(ids).to_pylist() == ["ab é", "fi 1 b", ""]

    # The backend can drop a combining mark after a normalized letter; the parity check must flag it.
    ids, parity = codec.encode(pa.array(["E\u0301"]))
    assert parity.all() == (codec.decode(ids).to_pylist() == ["é"])


def test_rejects_symbol_altered_by_character_map():
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    lowercase_model, uppercase_model = (
        build_test_model(UNIGRAM, True, True, {symbol: USER_DEFINED})
        for symbol in ("<m>", "<M>")
    )
    assert PieceModel.parse(lowercase_model + normalizer_proto).symbols == ["<m>"]
    with pytest.raises(ValueError, match="character map"):
        PieceModel.parse(uppercase_model + normalizer_proto)


@pytest.mark.parametrize("kind", [NORMAL, USER_DEFINED])
def test_parity_is_accurate_when_sentencepiece_breaks_ties_by_rounding(kind):
    serialized = build_test_model(UNIGRAM, True, False, {"▁▁": kind, "aa": kind})
    codec = Codec(PieceModel.parse(serialized), verify=True)
    texts = [
        "b " * num_words + char * n
        for num_words in range(30)
        for char in " a"
        for n in (4, 5, 20, 21)
    ]
    ids, parity = codec.encode(pa.array(texts))
    pairs = list(
        zip(
            ids.to_pylist(),
            SentencePieceProcessor(model_proto=serialized).encode(texts),
        )
    )
    assert parity.tolist() == [actual == expected for actual, expected in pairs]
    assert all(sorted(actual) == sorted(expected) for actual, expected in pairs)
    assert codec.decode(ids).to_pylist() == texts


def test_parity_flags_backend_mismatch():
    model = PieceModel.parse(build_test_model(UNIGRAM, True, False))
    model.scores[model.pieces.index("▁ab")] = -50.0
    _, parity = Codec(model, verify=True).encode(pa.array(["a b", "a ab b", ""]))
    assert parity.tolist() == [True, False, True]


@pytest.mark.parametrize(
    "serialized",
    [
        b"",
        b"\x0a\x7f",
        b"\xff" * 20,
        build_test_model(BPE, False, False, {"ab": UNUSED}),
    ],
)
def test_rejects_corrupt_and_unsupported_models(serialized):
    with pytest.raises(ValueError):
        PieceModel.parse(serialized)


def test_sample_matches_sentencepiece_on_full_documents(spark):
    encoded_df = sentencepiece_tokens(spark, get_sample_data_dir("sf0.01")).filter(
        "parity AND round_trip"
    )
    reference = SentencePieceProcessor(model_proto=load_model().serialized)
    expected = {
        doc_id: reference.encode(text)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    assert collect_values_by_key(encoded_df, "doc_id", "token_ids") == expected


def test_edge_case_rows_round_trip(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 200_000), "x" * 50_000]
        )
    ]
    rows += [(None, "a"), (7, EDGE_CASE_TEXTS[7])]
    model = load_model()
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), model), model
    )
    assert collect_rows(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert encode_documents(documents(spark, []), model).isEmpty()


def test_decodes_edge_case_token_ids(spark):
    model = load_model()
    word_id = model.pieces.index("▁the")
    lead_byte_id = model.pieces.index("<0xC3>")
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, None, word_id, 2]),
        (4, [lead_byte_id]),
    ]
    decoded_df = decode_documents(
        make_df(spark, "doc_id long, token_ids array<int>", rows), model
    )
    assert collect_values_by_key(decoded_df, "doc_id", "text") == {
        1: "",
        2: "",
        3: "the the",
        4: "�",
    }
