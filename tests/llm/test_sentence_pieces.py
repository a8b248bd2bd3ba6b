"""Test SentencePiece encoding and decoding against the reference library and with round trips."""

from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.compare import collect_tuples
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    generate_text,
    read_document_texts,
)
from tickloom.llm.queries import sentence_piece_ids, resolve_tokenizer_path
from tickloom.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tickloom.llm.word_cache import TOKEN_IDS_TYPE

TEXT_FRAGMENTS = [
    " ",
    "    ",
    "▁",
    "\n",
    "a",
    "aaaa",
    "the",
    "ing",
    "====",
    "<s>",
    "7",
    "é",
    "梦",
    "🦩",
    "𝔘",
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def coders(request, model_file):
    """Return the reference processor, encoder and decoder. Unigram models use synthetic scores."""
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_file).read_bytes())
    if "unigram" in request.param:
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -4 - piece_id * 7919 % 1024 / 128
    if "without bytes" in request.param:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    model_bytes = model.SerializeToString()
    return (
        SentencePieceProcessor(model_proto=model_bytes),
        PieceEncoder(model_bytes),
        PieceDecoder(model_bytes),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(coders, texts):
    reference, encoder, _ = coders
    ids = encoder.encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == list(map(reference.encode, texts))


@settings(max_examples=200, deadline=None, database=None)
@given(
    ids=st.lists(st.integers(3, 300) | st.integers(3, 31_000)), first=st.integers(0, 2)
)
def test_decode_matches_sentencepiece(coders, ids, first):
    reference, _, decoder = coders
    rows = [ids, [first, *ids, 2]]
    assert decoder.decode(pa.array(rows, TOKEN_IDS_TYPE)).to_pylist() == list(
        map(reference.decode, rows)
    )


def test_each_trie_node_is_computed_once(model_file):
    encoder = PieceEncoder(Path(model_file).read_bytes())
    text = "walking talk walked walk walking wall"
    with patch.object(encoder, "_step", wraps=encoder._step) as step_spy:
        encoder.encode(pa.array([text], pa.binary()))
    prefixes = {
        f"▁{word}"[:end] for word in text.split() for end in range(1, len(word) + 2)
    }
    assert step_spy.call_count == len(prefixes)


def test_recorded_documents_match_sentencepiece_and_round_trip(
    spark, data_root, model_file
):
    reference = SentencePieceProcessor(model_file=model_file)
    expected_ids = {
        doc_id: reference.encode(text)
        for doc_id, text in read_document_texts(data_root / "sf0.001").items()
    }
    actual = collect_tuples(sentence_piece_ids(spark, str(data_root / "sf0.001")))
    assert sorted(actual) == sorted(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected_ids.items()
    )


def test_handles_edge_case_rows(spark, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "ab" * 20_000,
        " " * 5000,
        generate_text(100_000, 0),
    ]
    encoded_df = encode_pieces(
        add_conflicting_columns(create_documents_df(spark, [(None, t) for t in texts])),
        model_file,
    )
    actual = collect_tuples(decode_pieces(encoded_df, model_file), "decoded", "ids")
    assert sorted(actual) == sorted(
        (text or "", reference.encode(text or "")) for text in texts
    )
    assert encoded_df.filter("NOT round_trip").isEmpty()
    assert (
        not encode_pieces(create_documents_df(spark, [(1, "a▁b")]), model_file)
        .first()
        .round_trip
    )

    invalid_df = spark.createDataFrame(
        [(None,), ([None],), ([-1],), ([32_000],)], "ids array<int>"
    )
    assert (
        collect_tuples(decode_pieces(invalid_df, model_file), "decoded")
        == [(None,)] * 4
    )


def test_rejects_model_with_pieces_spanning_words(model_file):
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_file).read_bytes())
    model.pieces.add(piece="of▁the")
    with pytest.raises(ValueError, match="one word into the next"):
        PieceEncoder(model.SerializeToString())
