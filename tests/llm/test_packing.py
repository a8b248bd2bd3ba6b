"""Tests for token pieces against the tokenizer, and packing against its heuristic and lower bound."""

import math
import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    generate_text,
    read_document_texts,
)
from tickloom.llm import word_cache
from tickloom.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tickloom.llm.queries import packed_sequences, resolve_tokenizer_path


def compute_expected_pieces(rows, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def count_gapless_sequences(packed_rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_recorded_documents_pack_close_to_lower_bound(spark, data_root):
    sf_dir = data_root / "sf0.01"
    expected_pieces = compute_expected_pieces(
        read_document_texts(sf_dir).items(), "word_bpe_49k.json", 2048
    )
    packed_rows = collect_dicts(packed_sequences(spark, str(sf_dir)))
    assert sorted(tuple(row.values())[:5] for row in packed_rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces
    )
    lower_bound = math.ceil(sum(row["length"] for row in packed_rows) / 2048)
    assert count_gapless_sequences(packed_rows, 2048) <= 1.01 * lower_bound


def test_each_placement_minimises_sum_of_squares():
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    packer, gaps, rng = SumOfSquaresPacker(20), [], random.Random(0)
    for length in (rng.choice([3, 4, 5, 11, 12, 13, 20]) for _ in range(400)):
        candidate_costs = [
            sum_of_squares([*gaps[:i], gap - length, *gaps[i + 1 :]])
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        gaps += [] if candidate_costs else [20]
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert not candidate_costs or sum_of_squares(gaps) == min(candidate_costs)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_handles_edge_case_rows_across_shards(spark, name):
    edge_case_text = (
        "It's  İ ΟΔΟΣ é ́x J̌\x1c\x85\0 12.5!! a., 😀\n<|endoftext|>a <|ENDOFTEXT|>"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (None, edge_case_text),
        (None, edge_case_text),
        (4, "x" * 3000),
    ]
    rows += [
        (5, generate_text(20_000, 0)),
        *((n, generate_text(n % 23, n)) for n in range(10, 200)),
    ]
    pieces_df = tokenize_into_pieces(
        add_conflicting_columns(create_documents_df(spark, rows)),
        resolve_tokenizer_path(name),
        64,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS offset", "2 AS shard"), 64, shard_pieces=300
    )
    actual = collect_dicts(packed_df)
    expected = compute_expected_pieces(rows, name, 64)
    assert Counter(tuple(row.values())[:5] for row in actual) == Counter(expected)

    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert count_gapless_sequences(actual, 64) == len(sequences)
    for row in actual:
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 65 AS length"), 64)


def test_word_cache_eviction_preserves_token_ids():
    def encode_code_points(words: pa.Array) -> pa.ListArray:
        return pa.array(
            [list(map(ord, word)) for word in words.to_pylist()],
            word_cache.TOKEN_IDS_TYPE,
        )

    cache = word_cache.WordCache(encode_code_points)
    with patch.object(word_cache, "_CACHED_BYTES", 2000):
        for seed in range(20):
            texts = [generate_text(num_words, seed).split() for num_words in (0, 5, 20)]
            expected = [list(map(ord, "".join(words))) for words in texts]
            assert cache.ids(pa.array(texts)).to_pylist() == expected
