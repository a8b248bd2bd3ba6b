"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed
to minimise the sum of N(g)^2 (Csirik et al., 2006). This keeps many different gap sizes available,
so later pieces are likely to find an exact fit.
"""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tickloom.llm.word_cache import TOKEN_IDS_TYPE, WordCache, iter_text_chunks
from tickloom.llm.workers import (
    Batches,
    decode_utf8,
    map_batches,
    broadcast_model,
    encode_utf8,
)
from tickloom.sources.scratch import materialise

_WORDS_PER_CALL = 256


class SumOfSquaresPacker:
    """Online bin packer that assigns pieces to sequences of `capacity` tokens, numbered from 0.

    A new sequence is opened only if no existing one has room. Opening one earlier can help on an
    unbounded stream, but mostly adds padding on finite input. Ties go to the smallest gap.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return (sequence id, offset)."""
        gap_counts = self._counts
        residuals = gap_counts[length:].nonzero()[0]
        if len(residuals):
            cost_deltas = (2 * gap_counts[residuals] + 1) * (residuals > 0) - (
                2 * gap_counts[residuals + length] - 1
            )
            gap = int(residuals[cost_deltas.argmin()]) + length
            sequence_id = self._open[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, sequence_id = self._capacity, self.sequences
            self.sequences += 1
        if gap > length:
            self._open[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        return sequence_id, self._capacity - gap


class _TextEncoder:
    """A `Tokenizer` wrapper that caches ids per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's  a\nfine\tday, 2 go. "
        text_ids, *ids_per_word = (
            encoding.ids for encoding in self._encode([probe, *probe.split()])
        )
        self._cache = (
            WordCache(self._word_ids) if text_ids == sum(ids_per_word, []) else None
        )

    def ids(self, data: pa.Array) -> pa.ListArray:
        texts = [decode_utf8(text) for text in data.to_pylist()]
        if self._cache:
            return self._cache.ids(
                pc.ascii_split_whitespace(pa.array(texts, pa.string()))
            )
        return pa.array(
            [np.array(self._encode([text])[0].ids, np.int32) for text in texts],
            TOKEN_IDS_TYPE,
        )

    def _encode(self, texts: list[str]) -> list:
        return [
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        ids, token_counts = [np.empty(0, np.int32)], [[0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(chunk))
            )
        offsets = np.concatenate(token_counts).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids), where `ids` holds little-endian 32-bit token ids
    and `start` is the piece's token offset in the document. Null text is treated as empty and
    yields one piece containing only `end_id`. Each row is a separate document, even if its doc_id
    is null or duplicated. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = broadcast_model(docs.sparkSession, _TextEncoder, tokenizer_json)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield _build_pieces_batch(
                    doc_ids, get_encoder().ids(texts), capacity, end_id
                )
                row_offset += len(texts)

    utf8_docs = docs.select(F.col("doc_id").cast("long"), encode_utf8().alias("text"))
    return map_batches(
        utf8_docs,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    piece_bytes = [
        tokens[end - size : end].tobytes()
        for size, end in zip(lengths, lengths.cumsum())
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.array(piece_bytes, pa.binary()),
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling each sequence contiguously from 0.

    Pieces are hash-partitioned into shards of about `shard_pieces` rows, so every shard reflects
    the corpus's length distribution. Each shard is packed longest first, with ties broken by doc_id
    and piece. Other columns are preserved, but existing `sequence_id` or `offset` columns are
    replaced. Raises ValueError if any `length` is null or outside [1, `capacity`].
    """
    materialised = materialise(pieces.drop("sequence_id", "offset"))
    has_valid_length = F.col("length").between(1, capacity)
    total_count, valid_count = materialised.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).head()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )
    num_shards = max(1, math.ceil(total_count / shard_pieces))

    def pack_partition(batches: Batches) -> Batches:
        current_shard, packer = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            rows = zip(
                batch["shard"].to_pylist(), batch["row"].field("length").to_pylist()
            )
            for index, (shard, length) in enumerate(rows):
                if shard != current_shard:
                    current_shard = shard
                    packer = SumOfSquaresPacker(capacity)
                local_sequence_id, offset = packer.place(length)
                assignments[:, index] = local_sequence_id * num_shards + shard, offset
            yield pa.record_batch(
                [batch["row"], *assignments], ["row", "sequence_id", "offset"]
            )

    sharded = materialised.select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_shards)).alias(
            "shard"
        ),
    )
    schema = (
        StructType([sharded.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sort_keys = ("shard", F.desc("row.length"), "row.doc_id", "row.piece")
    packed = map_batches(
        sharded.repartition("shard").sortWithinPartitions(*sort_keys),
        pack_partition,
        schema,
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into (sequence_id, ids, offsets), with a start offset per piece."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["offset"].alias("offsets"),
    )
