"""SentencePiece encoding and decoding, using a Viterbi search shared across common word prefixes.

The distinct words of a batch, with their space markers, are sorted, which is equivalent to a
depth-first traversal of their trie. The forward values of a prefix do not depend on what follows
it, so each word reuses those of its common prefix with the previous word, and only new trie nodes
are computed.

A unigram model's best path has the highest total score. A BPE model's scores are merge ranks,
which are not additive. Its lattice allows a transition between two pieces only if BPE merging would
produce exactly that pair, which leaves a single valid path. In both cases, the ids match those of
the SentencePiece library.
"""

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tickloom.llm.word_cache import WordCache, iter_text_chunks
from tickloom.llm.workers import (
    decode_utf8,
    make_batch_udf,
    broadcast_model,
    encode_utf8,
)

_SPACE_MARKER = "▁"
_MAX_CACHED_STEPS = 1_000_000
# `surrogateescape` emits one of these surrogates for each invalid UTF-8 byte.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _read_model(serialised: bytes):
    model = sentencepiece_model_pb2.ModelProto.FromString(serialised)
    trainer = model.trainer_spec
    if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces):
        raise ValueError("user-defined and unused pieces are not supported")
    spans_words = any(
        _SPACE_MARKER in piece.piece.lstrip(_SPACE_MARKER) for piece in model.pieces
    )
    if spans_words or not model.normalizer_spec.escape_whitespaces:
        raise ValueError("pieces must not reach from one word into the next")
    return model


class PieceEncoder:
    """Encodes texts as token ids using a serialised SentencePiece model."""

    def __init__(self, serialised: bytes) -> None:
        model = _read_model(serialised)
        processor = SentencePieceProcessor(model_proto=serialised)
        normal_pieces = [
            (id_, p) for id_, p in enumerate(model.pieces) if p.type == p.NORMAL
        ]
        self._normalise = processor.normalize
        self._ids = {piece.piece: id_ for id_, piece in normal_pieces}
        self._scores = {piece.piece: piece.score for _, piece in normal_pieces}
        # Map every suffix of a piece to itself if it is also a piece, and to "" otherwise.
        self._endings = {
            piece[start:]: "" for piece in self._ids for start in range(len(piece))
        }
        self._endings.update((piece, piece) for piece in self._ids)
        self._unknown_id = processor.unk_id()
        self._unknown_score = min(self._scores.values()) - 10
        self._byte_ids = [id_ for id_, p in enumerate(model.pieces) if p.type == p.BYTE]
        is_bpe = model.trainer_spec.model_type == model.trainer_spec.BPE
        self._step = self._surviving_step if is_bpe else self._best_step
        # BPE transition cache: piece -> previous piece -> whether the transition is allowed.
        self._allowed: dict[str, dict[str, bool]] = defaultdict(dict)
        self._tried = 0
        self._cache = WordCache(self._word_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        return self._cache.ids(self._words(texts))

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise texts and split them into words, keeping each word's leading space markers."""
        normalised = (self._normalise(decode_utf8(text)) for text in texts.to_pylist())
        delimited = [
            text.replace(_SPACE_MARKER, f" {_SPACE_MARKER}").replace(
                f"{_SPACE_MARKER} ", _SPACE_MARKER
            )
            for text in normalised
        ]
        return pc.split_pattern(pa.array(delimited, pa.string()), " ")

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        sort_order = pc.sort_indices(words)
        ids, offsets = array("i"), array("i", [0])
        # For each prefix of the current word, track the last piece and score of its best path.
        pieces, scores, prev_word = [""], [0.0], ""
        for word in words.take(sort_order).to_pylist():
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del pieces[prefix_len + 1 :], scores[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                piece, score = self._step(word, end, pieces, scores)
                pieces.append(piece)
                scores.append(score)
            ids.extend(self._trace_back(pieces))
            offsets.append(len(ids))
            prev_word = word
        sorted_word_ids = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
        return sorted_word_ids.take(np.argsort(sort_order.to_numpy()))

    def _arrivals(self, word: str, end: int) -> list[str]:
        """Return candidate pieces ending at `end`, longest first.

        The final character is always a candidate, even if it is out of vocabulary.
        """
        candidates = [word[end - 1]]
        for start in range(end - 2, -1, -1):
            piece = self._endings.get(word[start:end])
            if piece is None:
                break
            if piece:
                candidates.append(piece)
        return candidates[::-1]

    def _best_step(
        self, word: str, end: int, _: list, scores: list
    ) -> tuple[str, float]:
        def score_path(piece: str) -> np.float32:
            score = self._scores.get(piece, self._unknown_score)
            return np.float32(scores[end - len(piece)] + score)

        best_piece = max(self._arrivals(word, end), key=score_path)
        return best_piece, score_path(best_piece)

    def _surviving_step(
        self, word: str, end: int, pieces: list, _: list
    ) -> tuple[str, float]:
        *multi_char_pieces, last_char = self._arrivals(word, end)
        for piece in multi_char_pieces:
            prev_piece = pieces[end - len(piece)]
            allowed = self._allowed[piece].get(prev_piece)
            if allowed is None:
                self._tried += 1
                if self._tried % _MAX_CACHED_STEPS == 0:
                    self._allowed.clear()
                allowed = self._allowed[piece][prev_piece] = self._merges_leave(
                    prev_piece, piece
                )
            if allowed:
                return piece, 0.0
        return last_char, 0.0

    def _merges_leave(self, prev_piece: str, piece: str) -> bool:
        """Check whether greedy BPE merging of `prev_piece + piece` yields exactly these pieces."""
        get_score = self._scores.get
        symbols = list(prev_piece + piece)
        pair_scores = [
            get_score(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        boundary = len(prev_piece) - 1
        while pair_scores and (best_score := max(pair_scores)) > -math.inf:
            index = pair_scores.index(best_score)
            if index == boundary:
                return False
            boundary -= index < boundary
            symbols[index] += symbols.pop(index + 1)
            del pair_scores[index]
            if index > 0:
                pair_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], -math.inf
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], -math.inf
                )
        return symbols[-1] == piece

    def _trace_back(self, pieces: list[str]) -> Iterator[int]:
        ids, end = [], len(pieces) - 1
        while end:
            piece = pieces[end]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return reversed(ids)


class PieceDecoder:
    """Decodes token ids to texts using a serialised SentencePiece model."""

    def __init__(self, serialised: bytes) -> None:
        model = _read_model(serialised)

        def get_surface_bytes(piece) -> bytes:
            if piece.type == piece.BYTE:
                return bytes([int(piece.piece[1:-1], 16)])
            special_surfaces = {
                piece.CONTROL: "",
                piece.UNKNOWN: model.trainer_spec.unk_surface,
            }
            return special_surfaces.get(
                piece.type, piece.piece.replace(_SPACE_MARKER, " ")
            ).encode()

        normaliser = model.normalizer_spec
        strips_leading_space = (
            normaliser.add_dummy_prefix or normaliser.remove_extra_whitespaces
        )
        self._surfaces = pa.array(
            [get_surface_bytes(piece) for piece in model.pieces], pa.binary()
        )
        self._silent = [piece.type == piece.CONTROL for piece in model.pieces]
        self._loses_space = [
            strips_leading_space and p.piece.startswith(_SPACE_MARKER)
            for p in model.pieces
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array([self._text(row.values) for row in id_lists], pa.string())

    def _text(self, row: pa.Array | None) -> str | None:
        if row is None or row.null_count:
            return None
        ids = row.to_numpy()
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(self._surfaces):
            return None
        surfaces = pa.ListArray.from_arrays([0, len(row)], self._surfaces.take(row))
        data = pc.binary_join(surfaces, b"")[0].as_py()
        skip_space = next(
            (self._loses_space[id_] for id_ in ids if not self._silent[id_]), False
        )
        try:
            return data[skip_space:].decode()
        except UnicodeDecodeError:
            return (
                data[skip_space:]
                .decode("utf-8", "surrogateescape")
                .translate(_INVALID_BYTE_REPLACEMENTS)
            )


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add `ids`, the SentencePiece token ids of `text`, without BOS or EOS tokens.

    Also add `round_trip`, which is true if the ids decode to exactly the input text; a model's
    normaliser may be lossy. Null text is treated as empty and produces no ids. Rows are processed
    independently, so duplicates are preserved. Existing `ids` and `round_trip` columns are
    overwritten, and all other columns pass through.
    """
    spark = docs.sparkSession
    model = _load_validated_model(model_file)
    get_codec = broadcast_model(
        spark, lambda data: (PieceEncoder(data), PieceDecoder(data)), model
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = get_codec()
        results = []
        for chunk in iter_text_chunks(texts):
            ids = encoder.encode(chunk)
            round_trip = pc.equal(decoder.decode(ids).cast(chunk.type), chunk)
            results.append(
                pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])
            )
        return pa.concat_arrays(results)

    encoded = make_batch_udf(encode_batch, "ids array<int>, round_trip boolean")(
        encode_utf8()
    )
    fields = {"ids": F.col("ids.ids"), "round_trip": F.col("ids.round_trip")}
    return docs.withColumn("ids", encoded).withColumns(fields)


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Add `decoded`, the text of `ids`, or null if `ids` is null or has a null or out-of-range id.

    The result is the original text after model normalisation, so a "▁" decodes as a space.
    An existing `decoded` column is overwritten, and all other columns pass through.
    """
    get_decoder = broadcast_model(
        df.sparkSession, PieceDecoder, _load_validated_model(model_file)
    )
    decode_udf = make_batch_udf(lambda ids: get_decoder().decode(ids), "string")
    return df.withColumn("decoded", decode_udf(F.col("ids")))


def _load_validated_model(model_file: str) -> bytes:
    """Read and validate the model bytes, so an unsupported model fails before any task starts."""
    serialised = Path(model_file).read_bytes()
    _read_model(serialised)
    return serialised
