"""Word-level token id cache that avoids re-encoding repeated words."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_CACHED_BYTES = 48 * 2**20
_MAX_CHUNK_BYTES = 4 * 2**20


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, each small enough to split into words in memory."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _MAX_CHUNK_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(bounds, bounds[1:]))


class WordCache:
    """A memory-bounded cache of token ids by word, which calls `encode` on cache misses.

    When full, it evicts the newer half of its entries, which mostly hold rare words.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._known: list[tuple[pa.Array, pa.ListArray]] = []

    def ids(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        pa.default_memory_pool().release_unused()
        words = texts.flatten().dictionary_encode()
        word_ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(texts.offsets), word_ids.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        cached_words = pa.chunked_array(
            [words for words, _ in self._known], pa.string()
        )
        cached_ids = pa.chunked_array([ids for _, ids in self._known], TOKEN_IDS_TYPE)
        # Build the hash table on the requested words, which are far fewer than the cached ones.
        positions = pc.index_in(cached_words, distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(distinct_words)) == 0
        )
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode(new_words)

        if cached_words.nbytes + cached_ids.nbytes > _CACHED_BYTES:
            del self._known[len(self._known) // 2 :]
        self._known.append((new_words, new_ids))
        combined_ids = pa.concat_arrays(
            [*cached_ids.filter(positions.is_valid()).chunks, new_ids]
        )
        return combined_ids.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
