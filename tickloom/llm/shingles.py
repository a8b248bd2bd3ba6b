"""64-bit hashes of word n-grams (shingles), and their MinHash signatures."""

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BATCH_ELEMENTS = 2**20


def hash_shingles(text: str, shingle_size: int) -> np.ndarray:
    """Hash each word n-gram after lowercasing the text and splitting on ASCII whitespace.

    A text with fewer than `shingle_size` words, including an empty one, produces a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.lower().encode().split()), np.uint64
    )
    width = min(shingle_size, len(word_hashes))
    result = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        result = (
            result + word_hashes[offset : offset + len(result)]
        ) * _HASH_MULTIPLIER
    return result ^ (result >> np.uint64(32))


def generate_permutations(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each defining a permutation of the shingle hashes."""
    return np.random.default_rng(seed).integers(
        2**32, size=count, dtype=np.uint32
    ) | np.uint32(1)


def compute_minhash(tokens: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the minimum token under each permutation.

    Two sets select the same token with probability equal to their Jaccard similarity.
    """
    keys = (tokens >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    batch_size = max(1, _MAX_BATCH_ELEMENTS // len(keys))
    batches = (
        permutations[start : start + batch_size, None] * keys
        for start in range(0, len(permutations), batch_size)
    )
    return tokens[np.concatenate([batch.argmin(axis=1) for batch in batches])]
