"""Suffix sorting by prefix-free parsing (Boucher et al., 2019) for one shard of repetitive text.

A rolling hash selects trigger strings, and the text is split into phrases that run from one trigger
to the end of the next. No phrase suffix longer than a trigger is a proper prefix of another, so
text suffixes can be ordered by their phrase suffixes, with ties broken by the rest of the parse.
Only the dictionary and the parse are sorted, and both stay small for repetitive text.
"""

import numpy as np

_BYTE_VALUES, _MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=(2, 256), dtype="u8") | 1
)
# Number of bytes that fit in one sort key, at nine bits each to allow an end-of-phrase sentinel.
_INITIAL_PREFIX_BYTES = 7


def compute_window_hashes(data: bytes, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each `width`-byte window by repeatedly doubling the window size."""
    hashes = _BYTE_VALUES.take(np.frombuffer(data, np.uint8))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * _MULTIPLIERS[current_width.bit_length()] + hashes[step:]
        )
        current_width += step
    return hashes


def parse_phrases(
    text: bytes, trigger_width: int, spacing: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the distinct phrases, the text as phrase ids, and each occurrence's start offset.

    About one in `spacing` windows of `trigger_width` bytes ends a phrase and begins the next.
    """
    is_trigger = compute_window_hashes(text, trigger_width) <= np.uint64(
        (2**64 - 1) // spacing
    )
    starts = [0, *(np.flatnonzero(is_trigger[1:]) + 1).tolist()]
    phrase_to_id: dict[bytes, int] = {}
    phrase_ids = [
        phrase_to_id.setdefault(text[start : end + trigger_width], len(phrase_to_id))
        for start, end in zip(starts, [*starts[1:], len(text)])
    ]
    return list(phrase_to_id), np.array(phrase_ids), np.array(starts)


def argsort_suffixes(
    text: bytes, positions: np.ndarray, trigger_width: int = 6, spacing: int = 32
) -> np.ndarray:
    """Return the indices that sort `positions` by the suffix of `text` starting at each one."""
    phrases, phrase_ids, starts = parse_phrases(text, trigger_width, spacing)
    lengths = np.array([len(phrase) for phrase in phrases])
    offsets = np.cumsum(lengths) - lengths
    dictionary_ranks = _rank_dictionary_suffixes(
        b"".join(phrases), np.repeat(offsets + lengths, lengths)
    )
    parse_ranks = _rank_suffixes(
        dictionary_ranks[offsets][phrase_ids],
        1,
        np.full(len(phrase_ids), len(phrase_ids)),
    )

    parse_indices = np.searchsorted(starts, positions, side="right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        offsets[phrase_ids[parse_indices]] + positions - starts[parse_indices]
    ]
    return np.argsort(
        phrase_suffix_ranks * len(parse_ranks) + parse_ranks[parse_indices + 1]
    )


def find_repeated_windows(
    text: bytes, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose `length`-byte window occurs at another given position.

    Equal windows are adjacent in suffix order, so only adjacent pairs are compared.
    """
    order = argsort_suffixes(text, positions)
    windows = np.ndarray(len(text) - length + 1, f"V{length}", text, strides=(1,))
    sorted_windows = windows[positions[order]]
    equals_next = sorted_windows[1:] == sorted_windows[:-1]
    is_repeated = np.zeros(len(positions), bool)
    is_repeated[order[1:][equals_next]] = is_repeated[order[:-1][equals_next]] = True
    return is_repeated


def _rank_dictionary_suffixes(phrases: bytes, ends: np.ndarray) -> np.ndarray:
    symbols = (
        np.frombuffer(phrases + bytes(_INITIAL_PREFIX_BYTES), np.uint8).astype(np.int16)
        + 1
    )
    suffix_lengths = ends - np.arange(len(ends))
    prefix_keys = np.zeros(len(ends), np.int64)
    for offset in range(_INITIAL_PREFIX_BYTES):
        prefix_keys <<= 9
        prefix_keys |= symbols[offset : offset + len(ends)] * (suffix_lengths > offset)
    return _rank_suffixes(prefix_keys, _INITIAL_PREFIX_BYTES, ends)


def _rank_suffixes(prefix_keys: np.ndarray, width: int, ends: np.ndarray) -> np.ndarray:
    """Build an inverse suffix array by prefix doubling, re-sorting only the tied suffixes.

    Suffix i ends at `ends[i]`, and `prefix_keys[i]` is the sort key of its first `width` symbols.
    Equal suffixes share a rank. An extra final entry with rank 0 represents the empty suffix.
    """
    size = len(prefix_keys)
    ranks = np.append(np.ones(size, np.int64), 0)
    tied, keys = np.arange(size), prefix_keys
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        prev_ranks = ranks[tied]
        is_start = _is_run_start(keys[order])
        ranks[tied] = (
            prev_ranks
            + _run_start_indices(is_start)
            - _run_start_indices(_is_run_start(prev_ranks))
        )
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        tied = tied[tied + width <= ends[tied]]
        next_positions = np.where(tied + width < ends[tied], tied + width, size)
        keys = ranks[tied] * (size + 1) + ranks[next_positions]
        width *= 2
    return ranks


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _run_start_indices(is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)
