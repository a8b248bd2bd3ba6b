"""Naive reference implementations of the corpus operators, for inputs that fit in memory."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_jaccard_classes(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, tuple]:
    """Map each doc_id to (class_id, n_links) using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall((text or "").lower())
        shingles[doc_id] = {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    neighbours = defaultdict(set)
    for a, b in combinations(shingles, 2):
        intersection_size = len(shingles[a] & shingles[b])
        if (
            intersection_size
            / (len(shingles[a]) + len(shingles[b]) - intersection_size)
            >= threshold
        ):
            neighbours[a].add(b)
            neighbours[b].add(a)
    classes = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in classes:
                classes[doc_id] = root_id
                stack += neighbours[doc_id]
    return {doc_id: (classes[doc_id], len(neighbours[doc_id])) for doc_id in shingles}


def find_repeated_ranges(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return the maximal repeated byte ranges and the remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length]
        for data in encoded_texts
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for text in encoded_texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                repeat_mask[start : start + min_length] = b"x" * min_length
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                remaining_bytes,
            )
        )
    return results


def match_secret_patterns(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def match_pii_patterns(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(c) for c in match if c.isdigit()]

    def passes_luhn_check(match: str) -> bool:
        terms = [
            d * (1 + index % 2)
            for index, d in enumerate(reversed(extract_digits(match)))
        ]
        return sum(term - 9 * (term > 9) for term in terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19 and passes_luhn_check(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def hash_spans(spans: list[tuple]) -> str:
    return hashlib.sha256(
        ",".join(f"{k}:{s}:{e}" for k, s, e in spans).encode()
    ).hexdigest()


def compute_quality_counts(text: str) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_indices = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    num_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_indices),
    )


def find_nearest_neighbours(
    vectors: dict[int, list], query_id: int, k: int = 5
) -> list[tuple[int, float]]:
    query = np.array(vectors[query_id], float)
    scores = {
        vec_id: float(query @ vector / np.linalg.norm(query) / np.linalg.norm(vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
