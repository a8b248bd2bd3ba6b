"""Utilities for text spans, represented as half-open [start, end) ranges."""

from collections.abc import Iterable, Sequence
from typing import AnyStr

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scanner match: (kind, start, end), with offsets in code points.
Finding = tuple[str, int, int]
FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def between(text: AnyStr, ranges: Sequence[tuple[int, int]]) -> list[AnyStr]:
    """Return the text before, between and after `ranges`, which must be sorted and disjoint."""
    bounds = [0, *(bound for span in ranges for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def redact_findings(text: str, findings: Iterable[Finding], mask: str) -> str:
    """Replace each group of overlapping or adjacent findings with a single `mask`."""
    return mask.join(
        between(text, merge_ranges((start, end) for _, start, end in findings))
    )


def format_findings(findings: Column) -> Column:
    """Format findings as comma-separated `kind:start:end` entries."""
    entries = F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end))
    return F.array_join(entries, ",")
