"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a substring of the minimum length, and its anchor (minimizer) is the smallest hash among
its shorter substrings. Equal windows have equal anchors, so suffix sorting can be partitioned by
anchor. Consecutive windows usually share an anchor and are shuffled together as one segment.

To minimise shuffled text, segments with a unique anchor are dropped, since they cannot contain a
repeat, and identical segments are deduplicated before sorting. The remainder is highly repetitive,
so each task sorts its partition by prefix-free parsing. When a hot anchor has too many segments for
one task, as with boilerplate, those segments are split again using longer anchors.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickloom.llm.hot_keys import salted_join
from tickloom.llm.prefix_free import find_repeated_windows, compute_window_hashes
from tickloom.llm.spans import between, merge_ranges
from tickloom.llm.workers import map_rows, make_row_udf, encode_utf8
from tickloom.sources.scratch import Workspace

_SEGMENT_WINDOWS = 256
_WINDOW_BATCH_SIZE = 2**18
_SHARD_BYTES = 2**17
# Documents are keyed by id and text hash, so ids may be duplicated or null.
_DOCUMENT_KEYS = ["doc", "version"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_CONTENT_KEYS = ["anchor", "digest"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, anchor_load: int = 256
) -> DataFrame:
    """Add `repeats` (maximal repeated byte ranges) and `kept` (the remaining bytes) to each row.

    A byte is repeated if it lies in a window of `min_bytes` UTF-8 bytes that also occurs elsewhere,
    in the same row or another. All occurrences count, including the first. One task sorts at most
    `anchor_load` segments per anchor. Whole segments are considered equal if their anchors and
    64-bit digests match; all other matches are compared byte by byte.

    Null text is treated as empty, duplicate rows count as repeats, and a null doc_id is allowed.
    Other columns are preserved, but existing `repeats` or `kept` columns are overwritten.
    """
    remove_udf = make_row_udf(
        _remove_ranges_from_bytes, f"spans {_SPANS_TYPE}, kept binary"
    )
    result = _with_spans(docs, "repeats", remove_udf, min_bytes, anchor_load)
    return result.withColumns(
        {"repeats": F.col("repeats.spans"), "kept": F.col("repeats.kept")}
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, anchor_load: int = 256
) -> DataFrame:
    """Remove the ranges reported by `find_repeats` from `text`. The output text is never null.

    Partially covered characters are also removed, so the text stays valid UTF-8.
    """
    return _with_spans(
        docs,
        "text",
        make_row_udf(_remove_ranges_from_text, "string"),
        min_bytes,
        anchor_load,
    )


def _remove_ranges_from_bytes(text: bytes, ranges: list[list[int]] | None) -> tuple:
    spans = merge_ranges(ranges or [])
    return spans, b"".join(between(text, spans))


def _remove_ranges_from_text(text: bytes, ranges: list[list[int]] | None) -> str:
    return "".join(
        part.decode("utf-8", "ignore")
        for part in between(text, merge_ranges(ranges or []))
    )


def _document_key_columns(docs: DataFrame) -> tuple[Column, Column]:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(0)), F.xxhash64(docs["text"])


def _with_spans(
    docs: DataFrame,
    output_col: str,
    remove_udf: Callable[..., Column],
    min_bytes: int,
    anchor_load: int,
) -> DataFrame:
    """Set `output_col` to `remove_udf(text, repeated ranges)`."""
    if min_bytes < 1 or anchor_load < 2:
        raise ValueError("min_bytes must be at least 1 and anchor_load at least 2")
    doc_id, text_hash = _document_key_columns(docs)
    texts = docs.select(doc_id, text_hash, F.lit(0), encode_utf8()).toDF(
        *_DOCUMENT_KEYS, "start", "text"
    )
    with Workspace(docs.sparkSession) as workspace:
        spans = workspace.keep(
            reduce(
                DataFrame.union,
                _find_repeated_ranges(texts, min_bytes, anchor_load, workspace),
            )
            .groupBy(*_DOCUMENT_KEYS)
            .agg(F.collect_set(F.array("start", "end")).alias("ranges"))
        )
    joined = docs.join(
        spans, (doc_id == spans["doc"]) & (text_hash == spans["version"]), "left"
    )
    with_ranges = joined.select(F.struct(docs["*"]).alias("row"), spans["ranges"])
    result = with_ranges.select(
        "row", remove_udf(encode_utf8("row.text"), "ranges").alias("result")
    )
    return result.select(
        F.col("row").withField(output_col, F.col("result")).alias("row")
    ).select("row.*")


def _find_repeated_ranges(
    texts: DataFrame, length: int, anchor_load: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield (doc, version, start, end) DataFrames whose union covers exactly the repeated bytes."""
    # The last pass anchors on whole windows, so an anchor's segments differ only on hash collision.
    for width in sorted({max(length // 4, 1), length - length // 8, length}):
        segments = _find_shared_segments(texts, length, width, workspace)
        distinct_segments = workspace.store(
            segments.groupBy(*_CONTENT_KEYS)
            .agg(
                F.count("*").alias("copies"),
                F.min(F.struct(*_DOCUMENT_KEYS, "origin", "start", "end")).alias(
                    "first"
                ),
            )
            .select(*_CONTENT_KEYS, "copies", "first.*")
        )
        duplicates = distinct_segments.filter("copies > 1")
        occurrences = salted_join(
            segments, duplicates, _CONTENT_KEYS, "copies", _POSITION_KEYS, "left_semi"
        )
        yield occurrences.select(*_DOCUMENT_KEYS, "start", "end")

        anchor_counts = (
            distinct_segments.groupBy("anchor")
            .agg(F.count("*").alias("load"))
            .filter("load > 1")
        )
        candidates = salted_join(
            distinct_segments,
            workspace.store(anchor_counts),
            ["anchor"],
            "load",
            ["digest"],
        )
        candidates = workspace.store(_with_segment_text(candidates, texts))
        is_hot_anchor = (F.col("load") > anchor_load) & F.lit(width < length)
        shards = (
            candidates.filter(~is_hot_anchor)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        repeated_ranges = map_rows(
            shards.select("anchor", *_DOCUMENT_KEYS, "start", "text"),
            partial(_search_shards, length),
            "doc long, version long, start int, end int",
        )
        yield workspace.store(repeated_ranges)

        texts = candidates.filter(is_hot_anchor).select(
            *_DOCUMENT_KEYS, "start", "text"
        )
        if texts.isEmpty():
            return


def _find_shared_segments(
    texts: DataFrame, length: int, width: int, workspace: Workspace
) -> DataFrame:
    """Return segments with a non-unique anchor. `origin` is the start offset of the source text."""
    segments = workspace.store(
        map_rows(
            texts,
            partial(_split_into_segments, length, width),
            "doc long, version long, origin int, start int, end int, anchor long, digest long",
        )
    )
    shared_anchors = workspace.store(
        segments.groupBy("anchor").count().filter("count > 1")
    )
    return workspace.store(
        salted_join(
            segments, shared_anchors, ["anchor"], "count", _POSITION_KEYS, "left_semi"
        )
    )


def _split_into_segments(
    length: int, width: int, texts: Iterable[tuple]
) -> Iterator[tuple]:
    for doc_id, text_hash, origin, text in texts:
        for batch_start in range(0, len(text) - length + 1, _WINDOW_BATCH_SIZE):
            batch = text[batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1]
            for start, end, anchor in _find_anchor_ranges(batch, length, width):
                digest = xxh3_64_intdigest(batch[start:end]) - 2**63
                offset = origin + batch_start
                yield doc_id, text_hash, origin, offset + start, offset + end, anchor, digest


def _find_anchor_ranges(
    text: bytes, length: int, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, anchor) for each run of windows that share an anchor."""
    hashes = compute_window_hashes(text, width).view(np.int64)
    anchors, covered = hashes, 1
    while step := min(covered, length - width + 1 - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered += step
    changes = anchors[1:] != anchors[:-1]
    # A run that extends past an occurrence of its anchor may contain an internal repeat. Split it
    # once at that point so that its anchor counts as shared.
    boundaries = (changes | (hashes[: len(changes)] == anchors[:-1])).nonzero()[0]
    is_change = changes[boundaries]
    run_starts = [
        0,
        *(boundaries[is_change | np.append(True, is_change)[:-1]] + 1).tolist(),
    ]
    for run_start, run_end, anchor in zip(
        run_starts, [*run_starts[1:], len(anchors)], anchors[run_starts].tolist()
    ):
        for start in range(run_start, run_end, _SEGMENT_WINDOWS):
            yield start, min(start + _SEGMENT_WINDOWS, run_end) + length - 1, anchor


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each segment's bytes, grouping by source text to avoid copying it per segment."""
    segments_by_text = segments.groupBy(*_DOCUMENT_KEYS, "origin").agg(
        F.collect_list(F.struct("anchor", "load", "start", "end")).alias("segments")
    )

    def attach_text(segment: Column) -> Column:
        size = segment["end"] - segment["start"]
        text = F.substring("text", segment["start"] - F.col("origin") + 1, size)
        return segment.withField("text", text).dropFields("end")

    return (
        texts.withColumnRenamed("start", "origin")
        .join(segments_by_text, [*_DOCUMENT_KEYS, "origin"])
        .dropDuplicates([*_DOCUMENT_KEYS, "origin"])
        .select(*_DOCUMENT_KEYS, F.inline(F.transform("segments", attach_text)))
    )


def _search_shards(length: int, segments: Iterable[tuple]) -> Iterator[tuple]:
    """Batch whole anchor groups into shards that fit the CPU cache, and search each for repeats."""
    shard, shard_bytes = [], 0
    for _, group in groupby(segments, lambda segment: segment[0]):
        for _, *segment in group:
            shard.append(segment)
            shard_bytes += len(segment[-1])
        if shard_bytes >= _SHARD_BYTES:
            yield from _search_shard(length, shard)
            shard, shard_bytes = [], 0
    if shard:
        yield from _search_shard(length, shard)


def _search_shard(length: int, shard: Sequence[list]) -> Iterator[tuple]:
    sizes = np.array([len(text) for *_, text in shard])
    window_counts = sizes - length + 1
    segment_ids = np.repeat(np.arange(len(shard)), window_counts)
    offsets = (
        np.arange(len(segment_ids))
        - (np.cumsum(window_counts) - window_counts)[segment_ids]
    )
    positions = (np.cumsum(sizes) - sizes)[segment_ids] + offsets
    is_repeated = find_repeated_windows(
        b"".join(text for *_, text in shard), positions, length
    )

    continues_run = is_repeated & np.append(False, is_repeated[:-1]) & (offsets > 0)
    run_starts = np.flatnonzero(is_repeated & ~continues_run)
    run_ends = np.flatnonzero(is_repeated & ~np.append(continues_run[1:], False))
    for segment_id, first_offset, last_offset in zip(
        segment_ids[run_starts], offsets[run_starts], offsets[run_ends]
    ):
        doc_id, text_hash, start, _ = shard[segment_id]
        yield doc_id, text_hash, start + first_offset, start + last_offset + length
