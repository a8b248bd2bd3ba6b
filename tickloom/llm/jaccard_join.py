"""Jaccard similarity self-join of documents on word n-grams, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018):

1. Identical texts are deduplicated into one shingle set, which is embedded as a MinHash sketch.
2. Each run buckets the sets by a sampled token, then recursively splits large buckets on tokens
   sampled per bucket. Runs are added until the target recall is reached.
3. Sketches in small buckets are compared by brute force, producing cells of candidate matches.
4. Links within each cell are verified on the full sets, so there are no false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.binomial import binomial_cdf
from tickloom.llm.cell_links import CellLinks
from tickloom.llm.components import connected_components, label_local_components
from tickloom.llm.hot_keys import salted_join
from tickloom.llm.shingles import compute_minhash, generate_permutations, hash_shingles
from tickloom.llm.workers import (
    decode_utf8,
    map_groups,
    map_sparse_groups,
    make_row_udf,
    encode_utf8,
)
from tickloom.sources.scratch import Workspace

# Number of MinHash values per sketch, each truncated to two bytes.
_NUM_COORDINATES = 128
# Path depth assumed when choosing the initial number of runs.
_USUAL_DEPTH = 4
# Approximate sample size for estimating the mean similarity within a large bucket.
_SIMILARITY_SAMPLE_SIZE = 24
# Stop splitting a bucket once its mean similarity reaches this fraction of the join threshold.
_COHESION_THRESHOLD = 0.8
# Maximum number of ids to broadcast for filtering out non-candidate texts before the shuffle.
_MAX_BROADCAST_IDS = 4_000_000


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and search parameters for the join.

    `recall` is the minimum probability of finding a pair exactly at `threshold`; more similar pairs
    are more likely to be found. Buckets of at most `bucket_size` sets are brute-forced.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if self.words < 1 or self.bucket_size < 2:
            raise ValueError("words must be at least 1 and bucket_size at least 2")

    @property
    def least_agreement(self) -> int:
        """Minimum sketch matches for a candidate pair. Uses 10% of the false-negative budget."""
        return max(
            count
            for count in range(_NUM_COORDINATES + 1)
            if binomial_cdf(count - 1, _NUM_COORDINATES, self.threshold)
            <= 0.1 * (1 - self.recall)
        )

    def miss_chance(self, depth: int) -> float:
        """Return the probability that one run down to `depth` misses a pair at the threshold."""
        branches, extra_prob = divmod(1 / self.threshold, 1)
        miss_prob = 1 - self.threshold
        for _ in range(depth - 1):
            all_miss_prob = (
                1 - extra_prob
            ) * miss_prob**branches + extra_prob * miss_prob ** (branches + 1)
            miss_prob = 1 - self.threshold * (1 - all_miss_prob)
        return miss_prob

    def runs_needed(self, depth: int, prior_miss_prob: float) -> int:
        """Return the number of additional runs at `depth` needed to reach the target recall."""
        runs = 0
        while prior_miss_prob * self.miss_chance(depth) ** runs > 0.9 * (
            1 - self.recall
        ):
            runs += 1
        return runs


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Cluster near-duplicates and return one (doc_id, class_id, n_links) row per document.

    `n_links` counts the other documents at or above the threshold, including exact duplicates.
    `class_id` is the minimum doc_id in the document's connected component.

    Null text is treated as empty, and texts without words are duplicates of each other. A text
    shorter than one n-gram matches only texts with the same words. Rows are deduplicated by doc_id,
    keeping the text with the smallest MD5. Rows with a null doc_id are dropped, and other columns
    are ignored.
    """
    with Workspace(docs.sparkSession) as work:
        doc_digests, distinct_texts, cell_links = _run_similarity_search(
            docs, settings, work
        )
        links = cell_links.counted()
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(links.select("node", "other"), work)
        text_clusters = distinct_texts.join(
            link_counts.join(components, "node"), "node", "left"
        ).select(
            "digest",
            "copies",
            F.coalesce("component", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        doc_clusters = salted_join(
            doc_digests, work.store(text_clusters), ["digest"], "copies", ["node"]
        )
        return work.keep(
            doc_clusters.select(F.col("node").alias("doc_id"), "class_id", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the full row with the minimum doc_id from each `jaccard_join` cluster.

    Links are not counted, so a large group of near-duplicates of one text takes linear time,
    regardless of their pairwise similarity.
    """
    with Workspace(docs.sparkSession) as work:
        _, distinct_texts, cell_links = _run_similarity_search(docs, settings, work)
        duplicates = connected_components(cell_links.spanning(), work).filter(
            "node != component"
        )
        canonical = work.keep(
            distinct_texts.join(duplicates, "node", "left_anti").select(
                "node", "digest"
            )
        )
    # The inequality keeps the digest out of the join key, so the join and dedup share one shuffle.
    join_condition = (docs["doc_id"] == canonical["node"]) & (
        _text_digest() <= canonical["digest"]
    )
    return docs.join(canonical, join_condition, "left_semi").dropDuplicates(["doc_id"])


def _text_digest() -> Column:
    return F.unhex(F.md5(encode_utf8()))


def _run_similarity_search(
    docs: DataFrame, settings: JoinSettings, work: Workspace
) -> tuple[DataFrame, DataFrame, CellLinks]:
    """Return documents (node, digest), distinct texts (digest, node, copies) and cell links."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("node"),
        _text_digest().alias("digest"),
        encode_utf8().alias("text"),
    )
    doc_digests = work.store(texts.groupBy("node").agg(F.min("digest").alias("digest")))
    distinct_texts = work.store(
        doc_digests.groupBy("digest").agg(
            F.min("node").alias("node"), F.count("*").alias("copies")
        )
    )
    cells = _find_candidate_cells(texts, distinct_texts, settings, work)
    cell_members = work.store(
        _build_cell_members(texts, distinct_texts, cells, settings, work)
    )
    cell_links = CellLinks(
        cell_members, settings.words, settings.threshold, settings.bucket_size, work
    )
    return doc_digests, distinct_texts, cell_links


def _find_candidate_cells(
    texts: DataFrame, distinct_texts: DataFrame, settings: JoinSettings, work: Workspace
) -> DataFrame:
    """Return (node, cells) rows such that similar pairs share a cell at the target recall."""
    cell_dfs, miss_prob, depth = [], 1.0, _USUAL_DEPTH
    while runs := settings.runs_needed(depth, miss_prob):
        permutations = generate_permutations(
            _NUM_COORDINATES + runs, settings.seed + len(cell_dfs)
        )
        sketch_udf = make_row_udf(
            partial(_compute_minhash_sketch, settings.words, permutations),
            "sketch binary, roots array<long>",
        )
        embedded = work.store(
            texts.select("node", "digest", sketch_udf("text").alias("embedding"))
            .join(distinct_texts, ["node", "digest"], "left_semi")
            .dropDuplicates(["node", "digest"])
            .select("node", "embedding.*")
        )
        cells, depth = _follow_paths(embedded, settings, work)
        cell_dfs.append(cells)
        miss_prob *= settings.miss_chance(depth) ** runs

    # Runs produce mostly the same cells, so merge each into the lowest-id cell it overlaps.
    memberships = work.store(
        _group_cells_by_node(reduce(DataFrame.union, cell_dfs))
    ).select(
        "node", F.explode("cells").alias("cell"), F.array_min("cells").alias("least")
    )
    merge_targets = memberships.groupBy("cell").agg(
        F.min("least").alias("first"), F.count("*").alias("size")
    )
    # An unmerged cell needs a lookup row only if it is large, so that it can be salted.
    needs_lookup = (F.col("first") < F.col("cell")) | (
        F.col("size") > settings.bucket_size
    )
    merged = salted_join(
        memberships,
        work.store(merge_targets.filter(needs_lookup)),
        ["cell"],
        "size",
        ["node"],
        "left",
    )
    return _group_cells_by_node(
        merged.select(F.coalesce("first", "cell").alias("cell"), "node")
    )


def _group_cells_by_node(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("node").agg(
        F.sort_array(F.collect_set("cell")).alias("cells")
    )


def _compute_minhash_sketch(words: int, orders: np.ndarray, text: bytes) -> tuple:
    minhashes = compute_minhash(hash_shingles(decode_utf8(text), words), orders)
    roots = minhashes[_NUM_COORDINATES:] + orders[_NUM_COORDINATES:]
    return minhashes[:_NUM_COORDINATES].astype("<u2").tobytes(), roots.view(np.int64)


def _follow_paths(
    embedded: DataFrame, settings: JoinSettings, work: Workspace
) -> tuple[DataFrame, int]:
    """Split the buckets of all runs level by level. Return the cells and the maximum path depth."""
    is_small = F.col("size") <= settings.bucket_size
    roots = embedded.select(F.explode("roots").alias("path"), "node")
    # Few roots are shared, so join sketches only to those and carry them through later levels.
    buckets = work.store(
        _find_shared_paths(roots, work).join(embedded.drop("roots"), "node")
    )
    small_bucket_dfs, cohesive_cell_dfs = [], []
    while True:
        small_bucket_dfs.append(buckets.filter(is_small))
        large_buckets = buckets.filter(~is_small)
        if large_buckets.isEmpty():
            break
        similarities = work.store(_estimate_mean_similarity(large_buckets))
        large_buckets = salted_join(
            large_buckets, similarities, ["path", "size"], "size", ["node"], "left"
        )
        # Splitting a cohesive bucket would duplicate its pairs about as fast as it prunes them.
        is_cohesive = (
            F.coalesce("similarity", F.lit(0.0))
            >= _COHESION_THRESHOLD * settings.threshold
        )
        cohesive_cell_dfs.append(
            large_buckets.filter(is_cohesive).select("cell", "node")
        )
        paths = _extend_paths(large_buckets.filter(~is_cohesive), settings.threshold)
        buckets = work.store(_find_shared_paths(paths, work))
    cells = map_groups(
        reduce(DataFrame.unionByName, small_bucket_dfs),
        ["path"],
        ["node", "sketch"],
        partial(_brute_force_bucket, settings.least_agreement),
        "cell long, node long",
    )
    return reduce(DataFrame.union, cohesive_cell_dfs, cells), len(small_bucket_dfs)


def _find_shared_paths(paths: DataFrame, work: Workspace) -> DataFrame:
    """Keep paths shared by multiple sets, adding their row count `size` and minimum node `cell`."""
    path_sizes = paths.groupBy("path").agg(
        F.count("*").alias("size"), F.min("node").alias("cell")
    )
    return salted_join(
        paths, work.store(path_sizes.filter("size > 1")), ["path"], "size", ["node"]
    )


def _extend_paths(buckets: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket by its tokens at sampled coordinates, 1 / threshold of them on average."""
    uniform = F.pmod(F.xxhash64("path"), F.lit(2**20)) / 2**20
    branches = F.sequence(F.lit(1), F.floor(uniform + 1 / threshold).cast("int"))
    coordinate = F.pmod(F.hash("path", "branch"), F.lit(_NUM_COORDINATES))
    token = F.substring("sketch", coordinate * 2 + 1, 2)
    return buckets.withColumn("branch", F.explode(branches)).select(
        F.xxhash64("path", "branch", token).alias("path"), "node", "sketch"
    )


def _count_sketch_matches(sketches: Sequence[bytes]) -> np.ndarray:
    matrix = np.frombuffer(b"".join(sketches), "<u2").reshape(-1, _NUM_COORDINATES)
    return (matrix[:, None] == matrix).sum(axis=2, dtype=np.uint8)


def _estimate_mean_similarity(buckets: DataFrame) -> DataFrame:
    def estimate(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        if len(rows) > 1:
            match_counts = _count_sketch_matches([sketch for (sketch,) in rows])[
                np.triu_indices(len(rows), 1)
            ]
            yield *key, match_counts.mean() / _NUM_COORDINATES

    sample = buckets.filter(
        F.pmod(F.xxhash64("node", "path"), F.col("size")) < _SIMILARITY_SAMPLE_SIZE
    )
    schema = "path long, size long, similarity double"
    return map_sparse_groups(sample, ["path", "size"], ["sketch"], estimate, schema)


def _brute_force_bucket(
    least_agreement: int, _: tuple, rows: list[tuple]
) -> Iterator[tuple]:
    nodes, sketches = zip(*sorted(rows))
    adjacency = _count_sketch_matches(sketches) >= least_agreement
    matched_indices = np.flatnonzero(adjacency.sum(axis=1) > 1)
    if len(matched_indices):
        labels = label_local_components(adjacency)
        yield from ((nodes[labels[index]], nodes[index]) for index in matched_indices)


def _build_cell_members(
    texts: DataFrame,
    distinct_texts: DataFrame,
    cells: DataFrame,
    settings: JoinSettings,
    work: Workspace,
) -> DataFrame:
    """Return one row per (node, cell), with the text and other columns `CellLinks` requires."""
    candidates = work.store(cells.join(distinct_texts, "node"))
    exploded_cell = F.explode("cells").alias("cell")
    cell_sizes = (
        candidates.select(exploded_cell).groupBy("cell").agg(F.count("*").alias("size"))
    )
    large_cells = work.store(cell_sizes.filter(F.col("size") > settings.bucket_size))
    if candidates.count() <= _MAX_BROADCAST_IDS:
        texts = texts.join(F.broadcast(candidates.select("node")), "node", "left_semi")
    members = (
        texts.join(candidates.hint("merge"), ["node", "digest"])
        .dropDuplicates(["node", "digest"])
        .select("*", exploded_cell)
        .withColumn("earlier", F.filter("cells", lambda cell: cell < F.col("cell")))
        .drop("digest", "cells")
    )
    return salted_join(members, large_cells, ["cell"], "size", ["node"], "left")
