"""Count exact Jaccard links within candidate groups (cells) without materializing every pair.

Members of a large cell are bucketed into rings by their distance from its centre. Jaccard distance
satisfies the triangle inequality, so if two rings' radii sum to at most the maximum distance, every
pair across them is linked. These links are counted from the ring sizes alone, so large groups of
near-duplicates take linear time. All other pairs are compared in tiles of bounded size, which
return only counts and spanning edges.

When only connected components are needed, members linked to a cell's most central member are
connected through it and do not need to be compared with each other.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.components import label_local_components
from tickloom.llm.hot_keys import salted_join
from tickloom.llm.shingles import hash_shingles
from tickloom.llm.workers import (
    decode_utf8,
    map_groups,
    map_sparse_groups,
    make_row_udf,
)
from tickloom.sources.scratch import Workspace

# Number of rings spanning the maximum distance. Farther or unscored members go in the outer ring.
_NUM_RINGS = 16
_OUTER_RING = _NUM_RINGS + 1
# Approximate number of members sampled to choose a centre's tokens by majority vote.
_VOTERS = 32
_BLOCK_BYTES = 4 * 2**20
_TOKEN_BATCH_SIZE = 8192
_CELL = ["cell", "size"]
_MEMBER = ["cell", "node"]
# Default plan for a cell that fits in one block: a single tile and no guaranteed links.
_SINGLE_TILE_PLAN = {"first": 0, "blocks": 1, "doubtful": 0, "last": 0, "sure": 0}


@dataclass(frozen=True)
class CellLinks:
    """Similarity links among `members`, a materialized table with one row per token set and cell.

    Its columns are (cell, size, node, copies, earlier, text). Each link is assigned to the first
    cell containing both sets; `earlier` lists a set's cells with lower IDs. A cell is large if it
    has more than `block_size` sets; `size` is null for all other cells.
    """

    members: DataFrame
    words: int
    threshold: float
    block_size: int
    work: Workspace

    def counted(self) -> DataFrame:
        """Return (node, other, links) rows: a node, a connected node and a partial link count.

        Each link is weighted by the linked set's `copies`.
        """
        # Members of earlier cells go in the outer ring, as some of their pairs may be counted there.
        should_score = F.col("size").isNotNull() & (F.size("earlier") == 0)
        distance = 1 - F.col("similarity")
        # Pad the distance so that rounding error can only move a member to a farther ring.
        radius = F.try_divide(
            _NUM_RINGS * distance * (1 + 1e-9), F.lit(1 - self.threshold)
        )
        ring = F.when(distance == 0, 0).otherwise(
            F.least(F.ceil(radius), F.lit(_OUTER_RING))
        )
        return self._links(self._in_rings(should_score, self._centres, ring))

    def spanning(self) -> DataFrame:
        """Return (node, other) edges with the same connected components as the full link graph."""
        ring = F.when(F.col("similarity") >= self.threshold, 0).otherwise(_OUTER_RING)
        members_df = self._in_rings(
            F.col("size").isNotNull(), self._central_members, ring
        )
        return self._links(members_df).select("node", "other")

    def _in_rings(
        self,
        should_score: Column,
        compute_centres: Callable[[DataFrame], DataFrame],
        ring: Column,
    ) -> DataFrame:
        """Assign each member a `ring`: by `similarity` if `should_score`, else the outer ring."""
        scored_df = self.members.filter(should_score)
        unscored_df = self.members.filter(~should_score).withColumn(
            "ring", F.lit(_OUTER_RING)
        )
        if scored_df.isEmpty():
            return unscored_df
        scored_df = self._similarities(
            scored_df, compute_centres(scored_df)
        ).withColumn("ring", ring.cast("int"))
        return unscored_df.union(self.work.store(scored_df.select(unscored_df.columns)))

    def _centres(self, members_df: DataFrame) -> DataFrame:
        """Compute each cell's `centre` as the tokens found in a majority of its sampled members."""
        sample_df = members_df.filter(
            F.pmod(F.xxhash64("node"), F.col("size")) < _VOTERS
        )
        compute_centre = partial(_compute_majority_centre, self.words)
        schema = "cell long, size long, centre binary"
        return map_sparse_groups(sample_df, _CELL, ["text"], compute_centre, schema)

    def _central_members(self, members_df: DataFrame) -> DataFrame:
        """Like `_centres`, but return the tokens of the member nearest to each centre."""
        nearest_node = F.max_by("node", F.struct("similarity", "node")).alias("node")
        nearest_df = (
            self._similarities(members_df, self._centres(members_df))
            .groupBy("cell")
            .agg(nearest_node)
        )
        words = self.words
        token_set_udf = make_row_udf(
            lambda text: _token_set(text, words).tobytes(), "binary"
        )
        central_df = members_df.join(self.work.store(nearest_df), _MEMBER)
        return central_df.select(*_CELL, token_set_udf("text").alias("centre"))

    def _similarities(self, members_df: DataFrame, centres_df: DataFrame) -> DataFrame:
        joined_df = salted_join(
            members_df, self.work.store(centres_df), _CELL, "size", ["node"], "left"
        )
        similarity_udf = make_row_udf(
            partial(_similarity_to_centre, self.words), "double"
        )
        # A cell with an empty sample has no centre, so all its members go in the outer ring.
        return joined_df.withColumn(
            "similarity", similarity_udf("text", F.coalesce("centre", F.lit(b"")))
        )

    def _links(self, members_df: DataFrame) -> DataFrame:
        """Count guaranteed links between inner rings and compare the remaining pairs."""
        plans_df = self._plans(members_df)
        members_df = salted_join(
            members_df, plans_df, ["cell", "ring"], "sets", ["node"], "left"
        )
        members_df = members_df.fillna(_SINGLE_TILE_PLAN)

        self_links = F.when(2 * F.col("ring") <= _NUM_RINGS, F.col("copies")).otherwise(
            0
        )
        guaranteed_df = members_df.select(
            "node", "hub", F.col("sure") - self_links
        ).toDF("node", "other", "links")
        tiles_df = (
            members_df.filter("doubtful <= last")
            .withColumn(
                "block", F.col("first") + F.pmod(F.xxhash64("node"), F.col("blocks"))
            )
            .withColumn("partner", F.explode(F.sequence("doubtful", "last")))
            .withColumn("low", F.least("block", "partner"))
            .withColumn("high", F.greatest("block", "partner"))
        )
        compared_df = map_groups(
            tiles_df,
            ["cell", "low", "high"],
            ["node", "block", "copies", "earlier", "text"],
            partial(_compare_tile, self.words, self.threshold),
            "node long, other long, links long",
            number=F.expr("hash(cell) + high * (high + 1) DIV 2 + low"),
        )
        return self.work.store(compared_df.union(guaranteed_df.filter("links > 0")))

    def _plans(self, members_df: DataFrame) -> DataFrame:
        """Build comparison plans for large cells and cells whose texts exceed one block."""
        blocks_needed = F.greatest(
            F.count("*") / self.block_size, F.sum(F.length("text")) / _BLOCK_BYTES
        )
        ring_stats_df = members_df.groupBy(*_CELL, "ring").agg(
            F.count("*").alias("sets"),
            F.ceil(blocks_needed).alias("blocks"),
            F.sum("copies").alias("copies"),
            F.min("node").alias("node"),
        )
        plans_df = map_sparse_groups(
            ring_stats_df.filter("size IS NOT NULL OR blocks > 1"),
            ["cell"],
            ["ring", "sets", "blocks", "copies", "node"],
            _plan_cell,
            "cell long, ring int, sets long, first long, blocks long, doubtful long, last long, "
            "sure long, hub long",
        )
        return self.work.store(plans_df)


def _token_set(text: bytes, words: int) -> np.ndarray:
    return np.unique(hash_shingles(decode_utf8(text), words))


def _compute_majority_centre(
    words: int, cell: tuple, rows: list[tuple]
) -> Iterator[tuple]:
    sampled_tokens = np.concatenate([_token_set(text, words) for (text,) in rows])
    tokens, counts = np.unique(sampled_tokens, return_counts=True)
    yield *cell, tokens[2 * counts > len(rows)].tobytes()


def _similarity_to_centre(words: int, text: bytes, centre: bytes) -> float:
    tokens = _token_set(text, words)
    centre_tokens = np.frombuffer(centre, np.uint64)
    intersection_size = len(np.intersect1d(tokens, centre_tokens, assume_unique=True))
    return intersection_size / (len(tokens) + len(centre_tokens) - intersection_size)


def _plan_cell(cell: tuple, rows: list[tuple]) -> Iterator[tuple]:
    """Number a cell's blocks from the centre outwards and yield a comparison plan for each ring.

    A ring has `blocks` blocks starting at `first`. It is guaranteed to link to the `sure` documents
    in the blocks before `doubtful`, including `hub`, and is compared with blocks `doubtful` through
    `last`.
    """
    rings, set_counts, block_counts, copies, nodes = zip(*sorted(rows))
    for index, ring in enumerate(rings):
        num_linked_rings = sum(ring + other_ring <= _NUM_RINGS for other_ring in rings)
        block_span = (sum(block_counts[:index]), block_counts[index])
        compare_range = (sum(block_counts[:num_linked_rings]), sum(block_counts) - 1)
        yield *cell, ring, set_counts[index], *block_span, *compare_range, sum(
            copies[:num_linked_rings]
        ), nodes[0]


def _compare_tile(
    words: int, threshold: float, tile: tuple, rows: list[tuple]
) -> Iterator[tuple]:
    _, low_block, high_block = tile
    nodes, blocks, copies, earlier_cells, texts = zip(*sorted(rows))
    token_sets = [_token_set(text, words) for text in texts]
    sizes = np.array([len(tokens) for tokens in token_sets])
    intersections = _count_pairwise_intersections(token_sets)
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    if any(earlier_cells):
        adjacency &= (
            _count_pairwise_intersections(
                [np.array(cells, np.int64) for cells in earlier_cells]
            )
            == 0
        )
    if low_block != high_block:
        adjacency &= np.not_equal.outer(blocks, blocks)
    np.fill_diagonal(adjacency, False)
    link_counts = adjacency @ np.array(copies)
    labels = label_local_components(adjacency)
    yield from (
        (nodes[index], nodes[labels[index]], link_counts[index])
        for index in link_counts.nonzero()[0]
    )


def _count_pairwise_intersections(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count the tokens shared by each pair of distinct sets using an incidence matrix product."""
    row_indices = np.repeat(
        np.arange(len(token_sets)), [len(tokens) for tokens in token_sets]
    )
    _, token_ids, counts = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    row_indices = row_indices[is_shared[token_ids]]
    column_indices = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    num_columns = int(is_shared.sum())
    intersections = np.zeros((len(token_sets), len(token_sets)))
    for batch in range(math.ceil(num_columns / _TOKEN_BATCH_SIZE)):
        in_batch = column_indices // _TOKEN_BATCH_SIZE == batch
        incidence = np.zeros(
            (len(token_sets), min(num_columns, _TOKEN_BATCH_SIZE)), np.float32
        )
        incidence[
            row_indices[in_batch], column_indices[in_batch] % _TOKEN_BATCH_SIZE
        ] = 1
        intersections += incidence @ incidence.T
    return intersections
