"""Approximate cosine nearest-neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots. The index is sharded, and each
shard has an inverted file mapping pivots to vectors. A query reads the posting lists of its pivots,
ranks the shard by Spearman's footrule distance, and reranks the top candidates by exact cosine.

The number of candidates to rerank depends on the data, so it is calibrated: a brute-force search
finds the true neighbours of a few probe queries, and the smallest cutoff that meets the target
recall is used.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.sampling import bounded_sample
from tickloom.llm.workers import make_batch_udf
from tickloom.sources.scratch import materialise

_VECTOR_BATCH_SIZE = 1024
_MATCH_DTYPE = np.dtype(
    [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8"), ("depth", "f8")]
)


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building and searching a permutation index.

    `pivots` vectors are sampled as pivots, and each vector stores its `prefix` nearest ones. A task
    holds about `shard_size` vectors and as many queries. Up to `probes` queries are also run by
    brute force to calibrate the search to the target `recall`.
    """

    pivots: int = 2048
    prefix: int = 64
    shard_size: int = 8192
    probes: int = 256
    recall: float = 0.98
    seed: int = 0


class InvertedFile:
    """Inverted index for one shard, mapping each pivot to (vector index, pivot rank) postings."""

    def __init__(self, prefixes: np.ndarray, pivots: int) -> None:
        self._size, self._length = prefixes.shape
        order = np.argsort(prefixes, axis=None, kind="stable")
        bounds = np.searchsorted(prefixes.ravel()[order], np.arange(1, pivots))
        self._postings = np.split(
            np.stack(np.divmod(order, self._length)), bounds, axis=1
        )

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance, ranking missing pivots just past the prefix."""
        postings = [self._postings[pivot] for pivot in prefix]
        vector_indices, vector_ranks = np.concatenate(postings, axis=1)
        query_ranks = np.repeat(
            np.arange(self._length), [posting.shape[1] for posting in postings]
        )
        # Each shared pivot reduces the distance by this much, relative to two disjoint prefixes.
        reductions = 2 * (self._length - np.maximum(query_ranks, vector_ranks))
        return self._length * (self._length + 1) - np.bincount(
            vector_indices, reductions, self._size
        )


class PermutationIndex:
    """Approximate nearest-neighbour index over (vec_id, embedding) rows.

    Indexed rows and queries are dropped if their id or vector is null, or if the vector is zero or
    has a null or non-finite component. Duplicate ids keep the lexicographically smallest vector.
    Shorter vectors are zero-padded. Other columns are ignored.
    """

    def __init__(
        self, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> None:
        self._settings = settings
        valid_vectors = materialise(_select_valid_vectors(vectors))
        self._shards = max(1, math.ceil(valid_vectors.count() / settings.shard_size))
        sample = bounded_sample(
            valid_vectors, "vec_id", settings.pivots, settings.seed
        ).toArrow()
        self._pivots = np.unique(
            _normalise_rows(_to_scaled_matrix(sample["embedding"])), axis=0
        )
        self._entries = materialise(self._with_prefix(valid_vectors))

    def search(
        self, queries: DataFrame, k: int = 5, share: float | None = None
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours as (query_id, rank, vec_id, score).

        The query's own id is excluded. `score` is the exact cosine similarity, with ties broken by
        ascending vec_id. `share` is the fraction of each shard to rerank; by default it is
        calibrated to the target recall.
        """
        prepared_queries = materialise(
            self._with_prefix(_select_valid_vectors(queries))
        )
        if share is None:
            share = self._share_for_recall(prepared_queries, k)
        return self._nearest(prepared_queries, k, share).drop("depth")

    def _share_for_recall(self, queries: DataFrame, k: int) -> float:
        settings = self._settings
        probes = bounded_sample(queries, "vec_id", settings.probes, settings.seed + 1)
        depths = (
            self._nearest(materialise(probes), k, 1.0)
            .select("depth")
            .toArrow()["depth"]
        )
        return (
            float(np.quantile(depths, settings.recall, method="higher"))
            if len(depths)
            else 1.0
        )

    def _with_prefix(self, vectors: DataFrame) -> DataFrame:
        broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(self._pivots)
        length = min(self._settings.prefix, math.ceil(len(self._pivots) / 2))
        prefix_udf = make_batch_udf(
            lambda batch: _compute_pivot_prefixes(
                batch, broadcast_pivots.value, length
            ),
            "array<int>",
        )
        return vectors.withColumn("prefix", prefix_udf("embedding"))

    def _nearest(self, queries: DataFrame, k: int, share: float) -> DataFrame:
        """Search every shard with every query block and merge the results into a global top-k."""
        num_blocks = max(1, math.ceil(queries.count() / self._settings.shard_size))

        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ):
            return (
                df.withColumn(
                    partition_col,
                    F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int"),
                )
                .withColumn(
                    replica_col,
                    F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))),
                )
                .groupBy("shard", "block")
            )

        matches = (
            partition_and_replicate(
                self._entries, "shard", self._shards, "block", num_blocks
            )
            .cogroup(
                partition_and_replicate(
                    queries, "block", num_blocks, "shard", self._shards
                )
            )
            .applyInArrow(
                _make_shard_searcher(len(self._pivots), k, share),
                "query_id long, vec_id long, score double, depth double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return matches.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
            "depth",
        ).filter(F.col("rank") <= k)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Build a float64 matrix, scaling each row by a power of two so squaring cannot overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_pivot_prefixes(
    vectors: pa.Array, pivots: np.ndarray, length: int
) -> pa.Array:
    prefixes = np.empty((len(vectors), length), np.int32)
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        batch = _to_scaled_matrix(vectors.slice(start, _VECTOR_BATCH_SIZE))
        dim = min(batch.shape[1], pivots.shape[1])
        distances = -batch[:, :dim] @ pivots[:, :dim].T
        nearest = np.argpartition(distances, length - 1)[:, :length]
        order = np.take_along_axis(distances, nearest, axis=1).argsort()
        prefixes[start : start + len(batch)] = np.take_along_axis(
            nearest, order, axis=1
        )
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * length
    return pa.ListArray.from_arrays(offsets, prefixes.ravel())


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Return ids, vectors, norms and prefixes, sorted by ascending id."""
    table = table.sort_by("vec_id")
    vectors = _to_scaled_matrix(table["embedding"])
    prefixes = pc.list_flatten(table["prefix"]).to_numpy().reshape(len(table), -1)
    return (
        table["vec_id"].to_numpy(),
        vectors,
        np.linalg.norm(vectors, axis=1),
        prefixes,
    )


def _make_shard_searcher(
    pivots: int, k: int, share: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a per-shard search function. A match's `depth` is its footrule rank / shard size."""

    def iter_matches(shard: pa.Table, queries: pa.Table) -> Iterator[tuple]:
        ids, vectors, norms, prefixes = _unpack_vectors(shard)
        inverted_file = InvertedFile(prefixes, pivots)
        num_candidates = math.ceil(share * len(ids)) + k + 1
        for query_id, query, norm, prefix in zip(*_unpack_vectors(queries)):
            candidates = np.argsort(
                inverted_file.footrule(prefix) * len(ids) + np.arange(len(ids))
            )[:num_candidates]
            candidates = candidates[ids[candidates] != query_id]
            dim = min(len(query), vectors.shape[1])
            scores = (vectors[candidates, :dim] * query[:dim]).sum(axis=1) / (
                norms[candidates] * norm
            )
            for rank in np.lexsort((candidates, -scores))[:k]:
                yield query_id, ids[candidates[rank]], scores[rank], rank / len(ids)

    def search_shard(shard: pa.Table, queries: pa.Table) -> pa.Table:
        rows = iter_matches(shard, queries) if len(shard) and len(queries) else ()
        matches = np.fromiter(rows, _MATCH_DTYPE)
        return pa.table(
            {name: np.ascontiguousarray(matches[name]) for name in _MATCH_DTYPE.names}
        )

    return search_shard
