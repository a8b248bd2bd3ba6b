"""Tests for the permutation index against brute-force nearest-neighbour search."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, collect_tuples
from tests.llm import plain
from tests.llm.corpus import EMBEDDINGS_SCHEMA, add_conflicting_columns, table
from tests.samples import INF, NAN
from tickloom.llm.neighbours import IndexSettings, InvertedFile, PermutationIndex
from tickloom.llm.queries import nearest_neighbours
from tickloom.session import session_options


def recall(result_df, vectors: dict[int, list], query_ids) -> float:
    scores_by_query = defaultdict(dict)
    for query_id, rank, vec_id, score in sorted(collect_tuples(result_df)):
        assert rank == len(scores_by_query[query_id]) + 1
        assert score <= min(scores_by_query[query_id].values(), default=2)
        scores_by_query[query_id][vec_id] = score
    assert {key: len(value) for key, value in scores_by_query.items()} == dict.fromkeys(
        query_ids, 5
    )
    return np.mean(
        [
            scores_by_query[query_id].get(vec_id) == pytest.approx(score, abs=1e-12)
            for query_id in query_ids
            for vec_id, score in plain.find_nearest_neighbours(vectors, query_id)
        ]
    )


def test_recorded_embeddings_meet_recall_target(spark, data_root):
    rows = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert (
        recall(nearest_neighbours(spark, f"{data_root}/sf0.1"), vectors, query_ids)
        >= 0.95
    )


def test_footrule_ranking_meets_recall_target_using_ten_percent_of_each_shard(spark):
    points = (
        np.random.default_rng(0).normal(size=(900, 16)).astype(np.float32).astype(float)
    )
    points[::3] = points[0]
    vectors_df = spark.createDataFrame(
        table(enumerate(points.tolist()), EMBEDDINGS_SCHEMA)
    )
    index = PermutationIndex(
        vectors_df, IndexSettings(pivots=256, prefix=32, shard_size=100)
    )
    with session_options(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2k"}):
        result_df = index.search(vectors_df.filter("vec_id < 120"), share=0.1)
        assert recall(result_df, dict(enumerate(points)), range(120)) >= 0.9


def test_inverted_file_footrule_matches_dense_computation():
    rng = np.random.default_rng(0)
    prefixes = np.array([rng.permutation(12)[:4] for _ in range(50)])
    ranks = np.full((50, 12), 4)
    np.put_along_axis(ranks, prefixes, np.arange(4), axis=1)
    expected = np.abs(ranks - ranks[0]).sum(axis=1)
    assert (
        InvertedFile(prefixes, 12).footrule(prefixes[0]).tolist() == expected.tolist()
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 0]),
        (2, [1e300, 0]),
        (1, [0, 1]),
        (1, [0, 1]),
        (4, [-1e-300]),
    ]
    invalid_embeddings = [None, [], [0, 0], [1, None], [1, NAN], [-INF, 1]]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 50), (None, [1, 0])]
    float64_schema = pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float64())})
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(table(rows, float64_schema))
    )
    result_df = PermutationIndex(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 50")
    )
    assert_rows_equal(
        collect_tuples(result_df),
        [(0, 1, 2, 1), (0, 2, 3, 1), (0, 3, 1, 0), (0, 4, 4, -1)],
    )
