"""Tests for the chosen-path join and connected components against an all-pairs reference."""

import random
from unittest.mock import patch

import pytest

from tests.compare import collect_tuples
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    add_conflicting_columns,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_document_texts,
)
from tickloom.llm import jaccard_join as module
from tickloom.llm.components import connected_components
from tickloom.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_join
from tickloom.llm.queries import near_duplicate_classes
from tickloom.llm.shingles import compute_minhash, generate_permutations, hash_shingles
from tickloom.session import session_options
from tickloom.sources.scratch import Workspace


def collect_by_doc_id(df) -> dict[int, tuple]:
    rows = collect_tuples(df, "doc_id", "class_id", "n_links")
    assert len({row[0] for row in rows}) == len(rows)
    return {doc_id: tuple(rest) for doc_id, *rest in rows}


def refuse(*arguments):
    raise AssertionError("pairs were compared")


def generate_mixed_texts() -> dict[int, str]:
    """Generate a near-duplicate cluster, texts sharing a passage, and near-duplicate pairs."""
    original = generate_text(150, "group")
    passage = generate_text(80, "passage")
    texts = [
        *(replace_random_words(original, i % 4, i) for i in range(90)),
        *(f"{passage} {generate_text(50, i)}" for i in range(60)),
        *(
            replace_random_words(generate_text(90, f"pair {i // 2}"), i % 2, i)
            for i in range(80)
        ),
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


def test_recorded_documents_match_all_pairs_reference(spark, data_root):
    sf_dir = data_root / "sf0.001"
    expected = plain.compute_jaccard_classes(read_document_texts(sf_dir))
    assert collect_by_doc_id(near_duplicate_classes(spark, str(sf_dir))) == expected
    assert any(num_links for _, num_links in expected.values())


def test_large_clusters_chains_and_boilerplate_count_each_link_once(spark, salting):
    original = generate_text(150, "group")
    passage = generate_text(80, "passage")
    chain = [generate_text(120, "chain")]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 2, step))
    texts = [
        *(replace_random_words(original, i % 4, i) for i in range(90)),
        *(f"{passage} {generate_text(50, i)}" for i in range(80)),
        *chain,
    ]
    random.Random(0).shuffle(texts)
    with patch.object(module, "_USUAL_DEPTH", 1):
        with patch.object(
            module, "_follow_paths", wraps=module._follow_paths
        ) as follow_paths_spy:
            result_df = jaccard_join(
                create_documents_df(spark, enumerate(texts)),
                JoinSettings(bucket_size=24),
            )
    expected = plain.compute_jaccard_classes(dict(enumerate(texts)))
    assert collect_by_doc_id(result_df) == expected
    assert follow_paths_spy.call_count > 1
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, enumerate(texts)), JoinSettings(bucket_size=24)
    )
    assert sorted(collect_tuples(deduplicated_df, "doc_id")) == sorted(
        {(class_id,) for class_id, _ in expected.values()}
    )


def test_large_clusters_use_bounded_number_of_shuffle_stages(spark):
    texts = generate_mixed_texts()
    sc = spark.sparkContext
    num_partitions = 24
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": "1",
    }
    sc.setLocalProperty("spark.jobGroup.id", "unmerged join")
    try:
        with session_options(spark, no_coalesce_conf):
            result_df = jaccard_join(
                create_documents_df(spark, texts.items()), JoinSettings(bucket_size=24)
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_by_doc_id(result_df) == plain.compute_jaccard_classes(texts)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("unmerged join"))
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    num_shuffle_stages = sum(
        stage.numCompletedTasks // num_partitions for stage in stages
    )
    assert 0 < num_shuffle_stages <= 45


@pytest.mark.parametrize("limit, value", [("_VOTERS", 0), ("_BLOCK_BYTES", 1_000)])
def test_finds_all_links_in_cells_with_no_centre_or_many_blocks(spark, limit, value):
    texts = generate_mixed_texts()
    with patch(f"tickloom.llm.cell_links.{limit}", value):
        result_df = jaccard_join(
            create_documents_df(spark, texts.items()), JoinSettings(bucket_size=60)
        )
    assert collect_by_doc_id(result_df) == plain.compute_jaccard_classes(texts)


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark):
    original = generate_text(200, "flood")
    docs = create_documents_df(
        spark, ((n, replace_random_words(original, 1, n // 2)) for n in range(4_000))
    )
    with patch("tickloom.llm.cell_links._compare_tile", refuse):
        assert collect_by_doc_id(jaccard_join(docs)) == dict.fromkeys(
            range(4_000), (0, 3_999)
        )


def test_deduplicates_star_cluster_without_pairwise_comparison(spark):
    original = generate_text(200, "star")
    texts = [
        *(replace_random_words(original, 4, i) for i in range(1_500)),
        original,
        generate_text(200, "other"),
    ]
    assert plain.compute_jaccard_classes(dict(enumerate(texts[:2]))) == {
        0: (0, 0),
        1: (1, 0),
    }
    with patch("tickloom.llm.cell_links._compare_tile", refuse):
        deduplicated_df = drop_near_duplicates(
            create_documents_df(spark, enumerate(texts))
        )
    assert sorted(collect_tuples(deduplicated_df, "doc_id")) == [(0,), (1_501,)]


def test_similarity_threshold_is_inclusive(spark):
    first = generate_text(104, 1).split()
    second = generate_text(104, 2).split()
    texts = [" ".join(words) for words in (first, first[:84], second, second[:83])]
    actual = collect_by_doc_id(
        jaccard_join(create_documents_df(spark, enumerate(texts)))
    )
    assert actual == {0: (0, 1), 1: (0, 1), 2: (2, 0), 3: (3, 0)}


def test_handles_edge_case_rows(spark):
    long_text = generate_text(150_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (6, "two"),
    ]
    rows += [
        (7, long_text),
        (7, long_text),
        (8, replace_random_words(long_text, 50, 0)),
        (9, "a"),
        (9, "b"),
        (None, "two"),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    assert collect_by_doc_id(jaccard_join(docs)) == {
        **dict.fromkeys([1, 2, 3], (1, 2)),
        **dict.fromkeys([4, 5], (4, 1)),
        **dict.fromkeys([7, 8], (7, 1)),
        6: (6, 0),
        9: (9, 0),
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns[5:] == CONFLICTING_COLUMNS
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "text")) == [
        rows[0],
        rows[3],
        rows[5],
        rows[6],
        rows[9],
    ]


def test_minhash_collision_rate_approximates_jaccard_similarity():
    words = generate_text(404, 0).split()
    permutations = generate_permutations(4000, 0)
    full_shingles, prefix_shingles = (
        hash_shingles(" ".join(text), 5) for text in (words, words[:324])
    )
    collisions = compute_minhash(full_shingles, permutations) == compute_minhash(
        prefix_shingles, permutations
    )
    assert collisions.mean() == pytest.approx(0.8, abs=0.03)


def test_runs_needed_increases_with_path_depth_and_target_recall():
    default_settings = JoinSettings()
    assert default_settings.miss_chance(2) == pytest.approx(
        1 - 0.8 * (0.75 * 0.8 + 0.25 * 0.96)
    )
    assert (
        default_settings.runs_needed(1, 1.0) == 5 < default_settings.runs_needed(4, 1.0)
    )
    assert JoinSettings(recall=0.9).runs_needed(1, 1.0) == 2
    assert JoinSettings(threshold=1.0).runs_needed(9, 1.0) == 1
    with pytest.raises(ValueError):
        JoinSettings(recall=1.0)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(10, 30), 20)
    edges = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 140)), (5, 5)]
    with Workspace(spark) as workspace:
        edges_df = spark.createDataFrame(edges, "node long, other long")
        actual = dict(collect_tuples(connected_components(edges_df, workspace)))
    assert actual == dict.fromkeys(path, 10) | dict.fromkeys(
        [200, *range(100, 140)], 100
    )


def test_connected_components_with_duplicate_and_reversed_edges(spark, salting):
    nodes = random.Random(1).sample(range(60), 60)
    paths = [nodes[start : start + 6] for start in range(0, 60, 6)]
    edges = [
        edge for path in paths for edge in (*zip(path, path[1:]), *zip(path[1:], path))
    ]
    with Workspace(spark) as workspace:
        edges_df = spark.createDataFrame(edges * 2, "node long, other long")
        actual = sorted(collect_tuples(connected_components(edges_df, workspace)))
    assert actual == sorted((node, min(path)) for path in paths for node in path)
