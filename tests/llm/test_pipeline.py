"""End-to-end pipeline tests and empty-input tests for every query. All text is synthetic."""

import pytest

import corpus_pipeline
from tests.compare import collect_tuples
from tests.llm.corpus import (
    add_conflicting_columns,
    replace_random_words,
    generate_text,
    write_data_dir,
)
from tickloom.llm import queries
from tickloom.sources.scratch import materialise


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_text = generate_text(300, "clean")
    passage = generate_text(60, "passage")
    long_text = generate_text(50_000, "long")
    rows = [
        (0, f"{clean_text} {'stupid idiot ' * 5}"),
        (1, clean_text),
        (1, clean_text),
        (2, replace_random_words(clean_text, 2, 0)),
        (3, f"{generate_text(100, 3)}<{passage}>"),
        (4, f"({passage}){generate_text(100, 4)}"),
        (5, "the password=made-up-for-test is here"),
        (6, None),
        (7, ""),
        (8, long_text),
        (None, "no id"),
    ]
    sf_dir = write_data_dir(tmp_path, documents=rows)
    docs = add_conflicting_columns(queries.read_corpus_table(spark, sf_dir))
    expected_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir))
        assert docs.dtypes == expected_dtypes
        stage_outputs[name] = collect_tuples(docs, "doc_id", "text")

    assert set(stage_outputs["toxicity"]) == set(rows[1:])
    assert sorted(doc_id for doc_id, _ in stage_outputs["jaccard_join"]) == [
        1,
        3,
        4,
        5,
        6,
        8,
    ]
    deduplicated_texts = {
        1: clean_text,
        3: f"{generate_text(100, 3)}<>",
        4: f"(){generate_text(100, 4)}",
        6: "",
        8: long_text,
    }
    assert dict(stage_outputs["suffix_array_dedup"]) == deduplicated_texts | {
        5: rows[6][1]
    }
    assert dict(stage_outputs["secret_scan"]) == deduplicated_texts | {
        5: "the [REDACTED] is here"
    }
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_tuples(docs, "text", "n_chars")
    )
    packed_df = corpus_pipeline.packed(spark, docs, sf_dir)
    assert sorted(collect_tuples(corpus_pipeline.run(spark, sf_dir))) == sorted(
        collect_tuples(packed_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.secret_report,
        queries.packed_sequences,
        queries.personal_data_report,
        queries.quality_verdicts,
        queries.nearest_neighbours,
        queries.archived_pages,
        queries.repeated_passages,
        queries.sentence_piece_ids,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_data_dir(tmp_path)).collect() == []
