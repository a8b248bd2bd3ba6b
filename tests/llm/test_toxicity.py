"""Test toxicity scoring. The insults and the training text are synthetic."""

import zlib

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpus import (
    LABELS_SCHEMA,
    add_conflicting_columns,
    create_documents_df,
    generate_text,
    table,
    write_data_dir,
)
from tickloom.llm.queries import toxicity_scores
from tickloom.llm.toxicity import (
    LexiconMatcher,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

MATCHER = LexiconMatcher(
    (
        {"trash": 1.0, "idiot*": 2.0, "idiotic": 3.0, "go away": 0.5},
        ["trash can", "idiot-proof"],
    )
)


@pytest.mark.parametrize(
    "text, weight",
    [
        ("TRASH trash,trash!!", 3),
        ("tr4sh 7ra5h tr@sh tra$h trash$$$", 5),
        ("trаѕh ｔｒａｓｈ tráśh tra​sh", 4),
        ("1d10ts id!ot", 4),
        ("idiotic", 3),
        ("go\n  away", 0.5),
        ("trashy ultrash antiidiot", 0),
        ("an idiot proof trash can", 0),
        ("trash cannot trash c4n trash", 2),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_allowlist(text, weight):
    assert MATCHER.measure(text)[0] == weight


@pytest.mark.parametrize(
    "text, weight",
    [
        ("1oser l0s3r", 2),
        ("v11e vi1e", 4),
        ("pi9", 4),
        ("fa11 fail", 16),
        ("fall ioser vlie", 0),
    ],
)
def test_digit_one_matches_i_or_l_but_letters_stay_distinct(text, weight):
    matcher = LexiconMatcher(({"loser": 1.0, "vile": 2.0, "pig": 4.0, "fail": 8.0}, []))
    assert matcher.measure(text)[0] == weight


def test_classifies_holdout_documents_accurately(spark, data_root):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(toxicity_scores(spark, f"{data_root}/sf0.1"))
    }
    for doc_id, row in results_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    labeled_results = [
        (label["toxic"], results_by_id[label["doc_id"]]) for label in labels
    ]
    outcomes = [
        (toxic, row["predicted"]) for toxic, row in labeled_results if row["held_out"]
    ]
    assert outcomes.count((1, 1)) >= 9 * outcomes.count((1, 0))
    assert outcomes.count((0, 0)) >= 99 * outcomes.count((0, 1))


def test_holdout_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(flip_holdout: bool) -> list[tuple]:
        docs = [
            (n, generate_text(60, n) + " grobnak grobnaks" * (n % 4 == 0))
            for n in range(200)
        ]
        holdout_ids = {n for n, _ in docs if zlib.crc32(str(n).encode()) % 5 == 0}
        labels = [
            (n, None, int((n % 4 == 0) != (flip_holdout and n in holdout_ids)))
            for n, _ in docs
        ]
        (data_dir := tmp_path / str(flip_holdout)).mkdir()
        scores_df = toxicity_scores(
            spark, write_data_dir(data_dir, documents=docs, labels=labels)
        )
        return sorted(collect_tuples(scores_df, "doc_id", "predicted", "score"))

    baseline = compute_scores(False)
    assert [row[:2] for row in baseline] == [(n, n % 4 == 0) for n in range(200)]
    assert compute_scores(True) == baseline


def test_duplicate_documents_do_not_make_benign_words_toxic(spark):
    texts = [generate_text(60, n) + " grobnak" * (n < 20) for n in range(100)] + [
        "meadow grobnak"
    ] * 100
    labels = table(
        [(n, None, int("grobnak" in text)) for n, text in enumerate(texts)],
        LABELS_SCHEMA,
    )
    docs_df = add_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    model = fit_toxicity(docs_df, spark.createDataFrame(labels))
    assert "grobnak" in model.weights and "meadow" not in model.weights


def test_handles_edge_case_rows_and_unusable_labels(spark):
    toxic_text = "you stupid 1d10t"
    diluted_text = f"{generate_text(200_000, 0)} {toxic_text}"
    rows = [
        (1, None),
        (2, ""),
        (3, diluted_text),
        (None, toxic_text),
        (None, toxic_text),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    labels = table([(1, 1, None), (2, 1, 0), (3, 1, 7), (None, 1, 1)], LABELS_SCHEMA)
    assert fit_toxicity(docs_df, spark.createDataFrame(labels)) == ToxicityModel()

    scores = sorted(
        score for (score,) in collect_tuples(score_toxicity(docs_df), "toxicity")
    )
    assert 0 == scores[0] == scores[1] < scores[2] < 0.5 < scores[3] == scores[4] <= 1
    filtered_df = drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and sorted(
        collect_tuples(filtered_df, "doc_id")
    ) == [(1,), (2,), (3,)]
    assert drop_toxic(docs_df, ToxicityModel({}, ())).count() == 5
