"""Test quality counts against a reference implementation and cutoffs against their guarantee."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_dicts, collect_tuples
from tests.llm import plain
from tests.llm.corpus import (
    LABELS_SCHEMA,
    add_conflicting_columns,
    create_documents_df,
    generate_text,
    read_document_texts,
    table,
)
from tickloom.llm.binomial import binomial_cdf
from tickloom.llm.quality import (
    FalseRejectionGuarantee,
    certify_cutoffs,
    apply_quality_rules,
    measure_quality,
    text_counts,
)
from tickloom.llm.queries import quality_verdicts

TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "a b a b a b ",
    "\n",
    "\r\n",
    "\x1c",
    " ",
    "\v",
    "é#",
    "|",
    "😀",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_text_counts_match_reference(text):
    assert text_counts(text.encode())[:5] == plain.compute_quality_counts(text)


@pytest.mark.parametrize(
    "events, trials, chance", [(0, 59, 0.05), (7, 300, 0.05), (3, 3, 0.5)]
)
def test_binomial_cdf_matches_direct_summation(events, trials, chance):
    counts = range(events + 1)
    terms = (
        math.comb(trials, k) * chance**k * (1 - chance) ** (trials - k) for k in counts
    )
    assert binomial_cdf(events, trials, chance) == pytest.approx(sum(terms), rel=1e-9)


def test_binomial_cdf_is_stable_for_large_samples():
    assert binomial_cdf(500_000, 10_000_000, 0.05) == pytest.approx(0.5, abs=0.001)


def test_quality_verdicts_match_reference_on_recorded_documents(spark, data_root):
    texts = read_document_texts(data_root / "sf0.01")
    rows = collect_dicts(quality_verdicts(spark, str(data_root / "sf0.01")))
    assert len(rows) == len(texts)
    for row in rows:
        counts = plain.compute_quality_counts(texts[row["doc_id"]])
        assert tuple(row.values())[1:6] == counts
        assert row["base_failed"] == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
        assert row["kept"] == (not row["base_failed"] and not row["broken_rules"])
    assert any(not row["kept"] and not row["base_failed"] for row in rows)


def test_cutoffs_apply_only_to_strata_certified_on_holdout(spark, salting):
    """Synthetic low-quality texts are symbol-heavy, as are some good texts in one stratum."""
    rng = random.Random(0)
    rows = []
    quality_by_id = {}
    for stratum, size, symbol_rate in [
        (None, 3000, 0.005),
        ("maths", 600, 0.1),
        ("rare", 60, 0),
    ]:
        for _ in range(size):
            doc_id, is_good = len(rows), rng.random() < 0.7
            symbols = (
                "#" * rng.randint(20, 40)
                if not is_good or rng.random() < symbol_rate
                else ""
            )
            rows.append((doc_id, f"{generate_text(30, doc_id)}{symbols}", stratum))
            quality_by_id[doc_id] = int(is_good)
    docs_df = create_documents_df(spark, rows)
    labels_df = spark.createDataFrame(
        table(list(quality_by_id.items())[::2], LABELS_SCHEMA)
    )

    metrics_df = measure_quality(docs_df)
    strata = {
        row["stratum"]: row
        for row in collect_dicts(certify_cutoffs(metrics_df, labels_df))
    }
    assert set(strata) == {None, "maths"}
    assert all(cutoff == 1 for _, cutoff in strata["maths"]["cutoffs"])
    certified = strata[None]
    assert certified["p_value"] == binomial_cdf(
        certified["rejected"], certified["good"], 0.05
    )
    assert certified["p_value"] <= 0.05 / 3
    assert certify_cutoffs(
        metrics_df, labels_df, FalseRejectionGuarantee(0.001)
    ).isEmpty()

    kept_by_id = dict(
        collect_tuples(apply_quality_rules(docs_df, labels_df), "doc_id", "kept")
    )
    unlabeled_outcomes = [
        (quality_by_id[doc_id], kept_by_id[doc_id]) for doc_id in range(1, 3000, 2)
    ]
    assert unlabeled_outcomes.count((0, True)) == 0
    assert unlabeled_outcomes.count((1, False)) < 0.05 * unlabeled_outcomes.count(
        (1, True)
    )
    assert all(kept_by_id[doc_id] for doc_id in range(3000, len(rows)))


def test_handles_edge_case_rows(spark):
    valid_text = generate_text(20, 0)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(19, 0)),
        (4, "again " * 300_000),
        (5, valid_text),
        (5, valid_text),
    ]
    labels_df = spark.createDataFrame(
        table([(5, 1), (5, 0), (4, None), (None, 1)], LABELS_SCHEMA)
    )
    result_df = apply_quality_rules(
        add_conflicting_columns(
            create_documents_df(spark, [*rows, (None, valid_text)])
        ),
        labels_df,
    )
    assert sorted(collect_tuples(result_df, "n_words", "n_repeat_words", "kept")) == [
        *[(0, 0, False)] * 2,
        (19, 0, False),
        *[(20, 0, True)] * 3,
        (300_000, 300_000, False),
    ]
