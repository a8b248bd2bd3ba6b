"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_dicts, collect_tuples
from tests.llm import plain
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    read_document_texts,
)
from tickloom.llm.pii import PII_KINDS, find_pii, normalise, redact_pii, scan_pii
from tickloom.llm.queries import personal_data_report


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "ann [at] example [dot] org"),
        ("email", "ann(AT)example.org"),
        ("email", "ann dot lee at mail dot example dot com"),
        ("email", "ann at example[.]org"),
        ("email", "ann [@] example(.)org"),
        ("email", "аnn＠ехаmple.org"),
        ("email", "a​nn@oﬃce.exam­ple"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "192 dot 0 dot 2 dot seven"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "１９２．０．２．７"),
        ("card", "four one one one 1111 1111 111 one"),
        ("card", "٤١١١‑1111‑1111‑1111"),
        ("phone", "plus one 202 five five five zero one four two"),
        ("phone", "+49 drei null fünf fünf fünf null eins"),
    ],
)
def test_obfuscated_pii_maps_to_exact_source_span(kind, disguised):
    text = f"😀 ﬁve or six [dot] ​ said: {disguised}, and ﬂed"
    base_spans, all_spans = find_pii(text)
    assert [
        (k, text[start:end]) for k, start, end in set(all_spans) - set(base_spans)
    ] == [(kind, disguised)]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org, or meet me at noon",
        "we are at the dot matrix printer",
        "he arrived at some point in May",
        "one or two of nine, plus four",
        "four one one one 1111 1111 111 two",
        "call +1 202 555 0142 one more time",
    ],
)
def test_normalisation_adds_no_false_positives_in_prose(text):
    base_spans, all_spans = find_pii(text)
    assert all_spans == base_spans


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0255",
    "256",
    "4111",
    "1111 ",
    "b.c",
    "1.2.",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, " at ", "[dot]", "one", "ﬃ", "​"])).map(
        "".join
    )
)
def test_base_spans_match_reference_and_are_subset_of_all_spans(text):
    base_spans, all_spans = find_pii(text)
    assert base_spans == plain.match_pii_patterns(text)
    assert set(base_spans) <= set(all_spans)
    assert all(0 <= start < end <= len(text) for _, start, end in all_spans)


def test_normalised_characters_map_to_source_spans():
    text = "a​ﬃ [at] two"
    normalised, alignments = normalise(text)
    sources = []
    for span in zip(range(len(normalised)), range(1, len(normalised) + 1)):
        for alignment in reversed(alignments):
            span = alignment.source(*span)
        sources.append(text[slice(*span)])
    assert list(zip(normalised, sources)) == list(
        zip("affi@2", ["a", *"ﬃﬃﬃ", " [at] ", "two"])
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", " ", "a@", "+1 ", " at a", "a dot ", "ж"]
)
def test_scans_long_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_pii(unit * (300_000 // len(unit)) + ".1.1.1 at dot")
    assert time.process_time() - start_time < 5


def test_recorded_documents_match_reference_patterns(spark, data_root):
    texts = read_document_texts(data_root / "sf0.01")
    rows = collect_dicts(personal_data_report(spark, str(data_root / "sf0.01")))
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        spans = plain.match_pii_patterns(texts[row["doc_id"]])
        assert row["base_sha256"] == plain.hash_spans(spans)
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind) for kind in PII_KINDS
        )


def test_handles_edge_case_rows(spark):
    text = "to ann [at] example.org!"
    docs = add_conflicting_columns(
        create_documents_df(spark, [(1, None), (2, ""), (None, text), (None, text)])
    )
    assert sorted(collect_tuples(scan_pii(docs), "pii.all.end")) == [
        ([],),
        ([],),
        ([23],),
        ([23],),
    ]
    redacted_df = redact_pii(docs, "_")
    assert redacted_df.columns == docs.columns
    assert sorted(collect_tuples(redacted_df, "text")) == [
        ("",),
        ("",),
        ("to _!",),
        ("to _!",),
    ]
