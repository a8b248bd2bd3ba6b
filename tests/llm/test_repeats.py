"""Test prefix-free parsing against a naive suffix sort and repeat removal against window counts."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_dicts, collect_tuples
from tests.llm import plain
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_document_texts,
)
from tickloom.llm.prefix_free import parse_phrases, argsort_suffixes
from tickloom.llm.queries import repeated_passages
from tickloom.llm.repeats import find_repeats, remove_repeats


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaabb", b"a" * 20]), min_size=1
    ),
    st.integers(1, 6),
    st.integers(1, 8),
)
def test_argsort_suffixes_matches_naive_sort(parts, trigger_length, spacing):
    text = b"".join(parts)
    suffix_array = argsort_suffixes(text, np.arange(len(text)), trigger_length, spacing)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_phrase_dictionary_is_small_for_repetitive_text():
    text = " ".join(
        replace_random_words(generate_text(300, 0), 1, seed) for seed in range(50)
    ).encode()
    phrases, phrase_ids, _ = parse_phrases(text, 6, 32)
    assert (
        phrases[phrase_ids[0]]
        + b"".join(phrases[phrase_id][6:] for phrase_id in phrase_ids[1:])
        == text
    )
    assert sum(map(len, phrases)) < len(text) / 8


def assert_repeats_match_reference(result_df, rows, min_length):
    reference_results = plain.find_repeated_ranges(
        [text for _, text in rows], min_length
    )
    actual = [
        (
            row["doc_id"],
            [(span["start"], span["end"]) for span in row["repeats"]],
            row["kept"],
        )
        for row in collect_dicts(result_df.select("doc_id", "repeats", "kept"))
    ]
    expected = [
        (doc_id, *result) for (doc_id, _), result in zip(rows, reference_results)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_repeated_passages_match_reference_on_recorded_documents(spark, data_root):
    texts = read_document_texts(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (spans, deduplicated) in zip(
            texts, plain.find_repeated_ranges(list(texts.values()), 200)
        )
        for size in [len(texts[doc_id].encode())]
    ]
    assert sorted(
        collect_tuples(repeated_passages(spark, str(data_root / "sf0.001")))
    ) == sorted(expected)


@pytest.mark.parametrize("length", [24, 200])
def test_splitting_skewed_anchors_preserves_results(spark, salting, length):
    passage = generate_text(60, "passage")
    line = generate_text(14, "line")
    texts = [
        f"{generate_text(n % 50, n)} {passage} {generate_text(40, -n)}\n{line}\n{n % 7}"
        for n in range(60)
    ]
    rows = list(enumerate(texts))
    assert_repeats_match_reference(
        find_repeats(create_documents_df(spark, rows), length, anchor_load=3),
        rows,
        length,
    )


def test_handles_edge_case_rows(spark):
    min_length_text = generate_text(80, 1).encode().hex()[:200]
    short_text = "q" * 199
    duplicate_text = generate_text(70, 2)
    long_text = generate_text(60_000, "long")
    texts = [
        None,
        "",
        short_text,
        short_text,
        "r" * 200,
        "s" * 201,
        "ab" * 110,
        "é" * 5000,
    ]
    texts += [
        f"<{min_length_text}>",
        f"({min_length_text})",
        min_length_text[:100],
        min_length_text[100:],
        long_text,
        long_text[230_000:250_000],
    ]
    rows = [
        *enumerate(texts),
        (50, duplicate_text),
        (50, duplicate_text),
        (50, generate_text(70, 3)),
        (None, "t" * 300),
    ]
    assert_repeats_match_reference(
        find_repeats(add_conflicting_columns(create_documents_df(spark, rows))),
        rows,
        200,
    )


def test_remove_repeats_drops_partial_characters_and_preserves_other_columns(spark):
    passage = generate_text(60, 0)
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark, [(1, f"a{passage}é!"), (2, f"b{passage}è?"), (3, None)]
        )
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_tuples(deduplicated_df, "text", "row")) == [
        ("", "extra"),
        ("a!", "extra"),
        ("b?", "extra"),
    ]
