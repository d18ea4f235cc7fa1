import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm import brute_force, samples
from tillbook.llm import queries, substring_dedup
from tillbook.llm.corpus import DocumentFields
from tillbook.llm.substring_dedup import remove_repeats, repeated_spans
from tillbook.llm.suffixes import sort_suffixes


def assert_matches_brute_force(result, rows, window):
    reference = brute_force.remove_duplicate_substrings(rows, window)
    actual = [
        (row.doc_id, bytes(row.kept_bytes), [tuple(s) for s in row.removed_spans])
        for row in result
    ]
    expected = [(doc_id, *reference[doc_id, text or ""]) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"a" * 9]), max_size=60),
    st.integers(1, 30),
)
def test_suffixes_are_sorted_and_grouped_by_prefix(parts, depth):
    text = b"".join(parts)
    data = text + bytes(depth + 8)
    order, is_group_start = sort_suffixes(data, np.arange(len(text)), depth)
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert list(is_group_start) == [
        current != previous for current, previous in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize("window", [8, 21, 100])
def test_overlapping_and_periodic_repeats(spark, window):
    rng = random.Random(window)
    parts = [
        samples.generate_text(seed, 40)[: window + rng.randint(-2, 2)]
        for seed in range(12)
    ]
    parts += [
        samples.generate_text(period, 30)[:period] * (window // period + 2)
        for period in range(1, 90, 2)
    ]
    rows = [
        (doc_id, "|".join(rng.choices(parts, k=rng.randint(0, 4))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(
        remove_repeats(samples.create_documents_df(spark, rows), window).collect(),
        rows,
        window,
    )


def test_duplicate_requires_full_window_within_one_document(spark):
    text = "".join(f"{i:03d}." for i in range(50))
    rows = [(1, text), (2, text[:99]), (3, text[99:150]), (4, text[7:107])]
    result = remove_repeats(samples.create_documents_df(spark, rows, 1)).collect()
    assert {row.doc_id: row.text for row in result} == dict(rows) | {4: ""}


def test_finds_duplicate_spans_with_hot_anchors(spark):
    passage = samples.generate_text(0, 18)
    rows = [
        (
            n,
            f"{samples.generate_text(n % 300, 12)} {passage} {samples.generate_text(n, 9)}",
        )
        for n in range(1, 900)
    ]
    documents_df = samples.create_documents_df(spark, rows)
    texts_df = documents_df.select(*DocumentFields().key(), col("text").cast("binary"))
    assert len(substring_dedup._find_hot_anchors(texts_df, 100, 4000))

    result = repeated_spans(documents_df, bucket_windows=8000).collect()
    expected = {
        n: spans
        for (n, _), (_, spans) in brute_force.remove_duplicate_substrings(
            rows, 100
        ).items()
        if spans
    }
    assert {
        row.id: [tuple(span) for span in row.removed_spans] for row in result
    } == expected


def test_heavily_duplicated_row_is_sorted_once_per_task(spark, monkeypatch):
    span_counts = []
    merge_spans = substring_dedup._merge_spans

    def merge_spans_spy(spans_df):
        span_counts.append(spans_df.count())
        return merge_spans(spans_df)

    monkeypatch.setattr(substring_dedup, "_merge_spans", merge_spans_spy)
    text = samples.generate_text(0, 30)
    result = remove_repeats(
        samples.create_documents_df(spark, [(1, text)] + [(2, text)] * 6000)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == {
        (1, text): 1,
        (2, ""): 6000,
    }
    assert span_counts[0] <= 3 * len(text.encode())


def test_handles_edge_case_rows(odd_documents):
    result = remove_repeats(odd_documents.withColumn("kept_bytes", lit(0))).collect()
    assert_matches_brute_force(result, samples.edge_case_rows(), 100)
    samples.assert_conflicting_columns_preserved(result)
    assert [row.text for row in result if row.doc_id == 2] == [None]


def test_handles_empty_input(no_documents):
    assert remove_repeats(no_documents).count() == 0


def test_query_hashes_deduplicated_text(spark, data_dir, given_rows):
    expected = set()
    for (doc_id, text), (kept_bytes, spans) in brute_force.remove_duplicate_substrings(
        given_rows, 100
    ).items():
        size = len(text.encode())
        expected.add(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert {
        tuple(row[:5]) for row in queries.repeated_passages(spark, data_dir).collect()
    } == expected
