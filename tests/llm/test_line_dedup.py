import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.inspection import largest_task_share
from tests.llm import brute_force, samples
from tillbook.llm import line_dedup, queries
from tillbook.llm.line_dedup import remove_repeated_lines, is_within_edit_distance
from tillbook.session import temporary_settings


def assert_matches_brute_force(result, input_rows, max_edits, min_near_length):
    duplicate_lines = brute_force.find_duplicate_lines(
        input_rows, max_edits, min_near_length
    )
    expected = []
    for doc_id, text in input_rows:
        removed_lines = duplicate_lines[doc_id, text or ""]
        expected_text = text and "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed_lines
        )
        expected.append((doc_id, expected_text, removed_lines))
    actual = [(row.doc_id, row.text, row.removed_lines) for row in result]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@settings(max_examples=500)
@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_levenshtein(source, target, max_edits):
    assert is_within_edit_distance(source, target, max_edits) == (
        brute_force.edit_distance(source, target) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_removes_near_duplicates_of_earlier_lines(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = ["".join(rng.choices("ab🙂", k=rng.randint(4, 18))) for _ in range(25)]

    def generate_variant() -> str:
        line = rng.choice(base_lines)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "é"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    rows = [
        (doc_id, "\n".join(generate_variant() for _ in range(5)))
        for doc_id in range(60)
    ]
    # Use small Arrow batches so that groups of identical variants span batch boundaries.
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        result = remove_repeated_lines(
            samples.create_documents_df(spark, rows), max_edits, 6
        ).collect()
    assert_matches_brute_force(result, rows, max_edits, 6)


def test_detects_single_edit_anywhere_in_long_line(spark):
    line = samples.generate_text(0, 8000)
    variants = [
        line,
        "#" + line,
        line[:-1],
        line[:30_000] + "#" + line[30_001:],
        "%" + line[1:-1] + "%%",
    ]
    result = remove_repeated_lines(
        samples.create_documents_df(spark, enumerate(variants))
    ).collect()
    assert {row.doc_id for row in result if row.text} == {0, 4}


def test_long_repeated_character_lines_take_linear_time(spark):
    separator_lines = ["-" * 200_000, "-" * 200_001, "-" * 199_999 + "=", "-" * 200_003]
    result = remove_repeated_lines(
        samples.create_documents_df(spark, enumerate(separator_lines))
    ).collect()
    assert {row.doc_id for row in result if row.text} == {0, 3}


def test_deduplicates_boilerplate_and_templated_lines(spark, shuffled_joins):
    template = "All rights are reserved here.\nThis is the page called {}"
    rows = [(doc_id, template.format(chr(0x4E00 + doc_id))) for doc_id in range(900)]
    result = remove_repeated_lines(samples.create_documents_df(spark, rows)).collect()
    assert [(row.doc_id, row.text) for row in result if row.text] == rows[:1]


def test_common_prefix_does_not_cause_partition_skew(
    spark, shuffled_joins, fixed_partitions, monkeypatch
):
    task_shares = []
    original_shared_segments = line_dedup._shared_segments

    def spy_shared_segments(*args):
        segments_df = original_shared_segments(*args)
        task_shares.append(largest_task_share(segments_df))
        return segments_df

    monkeypatch.setattr(line_dedup, "_shared_segments", spy_shared_segments)
    rows = [
        (doc_id, f"You are reading the page called {doc_id:04d} {doc_id:04d}")
        for doc_id in range(900)
    ]
    rows.append((900, rows[0][1] + "!"))
    result = remove_repeated_lines(samples.create_documents_df(spark, rows)).collect()
    assert [row.doc_id for row in result if not row.text] == [900]
    assert task_shares[0] < 0.4


def test_edge_case_rows(odd_documents):
    result = remove_repeated_lines(odd_documents).collect()
    assert_matches_brute_force(result, samples.edge_case_rows(), 1, 16)
    samples.assert_conflicting_columns_preserved(result)


def test_empty_input(no_documents):
    assert remove_repeated_lines(no_documents).count() == 0


def test_query_removes_all_duplicate_lines(spark, data_dir, given_rows):
    result = queries.deduplicated_lines(spark, data_dir).collect()
    output_lines = [
        line for row in result for line in row.text.split("\n") if line.strip()
    ]
    input_lines = [
        line for _, text in given_rows for line in text.split("\n") if line.strip()
    ]
    assert len(result) == len(given_rows)
    assert (
        len(output_lines)
        == len(set(output_lines))
        == len(input_lines) - sum(row.n_removed for row in result)
    )
    assert len(output_lines) > 0.98 * len(set(input_lines))
