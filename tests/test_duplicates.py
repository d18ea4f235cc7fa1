import random
from collections import Counter

import pytest

from tests.comparison import assert_same_rows
from tests.samples import NAN, create_df, moment
from tillbook.operators import duplicates
from tillbook.operators.components import connected_components


def brute_force_components(edges):
    component_by_node = {}
    for a, b in edges:
        if None not in (a, b) and a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def test_tags_every_row_and_groups_null_keys_together(spark, either_join):
    keys = [1] * 30 + [None] * 8 + [2, 2, 3]
    tagged_df = duplicates.tag_duplicates(
        create_df(spark, "key int", *zip(keys)), ["key"]
    )
    assert_same_rows(tagged_df, [(key, Counter(keys)[key]) for key in keys])


@pytest.mark.parametrize(
    "keys, expected",
    [
        ([1.0, 1.0, 1.0, None, None, NAN, NAN, 2.0], (8, 4, 3, 4, 50.0)),
        ([1.0, 2.0], (2, 2, 0, 0, 0.0)),
        ([], (0, 0, 0, 0, 0.0)),
    ],
    ids=["repeats", "no repeats", "no rows"],
)
def test_duplicate_summary(spark, keys, expected):
    df = create_df(spark, "key double", *zip(keys))
    assert_same_rows(duplicates.duplicate_summary(df, ["key"]), [expected])


def test_duplicate_estimate_distinguishes_null_positions_in_composite_keys(spark):
    df = create_df(
        spark, "a int, b int", (1, None), (None, 1), (None, None), (None, None)
    )
    estimate_df = duplicates.estimate_duplicates(df, {"both": ["a", "b"]})
    assert_same_rows(estimate_df, [("both", 4, 3, 25.0)])


def test_duplicate_conflicts_list_differing_columns(spark):
    early = moment("2024-01-01")
    late = moment("2024-01-02")
    rows = [(1, "a", None, early), (1, "a", None, late), (3, "a", 1, early)]
    rows += [(2, "a", None, early), (2, "A", 5, early), (2, "A", 5, early)]
    rows += [(None, "a", 1, early), (None, "b", 1, early)]
    df = create_df(
        spark, "key int, text string, n int, ingestion_timestamp timestamp", *rows
    )
    assert_same_rows(
        duplicates.find_duplicate_conflicts(df, "key", ["text", "n"]),
        [(1, 2, 1, "", early, late), (2, 3, 2, "text,n", early, early)],
    )


def test_connected_components_of_long_paths_stars_and_cycles(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000, 2000), 200)
    edges = list(zip(path, path[1:])) + [(2999, leaf) for leaf in range(2000, 2100)]
    edges += [(rng.randrange(-50, 100), rng.randrange(-50, 100)) for _ in range(90)]
    edges += [
        (5000, 5000),
        (5001, None),
        (6000, 6001),
        (6001, 6002),
        (6002, 6000),
        (6001, 6000),
    ]
    actual_df = connected_components(create_df(spark, "a bigint, b bigint", *edges))
    expected = brute_force_components(edges)
    assert_same_rows(actual_df, [(node, component) for node, component, _ in expected])

    # Encode the same graph as sales: both nodes of an edge get a row with the same content.
    rows = [(node, content) for content, edge in enumerate(edges) for node in edge]
    sales_df = create_df(spark, "id bigint, content int", *rows)
    assert_same_rows(
        duplicates.find_duplicate_chains(sales_df, "id", ["content"]), expected
    )


def test_duplicate_chains_link_corrected_records_and_ignore_nulls(spark, either_join):
    rows = [
        (9, "a"),
        (5, "a"),
        (5, "b"),
        (7, "b"),
        (7, "b"),
        (1, None),
        (2, None),
        (None, "c"),
    ]
    rows += [(3, "c"), (3, "c"), *((sale_id, "hot") for sale_id in range(100, 130))]
    chains_df = duplicates.find_duplicate_chains(
        create_df(spark, "id int, sale string", *rows), "id", ["sale"]
    )
    expected = [
        (5, 5, 3),
        (7, 5, 3),
        (9, 5, 3),
        *((sale_id, 100, 30) for sale_id in range(100, 130)),
    ]
    assert_same_rows(chains_df, expected)


def test_earliest_identical_file_is_treated_as_original(spark):
    early = moment("2024-01-01")
    late = moment("2024-01-02")
    files = [
        ("a", late, "é\n"),
        ("c", early, "é\n"),
        ("b", early, "é\n"),
        ("d", early, "é\r\n"),
    ]
    files += [("e", early, ""), ("f", late, "")]
    files_df = create_df(
        spark, "file_key string, last_modified timestamp, file_text string", *files
    )
    assert_same_rows(
        duplicates.find_redelivered_files(files_df),
        [("a", late, "b", 3), ("c", early, "b", 3)],
    )
