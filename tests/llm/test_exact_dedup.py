import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, octet_length, xxhash64

from tests.comparison import assert_same_rows
from tests.inspection import physical_plan
from tests.llm import samples
from tillbook.llm import queries
from tillbook.llm.exact_dedup import TextIndex, find_exact_duplicates
from tillbook.sources.storage import StoragePath


def expected_groups(rows) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", pa.table(list(zip(*rows)), ["doc_id", "text"]))
        return pa.table(connection.sql(queries.EXACT_COPIES_SQL))


@pytest.fixture
def location(spark, tmp_path) -> StoragePath:
    return StoragePath(spark, str(tmp_path / "index"))


def test_query_matches_sql_without_python_udfs(spark, data_dir, given_rows):
    result_df = queries.exact_copies(spark, data_dir)
    assert_same_rows(result_df, expected_groups(given_rows))
    assert not any(
        keyword in physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_only_ascii_case_is_ignored(spark):
    rows = list(
        enumerate(["Abc", "aBC", "ÄbC", "Äbc", "äbc", "abc ", "\N{KELVIN SIGN}", "k"])
    )
    keep_ids = {
        row.doc_id: row.keep_id
        for row in find_exact_duplicates(
            samples.create_documents_df(spark, rows)
        ).collect()
    }
    assert keep_ids == {0: 1, 1: 1, 2: 3, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7}


def test_resolves_hash_collisions_on_primary_and_overflow_pages(spark, location):
    rows = [
        (n, samples.generate_text(n % 150 if n % 3 else n % 2, 5)) for n in range(900)
    ]
    index = TextIndex(location, hasher=lambda text: xxhash64(length(text)))
    index.build(samples.create_documents_df(spark, rows), bucket_bytes=4000)
    assert_same_rows(index.groups(), expected_groups(rows))
    longest_chains = dict(
        index.entries().groupBy("overflow").agg(F.max("link")).collect()
    )
    assert longest_chains[True] > 1 and longest_chains[False] > 1


def test_directory_doubles_until_no_bucket_exceeds_capacity(spark, location):
    rows = [(n, samples.generate_text(n if n % 3 else 0, 10)) for n in range(1500)]
    index = TextIndex(location).build(
        samples.create_documents_df(spark, rows), bucket_bytes=3200
    )

    directory = index.directory().collect()
    global_depth = max(row.local_depth for row in directory)
    assert sorted(row.slot for row in directory) == list(range(2**global_depth))
    assert min(row.local_depth for row in directory) < global_depth
    assert all(
        row.bucket == (2**global_depth + row.slot) >> (global_depth - row.local_depth)
        for row in directory
    )

    pages = index.entries().groupBy("overflow", "bucket", "page")
    pages = pages.agg(
        F.sum(octet_length("text")).alias("bytes"), count("*").alias("rows")
    ).collect()
    assert max(page.bytes for page in pages) <= 3200
    assert max(page.rows for page in pages) < 60

    incoming_df = samples.create_documents_df(
        spark, [(1, rows[1][1].replace("k", "K")), (2, "new")]
    )
    incoming_df = samples.with_clashing_columns(incoming_df)
    assert [row.text for row in TextIndex(location).unseen(incoming_df).collect()] == [
        "new"
    ]


def test_edge_case_rows(odd_documents):
    assert_same_rows(
        find_exact_duplicates(odd_documents), expected_groups(samples.edge_case_rows())
    )


def test_empty_input(no_documents):
    assert find_exact_duplicates(no_documents).count() == 0
