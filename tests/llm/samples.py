"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.session import create_report_df

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "tag",
    "key",
    "line",
    "lines",
    "bucket",
    "start",
    "length",
    "count",
    "rank",
    "score",
    "label",
    "fingerprint",
    "first",
    "copy",
    "group",
    "draw",
    "part",
    "serial",
    "before",
    "found_id",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "ro", "mi", "ten", "sul", "é", "ße", "vo", "lin", "ud"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null ids and texts, empty and very long texts, and duplicate texts, rows and ids."""
    base_text = "\n".join(generate_text(seed, 30) for seed in range(3))
    return [
        (1, base_text),
        (2, None),
        (3, ""),
        (4, " \t\n\r\n"),
        (5, base_text),
        (5, base_text),
        (6, generate_text(6, 40)),
        (6, generate_text(6, 40)),
        (7, generate_text(7, 40)),
        (7, generate_text(7, 40) + "\n" + generate_text(8, 40)),
        (-8, "日本語 🙂 \0 ÀÉ İ " * 12),
        (9, generate_text(9, 60_000)),
        (10, "x" * 70_000),
        (2**62, base_text.upper()),
        (None, base_text),
        (None, generate_text(11, 40)),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows, num_partitions: int = 3
) -> DataFrame:
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    return create_report_df(spark, records, "doc_id long, text string").repartition(
        num_partitions
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("untouched") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_conflicting_columns_preserved(rows) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {
        "untouched"
    }
