"""Helpers for building small test DataFrames and landing files. All sales data is synthetic."""

import os
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.schema import SALES_COLUMNS
from tillbook.session import create_report_df
from tillbook.sources.datasets import DATASET_SCHEMAS

NAN = float("nan")
CSV_HEADER = ",".join(SALES_COLUMNS)

_DEFAULT_SALE = {
    "transaction_id": 1,
    "sale_date": "2024-01-15",
    "customer_id": 10,
    "product_id": 100,
    "store_id": 7,
    "region": "North",
    "quantity": 1,
    "sale_amount": "10.00",
    "discount": "0.00",
    "order_date": "01/14/2024",
    "tax_rate": 0.2,
    "note": None,
    "ingestion_timestamp": "2024-01-15 12:00",
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def moment(text: str) -> datetime:
    """Parse a UTC timestamp as a naive datetime, matching what Spark returns in tests."""
    return datetime.fromisoformat(text)


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_report_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def sale(
    transaction_id: int | None = 1, sale_date: str | None = "2024-01-15", **changes
) -> dict:
    """Build a bronze row from defaults and overrides. Pass monetary values and timestamps as strings."""
    row = (
        _DEFAULT_SALE
        | {"transaction_id": transaction_id, "sale_date": sale_date}
        | changes
    )
    for column in ("sale_amount", "discount"):
        row[column] = row[column] and Decimal(row[column])
    return row | {"ingestion_timestamp": moment(row["ingestion_timestamp"])}


def create_bronze_df(spark: SparkSession, *sales: dict) -> DataFrame:
    return create_report_df(spark, sales, DATASET_SCHEMAS["bronze_sales"])


def generate_dirty_sales(seed: int, count: int, transactions: int = 60) -> list[dict]:
    """Generate rows from low-cardinality values so ties, duplicates, nulls and corrections are common."""
    choice = random.Random(seed).choice
    dates = [
        "2023-11-30",
        "2023-12-01",
        "2023-12-31",
        "2024-01-01",
        "2024-01-15",
        "2024-01-16",
    ]
    edge_case_dates = [
        None,
        "",
        "n/a",
        " 2024-01-15",
        "2023-02-30",
        "2024-1-5",
        "0001-01-01",
        "9999-12-31",
    ]
    ingestion_times = [
        moment("2023-11-30") + timedelta(hours=12 * step) for step in range(96)
    ]
    rows = [
        sale(
            choice([None, -1, *range(transactions)]),
            choice(dates) if choice(range(8)) else choice(edge_case_dates),
            customer_id=choice([None, 1, 1, 1, 2, 3]),
            product_id=choice([None, 100, 100, 101, 999]),
            store_id=choice([None, 7, 7, 8]),
            region=choice(
                [None, "", "North", "North", "South", " west ", "East\t", "Süd"]
            ),
            quantity=choice([None, -1, 0, 1, 1, 1, 2, 3, 8]),
            sale_amount=choice(
                [None, "-4.00", "0.00", "0.01", *["9.99"] * 4, "100000.00", "100000.01"]
            ),
            discount=choice([None, "0.00", "1.50"]),
            order_date=choice(
                [None, "01/14/2024", "14/01/2024", "1/4/2024", "unknown"]
            ),
            tax_rate=choice([None, NAN, 0.07, 0.2]),
            note=choice([None, None, "", "  ", ' "gift", wrapped\n', "straße"]),
            ingestion_timestamp=str(choice(ingestion_times)),
        )
        for _ in range(count)
    ]
    return rows + rows[: count // 10]


def csv_line(
    transaction_id: int, sale_date: str = "2024-01-15", amount: str = "10.00"
) -> str:
    return f"{transaction_id},{sale_date},10,100,7,North,1,{amount},0.00"


def build_csv_content(*lines: str) -> str:
    return "\n".join([CSV_HEADER, *lines, ""])


def write_landing_files(
    root: Path, files: dict[str, str], modified: str | None = None
) -> str:
    """Write files under `root`, optionally with a UTC modification time, and return the root path."""
    for relative_path, text in files.items():
        path = root / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        if modified:
            mtime = moment(modified).replace(tzinfo=UTC).timestamp()
            os.utime(path, (mtime, mtime))
    return str(root)
