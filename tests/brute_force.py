"""Pure-Python reference implementation of the silver layer, used to validate the Spark jobs."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tests.comparison import sort_key


def parse_iso_date(text: str | None) -> date | None:
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def is_valid(row: dict) -> bool:
    amount = row["sale_amount"]
    quantity = row["quantity"]
    return None not in (amount, quantity) and amount > 0 and quantity >= 0


def build_silver(bronze_rows: list[dict]) -> list[dict]:
    sort_columns = ["sale_date", "ingestion_timestamp", "sale_amount", "quantity"]
    valid_rows = [
        row | {"sale_date": parse_iso_date(row["sale_date"])}
        for row in bronze_rows
        if is_valid(row)
    ]
    sorted_rows = sorted(
        valid_rows,
        key=lambda row: [sort_key(row[name]) for name in (*sort_columns, *row)],
    )
    return [
        _with_revenue(row)
        for row in {row["transaction_id"]: row for row in sorted_rows}.values()
    ]


def _with_revenue(row: dict) -> dict:
    amount = row["sale_amount"]
    quantity = row["quantity"]
    unit_price = (
        (amount / quantity).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if quantity
        else None
    )
    return row | {"net_revenue": amount * quantity, "unit_price": unit_price}
