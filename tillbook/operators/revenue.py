"""Per-sale revenue columns."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, try_divide
from pyspark.sql.types import DecimalType, IntegralType

from tillbook.functions.columns import column
from tillbook.functions.numbers import safe_divide, widen_decimal

REVENUE_COLUMNS = ("net_revenue", "unit_price")

# Maximum precision at which a value can be doubled without overflowing a long.
_LONG_DIGITS = 18


def with_revenue(
    sales: DataFrame,
    *,
    amount: str = "sale_amount",
    quantity: str = "quantity",
    discount: str | None = None,
    price_scale: int | None = 2,
) -> DataFrame:
    """Add `net_revenue` and `unit_price`.

    `net_revenue` is amount * quantity, minus the `discount` column if it is specified and exists.
    The discount is an amount, not a rate, and a null discount makes the revenue null.

    `unit_price` is amount / quantity, rounded half away from zero to `price_scale` decimal places,
    or an unrounded double if `price_scale` is None. It is null when the quantity is 0.

    `net_revenue` assumes the amount is per unit, while `unit_price` assumes it is a line total;
    use the column that matches the source feed.
    """
    net_revenue = column(amount) * column(quantity)
    if discount in sales.columns:
        net_revenue -= column(discount)
    net_revenue = widen_decimal(
        net_revenue, sales.select(net_revenue).schema[0].dataType
    )

    if price_scale is None:
        unit_price = safe_divide(column(amount), column(quantity))
    else:
        unit_price = F.round(try_divide(column(amount), column(quantity)), price_scale)
        amount_type = sales.schema[amount].dataType
        has_same_scale = (
            isinstance(amount_type, DecimalType) and amount_type.scale == price_scale
        )
        if has_same_scale and isinstance(sales.schema[quantity].dataType, IntegralType):
            if amount_type.precision <= _LONG_DIGITS:
                unit_price = _unit_price_from_cents(
                    column(amount), column(quantity), amount_type
                )
            # Dividing by an integer cannot increase the magnitude, so the price fits the amount's type.
            unit_price = unit_price.cast(amount_type)
    return sales.withColumns({"net_revenue": net_revenue, "unit_price": unit_price})


def _unit_price_from_cents(
    amount: Column, quantity: Column, amount_type: DecimalType
) -> Column:
    """Compute the rounded unit price in integer cents, avoiding a division to 39 decimal places."""
    cents = (amount * lit(Decimal(10**amount_type.scale))).cast("long")
    half_cents = call_function("div", 2 * cents, nullif(quantity, lit(0)))
    rounded_cents = half_cents - call_function("div", half_cents, lit(2))
    return rounded_cents.cast(DecimalType(amount_type.precision)) * lit(
        Decimal(1).scaleb(-amount_type.scale)
    )
