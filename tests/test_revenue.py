from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tests.inspection import physical_plan
from tests.samples import create_df
from tillbook.operators.revenue import with_revenue


@pytest.mark.parametrize("digits, scale", [(12, 2), (18, 0), (18, 18)])
def test_unit_price_matches_rounded_decimal_division_without_round_in_plan(
    spark, digits, scale
):
    magnitudes = [0, 1, 3, 5, 1001, 10**digits - 1]
    amounts = [
        None,
        *(
            Decimal(sign * magnitude).scaleb(-scale)
            for magnitude in magnitudes
            for sign in (1, -1)
        ),
    ]
    quantities = [None, 0, 1, -1, 2, -2, 3, 10, 2**63 - 1, -(2**63)]
    schema = f"sale_amount decimal({digits},{scale}), quantity bigint"
    sales = create_df(spark, schema, *product(amounts, quantities)).repartition(2)
    result = with_revenue(sales, price_scale=scale).drop("net_revenue")

    assert "round(" not in physical_plan(result)
    assert result.schema["unit_price"].dataType == sales.schema["sale_amount"].dataType
    quotient = F.round(try_divide("sale_amount", "quantity"), scale)
    assert all(
        price == expected
        for price, expected in result.select("unit_price", quotient).collect()
    )
