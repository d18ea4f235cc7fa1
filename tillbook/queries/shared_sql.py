"""DuckDB SQL fragments shared across queries."""

SALE_COLUMNS = (
    "transaction_id, sale_date, customer_id, product_id, store_id, region, quantity, sale_amount, "
    "discount"
)
SILVER_CORE_COLUMNS = f"{SALE_COLUMNS}, ingestion_timestamp, net_revenue, unit_price"
KEY_COLUMNS = "transaction_id, sale_date, sale_amount, customer_id, product_id"
REGIONS = "('North', 'South', 'East', 'West')"
VALID_SALE_CONDITION = "sale_amount > 0 AND quantity >= 0"
SALE_PRECEDENCE = [
    "sale_date",
    "ingestion_timestamp",
    "sale_amount",
    "quantity",
    "customer_id",
]
SALE_PRECEDENCE += ["product_id", "store_id", "region", "discount"]
BRONZE_AND_INCOMING = "(FROM bronze_sales UNION ALL FROM incoming_sales)"

TAX_RATE = "(CASE WHEN NOT isnan(tax_rate) THEN tax_rate END)"
LOADED_AT = "make_timestamp(epoch_us(ingestion_timestamp))"
LOAD_DAY = f"{LOADED_AT}::DATE"

WORST_NULL_FRACTION = """(count(*) - least(count(transaction_id), count(sale_date),
    count(sale_amount), count(customer_id), count(product_id))) / nullif(count(*), 0)"""
RULE_VIOLATIONS = f"""(count(*) FILTER (sale_amount NOT BETWEEN 0.01 AND 100000)
    + count(*) FILTER (region NOT IN {REGIONS}))"""

# Compute in integer cents because DuckDB casts decimals to doubles for division.
UNIT_PRICE = """(sign(sale_amount) * sign(quantity)
    * (((abs(sale_amount) * 200)::BIGINT + abs(quantity)) // (2 * nullif(abs(quantity), 0)))
    * 0.01)::DECIMAL(12,2)"""


def iso_date(column: str = "sale_date") -> str:
    """Return an expression that strictly parses `column` as yyyy-MM-dd, or NULL if invalid."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {column} >= '0001' THEN try_cast({column} AS DATE) END"
    )


def us_date(column: str = "order_date") -> str:
    """Return an expression that strictly parses `column` as MM/dd/yyyy, or NULL if invalid."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"AND {column} NOT LIKE '%0000' THEN try_strptime({column}, '%m/%d/%Y')::DATE END"
    )


def with_parsed_date(source: str = "bronze_sales") -> str:
    """Return a subquery over `source` with `sale_date` parsed as a date."""
    return f"(SELECT * REPLACE ({iso_date()} AS sale_date) FROM {source})"


def silver(source: str = "bronze_sales", from_files: bool = False) -> str:
    """Return the silver subquery for `source`. Rows from files have no order date, tax rate or note."""
    order_columns = SALE_PRECEDENCE + (
        [] if from_files else ["order_date", "tax_rate", "note"]
    )
    return f"""(
        SELECT *, (sale_amount * quantity)::DECIMAL(38,2) AS net_revenue, {UNIT_PRICE} AS unit_price
        FROM {with_parsed_date(source)} WHERE {VALID_SALE_CONDITION}
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {order_by_desc(order_columns)}) = 1)"""


def order_by_desc(columns: list[str]) -> str:
    """Return an ORDER BY list that sorts `columns` in descending order with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns)


def totals(
    quantity: str = "total_quantity", average: str = "avg_transaction_value"
) -> str:
    """Return the four aggregate expressions common to every summary."""
    return f"""sum(sale_amount) AS total_revenue, sum(quantity)::BIGINT AS {quantity},
        count(*) AS transaction_count, sum(sale_amount)::DOUBLE / count(sale_amount) AS {average}"""


def daily_totals(source: str) -> str:
    """Return a query that aggregates `source` by sale date."""
    return f"""
        SELECT sale_date, {totals()}, max(sale_amount) AS max_transaction_value,
               min(sale_amount) AS min_transaction_value
        FROM {source} GROUP BY sale_date"""


def customer_totals(source: str) -> str:
    """Return a query that aggregates `source` by customer."""
    return f"""
        SELECT customer_id, {totals("total_quantity_purchased")},
               max(sale_date) AS last_purchase_date, min(sale_date) AS first_purchase_date
        FROM {source} GROUP BY customer_id"""


def file_lines(prefix: str, suffix: str) -> str:
    """Return a subquery of the non-empty lines in matching landing files, with line numbers."""
    return rf"""(
        SELECT * FROM (
            SELECT file_key, last_modified, generate_subscripts(lines, 1) AS line_no,
                   regexp_replace(unnest(lines), '\r$', '') AS raw_line
            FROM (SELECT *, string_split(ltrim(file_text, chr(65279)), chr(10)) AS lines
                  FROM landing_files WHERE file_key LIKE '{prefix}%{suffix}'))
        WHERE raw_line <> '')"""


def csv_lines(prefix: str) -> str:
    """Return the `file_lines` subquery for CSV files, with each line parsed into unquoted `fields`."""
    return f"""(
        SELECT *, [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                   FOR f IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
                  AS fields
        FROM {file_lines(prefix, ".csv")})"""


def typed_lines(source: str) -> str:
    """Return a subquery that casts the numeric sale columns of `source`.

    `source` must have the nine sale columns as strings. The added `numbers_fit` flag is true when
    every non-null numeric field is well formed and fits its target type.
    """
    integer_spec = ("-?[0-9]+", "BIGINT")
    decimal_spec = ("-?[0-9]+([.][0-9]{1,2})?", "DECIMAL(12,2)")
    numeric_specs = dict.fromkeys(
        ["transaction_id", "customer_id", "product_id", "store_id", "quantity"],
        integer_spec,
    ) | dict.fromkeys(["sale_amount", "discount"], decimal_spec)
    casts = ", ".join(
        f"try_cast({name} AS {sql_type}) AS {name}"
        for name, (_, sql_type) in numeric_specs.items()
    )
    valid_condition = " AND ".join(
        f"(t.{name} IS NULL OR regexp_full_match(t.{name}, '{pattern}') "
        f"AND try_cast(t.{name} AS {sql_type}) IS NOT NULL)"
        for name, (pattern, sql_type) in numeric_specs.items()
    )
    return f"(SELECT * REPLACE ({casts}), {valid_condition} AS numbers_fit FROM {source} t)"


_FIELDS_BY_POSITION = ", ".join(
    f"fields[{i}] AS {name}" for i, name in enumerate(SALE_COLUMNS.split(", "), 1)
)
TILL_LINES = typed_lines(
    f"(SELECT *, {_FIELDS_BY_POSITION} FROM {csv_lines('raw/')} WHERE line_no > 1)"
)
TILL_SALES = f"""(
    SELECT *, TIMESTAMPTZ '2024-01-16 00:00:00+00' AS ingestion_timestamp
    FROM {TILL_LINES} WHERE len(fields) = 9 AND numbers_fit)"""
