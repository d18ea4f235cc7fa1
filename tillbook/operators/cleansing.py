"""Row-level cleansing: empty rows, dates, text and validation rules.

Every step skips columns missing from the schema, so one configuration can serve several feeds.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, upper
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from tillbook.functions.columns import (
    all_of,
    any_of,
    column,
    existing_columns,
    is_missing,
    is_true,
    concat_matching_names,
)
from tillbook.functions.dates import coerce_to_date, optional_date, parse_date
from tillbook.operators.imputation import FillStrategy, fill_missing

# A row-level predicate, or a function that builds one from the column the rule is keyed by.
Rule = Column | Callable[[Column], Column]


def has_any_value(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true where at least one of `columns` is neither null nor NaN."""
    return any_of(~is_missing(df, name) for name in columns)


def drop_empty_rows(
    df: DataFrame, columns: Sequence[str] | None = None, how: str = "all"
) -> DataFrame:
    """Drop rows in which all (or any) of `columns` are missing. Defaults to all columns."""
    if how not in ("all", "any"):
        raise ValueError(f"how must be 'all' or 'any', not {how!r}")
    names = df.columns if columns is None else existing_columns(df, columns)
    if how == "all" and names:
        return df.filter(has_any_value(df, names))
    return df.filter(all_of(~is_missing(df, name) for name in names))


def parse_dates(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Parse each column as a date using its pattern. Unparseable values become null."""

    def parse_column(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
            return coerce_to_date(column(name), data_type)
        return parse_date(column(name).cast("string"), patterns[name])

    return df.withColumns(
        {name: parse_column(name) for name in existing_columns(df, patterns)}
    )


def clean_text(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    trim: bool = True,
    uppercase: bool = False,
) -> DataFrame:
    """Trim spaces (U+0020 only) and optionally uppercase. Defaults to all string columns."""
    if columns is None:
        columns = [f.name for f in df.schema if isinstance(f.dataType, StringType)]

    def clean_column(text: Column) -> Column:
        text = F.trim(text) if trim else text
        return upper(text) if uppercase else text

    return df.withColumns(
        {name: clean_column(column(name)) for name in existing_columns(df, columns)}
    )


def rule_conditions(df: DataFrame, rules: Mapping[str, Rule]) -> dict[str, Column]:
    """Build the predicate for each rule whose column exists in `df`."""
    return {
        name: (
            rules[name]
            if isinstance(rules[name], Column)
            else rules[name](column(name))
        )
        for name in existing_columns(df, rules)
    }


def filter_valid_rows(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Keep rows that pass every rule. A rule that evaluates to null rejects the row."""
    return df.filter(all_of(rule_conditions(df, rules).values()))


def split_by_conditions(
    df: DataFrame, conditions: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows that meet all conditions and rejected rows with a `failed_rules` column."""
    is_valid = all_of(conditions.values())
    failed_rules = concat_matching_names(
        {name: ~is_true(condition) for name, condition in conditions.items()}
    )
    return df.filter(is_valid), df.filter(~is_true(is_valid)).withColumn(
        "failed_rules", failed_rules
    )


def matches_date(df: DataFrame, day: date, date_column: str = "sale_date") -> Column:
    """Return a predicate matching `date_column` to `day`. Strings must equal its ISO format exactly."""
    data_type = df.schema[date_column].dataType
    if isinstance(data_type, StringType):
        return column(date_column) == day.isoformat()
    return coerce_to_date(column(date_column), data_type) == lit(day)


def filter_by_date(
    df: DataFrame, day: date | str | None, date_column: str = "sale_date"
) -> DataFrame:
    """Return the rows for `day`, or all rows if `day` is None or an empty string."""
    day = optional_date(day)
    return df if day is None else df.filter(matches_date(df, day, date_column))


def filter_by_date_with_fallback(
    df: DataFrame, day: date | str | None, date_column: str = "sale_date"
) -> DataFrame:
    """Return the rows for `day`, falling back to all rows if none match.

    The check runs eagerly, so the result is a plain filter that supports predicate pushdown.
    """
    filtered_df = filter_by_date(df, day, date_column)
    return df if filtered_df.isEmpty() else filtered_df


@dataclass(frozen=True, kw_only=True)
class CleansingConfig:
    """Configuration for `cleanse`. Each step is disabled unless its flag or mapping is set."""

    drop_empty: bool = False
    empty_columns: Sequence[str] | None = None

    date_patterns: Mapping[str, str] = field(default_factory=dict)

    trim: bool = False
    uppercase: bool = False
    text_columns: Sequence[str] | None = None

    fill_strategies: Mapping[str, FillStrategy | str] = field(default_factory=dict)
    fill_constants: Mapping[str, object] = field(default_factory=dict)
    fill_order_by: Sequence[str] = ()
    fill_partition_by: Sequence[str] = ()

    rules: Mapping[str, Rule] = field(default_factory=dict)


def cleanse(df: DataFrame, config: CleansingConfig = CleansingConfig()) -> DataFrame:
    """Drop empty rows, parse dates, clean text, impute missing values, then remove invalid rows.

    Imputation runs before validation, so rows that are later rejected still contribute to a mean.
    """
    if config.drop_empty:
        df = drop_empty_rows(df, config.empty_columns)
    df = parse_dates(df, config.date_patterns)
    df = clean_text(
        df, config.text_columns, trim=config.trim, uppercase=config.uppercase
    )
    df = fill_missing(
        df,
        config.fill_strategies,
        config.fill_constants,
        order_by=config.fill_order_by,
        partition_by=config.fill_partition_by,
    )
    return filter_valid_rows(df, config.rules)
