"""Data-quality checks: record count, null rate, freshness, business rules and referential integrity.

Each check is a small specification that produces aggregate expressions, so any number of checks can
share one scan, per table, per day or per stream window. Each also has a `report` with its details.
Thresholds are inclusive: a value equal to a limit always passes.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tillbook.functions.columns import (
    any_of,
    column,
    existing_columns,
    is_missing,
    is_true,
    concat_matching_names,
)
from tillbook.functions.dates import (
    coerce_to_timestamp,
    hours_between,
    parse_date,
    resolve_utc_datetime,
    utc_midnight,
)
from tillbook.functions.numbers import safe_divide
from tillbook.operators.orphans import count_orphans, flag_orphans

PASS = "PASS"
FAIL = "FAIL"
WARNING = "WARNING"
ERROR = "ERROR"
SKIPPED = "SKIPPED"


class CheckOutcome(NamedTuple):
    """A check's primary metric, status and message, each an aggregate expression."""

    metric: Column
    status: Column
    message: Column


class Check:
    """Base class for checks run by a suite."""

    name: ClassVar[str]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add any helper column that `outcome` refers to."""
        return df

    def outcome(self, df: DataFrame, reference_time: Column) -> CheckOutcome:
        """Return aggregates that evaluate the check on `df`, or on each group, as of `reference_time`."""
        raise NotImplementedError


def fail_if(condition: Column) -> Column:
    """Return FAIL where `condition` is true, and PASS where it is false or null."""
    return when(condition, FAIL).otherwise(PASS)


def threshold_status(metric: Column, limit: float) -> Column:
    """Return FAIL if `metric` exceeds `limit`, WARNING if it is null, and PASS otherwise."""
    return when(metric.isNull(), WARNING).when(metric > limit, FAIL).otherwise(PASS)


def build_report_struct(**fields: Column | str) -> Column:
    """Build one report row as a struct, treating plain strings as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def aggregate_to_rows(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass and return each as a row."""
    return df.agg(array(*structs).alias("records")).select(inline("records"))


@dataclass(frozen=True, kw_only=True)
class RecordCount(Check):
    """Check that the row count is within bounds, and within `max_variance` of `expected` if set."""

    name: ClassVar[str] = "record_count"

    minimum: int | None = None
    maximum: int | None = None
    expected: int | None = None
    max_variance: float = 0.10

    def assess(self, actual: Column, expected: Column) -> dict[str, Column]:
        """Return the `variance` and `status` of a count. The variance is 0 if `expected` is 0 or less."""
        variance = when(expected <= 0, 0.0).otherwise(
            safe_divide(F.abs(actual - expected), expected)
        )
        failures = [variance > self.max_variance]
        if self.minimum is not None:
            failures.append(actual < self.minimum)
        if self.maximum is not None:
            failures.append(actual > self.maximum)
        return {"variance": variance, "status": fail_if(any_of(failures))}

    def outcome(self, df: DataFrame, reference_time: Column) -> CheckOutcome:
        actual = F.count("*")
        limits = {
            "minimum": self.minimum,
            "maximum": self.maximum,
            "expected": self.expected,
        }
        limits_suffix = "".join(
            f", {name} {limit}" for name, limit in limits.items() if limit is not None
        )
        status = self.assess(actual, lit(self.expected).cast("long"))["status"]
        return CheckOutcome(
            actual, status, format_string(f"%d rows{limits_suffix}", actual)
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row with `actual_count`, `expected_count`, `variance` and `status`."""
        counts_df = df.agg(
            F.count("*").alias("actual_count"),
            lit(self.expected).cast("long").alias("expected_count"),
        )
        return counts_df.withColumns(
            self.assess(col("actual_count"), col("expected_count"))
        )

    def report_by(
        self, df: DataFrame, expected_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return a report row for each key in `df` or `expected_df`, which has one `expected_count` per key."""
        actual_counts_df = df.groupBy(*map(column, keys)).agg(
            F.count("*").alias("actual_count")
        )
        expected_counts_df = expected_df.select(*map(column, keys), "expected_count")
        counts_df = actual_counts_df.join(
            expected_counts_df, list(keys), "full"
        ).dropna(subset=list(keys))
        counts_df = counts_df.fillna({"actual_count": 0})
        return counts_df.withColumns(
            self.assess(col("actual_count"), col("expected_count"))
        )


@dataclass(frozen=True, kw_only=True)
class NullRate(Check):
    """Check that no column's fraction of null or NaN values exceeds `limit`.

    All columns are checked by default. Absent columns are skipped, and empty input gives WARNING.
    """

    name: ClassVar[str] = "null_percentage"

    columns: Sequence[str] | None = None
    limit: float = 0.05

    def null_counts(self, df: DataFrame) -> dict[str, Column]:
        """Return aggregates that count the missing values in each checked column."""
        names = (
            df.columns if self.columns is None else existing_columns(df, self.columns)
        )
        return {name: count_if(is_missing(df, name)) for name in names}

    def outcome(
        self, df: DataFrame, reference_time: Column | None = None
    ) -> CheckOutcome:
        counts = self.null_counts(df)
        max_null_rate = safe_divide(
            array_max(array(lit(0), *counts.values())), F.count("*")
        )
        failed_columns = concat_matching_names(
            {n: safe_divide(c, F.count("*")) > self.limit for n, c in counts.items()}
        )
        message = (
            when(max_null_rate.isNull(), "no rows to check")
            .when(
                max_null_rate > self.limit,
                concat(lit("too many missing values in "), failed_columns),
            )
            .otherwise("missing values are within the limit")
        )
        return CheckOutcome(
            max_null_rate, threshold_status(max_null_rate, self.limit), message
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per column with its null count, null fraction and status, and the check's status."""
        check_status = self.outcome(df).status

        def build_row(name: Column | str, null_count: Column) -> Column:
            null_rate = safe_divide(null_count, F.count("*"))
            return build_report_struct(
                column_name=name,
                null_count=null_count,
                null_fraction=null_rate,
                column_status=threshold_status(null_rate, self.limit),
                check_status=check_status,
            )

        structs = [
            build_row(name, null_count)
            for name, null_count in self.null_counts(df).items()
        ]
        return _build_report_rows(df, structs, build_row("", F.count("*")))


@dataclass(frozen=True)
class Freshness(Check):
    """Check that the latest value of a date or timestamp column is at most `max_age_hours` old.

    Dates are treated as midnight UTC. Strings are parsed with `pattern`, or as ISO dates or timestamps
    if it is not set. A column without usable values gives WARNING; one that is absent or has an
    unsupported type gives ERROR.
    """

    name: ClassVar[str] = "data_freshness"

    column: str = "sale_date"
    pattern: str | None = None
    max_age_hours: float = 24

    def measure(self, df: DataFrame, reference_time: Column) -> dict[str, Column]:
        """Return `max_timestamp`, `age_hours` and `status` as aggregates."""
        timestamp = self._instant(df)
        if timestamp is None:
            return self.assess(lit(None).cast("timestamp"), reference_time) | {
                "status": lit(ERROR)
            }
        return self.assess(F.max(timestamp), reference_time)

    def assess(
        self, max_timestamp: Column, reference_time: Column
    ) -> dict[str, Column]:
        """Return the same columns as `measure` for a precomputed `max_timestamp`."""
        age_hours = hours_between(max_timestamp, reference_time)
        status = threshold_status(age_hours, self.max_age_hours)
        return {
            "max_timestamp": max_timestamp,
            "age_hours": age_hours,
            "status": status,
        }

    def outcome(self, df: DataFrame, reference_time: Column) -> CheckOutcome:
        metrics = self.measure(df, reference_time)
        age_hours = metrics["age_hours"]
        status = metrics["status"]
        message = (
            when(status == ERROR, f"there is no time column {self.column}")
            .when(status == WARNING, f"{self.column} has no usable values")
            .otherwise(
                format_string(f"%.1f hours old, limit {self.max_age_hours}", age_hours)
            )
        )
        return CheckOutcome(age_hours, status, message)

    def report(self, df: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Return one row with `column_name`, `max_timestamp`, `age_hours` and `status`."""
        return freshness_report(df, [self], as_of)

    def _instant(self, df: DataFrame) -> Column | None:
        if self.column not in df.columns:
            return None
        data_type = df.schema[self.column].dataType
        if self.pattern and isinstance(data_type, StringType):
            return utc_midnight(parse_date(column(self.column), self.pattern))
        return coerce_to_timestamp(column(self.column), data_type)


def freshness_report(
    df: DataFrame, checks: Sequence[Freshness], as_of: datetime | None = None
) -> DataFrame:
    """Compute `Freshness.report` for several columns in a single scan."""
    reference_time = lit(resolve_utc_datetime(as_of))
    structs = [
        build_report_struct(
            column_name=check.column, **check.measure(df, reference_time)
        )
        for check in checks
    ]
    return aggregate_to_rows(df, structs)


@dataclass(frozen=True, kw_only=True)
class ValueRule:
    """Inclusive bounds and allowed values for one column. NaN is above every maximum."""

    minimum: Decimal | float | None = None
    maximum: Decimal | float | None = None
    allowed_values: Collection | None = None

    def breaches(self, value: Column) -> dict[str, Column]:
        """Return the violation condition for each constraint. Nulls never count as violations."""
        always_false = lit(False)
        non_null_allowed = [
            allowed for allowed in self.allowed_values or () if allowed is not None
        ]
        is_disallowed = value.isNotNull() & ~value.isin(non_null_allowed)
        return {
            "min": always_false if self.minimum is None else value < self.minimum,
            "max": always_false if self.maximum is None else value > self.maximum,
            "allowed_values": (
                always_false if self.allowed_values is None else is_disallowed
            ),
        }

    def __call__(self, value: Column) -> Column:
        """Return a filter predicate that is true for non-null values satisfying the rule."""
        return value.isNotNull() & ~any_of(self.breaches(value).values())


@dataclass(frozen=True)
class BusinessRules(Check):
    """Check that no value violates its column's rule. A row counts once per violated constraint."""

    name: ClassVar[str] = "business_rules"

    rules: Mapping[str, ValueRule] = field(default_factory=dict)

    def broken(self, df: DataFrame) -> Column:
        """Return a predicate that is true for rows that violate any rule."""
        column_conditions = self._breaches(df).values()
        return is_true(
            any_of(
                condition
                for conditions in column_conditions
                for condition in conditions.values()
            )
        )

    def outcome(
        self, df: DataFrame, reference_time: Column | None = None
    ) -> CheckOutcome:
        counts_by_column = {
            name: sum(map(count_if, conditions.values()))
            for name, conditions in self._breaches(df).items()
        }
        violations = sum(counts_by_column.values(), lit(0).cast("long"))
        failed_columns = concat_matching_names(
            {name: count > 0 for name, count in counts_by_column.items()}
        )
        message = when(violations == 0, "no rule is violated").otherwise(
            format_string("%d violations in %s", violations, failed_columns)
        )
        return CheckOutcome(violations, fail_if(violations > 0), message)

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per column with its violation count per constraint, and the check's status."""
        check_status = self.outcome(df).status

        def build_row(name: str, conditions: dict[str, Column]) -> Column:
            counts = {
                f"{constraint}_violations": count_if(condition)
                for constraint, condition in conditions.items()
            }
            violations = sum(counts.values())
            return build_report_struct(
                column_name=name,
                **counts,
                violations=violations,
                check_status=check_status,
            )

        structs = [
            build_row(name, conditions)
            for name, conditions in self._breaches(df).items()
        ]
        return _build_report_rows(
            df, structs, build_row("", ValueRule().breaches(lit(0)))
        )

    def _breaches(self, df: DataFrame) -> dict[str, dict[str, Column]]:
        return {
            n: self.rules[n].breaches(column(n))
            for n in existing_columns(df, self.rules)
        }


@dataclass(frozen=True)
class ReferentialIntegrity(Check):
    """Check that every row's foreign key exists in `dimension`. A key containing a null never matches."""

    name: ClassVar[str] = "referential_integrity"

    dimension: DataFrame
    keys: Sequence[str]

    def prepare(self, df: DataFrame) -> DataFrame:
        return flag_orphans(df, self.dimension, self.keys, self._flag)

    def outcome(self, df: DataFrame, reference_time: Column) -> CheckOutcome:
        orphan_count = count_if(column(self._flag))
        message = format_string(
            "%d rows with an unknown %s", orphan_count, lit(",".join(self.keys))
        )
        return CheckOutcome(orphan_count, fail_if(orphan_count > 0), message)

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row with `orphaned_count` (rows, not distinct keys) and `status`."""
        counts_df = count_orphans(df, self.dimension, self.keys)
        return counts_df.withColumn("status", fail_if(col("orphaned_count") > 0))

    @property
    def _flag(self) -> str:
        return f"_orphan_{id(self)}"


def _build_report_rows(
    df: DataFrame, structs: Sequence[Column], template: Column
) -> DataFrame:
    """Evaluate `structs` as report rows, or return an empty DataFrame with `template`'s schema if there are none."""
    return (
        aggregate_to_rows(df, structs)
        if structs
        else aggregate_to_rows(df, [template]).limit(0)
    )
