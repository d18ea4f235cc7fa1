"""Strict CSV line parsing.

Spark's CSV parser is too permissive for monetary values: it reads "12,50" as 1250 and rounds 1.999
to 2.00. Each line is therefore validated against a regex first, which accepts only plain numbers
(an optional minus sign, digits and an optional fractional part) that can be stored losslessly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    FractionalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,]*+'
_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}
_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}


def split_fields(line: Column) -> Column:
    """Split a line on commas outside quotes, preserving the quote characters."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Empty fields become null."""
    stripped = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    unescaped = replace(stripped, lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def is_plain_number(text: Column, data_type: DataType) -> Column:
    """Return true if `text` is a plain number that `data_type` can represent."""
    return text.rlike(rf"\A{_number_pattern(data_type)}\z")


def line_matches_schema(line: Column, schema: StructType) -> Column:
    """Return true if the line has one field per `schema` column and all its numbers are plain."""

    def field_pattern(data_type: DataType) -> str:
        if isinstance(data_type, StringType):
            return _FIELD_PATTERN
        number_regex = _number_pattern(data_type)
        return rf'(?>(?:{number_regex}|"{number_regex}?"|)(?=,|\z))'

    return line.rlike(
        r"\A" + ",".join(field_pattern(f.dataType) for f in schema) + r"\z"
    )


def parse_line(line: Column, schema: StructType) -> Column:
    """Parse a line that passes `line_matches_schema` into a struct.

    Strings are preserved as written, and empty fields become null.
    """
    return from_csv(line, schema.toDDL(), _CSV_OPTIONS) if schema.fields else struct()


def _number_pattern(data_type: DataType) -> str:
    if data_type in _INTEGER_BITS:
        bound = 2 ** (_INTEGER_BITS[data_type] - 1)
        return rf"(?:-?0*{_integer_range_pattern(bound - 1)}|-0*{bound})"
    if isinstance(data_type, DecimalType):
        fraction_pattern = (
            rf"(?:\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return rf"(?:-?(?=\d)0*+\d{{0,{data_type.precision - data_type.scale}}}{fraction_pattern})"
    if isinstance(data_type, FractionalType):
        return r"(?:-?\d++(?:\.\d++)?)"
    raise ValueError(
        f"CSV columns are loaded as numbers or text, not as {data_type.simpleString()}"
    )


def _integer_range_pattern(max_value: int) -> str:
    """Build a regex for the integers from 0 to `max_value`.

    A match has fewer digits, has a lower digit after a common prefix, or equals `max_value`.
    """
    digits = str(max_value)
    lower_patterns = (
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    )
    return (
        "(?:" + "|".join([rf"\d{{1,{len(digits) - 1}}}", *lower_patterns, digits]) + ")"
    )
