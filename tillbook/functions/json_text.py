"""Strict JSON record parsing.

Spark's JSON reader coerces numbers to strings, accepts quoted amounts as decimals and ignores
content after the first value. Here each field is first parsed as a variant, which preserves its
JSON type, and is accepted only if that type matches the column and the value casts losslessly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    size,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillbook.functions.columns import is_true

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_WIDE_DECIMAL = DecimalType(38, 18)


def to_variant_schema(schema: StructType) -> StructType:
    """Return `schema` with every field typed as a variant."""
    return StructType(
        [StructField(name, VariantType()) for name in schema.fieldNames()]
    )


def parse_json_strict(text: Column, schema: DataType) -> Column:
    """Parse `text` as one JSON value matching `schema`; see `is_valid_json` and `get_parsed_value`.

    The text is wrapped in a single-element array followed by a sentinel field, which the parser
    does not reach if the value is truncated or has trailing content.
    """
    envelope = concat(lit('{"values":['), text, lit('],"closed":true}'))
    fields = [
        ("values", ArrayType(schema)),
        ("closed", BooleanType()),
        ("damage", StringType()),
    ]
    parsed = from_json(
        envelope, StructType([StructField(*f) for f in fields]), _JSON_OPTIONS
    )
    return when(~text.contains("]") | _is_injection_safe(text), parsed)


def is_valid_json(parsed: Column) -> Column:
    """Return true if the input to `parse_json_strict` was exactly one value matching the schema."""
    is_well_formed = (
        parsed["closed"] & parsed["damage"].isNull() & (size(parsed["values"]) == 1)
    )
    return is_true(is_well_formed) & get_parsed_value(parsed).isNotNull()


def get_parsed_value(parsed: Column) -> Column:
    """Return the value parsed by `parse_json_strict`. Only reliable where `is_valid_json` is true."""
    return get(parsed["values"], 0)


def cast_variant(field: Column, data_type: DataType) -> Column:
    """Cast a variant field to `data_type`. Only reliable where `can_cast_variant` is true."""
    return try_variant_get(field, "$", data_type.simpleString())


def can_cast_variant(field: Column, data_type: DataType) -> Column:
    """Return true if a variant is absent, null, or has a matching JSON type and casts losslessly."""
    variant_type = coalesce(schema_of_variant(field), lit("VOID"))
    is_compatible = variant_type.isin("VOID", *_compatible_variant_types(data_type))
    if not isinstance(data_type, NumericType):
        return is_compatible
    # Wrapping the rare case in a lambda keeps it out of Spark's generated code, which would
    # otherwise grow too large for the JVM to compile.
    return is_compatible | exists(
        array(field), lambda number: _is_lossless_cast(number, data_type)
    )


def _is_injection_safe(text: Column) -> Column:
    """Return true unless `text` closes its enclosing array, which would allow JSON injection.

    The text's hash is appended as a sentinel element, since the text cannot embed its own hash.
    """
    sentinel = xxhash64(text).cast("string")
    return (
        get_json_object(concat(lit("["), text, lit(","), sentinel, lit("]")), "$[1]")
        == sentinel
    )


def _compatible_variant_types(data_type: DataType) -> list[str]:
    """Return the variant types that always cast losslessly to `data_type`."""
    if isinstance(data_type, DecimalType):
        integer_digits = range(data_type.precision - data_type.scale + 1)
        return [
            f"DECIMAL({d + s},{s})"
            for s in range(data_type.scale + 1)
            for d in integer_digits
        ]
    if isinstance(data_type, NumericType):
        return ["BIGINT"] if isinstance(data_type, LongType) else []
    return ["BOOLEAN" if isinstance(data_type, BooleanType) else "STRING"]


def _is_lossless_cast(field: Column, data_type: NumericType) -> Column:
    """Return true for a number that casts losslessly to `data_type`, such as 2.0 to an integer."""
    variant_type = schema_of_variant(field)
    value = cast_variant(field, data_type)
    is_lossless = (
        variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith("DECIMAL")
    ) & value.isNotNull()
    if isinstance(data_type, (IntegralType, DecimalType)):
        is_lossless &= value.eqNullSafe(cast_variant(field, _WIDE_DECIMAL))
    return is_lossless
