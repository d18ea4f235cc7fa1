"""Read JSON files with either one record per line or one array of records per file.

Fields are matched by exact name. Missing or null fields become null, and extra fields are ignored.
Input is rejected as "bad_json" if it is malformed or has the wrong structure, and as "bad_value" if
a field has the wrong JSON type or a number that its column type cannot represent exactly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    forall,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillbook.functions.columns import all_of, with_column_no_inline
from tillbook.functions.json_text import (
    can_cast_variant,
    is_valid_json,
    parse_json_strict,
    cast_variant,
    to_variant_schema,
    get_parsed_value,
)
from tillbook.schema import SALES_SCHEMA
from tillbook.sources.landing import LandingFiles, Reader
from tillbook.sources.records import ORIGIN_COLUMNS, Records, strip_carriage_return


def read_json_lines(
    spark: SparkSession, files: LandingFiles, schema: StructType = SALES_SCHEMA
) -> Records:
    """Read files with one JSON object per line."""
    return parse_lines(read_lines(spark, files, spark.read), schema)


def read_lines(
    spark: SparkSession, files: LandingFiles, reader: Reader, copies: str | None = None
) -> DataFrame:
    """Return `raw_line` and source metadata for each non-blank line, as a batch or a stream."""
    lines_df = files.scan(spark, reader.format("text").option("lineSep", "\n"), copies)
    line = strip_carriage_return(col("value")).alias("raw_line")
    return lines_df.filter(col("value").rlike(r"\S")).select(line, *ORIGIN_COLUMNS)


def parse_lines(lines_df: DataFrame, schema: StructType = SALES_SCHEMA) -> Records:
    """Parse each line as a single, complete JSON object."""
    parsed_df = with_column_no_inline(
        lines_df,
        "parsed",
        parse_json_strict(col("raw_line"), to_variant_schema(schema)),
    )
    record = get_parsed_value(col("parsed"))
    reason = _rejection_reason(
        is_valid_json(col("parsed")), _matches_schema(record, schema)
    )
    return Records.of(parsed_df, reason, _cast_to_schema(record, schema))


def read_json_documents(
    spark: SparkSession, files: LandingFiles, schema: StructType = SALES_SCHEMA
) -> Records:
    """Read one JSON array of objects per file. Any validation error rejects the entire file.

    These files are not splittable, so each is parsed by one task. A rejected file is recorded by
    its key, without its contents.
    """
    documents_df = files.scan(
        spark, spark.read.format("text").option("wholetext", True)
    )
    documents_df = documents_df.withColumn("raw_line", lit(None).cast("string"))
    document_schema = ArrayType(to_variant_schema(schema))
    parsed_df = with_column_no_inline(
        documents_df, "parsed", parse_json_strict(col("value"), document_schema)
    )
    records = get_parsed_value(col("parsed"))
    is_well_formed = is_valid_json(col("parsed")) & ~exists(records, isnull)
    matches_schema = forall(records, lambda record: _matches_schema(record, schema))
    validated_df = with_column_no_inline(
        parsed_df, "flaw", _rejection_reason(is_well_formed, matches_schema)
    )
    # Use a null placeholder so that a rejected file explodes to exactly one row.
    output_records = when(isnull("flaw"), records).otherwise(array(lit(None)))
    exploded_df = validated_df.withColumn("record", explode(output_records))
    return Records.of(exploded_df, col("flaw"), _cast_to_schema(col("record"), schema))


def _rejection_reason(is_well_formed: Column, matches_schema: Column) -> Column:
    return when(~is_well_formed, "bad_json").when(~matches_schema, "bad_value")


def _matches_schema(record: Column, schema: StructType) -> Column:
    return all_of(can_cast_variant(record[f.name], f.dataType) for f in schema)


def _cast_to_schema(record: Column, schema: StructType) -> Column:
    return struct(
        *(cast_variant(record[f.name], f.dataType).alias(f.name) for f in schema)
    )
