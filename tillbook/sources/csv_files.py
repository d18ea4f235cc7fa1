"""Read CSV files line by line, so that a malformed line does not affect other records.

The first line of each file is its header, and empty lines are skipped. Lines end in LF or CRLF,
multiline fields are unsupported, text is preserved verbatim, and large files remain splittable.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillbook.functions.columns import with_column_no_inline
from tillbook.functions.csv_text import (
    unquote_field,
    is_plain_number,
    line_matches_schema,
    parse_line,
    split_fields,
)
from tillbook.operators.joins import join_lookup
from tillbook.schema import SALES_SCHEMA
from tillbook.session import checkpoint_rows
from tillbook.sources.landing import LandingFiles, Reader
from tillbook.sources.records import ORIGIN_COLUMNS, Records, strip_carriage_return

# Candidate types for schema inference, narrowest first. String is the fallback.
INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType()}


def read_csv(
    spark: SparkSession, files: LandingFiles, schema: StructType = SALES_SCHEMA
) -> Records:
    """Read CSV files, mapping fields to `schema` by position and ignoring header names."""
    return parse_lines(read_lines(spark, files, spark.read), schema)


def read_lines(
    spark: SparkSession, files: LandingFiles, reader: Reader, copies: str | None = None
) -> DataFrame:
    """Return `raw_line`, source metadata and `is_header` for each line, as a batch or a stream."""
    lines_df = files.scan(spark, reader.format("text").option("lineSep", "\n"), copies)
    first_block_file_hash = when(col("block_start") == 0, xxhash64("file_key"))
    return lines_df.select(
        strip_carriage_return(col("value")).alias("raw_line"),
        *ORIGIN_COLUMNS,
        _differs_from_previous_row(first_block_file_hash).alias("is_header"),
    )


def parse_lines(lines_df: DataFrame, schema: StructType = SALES_SCHEMA) -> Records:
    """Parse fields by position, rejecting malformed lines as "field_count" or "bad_number"."""
    line = col("raw_line")
    is_complete = size(split_fields(line)) == len(schema)
    return _parse_records(
        _body(lines_df), line, schema, line_matches_schema(line, schema), is_complete
    )


class CsvWithHeaders:
    """Reader for CSV files whose headers may differ in column names, order and count.

    A file with an empty first line has no columns, so all its lines are rejected.
    """

    def __init__(self, spark: SparkSession, files: LandingFiles):
        # Checkpoint so that the header, type inference and parsing passes share one file scan.
        lines_df = checkpoint_rows(read_lines(spark, files, spark.read))
        header = col("raw_line")
        names = transform(
            split_fields(header), lambda name: coalesce(unquote_field(name), lit(""))
        )
        names = when(header != "", names).otherwise(array())
        self._headers = checkpoint_rows(
            lines_df.filter("is_header").select("file_key", names.alias("names"))
        )
        agg_exprs = count("*"), coalesce(F.max(size("names")), lit(0))
        self._file_count, self._widest = self._headers.agg(*agg_exprs).first()
        self._body = _body(lines_df)

    def read(self, schema: StructType = SALES_SCHEMA) -> Records:
        """Read the columns of `schema` by name. Missing columns are null; extra ones are ignored.

        A field whose metadata has a "header" entry is looked up under that name.
        """
        names = lit([f.metadata.get("header", f.name) for f in schema]).cast(
            "array<string>"
        )
        lines_df = self._lines_with("positions", _header_positions(names), len(schema))
        values = transform("positions", lambda position: get("fields", position))
        lines_df = with_column_no_inline(
            lines_df, "reordered", array_join(values, ",", null_replacement="")
        )
        line = col("reordered")
        is_complete = col("complete")
        return _parse_records(
            lines_df,
            line,
            schema,
            is_complete & line_matches_schema(line, schema),
            is_complete,
        )

    def profile(self) -> DataFrame:
        """Return the narrowest compatible type and the null and non-null counts for each column."""
        names = array_distinct("names")
        positions = arrays_zip(
            names.alias("column_name"), _header_positions(names).alias("position")
        )
        complete_lines_df = self._lines_with("placed", positions, self._widest).filter(
            "complete"
        )
        name, text = col("column_name"), col("text")
        values_df = complete_lines_df.select("fields", inline("placed")).select(
            name, "position", unquote_field(get("fields", "position")).alias("text")
        )
        header_names_df = self._headers.select(explode("names").alias("column_name"))

        type_candidates = (
            when(bool_and(is_plain_number(text, data_type)), type_name)
            for type_name, data_type in INFERRED_TYPES.items()
        )
        stats_df = checkpoint_rows(
            values_df.unionByName(header_names_df, allowMissingColumns=True)
            .groupBy(name)
            .agg(
                coalesce(*type_candidates, lit("string")).alias("inferred_type"),
                count(text).alias("filled_count"),
                count_if(col("position") == 0).alias("lines_begun"),
            )
        )
        line_count = stats_df.agg(F.sum("lines_begun")).scalar()
        return stats_df.withColumn("null_count", line_count - col("filled_count")).drop(
            "lines_begun"
        )

    def _lines_with(self, name: str, header_expr: Column, length: int) -> DataFrame:
        """Return data lines with `fields`, a `complete` flag and an array derived from the header.

        `length` is the array's maximum size. With the file count, it determines whether to broadcast.
        """
        field_count = size("names").alias("width")
        layouts_df = self._headers.select(
            "file_key", field_count, header_expr.alias(name)
        )
        lines_df = join_lookup(
            self._body, layouts_df, ["file_key"], lookup_rows=self._file_count * length
        )
        lines_df = with_column_no_inline(
            lines_df, "fields", split_fields(col("raw_line"))
        )
        return lines_df.withColumn("complete", size("fields") == col("width"))


def schema_from_profile(
    profile_df: DataFrame, reserved: tuple[str, ...] = ()
) -> StructType:
    """Build a schema from the output of `CsvWithHeaders.profile`, with columns sorted by name.

    Table columns are case-insensitive, so underscores are appended to a header name that is empty,
    `reserved`, or differs from another only in case.
    """
    column_types = profile_df.select("column_name", "inferred_type").collect()
    used_names, fields = {"", *reserved}, []
    for header, type_name in sorted(column_types):
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        data_type = INFERRED_TYPES.get(type_name, StringType())
        fields.append(StructField(name, data_type, metadata={"header": header}))
    return StructType(fields)


def _header_positions(column_names: Column) -> Column:
    """Return the first zero-based index of each column in the header's `names`, or -1 if absent."""
    return transform(
        column_names, lambda name: array_position("names", name).cast("int") - 1
    )


def _parse_records(
    lines_df: DataFrame,
    line: Column,
    schema: StructType,
    is_valid: Column,
    is_complete: Column,
) -> Records:
    reason = when(~is_valid, when(is_complete, "bad_number").otherwise("field_count"))
    return Records.of(lines_df, reason, parse_line(line, schema))


def _body(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~col("is_header") & (col("raw_line") != ""))


def _differs_from_previous_row(column: Column) -> Column:
    """Return true where `column` is non-null and differs from the previous row in the partition.

    Spark's text source has no line numbers, and its header option uses the first non-blank line,
    which may be a data row. Only this integer column is sent to Python; the lines stay in the JVM.
    """

    @arrow_udf("boolean")
    def has_changed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_value = pa.nulls(1, pa.int64())
        for values in batches:
            combined = pa.concat_arrays([last_value, values])
            yield pc.coalesce(pc.not_equal(values, combined[:-1]), values.is_valid())
            last_value = combined[-1:]

    # Mark the UDF as nondeterministic to prevent predicate pushdown past it.
    return has_changed.asNondeterministic()(column)
