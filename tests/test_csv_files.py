"""The malformed lines in these files are synthetic test data."""

import csv
import io
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import ByteType, DateType, DecimalType, LongType, ShortType

from tests.comparison import assert_same_rows, values_of
from tests.samples import (
    CSV_HEADER,
    build_csv_content,
    csv_line,
    create_df,
    write_landing_files,
)
from tillbook.functions.csv_text import is_plain_number
from tillbook.schema import SALES_COLUMNS
from tillbook.session import temporary_settings
from tillbook.sources.csv_files import CsvWithHeaders, read_csv, schema_from_profile
from tillbook.sources.landing import LandingFiles

SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "700"}

nullable_longs = st.none() | st.integers(-(2**63), 2**63 - 1)
nullable_decimals = st.none() | st.decimals("-9999999999.99", "9999999999.99", places=2)
text = st.none() | st.text("a\",\\ \t#é日'\xa0", min_size=1, max_size=6)
records = st.tuples(
    nullable_longs,
    text,
    nullable_longs,
    nullable_longs,
    nullable_longs,
    text,
    nullable_longs,
    nullable_decimals,
    nullable_decimals,
)


def by_position(spark, root):
    return read_csv(spark, LandingFiles(root))


def by_name(spark, root):
    return CsvWithHeaders(spark, LandingFiles(root)).read()


@given(
    rows=st.lists(records, min_size=40, max_size=60),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    line_ending=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_writer_output_round_trips(
    spark, tmp_path_factory, rows, quoting, line_ending
):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
        [SALES_COLUMNS, *rows]
    )
    root = write_landing_files(
        tmp_path_factory.mktemp("landing"), {"a.csv": buffer.getvalue()}
    )
    assert_same_rows(by_position(spark, root).good.select(*SALES_COLUMNS), rows)


@pytest.mark.parametrize("read", [by_position, by_name])
def test_malformed_lines_are_rejected_with_raw_text_and_reason(spark, tmp_path, read):
    amounts = [
        "two",
        "$19.99",
        '"12,50"',
        "1.999",
        "1e3",
        "+1",
        " 1",
        "1.",
        ".5",
        "-",
        "١",
        "1" * 11,
    ]
    bad_numbers = [csv_line(1, amount=amount) for amount in amounts]
    bad_numbers += [CSV_HEADER, csv_line(2**63), csv_line(-(2**63) - 1), "1.5,,,,,,,,"]
    bad_field_counts = [
        "<html>",
        "1,2,3",
        csv_line(1) + ",",
        csv_line(1, amount="12,50"),
        '1,"open,,,,,,,',
    ]
    bad_field_counts += [
        "# a remark",
        '""',
        " padded ",
        "a\0b",
        f"{csv_line(1)}\r{csv_line(2)}",
        "\\",
    ]
    root = write_landing_files(
        tmp_path,
        {
            "a.csv": build_csv_content(
                *bad_numbers, csv_line(7), *bad_field_counts, ",,,,,,,,"
            )
        },
    )

    valid_df, rejected_df = read(spark, root)
    assert values_of(valid_df, "transaction_id") == [None, 7]
    expected = [("a.csv", line, "bad_number") for line in bad_numbers]
    assert_same_rows(
        rejected_df,
        expected + [("a.csv", line, "field_count") for line in bad_field_counts],
    )


def test_unescaped_quotes_do_not_shift_later_columns(spark, tmp_path):
    regions = [
        '5" nail',
        'a"b"c',
        '"a"b',
        '"a" ',
        '"a""b"c"',
        '"a"b"',
        '""x',
        '"a" "b',
        "x\ry",
    ]
    lines = [f"{n},,10,100,7,{region},2,3.50,0.25" for n, region in enumerate(regions)]
    valid_df = by_position(
        spark, write_landing_files(tmp_path, {"a.csv": build_csv_content(*lines)})
    ).good
    actual_df = valid_df.select("transaction_id", "quantity", "sale_amount", "discount")
    assert_same_rows(actual_df, [(n, 2, 3.5, 0.25) for n in range(len(regions))])


@pytest.mark.parametrize("read", [by_position, by_name])
def test_ignores_bom_blank_lines_and_empty_files(spark, tmp_path, read):
    files = {
        "empty.csv": "",
        "header.csv": CSV_HEADER,
        "windows.csv": f"\ufeff{CSV_HEADER}\r\n\r\n{csv_line(1)}\r\n\n{csv_line(2)}",
    }
    valid_df, rejected_df = read(spark, write_landing_files(tmp_path, files))
    assert values_of(valid_df, "transaction_id") == [1, 2]
    assert rejected_df.isEmpty()


def test_blank_first_line_is_treated_as_header_without_losing_rows(spark, tmp_path):
    csv_body = "\n".join(map(csv_line, range(40)))
    root = write_landing_files(
        tmp_path,
        {
            "a.csv": f"\n{csv_body}",
            "b.csv": f"\ufeff\r\n\n{CSV_HEADER}\n{csv_line(40)}",
        },
    )
    with temporary_settings(
        spark, SMALL_SPLIT_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        valid_df, rejected_df = by_position(spark, root)
        assert values_of(valid_df, "transaction_id") == list(range(41))
        assert values_of(rejected_df, "raw_line") == [CSV_HEADER]
    assert [df.count() for df in by_name(spark, root)] == [0, 42]


@pytest.mark.parametrize("read", [by_position, by_name])
def test_file_split_across_partitions_drops_only_header(spark, tmp_path, read):
    long_text = "x" * 20_000
    root = write_landing_files(
        tmp_path,
        {
            "a.csv": build_csv_content(
                *map(csv_line, range(200)), csv_line(200, long_text)
            )
        },
    )
    with temporary_settings(spark, SMALL_SPLIT_CONF):
        valid_rows = (
            read(spark, root).good.withColumn("task", spark_partition_id()).collect()
        )
    assert sorted(row.transaction_id for row in valid_rows) == list(range(201))
    assert len({row.task for row in valid_rows}) > 5
    assert max(row.sale_date for row in valid_rows) == long_text


@pytest.mark.parametrize(
    "data_type, bits", [(ByteType(), 8), (ShortType(), 16), (LongType(), 64)]
)
def test_is_plain_number_checks_exact_integer_bounds(spark, data_type, bits):
    bound = 2 ** (bits - 1)
    offsets = [0, *(sign * 10**power for power in range(20) for sign in (1, -1))]
    numbers = {
        boundary + offset for boundary in (-bound, 0, bound) for offset in offsets
    }
    expected = {
        f"{n:0{width}}": -bound <= n < bound for n in numbers for width in (1, 25)
    }
    df = create_df(spark, "text string", *zip(expected))
    assert (
        dict(df.select("text", is_plain_number(col("text"), data_type)).collect())
        == expected
    )


def test_is_plain_number_checks_decimal_precision_and_scale(spark):
    expected = dict.fromkeys(["0", "-0.5", "999.99", "000999"], True)
    expected |= dict.fromkeys(["1000", "0.001", "", "1\n"], False)
    is_valid = is_plain_number(col("text"), DecimalType(5, 2))
    assert (
        dict(
            create_df(spark, "text string", *zip(expected))
            .select("text", is_valid)
            .collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="date"):
        is_plain_number(col("text"), DateType())


def test_columns_are_mapped_by_per_file_header(spark, tmp_path, either_join):
    files = {
        "a.csv": 'sale_amount,till,"transaction_id"\n1.50,"x,y",1\n2.50,broken\n',
        "b.csv": "transaction_id,Region,region\n" + "2,ignored, North\n" * 12,
    }
    valid_df, rejected_df = by_name(spark, write_landing_files(tmp_path, files))
    actual_df = valid_df.select(
        "transaction_id", "sale_amount", "region", "quantity", "file_key"
    )
    expected = [(1, Decimal("1.50"), None, None, "a.csv")] + [
        (2, None, " North", None, "b.csv")
    ] * 12
    assert_same_rows(actual_df, expected)
    assert_same_rows(rejected_df, [("a.csv", "2.50,broken", "field_count")])


def test_single_value_in_any_file_can_widen_inferred_type(spark, tmp_path):
    files = {
        "a.csv": "id,price,code,day\n1,2,3,2024-01-15\n2,,4,\ntoo,short\n",
        "b.csv": f'code,price,huge\nx,"2.5",{2**63}\n',
        "c.csv": "unused\n",
    }
    assert_same_rows(
        CsvWithHeaders(
            spark, LandingFiles(write_landing_files(tmp_path, files))
        ).profile(),
        [
            ("id", "bigint", 2, 1),
            ("price", "double", 2, 1),
            ("code", "string", 3, 0),
            ("day", "string", 1, 2),
            ("huge", "double", 1, 2),
            ("unused", "string", 0, 3),
        ],
    )


def test_colliding_column_names_are_disambiguated(spark, tmp_path):
    root = write_landing_files(
        tmp_path, {"a.csv": "id,ID,,file_key,unit price.net\n1,2,3,4,5\n"}
    )
    reader = CsvWithHeaders(spark, LandingFiles(root))
    schema = schema_from_profile(reader.profile(), reserved=("file_key",))
    actual = reader.read(schema).good.drop("file_key", "last_modified").first().asDict()
    assert actual == {"_": 3, "ID": 2, "file_key_": 4, "id_": 1, "unit price.net": 5}


def test_schema_inference_has_no_column_limit(spark):
    profile_df = spark.range(10_001).selectExpr(
        "concat('c', id) AS column_name", "'bigint' AS inferred_type"
    )
    assert len(schema_from_profile(profile_df)) == 10_001
