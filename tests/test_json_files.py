"""The malformed records in these files are synthetic test data."""

import json
from decimal import Decimal

from tests.comparison import assert_same_rows, values_of
from tests.samples import write_landing_files
from tillbook.sources.json_files import read_json_documents, read_json_lines
from tillbook.sources.landing import LandingFiles


def read_lines(spark, folder, *lines):
    return read_json_lines(
        spark, LandingFiles(write_landing_files(folder, {"a.json": "\r\n".join(lines)}))
    )


def test_matches_fields_by_exact_name_and_preserves_strings(spark, tmp_path):
    valid_df, rejected_df = read_lines(
        spark,
        tmp_path,
        r'{"region": " S\u00fcd \"x\"", "till": {"quantity": 9}, "transaction_id": 1}',
        "",
        ' {"transaction_id": 2, "region": "", "Quantity": 5, "quantity": null} ',
        "{}",
    )
    actual_df = valid_df.select("transaction_id", "region", "quantity")
    assert_same_rows(
        actual_df, [(1, ' Süd "x"', None), (2, "", None), (None, None, None)]
    )
    assert rejected_df.isEmpty()


def test_accepts_numbers_that_cast_losslessly_to_column_type(spark, tmp_path):
    pairs = [
        ("2", "0.05"),
        ("2.0", "7"),
        ("2e1", "1.500"),
        (str(2**63 - 1), "-9999999999.99"),
    ]
    lines = [
        f'{{"quantity": {quantity}, "sale_amount": {amount}}}'
        for quantity, amount in pairs
    ]
    actual_df = read_lines(spark, tmp_path, *lines).good.select(
        "quantity", "sale_amount"
    )
    assert_same_rows(
        actual_df, [(Decimal(quantity), Decimal(amount)) for quantity, amount in pairs]
    )


def test_invalid_lines_are_rejected_with_reason(spark, tmp_path):
    invalid_values_by_column = {
        "quantity": ['"2"', "1.5", "true", "[2]", str(2**63), "1e30"],
        "sale_amount": ['"1.50"', "1.999", "10000000000", "10000000000.00"],
        "region": ["5", "{}"],
    }
    bad_values = [
        f'{{"{name}": {value}}}'
        for name, values in invalid_values_by_column.items()
        for value in values
    ]
    bad_json = [
        '{"quantity": 1',
        '{"quantity": 1} x',
        "{}{}",
        "[{}]",
        "null",
        "7",
        "{'quantity': 1}",
    ]
    bad_json += [
        '{"quantity": NaN}',
        '{"quantity": 1},',
        '{}, "more": 1',
        '{}, "closed": true}',
    ]
    bad_json += [
        '{"quantity":1}],"closed":true}',
        '{"quantity":2}],"x":[0',
        '{},{}],"values":[{}',
    ]
    valid_df, rejected_df = read_lines(spark, tmp_path, *bad_values, *bad_json)
    assert valid_df.isEmpty()
    expected = [("a.json", line, "bad_value") for line in bad_values]
    assert_same_rows(
        rejected_df, expected + [("a.json", line, "bad_json") for line in bad_json]
    )


def test_any_error_rejects_entire_document(spark, tmp_path):
    valid_json = json.dumps(
        [{"transaction_id": 1}, {"transaction_id": 1, "extra": [1]}], indent=2
    )
    malformed_files = {
        "cut.json": valid_json[:-3],
        "trailing.json": valid_json + "]",
        "reopened.json": valid_json + '],"x":[0',
        "object.json": '{"transaction_id": 2}',
        "null.json": '[{"transaction_id": 3}, null]',
        "number.json": '[{"transaction_id": 4}, 5]',
    }
    files = {
        "whole.json": valid_json,
        "none.json": "[]",
        "unfit.json": '[{}, {"quantity": "two"}]',
    }
    valid_df, rejected_df = read_json_documents(
        spark, LandingFiles(write_landing_files(tmp_path, files | malformed_files))
    )
    assert values_of(valid_df, "transaction_id") == [1, 1]
    expected = [(key, None, "bad_json") for key in malformed_files]
    assert_same_rows(rejected_df, [*expected, ("unfit.json", None, "bad_value")])
