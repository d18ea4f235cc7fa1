from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from tests.samples import day, create_df, moment
from tillbook.functions import dates
from tillbook.session import temporary_settings


def parse_date_strings(spark, date_strings, pattern):
    df = create_df(spark, "text string", *zip(date_strings))
    return dict(df.select("text", dates.parse_date(col("text"), pattern)).collect())


def test_iso_date_parsing_is_strict(spark):
    valid = [
        "2024-01-15",
        "2024-02-29",
        "1970-01-01",
        "1582-10-10",
        "0001-01-01",
        "9999-12-31",
    ]
    invalid = [
        None,
        "",
        "n/a",
        " 2024-01-15",
        "2024-01-15\n",
        "2024-01-15 10:00",
        "2024-1-5",
        "2024",
    ]
    invalid += [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "+2024-01-15",
        "01/15/2024",
        "２０２４-01-15",
    ]
    expected = {text: day(text) for text in valid} | dict.fromkeys(invalid)
    assert parse_date_strings(spark, expected, "yyyy-MM-dd") == expected


def test_parse_date_does_not_fall_back_to_other_patterns(spark):
    invalid = [
        "15/01/2024",
        "1/15/2024",
        "01/15/24",
        "01/15/20245",
        "02/30/2024",
        "2024-01-15",
    ]
    expected = {"01/15/2024": date(2024, 1, 15)} | dict.fromkeys(invalid)
    assert parse_date_strings(spark, expected, "MM/dd/yyyy") == expected


def test_parse_date_supports_month_names(spark):
    expected = {"5 Jan 2024": date(2024, 1, 5), "5 Foo 2024": None}
    assert parse_date_strings(spark, expected, "d MMM yyyy") == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_day_and_hour_truncation_uses_utc_in_any_session_time_zone(spark, zone):
    df = create_df(
        spark,
        "at timestamp",
        (moment("2024-01-15 23:59:59"),),
        (moment("1969-12-31 00:30"),),
    )
    timestamp_col = col("at")
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = df.select(
            dates.truncate_to_utc_hour(timestamp_col),
            dates.utc_midnight(dates.to_utc_date(timestamp_col)),
        ).collect()
    assert actual == [
        (moment("2024-01-15 23:00"), moment("2024-01-15")),
        (moment("1969-12-31 00:00"), moment("1969-12-31")),
    ]


def test_timestamp_strings_default_to_utc_in_any_session_time_zone(spark):
    expected = {
        "2024-01-15": moment("2024-01-15"),
        "2024-01-15T10:00:00": moment("2024-01-15 10:00"),
        "2024-01-15T10:00:00Z": moment("2024-01-15 10:00"),
        "2024-01-15T10:00:00+02:00": moment("2024-01-15 08:00"),
        "soon": None,
    }
    df = create_df(spark, "text string", *zip(expected))
    timestamp_col = dates.coerce_to_timestamp(col("text"), df.schema["text"].dataType)
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        assert dict(df.select("text", timestamp_col).collect()) == expected


def test_job_parameters():
    assert dates.optional_date("") is None
    assert dates.optional_date("2024-01-15") == date(2024, 1, 15)
    noon = datetime(2024, 1, 15, 12, tzinfo=UTC)
    assert dates.resolve_utc_datetime(noon.replace(tzinfo=None)) == noon
    assert (
        dates.resolve_utc_datetime(noon.astimezone(timezone(timedelta(hours=2)))).hour
        == 12
    )
