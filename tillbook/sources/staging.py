"""Helpers that write Parquet and collect metrics in a single pass."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from tillbook.session import SESSION_DEFAULTS, temporary_settings
from tillbook.sources.storage import StoragePath

# Input is clustered, so each task writes few partitions. One open writer per partition avoids
# buffering and sorting rows first. A task that exceeds the limit falls back to sorting the rest.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# By default Spark writes timestamps as INT96, which is slower to encode than INT64.
_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"


class StagedResult(NamedTuple):
    """An intermediate result read back from storage, with its row count and observed metrics."""

    rows: DataFrame
    row_count: int
    measures: dict[str, Any]


def write_parquet(
    rows: DataFrame,
    location: StoragePath,
    partition_by: Sequence[str] = (),
    **metrics: Column
) -> dict[str, Any]:
    """Append `rows` to `location`. Return the row count as "rows", plus each aggregate in `metrics`.

    The aggregates run in the write stage itself, where Spark counts a retried task only once.
    """
    observation = Observation()
    metric_exprs = (
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    )
    observed_df = rows.observe(observation, *metric_exprs)
    spark = rows.sparkSession
    timestamp_conf = {
        _TIMESTAMP_TYPE_KEY: spark.conf.get(
            _TIMESTAMP_TYPE_KEY, SESSION_DEFAULTS[_TIMESTAMP_TYPE_KEY]
        )
    }
    with temporary_settings(
        spark, timestamp_conf | (_UNSORTED_WRITE_SETTINGS if partition_by else {})
    ):
        observed_df.write.parquet(
            str(location), mode="append", partitionBy=list(partition_by) or None
        )
    return observation.get


def stage(rows: DataFrame, location: StoragePath, **metrics: Column) -> StagedResult:
    """Materialize a reused intermediate result to storage so that it survives executor loss."""
    observed_metrics = write_parquet(rows, location, **metrics)
    staged_df = location.spark.read.schema(rows.schema).parquet(str(location))
    return StagedResult(staged_df, observed_metrics["rows"], observed_metrics)
