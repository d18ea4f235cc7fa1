"""Helpers for inspecting Spark execution and injecting failures into jobs."""

import io
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillbook.sources.tables import Table

SIMULATED_OUTAGE_MESSAGE = "outage made up for the test"


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def operator_count(df: DataFrame, operator: str) -> int:
    plan_tree = physical_plan(df).partition("\n\n")[0]
    return sum(
        line.lstrip(" :+-*").startswith(f"{operator} ")
        for line in plan_tree.splitlines()
    )


def scan_stage_operators(df: DataFrame) -> set[str]:
    """Run the query and return the names of the physical operators between each scan and its shuffle."""
    df.collect()
    scan_operators, stage_operators = set(), []
    for line in physical_plan(df).partition("== Initial Plan ==")[0].splitlines():
        operator = line.lstrip(" :+-*").partition(" ")[0]
        stage_operators = [] if operator == "Exchange" else [*stage_operators, operator]
        if operator == "Scan":
            scan_operators.update(stage_operators)
    return scan_operators


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of output rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def files_by_partition(table: Table) -> dict[str, set[str]]:
    partition_files = {}
    for path in (
        table.read().select("_metadata.file_path").distinct().toArrow()[0].to_pylist()
    ):
        partition_values = (
            segment.partition("=")[2] for segment in path.split("/") if "=" in segment
        )
        partition_files.setdefault("/".join(partition_values), set()).add(path)
    return partition_files


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the bytes a local session reads from files during `action`, per Hadoop's storage statistics."""

    def get_total_bytes_read() -> int:
        storage_stats = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getGlobalStorageStatistics()
        return storage_stats.get("file").getLong("bytesRead")

    bytes_before = get_total_bytes_read()
    action()
    return get_total_bytes_read() - bytes_before


@contextmanager
def stopped_at(owner: object, method: str) -> Iterator[None]:
    """Patch the given method to raise a simulated outage, and assert that the enclosed job fails with it."""
    with patch.object(owner, method, side_effect=OSError(SIMULATED_OUTAGE_MESSAGE)):
        with pytest.raises(Exception, match=SIMULATED_OUTAGE_MESSAGE):
            yield
