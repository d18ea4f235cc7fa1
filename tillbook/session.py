"""Spark session configuration and shared scratch storage for jobs."""

import math
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Input split size per task. Sorting or aggregating expands sales data to about 15x its Parquet
# size, so Spark's 128 MB default would need gigabytes of memory.
SPLIT_BYTES = 16 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillbook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    for key, value in (listing_settings(spark) | task_size_settings()).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings to list files with one task per shuffle partition instead of one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            shuffle_partitions(spark)
        )
    }


def task_size_settings() -> dict[str, str]:
    """Return settings that cap task input size but keep the default count of small files per task."""
    return {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.files.openCostInBytes": str(SPLIT_BYTES // 32),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * SPLIT_BYTES),
    }


def estimate_shuffle_partitions(input_bytes: int) -> int:
    """Estimate the shuffle partitions for `input_bytes` of Parquet; 1 if it fits in one split."""
    # Shuffle data is about 4x its Parquet size.
    return math.ceil(2 * input_bytes / SPLIT_BYTES) if input_bytes > SPLIT_BYTES else 1


def tune_task_sizes(spark: SparkSession, input_bytes: int) -> None:
    """Tune the session to process a large input with more tasks rather than larger ones.

    Size limits only decrease and the shuffle partition count only increases. The settings are not
    restored, as Spark reads them at execution time. No-op if the input fits in a single task.
    """
    num_partitions = estimate_shuffle_partitions(input_bytes)
    if num_partitions == 1:
        return
    for key, size in task_size_settings().items():
        spark.conf.set(key, min(spark.conf.get(key), size, key=_parse_byte_size))
    spark.conf.set(
        "spark.sql.shuffle.partitions",
        str(max(shuffle_partitions(spark), num_partitions)),
    )


def tune_arrow_batch_size(spark: SparkSession, block_bytes: int) -> None:
    """Cap Arrow batches sent to Python workers at about `block_bytes`, regardless of row size.

    The executor and its worker each hold off-heap copies of a batch, which Spark neither tracks
    nor spills. As with `tune_task_sizes`, the limit only decreases and is not restored.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    # Leave headroom, because the row that crosses the limit is still included in the batch.
    size = str(block_bytes - block_bytes // 16)
    spark.conf.set(key, min(spark.conf.get(key), size, key=_parse_byte_size))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillbook-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of report records, ignoring keys not in `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as "16m" or "1024b" to a number of bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
