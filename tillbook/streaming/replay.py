"""Replay historical loads through a streaming job to backfill its tables and state."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import scratch_path
from tillbook.sources.storage import StoragePath
from tillbook.streaming.control import StreamControl


def split_by_time(df: DataFrame, time_column: str, waves: int) -> list[DataFrame]:
    """Split `df` into `waves` equal time ranges, oldest first. Null timestamps go in the first batch."""
    micros = unix_micros(time_column)
    min_micros, max_micros = (
        bound or 0 for bound in df.agg(F.min(micros), F.max(micros)).first()
    )
    step_micros = (max_micros - min_micros) // waves + 1
    ts = col(time_column)
    bounds = [
        timestamp_micros(lit(min_micros + i * step_micros)) for i in range(1, waves + 1)
    ]
    later_batches = [
        df.filter((ts >= start) & (ts < end)) for start, end in zip(bounds, bounds[1:])
    ]
    return [df.filter(ts.isNull() | (ts < bounds[0])), *later_batches]


def replay_loads(
    loads_df: DataFrame,
    start_job: Callable[[DataFrame, StreamControl], StreamingQuery],
    waves: int = 3,
    base_dir: str | None = None,
) -> None:
    """Append `loads_df` to `base_dir/inbox` in `waves` batches by ingestion time, running the job after each.

    `start_job` receives a stream that reads this directory. The job restarts for each batch and
    resumes from the checkpoint at `base_dir/progress`, which a live job can later reuse.
    `base_dir` defaults to a scratch directory.
    """
    spark = loads_df.sparkSession
    base_path = StoragePath(spark, base_dir or scratch_path(spark, "replay"))
    input_path = base_path / "inbox"
    control = StreamControl(str(base_path / "progress"))
    input_path.make_folder()
    stream_df = spark.readStream.schema(loads_df.schema).parquet(str(input_path))
    for batch_df in split_by_time(loads_df, "ingestion_timestamp", waves):
        batch_df.write.parquet(str(input_path), mode="append")
        start_job(stream_df, control).awaitTermination()
