"""The result type shared by all file readers: parsed records and rejected input."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, left, length, when

from tillbook.functions.columns import with_column_no_inline

ORIGIN_COLUMNS = ("file_key", "last_modified")


@dataclass(frozen=True)
class Records:
    """Input records, each marked as valid or rejected. Unpacks to `good` and `rejected`."""

    judged: DataFrame

    @classmethod
    def of(cls, raw_df: DataFrame, reason: Column, values: Column) -> "Records":
        """Reject rows with a non-null `reason` and keep the `values` struct for the rest."""
        is_valid = col("reason").isNull()
        return cls(
            with_column_no_inline(raw_df, "reason", reason).select(
                when(is_valid, values).alias("values"),
                when(~is_valid, col("raw_line")).alias("raw_line"),
                "reason",
                *ORIGIN_COLUMNS,
            )
        )

    @property
    def good(self) -> DataFrame:
        """Valid records, with their schema columns and source file metadata."""
        return self.judged.filter(col("reason").isNull()).select(
            "values.*", *ORIGIN_COLUMNS
        )

    @property
    def rejected(self) -> DataFrame:
        """Dead-letter records: the `file_key`, `raw_line` and `reason` of unparseable input."""
        rejected_df = self.judged.filter(col("reason").isNotNull()).select(
            "file_key", "raw_line", "reason"
        )
        # Rebalance to avoid writing one small dead-letter file per input task.
        return rejected_df.hint("rebalance")

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.good, self.rejected))

    @contextmanager
    def read_once(self) -> Iterator["Records"]:
        """Persist to disk so both outputs share one scan. A lost executor's partitions are recomputed."""
        self.judged.persist(StorageLevel.DISK_ONLY)
        try:
            yield self
        finally:
            self.judged.unpersist()


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF-terminated lines on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
