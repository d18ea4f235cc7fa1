"""Configuration and startup of streaming queries."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import temporary_settings

logger = logging.getLogger(__name__)

# For state that grows with the data: use RocksDB to keep it on disk instead of on the executor heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# For small state such as counters: use few partitions, since each writes a state file per micro-batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}


@dataclass(frozen=True)
class StreamControl:
    """Checkpoint location and trigger settings for a streaming query.

    `checkpoint` must be on shared storage and is permanently tied to one job and its output tables.
    Without a trigger `interval` such as "1 minute", the query processes the available data and stops.
    `supply` is an optional callback that prepares input. It runs before the query starts and, if
    `interval` is set, every `supply_seconds` while the query is active.
    """

    checkpoint: str
    interval: str | None = None
    supply: Callable[[], object] | None = None
    supply_seconds: float = 60.0

    def large_state(self) -> dict[str, str]:
        """Return `LARGE_STATE_CONF`, with changelog checkpointing enabled only if `interval` is set.

        A long-running query writes a changelog per micro-batch and takes snapshots in the background.
        An `availableNow` query would replay the changelog entry by entry on every restart, so it
        checkpoints the new RocksDB files with each micro-batch instead.
        """
        return LARGE_STATE_CONF | {
            CHANGELOG_CHECKPOINTING_KEY: "true" if self.interval else "false"
        }

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` with each micro-batch and its load ID.

        The load ID is stable across replays and includes the checkpoint's query ID, so it cannot
        collide between queries that share a table. `settings` apply only to this query.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, f"stream-{uuid.UUID(query_id).hex}-{batch_id:010d}")

        if self.supply:
            self.supply()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # The query copies the session configuration at startup.
        with temporary_settings(stream_df.sparkSession, settings or {}):
            query = writer.start()
        if self.supply and self.interval:
            threading.Thread(
                target=self._keep_supplying, args=[query], daemon=True
            ).start()
        return query

    def _keep_supplying(self, query: StreamingQuery) -> None:
        time.sleep(self.supply_seconds)
        while query.isActive:
            try:
                self.supply()
            except Exception:
                logger.exception(
                    "Could not prepare input for stream %s; trying again", query.id
                )
            time.sleep(self.supply_seconds)
