"""Base class for streaming jobs, with checkpointing and restart recovery."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapforge.runtime import scratch_space


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. The replay overwrites any
    partitions that batch already wrote, so no rows are lost or duplicated.
    """

    sources: Sequence[str]
    """Names of the input tables to stream, in the order ``start`` expects them."""
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``absorb``."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, as a batch may be retried with the same ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. Trigger every ``interval`` if given; otherwise process all available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the ``result``."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark):
            self.absorb(batch_df, batch_id)
