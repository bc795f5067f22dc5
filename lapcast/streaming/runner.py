"""Trigger configuration and execution for streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lapcast.sources.tables import read_stream


@dataclass(frozen=True)
class Schedule:
    """Trigger and micro-batch size settings for a streaming job.

    Without an ``interval``, the job processes all available files and stops, which suits an
    external scheduler. With one, such as ``"30 seconds"``, it runs until its query is stopped.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return read_stream(spark, data_dir, table, self.files_per_batch)

    def run(self, writer: DataStreamWriter, output_dir: str) -> None:
        """Run the query until it terminates, checkpointing to ``<output_dir>/checkpoint``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{output_dir}/checkpoint"
        )
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


CATCH_UP = Schedule()
