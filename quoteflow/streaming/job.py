"""Base class for streaming jobs, covering storage location, triggers and replay of stored data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quoteflow.rules import REFRESH_SECONDS
from quoteflow.schemas import Schema
from quoteflow.sources.table import Table


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder`` and resumes on restart.

    It polls for new files every ``interval_seconds``. With ``until_drained``, it processes all available data and stops.
    """

    spark: SparkSession
    folder: str
    interval_seconds: float = REFRESH_SECONDS
    until_drained: bool = False

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start or resume the job on its input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def replay(self, *inputs: Sequence[DataFrame]) -> DataFrame:
        """Run the job over stored data, given as one list of micro-batches per input stream.

        Each micro-batch is written to a landing table, then the job resumes from its checkpoint to process it.
        """
        if not self.until_drained:
            raise ValueError(
                "A replay needs a job that stops when its input is drained."
            )
        landing_tables = [
            self._table(f"landing/{index}", dict(batches[0].dtypes))
            for index, batches in enumerate(inputs)
        ]
        for batch_dfs in zip(*inputs, strict=True):
            for table, batch_df in zip(landing_tables, batch_dfs):
                table.append(batch_df, spread=False)
            self.start(
                *(table.read_stream() for table in landing_tables)
            ).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: Schema, part_column: str | None = None
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, part_column)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.until_drained:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_seconds} seconds")
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()
