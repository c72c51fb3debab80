"""Base class and helpers for streaming jobs with a file source, checkpoint and stored result."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from varietal.session import STATE_STORE_SETTINGS
from varietal.sources.keyed_table import KeyedTable
from varietal.sources.tables import SCHEMAS


class StreamJob(ABC):
    """A streaming job whose checkpoint and output tables live under one folder on shared storage.

    A job restarted on the same folder resumes from its checkpoint. Spark replays the in-flight
    micro-batch with the same batch ID and input, and the tables skip IDs they already committed.
    No job uses a watermark, so late data is never dropped.
    """

    table: ClassVar[str]
    file_format: ClassVar[str] = "parquet"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        """Build the stream writer that applies incoming rows to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def read(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        """Read the input stream using the schema of ``table``."""
        return reader.schema(SCHEMAS[self.table]).load(input_path)

    def start(
        self,
        input_path: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '1 minute').

        Without an interval, the query processes all available files and then stops.
        """
        for name, value in STATE_STORE_SETTINGS.items():
            self.spark.conf.set(name, self.spark.conf.get(name, value))
        reader = self.spark.readStream.format(self.file_format)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(self.read(reader, input_path)).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(
        self, input_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all new files and return the result."""
        self.start(input_path, files_per_batch).awaitTermination()
        return self.result()


def upsert_updates(
    stateful_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame, int], DataFrame] = lambda updates, _: updates,
) -> DataStreamWriter:
    """Build a writer that applies ``transform`` to each micro-batch's updates and upserts them."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch must still be fully consumed, or Spark won't commit its state.
            updates.write.format("noop").mode("append").save()
        else:
            table.upsert(transform(updates, batch_id), batch_id)

    return stateful_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
