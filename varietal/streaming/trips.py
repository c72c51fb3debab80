"""Streaming jobs that read trip CSV files and join them to a static zone table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from varietal.plans.trips.enrichment import (
    ENRICHED_SCHEMA,
    enrich_trips,
    select_trip_columns,
)
from varietal.plans.trips.reports import BUSINESS_MONTH_SCHEMA, business_month_totals
from varietal.sources.csv_files import READ_OPTIONS
from varietal.sources.folders import has_files
from varietal.sources.keyed_table import KeyedTable
from varietal.sources.tables import SCHEMAS
from varietal.streaming.job import StreamJob, upsert_updates


class TripStream(StreamJob):
    """Base class for streaming jobs that select trip columns by name and enrich the trips.

    ``header`` lists the CSV columns. By default it is inferred from the files present at startup,
    falling back to the trip schema. A file with a different header fails the query. With
    ``split_files``, large files are split across tasks, but multiline fields are not supported.
    """

    table = "ride_trips"
    file_format = "csv"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zones: DataFrame,
        header: Sequence[str] | None = None,
        split_files: bool = False,
    ) -> None:
        super().__init__(spark, folder)
        self.zones = zones
        self._header = header
        self._options = {
            **READ_OPTIONS,
            "enforceSchema": False,
            "multiLine": not split_files,
        }

    def read(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        if self._header:
            schema = StructType(
                [StructField(name, StringType()) for name in self._header]
            )
        elif has_files(self.spark, f"{input_path}/[^._]*"):
            schema = self.spark.read.options(**self._options).csv(input_path).schema
        else:
            schema = SCHEMAS[self.table]
        return select_trip_columns(
            reader.options(**self._options).schema(schema).load(input_path)
        )


class EnrichedTripStream(TripStream):
    """Appends enriched trips to ``<folder>/trips``; the file sink log commits each batch once."""

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        enriched = enrich_trips(arrivals, self.zones)
        return enriched.writeStream.format("parquet").option(
            "path", f"{self.folder}/trips"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(ENRICHED_SCHEMA).parquet(f"{self.folder}/trips")


class BusinessMonthStream(TripStream):
    """Maintains trip counts, platform profit and driver earnings per business and month."""

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        totals = business_month_totals(enrich_trips(arrivals, self.zones))
        return upsert_updates(totals, self._totals())

    def result(self) -> DataFrame:
        return self._totals().read()

    def _totals(self) -> KeyedTable:
        key = ("business", "month_no")
        return KeyedTable(
            self.spark, f"{self.folder}/totals", BUSINESS_MONTH_SCHEMA, key
        )
