"""Cast raw string trip columns to their types and join the pickup and dropoff zones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trim
from pyspark.sql.types import StructType

from varietal.functions.parsing import empty_as_null, epoch_day, null_unless_matches
from varietal.operators.joins import broadcast_if_small, join_dimension
from varietal.sources.csv_files import read_csv
from varietal.sources.tables import SCHEMAS

SIDES = ("pickup", "dropoff")
MEASURE_TYPES = {
    "trip_length": "double",
    "request_to_pickup": "double",
    "driver_total_pay": "decimal(18,2)",
    "rideshare_profit": "decimal(18,2)",
}
ENRICHED_SCHEMA = """
    business string, pickup_location string, dropoff_location string, trip_length double,
    request_to_pickup double, time_of_day string, trip_date date, driver_total_pay decimal(18,2),
    rideshare_profit decimal(18,2), pickup_borough string, pickup_zone string,
    pickup_service_zone string, dropoff_borough string, dropoff_zone string,
    dropoff_service_zone string"""

_MEASURE_PATTERN = r"-?[0-9]{1,9}(?:\.[0-9]+)?"


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw trips from CSV as strings, matching columns by header name."""
    return select_trip_columns(read_csv(spark, path))


def select_trip_columns(df: DataFrame) -> DataFrame:
    """Select only the raw trip columns, accepting 'date' as an alias for 'trip_date'."""
    trips = df.withColumnRenamed("date", "trip_date")
    return trips.select(*StructType.fromDDL(SCHEMAS["ride_trips"]).names)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup by position (id, borough, name, service zone), ignoring header names."""
    return read_csv(spark, path, SCHEMAS["taxi_zones"])


def clean_zones(zones: DataFrame) -> DataFrame:
    """Rename the columns to ``(id, borough, zone, service_zone)`` and set empty strings to null."""
    renamed = zones.toDF("id", "borough", "zone", "service_zone")
    return renamed.withColumns(
        {name: empty_as_null(col(name)) for name in renamed.columns}
    )


def join_zones(trips: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``pickup_`` and ``dropoff_`` zone columns, joining on an exact string match of ids."""
    lookup = broadcast_if_small(clean_zones(zones))
    for side in SIDES:
        trips = join_dimension(trips, lookup, f"{side}_location", "id", side, how)
    return trips


def typed_columns() -> dict[str, Column]:
    """Return expressions that parse the date and measures of a raw trip.

    Unparseable values become null, and monetary amounts are rounded to two decimal places.
    """
    measures = {
        name: null_unless_matches(trim(name), _MEASURE_PATTERN).try_cast(data_type)
        for name, data_type in MEASURE_TYPES.items()
    }
    return {"trip_date": epoch_day(col("trip_date")), **measures}


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return typed trips that match both a pickup and a dropoff zone. Also supports streaming."""
    dimensions = {
        name: empty_as_null(col(name)) for name in ("business", "time_of_day")
    }
    enriched = join_zones(trips, zones).withColumns({**dimensions, **typed_columns()})
    return enriched.select(*StructType.fromDDL(ENRICHED_SCHEMA).names)
