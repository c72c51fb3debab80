"""Trip report queries that read from a directory of Parquet tables.

Each report reads the enriched trips from the folder of a timestamped ``run`` and writes its result
there, overwriting any previous output. Reports that share a run also share a single enrichment.
If no run is given, the report creates one in a new working folder.
"""

from pyspark.sql import DataFrame, SparkSession

from varietal.plans.trips import reports
from varietal.plans.trips.audit import audit_trips
from varietal.plans.trips.enrichment import enrich_trips
from varietal.plans.trips.jobs import TripRun
from varietal.sources.folders import resolve_output_folder, new_work_folder
from varietal.sources.tables import read_table, repartition_if_needed


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed trips joined to their pickup and dropoff zones, without materializing them."""
    return enrich_trips(*_load_raw_tables(spark, data_dir))


def business_month_report(
    spark: SparkSession, data_dir: str, run: TripRun | None = None
) -> DataFrame:
    """Return trip count, platform profit and driver earnings per business and month.

    Each metric is also exported as a CSV file.
    """
    return _run_report(spark, data_dir, "trips_business_month_report", run)


def top_boroughs_by_month(
    spark: SparkSession, data_dir: str, run: TripRun | None = None
) -> DataFrame:
    """Return the top five pickup and dropoff boroughs by trip count for each month."""
    return _run_report(spark, data_dir, "trips_top_boroughs_by_month", run)


def top_earning_routes(
    spark: SparkSession, data_dir: str, run: TripRun | None = None
) -> DataFrame:
    """Return the top 30 borough-to-borough routes by total driver pay."""
    return _run_report(spark, data_dir, "trips_top_earning_routes", run)


def time_of_day_earnings(
    spark: SparkSession, data_dir: str, run: TripRun | None = None
) -> DataFrame:
    """Return mean driver pay, mean trip length and earnings per mile by time of day.

    Each metric is also exported as a CSV file, sorted in descending order.
    """
    return _run_report(spark, data_dir, "trips_time_of_day_earnings", run)


def january_wait(
    spark: SparkSession, data_dir: str, run: TripRun | None = None
) -> DataFrame:
    """Return the mean pickup wait time for each day of January and export it as CSV."""
    return _run_report(spark, data_dir, "trips_january_wait", run)


def low_volume_slots(
    spark: SparkSession, data_dir: str, run: TripRun | None = None
) -> DataFrame:
    """Return the (pickup borough, time of day) pairs with fewer than 1,000 trips."""
    return _run_report(spark, data_dir, "trips_low_volume_slots", run)


def evening_by_borough(
    spark: SparkSession, data_dir: str, run: TripRun | None = None
) -> DataFrame:
    """Count evening trips per pickup borough."""
    return _run_report(spark, data_dir, "trips_evening_by_borough", run)


def corridor_zones(
    spark: SparkSession, data_dir: str, run: TripRun | None = None
) -> DataFrame:
    """The ten busiest pickup zones from Brooklyn to Staten Island."""
    return _run_report(spark, data_dir, "trips_corridor_zones", run)


def top_shared_routes(
    spark: SparkSession, data_dir: str, run: TripRun | None = None
) -> DataFrame:
    """Return the top 10 zone-to-zone routes by trip count among those both businesses serve."""
    return _run_report(spark, data_dir, "trips_top_shared_routes", run)


def wait_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate wait time quartiles per pickup zone and time of day."""
    return reports.approx_wait_quartiles(enriched_trips(spark, data_dir))


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct routes per business and day."""
    return reports.approx_distinct_routes(enriched_trips(spark, data_dir))


def input_audit(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Count missing and invalid values per column and quarantine the dropped trips."""
    quarantine_path = quarantine or new_work_folder(spark, "trip-quarantine")
    return audit_trips(*_load_raw_tables(spark, data_dir), quarantine_path)


def _load_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ride_trips"), read_table(
        spark, data_dir, "taxi_zones"
    )


def _run_report(
    spark: SparkSession, data_dir: str, name: str, run: TripRun | None
) -> DataFrame:
    run = run or TripRun(
        spark, resolve_output_folder(spark, None, "trips"), enriched_format="parquet"
    )
    trips, zones = _load_raw_tables(spark, data_dir)
    run.ensure_enriched(repartition_if_needed(trips), zones)
    return run.write_report(name)
