"""Entry points for emission queries over a directory of Parquet tables.

Side outputs are written under ``output``, which defaults to a new working directory.
"""

from pyspark.sql import DataFrame, SparkSession

from varietal.plans.emissions import estimates, records, totals
from varietal.plans.emissions.catalog import load_catalog
from varietal.sources.folders import resolve_output_folder
from varietal.sources.tables import read_table, repartition_if_needed


def vehicle_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle API's makes and models as one table, with their list positions."""
    return load_catalog(read_table(spark, data_dir, "vehicle_catalog"))


def resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's status, make and model IDs, and estimator request payload."""
    return estimates.build_estimator_requests(_load_resolved_requests(spark, data_dir))


def journey_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate emissions for each requested journey and write accepted and rejected partitions."""
    outcomes_df = estimates.estimate_emissions(_load_resolved_requests(spark, data_dir))
    return estimates.write_outcomes(
        outcomes_df, resolve_output_folder(spark, output, "estimates")
    )


def ingested_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse estimator responses into records and write accepted and rejected partitions."""
    outcomes_df = estimates.ingest_responses(_load_events(spark, data_dir))
    return estimates.write_outcomes(
        outcomes_df, resolve_output_folder(spark, output, "responses")
    )


def submit_and_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert estimates for the submitted forms into the record table and return the current records."""
    table = _build_record_table(spark, data_dir, output)
    report_dir = resolve_output_folder(spark, output, "estimates")
    table.submit(
        _load_events(spark, data_dir), vehicle_catalog(spark, data_dir), report_dir
    )
    return table.records()


def record_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch event with the customer's record as of that event."""
    return records.resolve_fetches(_load_events(spark, data_dir))


def record_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delete event with a flag for whether it removed a record."""
    return records.resolve_deletes(_load_events(spark, data_dir))


def records_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all deletes, then all fetches, against the record table and return the responses."""
    events_df = read_table(spark, data_dir, "emission_events")
    table = _build_record_table(spark, data_dir, output)
    return table.delete_and_fetch(
        events_df.filter("op = 'delete'"), events_df.filter("op = 'fetch'")
    )


def totals_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return carbon totals and shares of the stored records by vehicle make and by model."""
    return totals.build_totals_report(
        _build_record_table(spark, data_dir, output).records()
    )


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "emission_events"))


def _load_resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    events_df = read_table(spark, data_dir, "emission_events")
    return estimates.resolve_requests(events_df, vehicle_catalog(spark, data_dir))


def _build_record_table(
    spark: SparkSession, data_dir: str, output: str | None
) -> records.RecordTable:
    table = records.RecordTable(spark, resolve_output_folder(spark, output, "records"))
    table.merge(records.changes(_load_events(spark, data_dir)))
    return table
