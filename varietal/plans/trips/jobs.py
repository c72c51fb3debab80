"""Trip batch jobs, which exchange data through the output folders of a timestamped run."""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from varietal.operators.concurrency import run_concurrently
from varietal.plans.trips import reports
from varietal.plans.trips.enrichment import ENRICHED_SCHEMA, enrich_trips
from varietal.session import setting
from varietal.sources.csv_files import (
    CsvScanResult,
    read_csv,
    scan_csv_lines,
    write_csv,
    write_single_csv,
)
from varietal.sources.folders import is_up_to_date, has_files, is_committed, save_table
from varietal.sources.tables import create_local_table

log = logging.getLogger(__name__)

ENRICHMENT_JOB = "trips_enrich"

# Lets AQE coalesce the partitions of a cached DataFrame, as it does for uncached results.
_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class CsvExport:
    """An export of selected report columns to a single sorted CSV file, e.g. for spreadsheets."""

    name: str
    columns: tuple[str, ...]
    order_by: str
    descending: bool = False

    def write(self, report: DataFrame, folder: str) -> None:
        """Write the CSV file, breaking ties on the other columns so the output is deterministic."""
        primary_sort = (desc_nulls_last if self.descending else asc_nulls_last)(
            self.order_by
        )
        sort_cols = [primary_sort, *self.columns]
        write_single_csv(
            report.select(*self.columns), folder, sort_cols, mode="overwrite"
        )


@dataclass(frozen=True)
class ReportSpec:
    """A report definition: its transformation of the enriched trips and its CSV exports."""

    build: Callable[[DataFrame], DataFrame]
    exports: tuple[CsvExport, ...] = ()
    takes_subtotals: bool = False


REPORTS = {
    "trips_business_month_report": ReportSpec(
        reports.business_month_totals,
        exports=tuple(
            CsvExport(
                f"monthly_{measure}",
                ("business_month", "month_no", measure),
                "month_no",
            )
            for measure in ("trip_count", "platform_profit", "driver_earnings")
        ),
        takes_subtotals=True,
    ),
    "trips_top_boroughs_by_month": ReportSpec(
        reports.top_boroughs_by_month, takes_subtotals=True
    ),
    "trips_top_earning_routes": ReportSpec(
        reports.top_earning_routes, takes_subtotals=True
    ),
    "trips_time_of_day_earnings": ReportSpec(
        reports.time_of_day_earnings,
        exports=tuple(
            CsvExport(
                f"ranked_{measure}", ("time_of_day", measure), measure, descending=True
            )
            for measure in ("avg_driver_pay", "avg_trip_length", "earning_per_mile")
        ),
        takes_subtotals=True,
    ),
    "trips_january_wait": ReportSpec(
        reports.daily_wait,
        exports=(CsvExport("january_wait", ("day_no", "avg_wait"), "day_no"),),
    ),
    "trips_low_volume_slots": ReportSpec(
        reports.low_volume_slots, takes_subtotals=True
    ),
    "trips_evening_by_borough": ReportSpec(
        reports.slot_by_borough, takes_subtotals=True
    ),
    "trips_corridor_zones": ReportSpec(reports.corridor_zones),
    "trips_top_shared_routes": ReportSpec(reports.top_shared_routes),
}


def new_stamp() -> str:
    """Return the current UTC timestamp, formatted for use as a folder name."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%SZ")


@dataclass(frozen=True)
class TripRun:
    """A single pipeline run, in which each job writes to ``<output>/<stamp>/<job>``.

    Rerunning a job with the same stamp overwrites its output. Enriched trips default to CSV with a
    header for portability; 'parquet' lets the reports read only the columns they need.
    """

    spark: SparkSession
    output: str
    stamp: str = field(default_factory=new_stamp)
    enriched_format: str = "csv"
    _scanned: dict[frozenset[str], CsvScanResult] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", self.stamp):
            raise ValueError(
                f"A run stamp must be a plain folder name, not {self.stamp!r}."
            )
        if self.enriched_format not in ("csv", "parquet"):
            raise ValueError(
                f"Enriched trips are csv or parquet, not {self.enriched_format!r}."
            )

    def folder(self, name: str) -> str:
        """Return the output path of the given job or export."""
        return f"{self.output}/{self.stamp}/{name}"

    def write_enriched(self, trips: DataFrame, zones: DataFrame) -> None:
        """Enrich the raw trips and write them out for the reports to read."""
        enriched = enrich_trips(trips, zones)
        if self.enriched_format == "csv":
            write_csv(enriched, self.folder(ENRICHMENT_JOB), mode="overwrite")
        else:
            save_table(enriched, self.folder(ENRICHMENT_JOB), mode="overwrite")

    def ensure_enriched(self, trips: DataFrame, zones: DataFrame) -> None:
        """Call `write_enriched` unless this run has already committed its enriched trips."""
        if not is_committed(self.spark, self.folder(ENRICHMENT_JOB)):
            self.write_enriched(trips, zones)

    def read_enriched(self) -> DataFrame:
        """Read the enriched trips, raising an error if the write was not committed."""
        folder = self.folder(ENRICHMENT_JOB)
        if not is_committed(self.spark, folder):
            raise FileNotFoundError(f"No finished enrichment at {folder}.")
        if not has_files(self.spark, f"{folder}/*.{self.enriched_format}"):
            raise ValueError(f"{folder} holds no {self.enriched_format} files.")
        if self.enriched_format == "csv":
            options = {"columnPruning": True, "mode": "FAILFAST"}
            unsplittable = self._enriched_lines().unsplittable
            return read_csv(
                self.spark, folder, ENRICHED_SCHEMA, unsplittable, **options
            )
        return self.spark.read.schema(ENRICHED_SCHEMA).parquet(folder)

    def report(self, name: str, subtotals: DataFrame | None = None) -> DataFrame:
        """Build one of ``REPORTS`` from the enriched trips, reusing ``subtotals`` if possible."""
        use_subtotals = subtotals is not None and REPORTS[name].takes_subtotals
        return REPORTS[name].build(subtotals if use_subtotals else self.read_enriched())

    def write_report(self, name: str, subtotals: DataFrame | None = None) -> DataFrame:
        """Write a report and its exports, and return the saved report."""
        saved_report = save_table(
            self.report(name, subtotals), self.folder(name), mode="overwrite"
        )
        for export in REPORTS[name].exports:
            export.write(saved_report, self.folder(export.name))
        return saved_report

    def count_rows(self, name: str, df: DataFrame | None = None) -> int:
        """Count and log a completed job's output rows; Parquet counts come from the file footers.

        Pass the job's output (or the trip subtotals for the enrichment job) as ``df`` to avoid
        reopening the folder. An ``Observation`` on the write would also give the count, but in
        Spark 4.1 it leaves the session unable to send MLlib models to its tasks.
        """
        folder = self.folder(name)
        if name == ENRICHMENT_JOB:
            count = self._count_enriched() if df is None else reports.count_trips(df)
        else:
            count = (self.spark.read.parquet(folder) if df is None else df).count()
        log.info("%s holds %d rows", folder, count)
        return count

    def run_all(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Run the enrichment and all reports, skipping jobs this run has already completed.

        A report that is older than the enriched trips is stale and gets recomputed.
        """
        self.ensure_enriched(trips, zones)
        pending_reports = [name for name in REPORTS if not self._is_current(name)]
        with self._shared_subtotals(pending_reports) as subtotals:

            def run_report(name: str) -> tuple[str, int, str]:
                saved_report = (
                    self.write_report(name, subtotals)
                    if name in pending_reports
                    else None
                )
                return name, self.count_rows(name, saved_report), self.folder(name)

            # Count the trips first to materialize the cache before reports read it concurrently.
            enrichment_row = (
                ENRICHMENT_JOB,
                self.count_rows(ENRICHMENT_JOB, subtotals),
                self.folder(ENRICHMENT_JOB),
            )
            summary = [
                enrichment_row,
                *run_concurrently(self.spark, run_report, REPORTS),
            ]
        schema = "job_name string, row_count bigint, output_path string"
        return create_local_table(self.spark, summary, schema)

    def _count_enriched(self) -> int:
        trips = self.read_enriched()
        scanned_count = (
            self._enriched_lines().row_count if self.enriched_format == "csv" else None
        )
        return trips.count() if scanned_count is None else scanned_count

    def _enriched_lines(self) -> CsvScanResult:
        """Scan the enriched CSV, caching the result by file names, which are unique per write."""
        folder = self.folder(ENRICHMENT_JOB)
        files = frozenset(self.spark.read.text(folder).inputFiles())
        if files not in self._scanned:
            self._scanned[files] = scan_csv_lines(self.spark, folder)
        return self._scanned[files]

    @contextmanager
    def _shared_subtotals(
        self, pending_reports: Sequence[str]
    ) -> Iterator[DataFrame | None]:
        """Yield cached trip subtotals, or None if fewer than two pending reports can use them."""
        if sum(REPORTS[name].takes_subtotals for name in pending_reports) < 2:
            yield None
            return
        with setting(self.spark, _COALESCE_CACHED_CONF, "true"):
            subtotals = reports.aggregate_trip_subtotals(self.read_enriched()).persist()
        try:
            yield subtotals
        finally:
            subtotals.unpersist()

    def _is_current(self, name: str) -> bool:
        folders = map(
            self.folder, [name, *(export.name for export in REPORTS[name].exports)]
        )
        return all(
            is_up_to_date(self.spark, folder, self.folder(ENRICHMENT_JOB))
            for folder in folders
        )
