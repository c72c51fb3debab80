"""Tests for trip enrichment, reports, jobs, the zone graph and route regressions."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    to_tuples,
    run_sql,
    write_tables,
)
from varietal.plans.routes import coefficients
from varietal.plans.routes import queries as routes
from varietal.plans.routes import sql as routes_sql
from varietal.plans.trips import jobs, queries, reports, sql
from varietal.plans.zones import queries as zones
from varietal.plans.zones import sql as zones_sql
from varietal.sources.tables import create_local_table, read_table

ZONES = [
    ("1", "Brooklyn", 'Dock, "Old"', "Core"),
    ("2", "Staten Island", " Hill\nTop ", "Core"),
    ("3", "Brooklyn", "", "Core"),
    ("4", None, "Nowhere", None),
    ("5", "Brooklyn", "No trips", "Outer"),
    ("", "Brooklyn", "Empty id", "Outer"),
]
# Synthetic trips, including malformed values.
TRIPS = [
    *[("Uber", "1", "2", "1", "226.7", "evening", "1672531200", "10", "3.145")] * 2,
    ("Lyft", "1", "2", " 9.0 ", "-3.9", "evening", "1704153599", "10", "-0.005"),
    ("Lyft", "1", "2", "4", "5", "evening", "0", "0.00" + "4" * 60, "2"),
    ("Lyft ", "3", "2", "0", "NaN", "Evening", "1672617600", "12,50", "9" * 40),
    ("", "4", "4", "1\n", "", "", "2023-03-05", "$8", "\t1"),
    (None, "1", "3", None, None, None, None, None, None),
    ("Uber", "01", "2", "1", "1", "night", "1672531200", "1", "1"),
    ("Uber", "", None, "1", "1", "night", "1672531200", "1", "1"),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("trips"), ride_trips=TRIPS, taxi_zones=ZONES
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_raw_tables(spark, data_dir):
    return read_table(spark, data_dir, "ride_trips"), read_table(
        spark, data_dir, "taxi_zones"
    )


EXPECTED_SQL = {
    queries.enriched_trips: sql.ENRICHED_TRIPS,
    queries.business_month_report: sql.BUSINESS_MONTH_TOTALS,
    queries.top_boroughs_by_month: sql.TOP_BOROUGHS_BY_MONTH,
    queries.top_earning_routes: sql.TOP_EARNING_ROUTES,
    queries.time_of_day_earnings: sql.TIME_OF_DAY_EARNINGS,
    queries.january_wait: sql.JANUARY_WAIT,
    queries.low_volume_slots: sql.LOW_VOLUME_SLOTS,
    queries.evening_by_borough: sql.EVENING_BY_BOROUGH,
    queries.corridor_zones: sql.CORRIDOR_ZONES,
    queries.top_shared_routes: sql.TOP_SHARED_ROUTES,
    queries.input_audit: sql.INPUT_AUDIT,
    zones.graph_summary: zones_sql.GRAPH_SUMMARY,
    zones.triplets: zones_sql.TRIPLETS,
    zones.same_area_trips: zones_sql.SAME_AREA_TRIPS,
    routes.profit_regression: routes_sql.PROFIT_REGRESSION,
    routes.coefficient_histograms: routes_sql.COEFFICIENT_HISTOGRAMS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)


def test_amounts_round_half_away_from_zero_and_wait_times_truncate(spark, odd_dir):
    trip = (
        queries.enriched_trips(spark, odd_dir)
        .filter("trip_date > '2023-06-01'")
        .first()
    )
    assert (trip.trip_date, trip.rideshare_profit) == (
        date(2024, 1, 1),
        Decimal("-0.01"),
    )
    waits = reports.daily_wait(queries.enriched_trips(spark, odd_dir))
    assert_same_rows(waits, [(1, (226 + 226 - 3 + 5) / 4), (2, None)])


def test_dropped_trips_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    queries.input_audit(spark, odd_dir, str(tmp_path / "quarantine"))
    expected = [
        (*TRIPS[-2], "invalid pickup_location"),
        (*TRIPS[-1], "missing pickup_location; missing dropoff_location"),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), expected)


def test_enriched_csv_round_trips_and_rerun_overwrites(spark, data_dir, tmp_path):
    run = jobs.TripRun(spark, str(tmp_path), "stamp")
    for _ in range(2):
        run.write_enriched(*read_raw_tables(spark, data_dir))
    assert_matches_sql(run.read_enriched(), sql.ENRICHED_TRIPS, data_dir)


# Synthetic single-line labels that exercise CSV quoting and escaping.
EDGE_CASE_LABELS = [None, "", " ", "#", '"', '","', '",', ',"', '\\"']


def write_labelled_trips(run, raw_dir, labels):
    """Write two identical enriched trips per label across files; return the raw data directory."""
    rows = [
        (label, "1", "3", None, None, label, None, None, None) for label in labels
    ] * 2
    data_dir = write_tables(raw_dir, ride_trips=rows, taxi_zones=ZONES)
    trips, zone_table = read_raw_tables(run.spark, data_dir)
    run.write_enriched(trips.repartition(3), zone_table)
    return data_dir


def test_enriched_csv_count_and_rows_refresh_after_each_write(spark, tmp_path):
    reader, writer = (jobs.TripRun(spark, str(tmp_path), "stamp") for _ in range(2))
    for labels in (EDGE_CASE_LABELS, [*EDGE_CASE_LABELS, "a\n\nb", "\r"], [], ["Uber"]):
        data_dir = write_labelled_trips(writer, tmp_path / "raw", labels)
        assert reader.count_rows(jobs.ENRICHMENT_JOB) == 2 * len(labels)
        assert_matches_sql(reader.read_enriched(), sql.ENRICHED_TRIPS, data_dir)


def test_enriched_csv_count_and_reread_trigger_no_spark_job_after_first_read(
    spark, tmp_path
):
    run = jobs.TripRun(spark, str(tmp_path), "stamp")
    write_labelled_trips(run, tmp_path / "raw", EDGE_CASE_LABELS)

    def get_last_job_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    run.read_enriched()
    job_id_after_read = get_last_job_id()
    assert run.count_rows(jobs.ENRICHMENT_JOB) == 2 * len(EDGE_CASE_LABELS)
    run.read_enriched()
    assert get_last_job_id() == job_id_after_read


def test_restarted_run_recomputes_only_incomplete_outputs(spark, odd_dir, tmp_path):
    run = jobs.TripRun(spark, str(tmp_path), "stamp")
    partial_output = Path(run.folder(jobs.ENRICHMENT_JOB))
    partial_output.mkdir(parents=True)
    (partial_output / "part-0.csv").write_text("business\nleft over by a stopped job\n")
    with pytest.raises(FileNotFoundError):
        run.read_enriched()
    first_summary = to_tuples(run.run_all(*read_raw_tables(spark, odd_dir)))
    assert first_summary[0][:2] == (jobs.ENRICHMENT_JOB, 7) and len(first_summary) == 10

    files_before = set(tmp_path.glob("stamp/*/part-*"))
    for output_name in ("trips_corridor_zones", "january_wait"):
        Path(run.folder(output_name), "_SUCCESS").unlink()
    assert to_tuples(run.run_all(*read_raw_tables(spark, odd_dir))) == first_summary
    recomputed = {
        path.parent.name for path in set(tmp_path.glob("stamp/*/part-*")) - files_before
    }
    assert recomputed == {"trips_corridor_zones", "trips_january_wait", "january_wait"}


def test_rerunning_enrichment_invalidates_reports(spark, odd_dir, tmp_path):
    trips, zone_table = read_raw_tables(spark, odd_dir)
    run = jobs.TripRun(spark, str(tmp_path), "stamp", "parquet")
    run.write_enriched(trips.limit(0), zone_table)
    assert run.write_report("trips_evening_by_borough").isEmpty()
    run.write_enriched(trips, zone_table)
    counts = dict(
        run.run_all(trips, zone_table).select("job_name", "row_count").collect()
    )
    assert counts["trips_evening_by_borough"] == 1


def assert_full_run_matches_single_reports(run, trips, zone_table):
    counts = dict(
        run.run_all(trips, zone_table).select("job_name", "row_count").collect()
    )
    assert counts[jobs.ENRICHMENT_JOB] == run.read_enriched().count()
    for name in jobs.REPORTS:
        stored = run.spark.read.parquet(run.folder(name))
        standalone = run.report(name)
        assert stored.dtypes == standalone.dtypes
        assert_same_rows(stored, expected := to_tuples(standalone), tolerance=1e-12)
        assert counts[name] == len(expected)


def test_full_run_matches_standalone_reports(spark, data_dir, tmp_path):
    run = jobs.TripRun(spark, str(tmp_path), "stamp", "parquet")
    assert_full_run_matches_single_reports(run, *read_raw_tables(spark, data_dir))


def test_full_run_without_trips_writes_empty_reports(spark, odd_dir, tmp_path):
    trips, zone_table = read_raw_tables(spark, odd_dir)
    run = jobs.TripRun(spark, str(tmp_path), "stamp")
    assert_full_run_matches_single_reports(run, trips.limit(0), zone_table)


def test_coarse_grained_reports_share_one_scan(spark, odd_dir, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    read_enriched = jobs.TripRun.read_enriched

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_with_row_counter(run):
        enriched = read_enriched(run)
        return enriched.mapInArrow(count_batch_rows, enriched.schema)

    monkeypatch.setattr(jobs.TripRun, "read_enriched", read_with_row_counter)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    run = jobs.TripRun(spark, str(tmp_path), "stamp", "parquet")
    trip_count = run.run_all(*read_raw_tables(spark, odd_dir)).first().row_count
    # One scan for the subtotals, and one for each of the three reports by day or by zone.
    assert rows_read.value == 4 * trip_count
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize(("written", "read"), [("csv", "parquet"), ("parquet", "csv")])
def test_resuming_run_in_different_format_raises(
    spark, odd_dir, tmp_path, written, read
):
    jobs.TripRun(spark, str(tmp_path), "stamp", written).write_enriched(
        *read_raw_tables(spark, odd_dir)
    )
    with pytest.raises(ValueError, match="holds no"):
        jobs.TripRun(spark, str(tmp_path), "stamp", read).read_enriched()


def test_exports_are_single_sorted_files(spark, sample_dir, tmp_path):
    run = jobs.TripRun(spark, str(tmp_path), "stamp", "parquet")
    run.write_enriched(*read_raw_tables(spark, sample_dir))
    run.write_report("trips_january_wait")
    (export,) = Path(run.folder("january_wait")).glob("*.csv")
    days = [line.split(",")[0] for line in export.read_text().splitlines()]
    assert days == ["day_no", *map(str, range(1, 32))]


@pytest.mark.parametrize("stamp", ["", "..", "a/b"])
def test_stamp_must_be_plain_directory_name(spark, tmp_path, stamp):
    with pytest.raises(ValueError, match="plain folder name"):
        jobs.TripRun(spark, str(tmp_path), stamp)


@pytest.mark.parametrize("name", jobs.REPORTS)
def test_reports_scan_trips_once_without_python_udfs(spark, sample_dir, name):
    plan = physical_plan(
        jobs.REPORTS[name].build(queries.enriched_trips(spark, sample_dir))
    )
    assert plan.count("FileScan") == 3 and plan.count("BroadcastHashJoin") == 2
    assert "Python" not in plan


def test_wait_quartiles_are_observed_values_within_rank_error(spark, data_dir):
    waits = defaultdict(list)
    for trip in run_sql(data_dir, sql.ENRICHED_TRIPS).to_pylist():
        if trip["request_to_pickup"] is not None:
            waits[trip["pickup_location"], trip["time_of_day"]].append(
                trip["request_to_pickup"]
            )
    estimates = to_tuples(queries.wait_quartiles(spark, data_dir))
    assert {row[:3] for row in estimates} == {
        (*key, len(values)) for key, values in waits.items()
    }
    for zone, slot, n, *quartiles in estimates:
        ranked = list(enumerate(sorted(waits[zone, slot]), 1))
        for q, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert estimate in [
                wait for rank, wait in ranked if abs(rank - q * n) <= 0.005 * n + 1
            ]


def test_approx_distinct_routes_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = f"""
        SELECT business, trip_date, count(*) AS trip_count,
               count(DISTINCT (pickup_location, dropoff_location)) AS route_count
        FROM ({sql.ENRICHED_TRIPS}) GROUP BY ALL"""
    assert_matches_sql(queries.distinct_routes(spark, data_dir), exact_sql, data_dir)


def test_approx_distinct_routes_ignores_duplicates_and_order_at_high_cardinality(spark):
    trips = spark.range(70_000).selectExpr(
        "'Uber' AS business",
        "DATE '2023-01-01' AS trip_date",
        "string(id div 265) AS pickup_location",
        "string(id % 265) AS dropoff_location",
    )
    duplicated = trips.union(trips.limit(30_000)).repartition(3)
    baseline, with_duplicates = (
        reports.approx_distinct_routes(df).first().route_count
        for df in (trips, duplicated)
    )
    assert baseline == with_duplicates == pytest.approx(70_000, rel=0.05)


def test_pagerank_matches_iterative_reference(spark, data_dir):
    edges = to_tuples(
        run_sql(data_dir, f"SELECT src_id, dst_id FROM ({zones_sql.TRIPLETS})")
    )
    out_degree = Counter(source for source, _ in edges)
    vertices = to_tuples(
        run_sql(data_dir, "SELECT nullif(location_id, '') FROM taxi_zones")
    )
    rank = Counter({zone: 0.17 for (zone,) in vertices})
    deltas = rank.copy()
    while any(delta > 0.01 for delta in deltas.values()):
        previous_deltas, deltas = deltas, Counter()
        for source, target in edges:
            if previous_deltas[source] > 0.01:
                deltas[target] += 0.83 * previous_deltas[source] / out_degree[source]
        rank.update(deltas)
    top_zones = sorted(rank, key=lambda zone: (-rank[zone], zone is None, zone))[:5]
    scale = len(rank) / rank.total()
    expected = [
        (zone, value * scale, zone in top_zones) for zone, value in rank.items()
    ]
    assert_same_rows(zones.zone_pagerank(spark, data_dir), expected)


QUADRATURE = np.polynomial.legendre.leggauss(100)


def reference_t_p_value(t, dof):
    """Compute the two-sided t-test p-value by quadrature, with t = sqrt(dof) * tan(angle)."""
    nodes, weights = QUADRATURE
    half_angle = math.atan(abs(t) / math.sqrt(dof)) / 2
    area = half_angle * weights @ np.cos(half_angle * (nodes + 1)) ** (dof - 1)
    return (
        1
        - 2
        * area
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.pi**0.5
    )


def test_coefficient_tests_match_sql_and_quadrature(spark, data_dir):
    results = to_tuples(routes.coefficient_tests(spark, data_dir))
    assert_same_rows(
        [row[:7] for row in results], run_sql(data_dir, routes_sql.T_STATISTICS)
    )
    for _, _, n, _, _, slope_t, intercept_t, *p_values_and_flags in results:
        p_values = [reference_t_p_value(t, n - 2) for t in (slope_t, intercept_t)]
        assert p_values_and_flags[:2] == pytest.approx(p_values, abs=1e-9)
        assert p_values_and_flags[2:] == [p < 0.005 for p in p_values]


def test_null_densities_for_single_route_match_closed_form(spark, odd_dir):
    """Only one route is testable in this dataset. Its four trips give two degrees of freedom."""
    lengths = np.array([1, 1, 9, 4])
    std_error = math.sqrt(0.2 / (4 * lengths.var()))
    normals = {
        "slope": NormalDist(0.5, std_error),
        "intercept": NormalDist(2, std_error * math.sqrt((lengths**2).mean())),
    }
    expected = []
    for name, normal in normals.items():
        grid = np.linspace(normal.inv_cdf(0.0001), normal.inv_cdf(0.9999), 101)
        expected += [(name, i, x, normal.pdf(x)) for i, x in enumerate(grid)]
        grid = np.linspace(-1, 1, 101) * 0.9998 / math.sqrt(2 * 0.9999 * 0.0001)
        expected += [
            (f"{name}_t", i, t, (2 + t * t) ** -1.5) for i, t in enumerate(grid)
        ]
    assert_same_rows(routes.null_densities(spark, odd_dir), expected)


def test_null_densities_are_averaged_over_routes(spark):
    lengths = {"a": [1, 2, 4], "b": [1, 5, 9, 20], "c": [2, 3, 3, 4, 30]}
    rows = [
        (r, r, float(x), float(x * x)) for r, miles in lengths.items() for x in miles
    ]
    schema = ", ".join(f"{name} string" for name in coefficients.ROUTE_KEY)
    trips = create_local_table(
        spark, rows, f"{schema}, trip_length double, rideshare_profit double"
    )
    normals = [
        NormalDist(0.5, math.sqrt(0.2 / len(x) / np.var(x))) for x in lengths.values()
    ]
    slopes = (
        coefficients.compute_null_densities(trips).filter("measure = 'slope'").collect()
    )
    expected = [np.mean([normal.pdf(row.x) for normal in normals]) for row in slopes]
    assert len(slopes) == 101 and [row.density for row in slopes] == pytest.approx(
        expected
    )


def test_reports_in_same_run_reuse_enrichment_and_overwrite_output(
    spark, sample_dir, tmp_path
):
    run = jobs.TripRun(spark, str(tmp_path), "monday", "parquet")
    first_result = to_tuples(queries.january_wait(spark, sample_dir, run))
    enriched_files = sorted(tmp_path.glob("monday/trips_enrich/*"))
    queries.evening_by_borough(spark, sample_dir, run)
    assert_same_rows(queries.january_wait(spark, sample_dir, run), first_result)
    assert sorted(tmp_path.glob("monday/trips_enrich/*")) == enriched_files
    assert len(run.read_enriched().columns) == 15
    assert len(list(tmp_path.glob("monday/january_wait/*.csv"))) == 1
