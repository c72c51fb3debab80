"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from tests.support import assert_matches_sql, assert_same_rows
from varietal import cli
from varietal.operators.triples import filter_named_graphs
from varietal.plans.emissions import sql as emissions_sql
from varietal.plans.emissions.records import RecordTable
from varietal.plans.markets import sql as markets_sql
from varietal.plans.markets.prices import PriceTable
from varietal.plans.ontology import sql as ontology_sql
from varietal.sources.tables import read_table

# Synthetic data. The trips file has an extra column, and both headers differ from the table schemas.
ZONES = "LocationID,Borough,Zone,service_zone\r\n1,Brooklyn,Dock,Core\r\n"
TRIPS = (
    "date,business,pickup_location,dropoff_location,trip_length,request_to_pickup,tip,"
    "time_of_day,driver_total_pay,rideshare_profit\n86400,Uber,1,1,2.5,60,1,evening,10,2\n"
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture
def csv_files(tmp_path):
    (tmp_path / "taxi_zones.csv").write_text(ZONES)
    (tmp_path / "ride_trips.csv").write_text(TRIPS)


@pytest.mark.usefixtures("csv_files")
def test_zones_writes_graph_summary_and_pagerank(spark, run, tmp_path):
    run("zones", "--input", tmp_path, "--output", tmp_path / "out")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/summary")), [(1, 1, 0, 1, 1)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/pagerank")), [("1", 1.0, True)]
    )


def test_allergens_compares_models_from_raw_files(spark, run, tmp_path):
    (tmp_path / "photos").mkdir()
    lines = ["filename,dish_name,ingredients,benchmark_a"]
    for i in range(24):
        ingredient = "rice" if i % 2 else "egg"
        split = "Train" if i < 20 else "Test"
        lines.append(f'{i}.jpg,dish,"{ingredient}, oil",{split}')
        header = b"P7\nWIDTH 1\nHEIGHT 1\nDEPTH 3\nMAXVAL 255\nENDHDR\n"
        (tmp_path / f"photos/{i}.jpg").write_bytes(header + bytes([i % 2 * 200] * 3))
    (tmp_path / "dishes.csv").write_text("\n".join(lines))
    run(
        "allergens",
        "--input",
        tmp_path,
        "--output",
        tmp_path / "out",
        "--decoder",
        "pam",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("accuracy"), [(1.0,)] * 24
    )


@pytest.mark.usefixtures("csv_files")
def test_trips_reads_paths_from_env_vars(spark, run, monkeypatch, tmp_path):
    monkeypatch.setenv("VARIETAL_INPUT", str(tmp_path))
    monkeypatch.setenv("VARIETAL_OUTPUT", str(tmp_path / "out"))
    run("trips", "--stamp", "monday")
    run("trips", "--stamp", "monday", "--redo", "trips_evening_by_borough")
    output_df = spark.read.parquet(
        str(tmp_path / "out/monday/trips_evening_by_borough")
    )
    assert_same_rows(output_df, [("Brooklyn", "evening", 1)])


def test_query_filters_by_date_range(spark, run, sample_dir, tmp_path):
    date_args = ["--first-day", "2010-01-01", "--last-day", "2010-12-31"]
    output_path = str(tmp_path / "out")
    run(
        "query",
        "markets.returns_report",
        "--input",
        sample_dir,
        "--output",
        output_path,
        *date_args,
    )
    years_df = spark.read.parquet(output_path).selectExpr(
        "year(first_date)", "year(last_date)"
    )
    assert_same_rows(years_df.distinct(), [(2010, 2010)])


def test_merge_commands_populate_target_tables(spark, run, sample_dir, tmp_path):
    prices_path = str(tmp_path / "prices")
    records_path = str(tmp_path / "records")
    run("merge-prices", "--input", sample_dir, "--output", prices_path)
    assert_matches_sql(
        PriceTable(spark, prices_path).series(), markets_sql.SERIES, sample_dir
    )
    report_path = tmp_path / "forms"
    run(
        "merge-events",
        "--input",
        sample_dir,
        "--output",
        records_path,
        "--form-report",
        report_path,
    )
    records_df = RecordTable(spark, records_path).records()
    assert_matches_sql(records_df, emissions_sql.RECORDS_AFTER_FORMS, sample_dir)


def test_populate_resumes_from_last_completed_stage(spark, run, sample_dir, tmp_path):
    run("populate", "--input", sample_dir, "--output", tmp_path)
    stage_files = set(tmp_path.glob("with_coffeehouses/*"))
    (tmp_path / "populated/_SUCCESS").unlink()
    next(tmp_path.glob("populated/part-*")).write_text("<cut off for the test")
    run("populate", "--input", sample_dir, "--output", tmp_path)
    assert set(tmp_path.glob("with_coffeehouses/*")) == stage_files
    run("import-rdf", "--input", tmp_path / "populated", "--output", tmp_path)
    triples_df = filter_named_graphs(
        read_table(spark, str(tmp_path), "kg_triples"), "company"
    )
    assert_matches_sql(triples_df, ontology_sql.POPULATED_GRAPH, sample_dir)


def test_trip_stream_requires_zones_option(run, tmp_path):
    with pytest.raises(SystemExit, match="--zones"):
        run(
            "stream",
            "enriched-trips",
            "--input",
            tmp_path,
            "--output",
            tmp_path / "out",
        )


def test_records_deletes_and_fetches_by_name(spark, run, sample_dir, tmp_path):
    run("merge-events", "--input", sample_dir, "--output", tmp_path / "records")
    records_df = RecordTable(spark, str(tmp_path / "records")).records()
    name = (
        records_df.filter("customer_name RLIKE '^[A-Za-z][A-Za-z0-9 ]*$'")
        .first()
        .customer_name
    )
    (tmp_path / "names.csv").write_text(f"customer_name\n{name}\n")
    operation_args = (
        "--delete",
        tmp_path / "names.csv",
        "--fetch",
        tmp_path / "names.csv",
    )
    run(
        "records",
        "--input",
        tmp_path / "records",
        "--output",
        tmp_path / "answers",
        *operation_args,
    )
    responses_df = spark.read.parquet(str(tmp_path / "answers")).select(
        "op", "customer_name", "found"
    )
    assert_same_rows(responses_df, [("delete", name, True), ("fetch", name, False)])
