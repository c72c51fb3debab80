"""Test that streaming results match batch results despite late data, duplicates and a crash."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, assert_same_rows, to_tuples
from varietal.plans.emissions import sql as emissions_sql
from varietal.plans.markets import sql as markets_sql
from varietal.plans.ontology import sql as ontology_sql
from varietal.plans.predictions import sql as predictions_sql
from varietal.plans.trips import sql as trips_sql
from varietal.sources.tables import SCHEMAS, create_local_table, read_table
from varietal.streaming.emissions import CarbonTotalStream, RecordStream
from varietal.streaming.ontology import MappedGraphStream
from varietal.streaming.predictions import LearningCurveStream
from varietal.streaming.prices import DailyReturnStream
from varietal.streaming.trips import BusinessMonthStream, EnrichedTripStream, TripStream

EXPECTED_SQL = {
    EnrichedTripStream: trips_sql.ENRICHED_TRIPS,
    BusinessMonthStream: trips_sql.BUSINESS_MONTH_TOTALS,
    DailyReturnStream: markets_sql.DAILY_RETURNS,
    RecordStream: emissions_sql.CURRENT_RECORDS,
    CarbonTotalStream: emissions_sql.CARBON_TOTALS,
    MappedGraphStream: ontology_sql.MAPPED_SOURCES,
    LearningCurveStream: predictions_sql.ACCURACY_CURVE,
}


def write_input_file(job, table, input_dir: Path) -> None:
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    path = input_dir / "_arriving"
    (pyarrow.csv.write_csv if job.file_format == "csv" else pq.write_table)(table, path)
    # Backdate each file a year before the previous one to simulate copies that preserve mtime.
    os.utime(path, (0, 1_700_000_000 - file_index * 365 * 86_400))
    path.rename(input_dir / f"{file_index}.{job.file_format}")


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    last_commit = max(
        job_dir.glob("checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("stream", EXPECTED_SQL)
def test_stream_result_matches_batch_result(spark, sample_dir, tmp_path, stream):
    def create_job():
        if not issubclass(stream, TripStream):
            return stream(spark, str(tmp_path / "job"))
        return stream(
            spark, str(tmp_path / "job"), read_table(spark, sample_dir, "taxi_zones")
        )

    table = pq.read_table(f"{sample_dir}/{stream.table}.parquet")
    input_dir = tmp_path / "inbox"
    shuffled = np.random.default_rng(9).permutation(len(table))
    first, second, third = (
        table.take(indices) for indices in np.array_split(shuffled, 3)
    )
    for batch in (first, second):
        write_input_file(stream, batch, input_dir)
    create_job().catch_up(str(input_dir), files_per_batch=1)
    delete_last_commit(tmp_path / "job")
    write_input_file(stream, third, input_dir)
    if not issubclass(stream, TripStream):
        write_input_file(stream, first, input_dir)
    assert_matches_sql(
        create_job().catch_up(str(input_dir)), EXPECTED_SQL[stream], sample_dir
    )


def test_rejected_store_events_are_deduplicated(spark, sample_dir, tmp_path):
    job = RecordStream(spark, str(tmp_path / "job"))
    for _ in range(2):
        write_input_file(
            job, pq.read_table(f"{sample_dir}/{job.table}.parquet"), tmp_path / "inbox"
        )
    job.catch_up(str(tmp_path / "inbox"), files_per_batch=1)
    rejected_sql = f"""
        SELECT event_id, customer_name, status FROM ({emissions_sql.INGESTED_RESPONSES})
        WHERE status <> 'ok'"""
    assert_matches_sql(job.rejects(), rejected_sql, sample_dir)


def test_late_close_price_rewrites_only_that_day_and_the_next(spark, tmp_path):
    prices = spark.range(10).selectExpr(
        "'A' AS symbol",
        "date_add(DATE '2000-01-01', int(id)) AS trade_date",
        "double(id + 1) AS close_price",
        "TIMESTAMP '2024-01-01' AS fetched_at",
    )
    job = DailyReturnStream(spark, str(tmp_path / "job"))
    for predicate in ("close_price <> 5", "close_price IN (1, 5)"):
        write_input_file(job, prices.filter(predicate).toArrow(), tmp_path / "inbox")
        job.catch_up(str(tmp_path / "inbox"))
    changes = spark.read.parquet(str(tmp_path / "job/returns/changes/1")).sort(
        "trade_date"
    )
    assert to_tuples(changes.select("close_price")) == [(5.0,), (6.0,)]


def test_running_stream_applies_upserts_and_deletes_in_event_order(spark, tmp_path):
    """The customer and the responses are synthetic."""

    def build_event(event_id, op, make=None):
        response = json.dumps(
            {"data": {"attributes": {"vehicle_make": make, "carbon_kg": 0.1}}}
        )
        row = event_id, datetime(2024, 1, 1, tzinfo=UTC), op, "ann", None, 200, response
        return create_local_table(spark, [row], SCHEMAS["emission_events"]).toArrow()

    steps = [
        (build_event(1, "store", "A"), [("A", 0.1)]),
        (build_event(2, "store", "B"), [("B", 0.1)]),
        (build_event(4, "delete"), []),
        (build_event(3, "store", "C"), []),
        (build_event(5, "store", "A"), [("A", 0.1)]),
    ]
    job = CarbonTotalStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(str(input_dir), interval="200 milliseconds")
    try:
        for batch, expected in steps:
            write_input_file(job, batch, input_dir)
            # The first call may return after a directory listing that began before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
            makes = (
                job.result()
                .filter("dimension = 'make'")
                .select("group_name", "carbon_kg")
            )
            assert to_tuples(makes) == expected
    finally:
        query.stop()


def events_table(spark, rows):
    """Made-up calls from ``(event_id, op, customer_name, carbon_kg)``."""
    response_template = '{"data": {"attributes": {"carbon_kg": %r}}}'
    event_time = datetime(2024, 1, 1, tzinfo=UTC)
    events = [
        (n, event_time, op, name, None, 200, response_template % kg)
        for n, op, name, kg in rows
    ]
    return create_local_table(spark, events, SCHEMAS["emission_events"]).toArrow()


def test_deleting_outlier_keeps_precision_and_updates_only_batch_keys(spark, tmp_path):
    job = CarbonTotalStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    regular_events = [(n, "store", f"c{n}", 0.25) for n in range(2000)]
    outliers = [(-1, "store", "x", 1e30), (-2, "store", "y", 1e12)]
    write_input_file(job, events_table(spark, regular_events + outliers), input_dir)
    assert job.catch_up(str(input_dir)).first().carbon_kg == pytest.approx(1e30)
    deletes = [(5000 + n, "delete", f"c{n}", 0) for n in range(600)] + [
        (9000, "delete", "x", 0)
    ]
    write_input_file(job, events_table(spark, deletes), input_dir)
    query = job.start(str(input_dir))
    query.awaitTermination()
    assert job.result().first().carbon_kg == 1e12 + 350
    (state_metrics,) = query.lastProgress["stateOperators"]
    assert (state_metrics["numRowsUpdated"], state_metrics["numRowsTotal"]) == (
        601,
        2002,
    )


def responses_table(spark, rows):
    """Made-up calls from ``(event_id, op, customer_name, attributes of the answer)``."""
    event_time = datetime(2024, 1, 1, tzinfo=UTC)
    events = [
        (
            n,
            event_time,
            op,
            name,
            None,
            200,
            json.dumps({"data": {"attributes": attributes}}),
        )
        for n, op, name, attributes in rows
    ]
    return create_local_table(spark, events, SCHEMAS["emission_events"]).toArrow()


def test_carbon_totals_state_excludes_unused_fields(spark, tmp_path):
    used = {"vehicle_make": "A", "vehicle_model": "B", "carbon_g": 1, "carbon_kg": 0.5}
    unused = {
        "vehicle_year": 1994,
        "estimated_at": "2024-01-01T00:00:00Z",
        "carbon_lb": 1.1,
    }
    job = CarbonTotalStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    write_input_file(
        job, responses_table(spark, [(1, "store", "ann", used | unused)]), input_dir
    )
    job.catch_up(str(input_dir))
    (state,) = (
        spark.read.format("statestore").load(str(tmp_path / "job/checkpoint")).collect()
    )
    assert json.loads(state.value.groupState.record) == used


def test_carbon_totals_handle_nulls_duplicates_and_special_characters(
    spark, as_if_large, tmp_path
):
    # A synthetic make that needs JSON escaping, and IDs too large to distinguish as doubles.
    special_make, large_id = 'q"\\n\n珈😀{', 2**62
    first_batch = [
        *[(1, "store", "ann", {"vehicle_make": special_make, "carbon_g": 1})] * 2,
        (2, "store", "blank", {}),
        (3, "store", None, {"carbon_g": 10}),
        (4, "store", "", {"carbon_g": 10}),
        (5, "delete", None, None),
        (7, "delete", "gone", None),
        *[
            (large_id + n, "store", "busy", {"vehicle_make": "", "carbon_g": n})
            for n in range(100)
        ],
    ]
    second_batch = [
        first_batch[0],
        (6, "store", "gone", {"carbon_g": 10}),
        (8, "store", "ann", None),
        (large_id + 100, "store", "busy", {"vehicle_make": "", "carbon_g": 100}),
    ]
    job = CarbonTotalStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    for rows, latest_carbon_g in ((first_batch, 99), ([], 99), (second_batch, 100)):
        write_input_file(job, responses_table(spark, rows), input_dir)
        makes = job.catch_up(str(input_dir)).filter("dimension = 'make'")
        expected = [(special_make, 1), ("Unknown", 0), ("", latest_carbon_g)]
        assert_same_rows(makes.select("group_name", "carbon_g"), expected)


def test_trip_streams_read_columns_by_name_and_reject_changed_header(
    spark, sample_dir, tmp_path
):
    trips = pq.read_table(f"{sample_dir}/ride_trips.parquet")
    input_dir = tmp_path / "inbox"
    zones = read_table(spark, sample_dir, "taxi_zones")
    job = EnrichedTripStream(spark, str(tmp_path / "job"), zones)
    reordered = trips.select(trips.column_names[::-1])
    write_input_file(
        job, reordered.add_column(1, "tip", trips["trip_length"]), input_dir
    )
    assert_matches_sql(
        job.catch_up(str(input_dir)), trips_sql.ENRICHED_TRIPS, sample_dir
    )
    write_input_file(job, trips.slice(0, 5), input_dir)
    with pytest.raises(StreamingQueryException):
        job.catch_up(str(input_dir))


def fact_base_table(spark, triples):
    """Build synthetic quads from ``(s, p, o)``; labels are English literals, other objects IRIs."""
    quads = [
        (
            "factbase",
            s,
            p,
            *(("literal", o, "", "en") if p == "rdfs:label" else ("iri", o, "", "")),
        )
        for s, p, o in triples
    ]
    return create_local_table(spark, quads, SCHEMAS["kg_triples"]).toArrow()


def test_late_labels_map_only_dependent_triples(spark, tmp_path):
    job = MappedGraphStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    countries = ["wd:Land"] * 600 + ["wd:Elsewhere"] * 1400
    initial_triples = [
        (f"wd:B{n}", "wdt:P17", country) for n, country in enumerate(countries)
    ]
    batches = [
        initial_triples
        + [(s, "wdt:P452", "wd:Q131734") for s, _, _ in initial_triples],
        [(f"wd:B{n}", "rdfs:label", f"Brew {n}") for n in range(600)],
        [("wd:Land", "rdfs:label", "Far Land")] * 2,
    ]
    for rows in batches:
        write_input_file(job, fact_base_table(spark, rows), input_dir)
        query = job.start(str(input_dir))
        query.awaitTermination()
    state_operators = query.lastProgress["stateOperators"]
    assert sum(metrics["numRowsUpdated"] for metrics in state_operators) < 600 + 50
    changes = spark.read.parquet(str(tmp_path / "job/graph/changes/2")).select(
        "s", "p", "o_lex"
    )
    hq_triples = [
        (f"di:Brew_{n}", "di:hasHeadquartersInCountry", "di:Far_Land")
        for n in range(600)
    ]
    country_facts = [("rdf:type", "di:hqLocationCountry"), ("owl:sameAs", "wd:Land")]
    assert_same_rows(
        changes, hq_triples + [("di:Far_Land", *fact) for fact in country_facts]
    )
    assert job.result().count() == 4 * 600 + 2
