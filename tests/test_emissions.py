"""Tests for emission estimates and the record table. All customers and responses are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest

from tests.support import assert_matches_sql, assert_same_rows, write_tables
from varietal.plans.emissions import estimates, queries, records, sql
from varietal.sources.tables import SCHEMAS, create_local_table, read_table

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def make_listing_json(*entries):
    return json.dumps(
        [{"data": {"id": id_, "attributes": fields}} for id_, fields in entries]
    )


def model(name, year, emission_factor):
    return {"name": name, "year": year, "grams_per_mile": emission_factor}


CATALOG = [
    (
        "vehicle_makes",
        make_listing_json(
            *[(i, {"name": n}) for i, n in zip("abcde", "AACDÉ", strict=True)]
        ),
    ),
    (
        "vehicle_makes/a/vehicle_models",
        make_listing_json(
            ("first", model("One", 1993, 370.29)),
            ("second", model("One", 1993, 1.0)),
            ("bare", model("Two", 1993, None)),
            ("half", model("Half", 7, 0.5)),
        ),
    ),
    (
        "vehicle_makes/b/vehicle_models",
        make_listing_json(("hidden", model("Three", 1993, 2.0))),
    ),
    (
        "vehicle_makes/c/vehicle_models",
        make_listing_json(("cut", model("One", 1993, 2.0)))[:-1],
    ),
    ("vehicle_makes/d/vehicle_models", '{"data": {"id": "no array"}}'),
    (
        "vehicle_makes/e/vehicle_models",
        '[null, 1, "x", [], {"data": 5}, {"data": {"id": 7}}]',
    ),
]


def request(event_id, name, *form):
    return event_id, NOON, "request", name, form or None, None, None


def store(event_id, name, status=201, text=None, **attributes):
    response = (
        json.dumps({"data": {"attributes": attributes}}) if text is None else text
    )
    return event_id, NOON, "store", name, None, status, response


def call(event_id, op, name):
    return event_id, NOON, op, name, None, None, None


EVENTS = [
    call(1, "fetch", "ann"),
    store(2, "ann", carbon_g=5, carbon_kg=0.01, vehicle_make="A", vehicle_model="One"),
    *[store(3, "ann", vehicle_year="old", estimated_at="2024-01-01T02:00:00+02:00")]
    * 2,
    call(4, "fetch", "ann"),
    *[call(5, "delete", "ann")] * 2,
    call(6, "delete", "ann"),
    call(7, "fetch", "ann"),
    store(8, "Ann ", carbon_g=9, vehicle_make="Unknown", carbon_mt=None),
    store(9, "bob"),
    store(10, "bob", 404, carbon_g=1),
    store(11, "bob", None, carbon_g=1),
    store(12, "bob", text='{"data": {"attributes": {"carbon_g": 1}}'),
    store(13, "bob", text='{"data": {"attributes": [1]}}'),
    store(14, "", carbon_g=1),
    call(15, "delete", None),
    call(16, "fetch", None),
    request(0, "ann", "A", "One", "1993", "1", "mi"),
    *[request(20, "cy", "A", "One", "1993", "100", "mi")] * 2,
    request(21, "cy", "A", "Two", "1993", "100", "mi"),
    request(22, "cy", "A", "Three", "1993", "100", "mi"),
    request(23, "cy", "a", "One", "1993", "100", "mi"),
    request(24, "cy", "C", "One", "1993", "100", "mi"),
    request(25, "cy", "A", "One", "1993", "1,5", "mi"),
    request(26, "cy"),
    request(27, "dee", "A", "Half", "0007", "1.609344", "km"),
    request(28, "eve", "A", "Half", "7", "1.609343", "km"),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("emissions")
    return write_tables(input_dir, emission_events=EVENTS, vehicle_catalog=CATALOG)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


EXPECTED_SQL = {
    queries.vehicle_catalog: sql.VEHICLE_CATALOG,
    queries.journey_estimates: sql.JOURNEY_ESTIMATES,
    queries.ingested_responses: sql.INGESTED_RESPONSES,
    queries.submit_and_store: sql.RECORDS_AFTER_FORMS,
    queries.record_lookups: sql.FETCH_ANSWERS,
    queries.record_deletes: sql.DELETE_ANSWERS,
    queries.totals_report: sql.CARBON_TOTALS,
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)


def test_resolved_requests_include_estimator_payload(spark, data_dir):
    resolved_df = queries.resolved_requests(spark, data_dir)
    assert_matches_sql(resolved_df.drop("payload"), sql.RESOLVED_VEHICLES, data_dir)
    events_df = read_table(spark, data_dir, "emission_events")
    forms_by_id = dict(events_df.select("event_id", "form").collect())
    for row in resolved_df.collect():
        assert (row.payload is not None) == (row.status == "ok")
        if row.payload:
            assert json.loads(row.payload) == {
                "type": "vehicle",
                "distance_unit": forms_by_id[row.event_id].distance_unit,
                "distance_value": float(forms_by_id[row.event_id].distance_value),
                "vehicle_model_id": row.model_id,
            }


def test_unit_conversions_round_at_each_step(spark, odd_dir):
    journeys_df = queries.journey_estimates(spark, odd_dir).filter(
        "event_id IN (20, 27, 28)"
    )
    assert_same_rows(
        journeys_df.select(
            "event_id", "carbon_g", "carbon_kg", "carbon_lb", "carbon_mt"
        ),
        [
            (20, 37029, 37.03, 81.64, 0.04),
            (27, 1, 0.0, 0.0, 0.0),
            (28, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_accepted_and_rejected_rows_are_written_to_separate_partitions(
    spark, odd_dir, tmp_path
):
    outcomes_df = estimates.ingest_responses(
        read_table(spark, odd_dir, "emission_events")
    )
    estimates.write_outcomes(outcomes_df, str(tmp_path / "out"))
    rejected_df = spark.read.parquet(str(tmp_path / "out/outcome=rejected"))
    statuses_df = rejected_df.select("event_id", "status")
    expected_statuses = ["failed", "failed", "malformed", "malformed", "no_name"]
    assert_same_rows(statuses_df, enumerate(expected_statuses, 10))
    assert spark.read.parquet(str(tmp_path / "out/outcome=accepted")).count() == 4


@pytest.mark.parametrize("seed", [0, 1])
def test_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path, seed):
    shuffled_events = random.Random(seed).sample(EVENTS, len(EVENTS))
    table = records.RecordTable(spark, str(tmp_path))
    for batch in (shuffled_events[:10], shuffled_events[10:], EVENTS[:3]):
        table.merge(
            records.changes(
                create_local_table(spark, batch, SCHEMAS["emission_events"])
            )
        )
    assert_matches_sql(table.records(), sql.CURRENT_RECORDS, odd_dir)
    responses_df = table.fetch(
        create_local_table(spark, [("ann",), ("bob",), (None,)], "customer_name string")
    )
    expected = [("ann", 404, None), ("bob", 200, 9), (None, 404, None)]
    assert_same_rows(
        responses_df.select("customer_name", "status_code", "stored_event_id"), expected
    )


def test_submit_is_idempotent(spark, odd_dir, tmp_path):
    events_df = read_table(spark, odd_dir, "emission_events")
    table = records.RecordTable(spark, str(tmp_path / "records"))
    table.merge(records.changes(events_df))
    for attempt in ("first", "second"):
        table.submit(
            events_df, queries.vehicle_catalog(spark, odd_dir), str(tmp_path / attempt)
        )
        assert_matches_sql(table.records(), sql.RECORDS_AFTER_FORMS, odd_dir)


def test_large_emission_factors_yield_exact_estimates_or_are_rejected(spark, tmp_path):
    cases = [
        (2e9, "1"),
        (1e9 + 0.5, "1"),
        (1e15, "0.000001"),
        (5e24, "0.000001"),
        (1e19, "1"),
    ]
    cases += [(1e300, "0"), (1e300, "999999999")]
    models = [(str(n), model(str(n), 1, factor)) for n, (factor, _) in enumerate(cases)]
    request_events = [
        request(n, "cy", "A", str(n), "1", miles, "mi")
        for n, (_, miles) in enumerate(cases)
    ]
    input_dir = write_tables(
        tmp_path,
        vehicle_catalog=[
            CATALOG[0],
            ("vehicle_makes/a/vehicle_models", make_listing_json(*models)),
        ],
        emission_events=request_events,
    )
    expected_grams = [2 * 10**9, 10**9 + 1, 10**9, 5 * 10**18, None, 0, None]
    estimates_df = queries.journey_estimates(spark, input_dir, str(tmp_path))
    assert_same_rows(
        estimates_df.select("event_id", "status", "carbon_g"),
        [
            (n, "out_of_range" if g is None else "ok", g)
            for n, g in enumerate(expected_grams)
        ],
    )
    assert (tmp_path / "estimates/outcome=rejected").is_dir()


def test_response_attributes_are_parsed_with_strict_types(spark):
    events = [
        store(
            1,
            "a",
            vehicle_make={"x": 1},
            vehicle_model=[1],
            estimated_at="20240301T120000Z",
        ),
        store(
            2,
            "a",
            vehicle_make="{}",
            vehicle_model="[1]",
            estimated_at="20240301T1330+0130",
        ),
        store(
            3,
            "a",
            vehicle_make="A",
            carbon_kg="1e999",
            estimated_at="2024-03-01T07:00:00,0-05",
        ),
    ]
    parsed_df = estimates.ingest_responses(
        create_local_table(spark, events, SCHEMAS["emission_events"])
    )
    assert_same_rows(
        parsed_df.select(
            "event_id", "vehicle_make", "vehicle_model", "carbon_kg", "estimated_at"
        ),
        [
            (1, None, None, None, NOON),
            (2, "{}", "[1]", None, NOON),
            (3, "A", None, None, NOON),
        ],
    )


def test_deletes_apply_before_fetches_and_survive_replay(spark, tmp_path):
    def make_names_df(*names):
        return create_local_table(
            spark, [(name,) for name in names], "customer_name string"
        )

    store_events = [
        store(1, "ann", carbon_g=1),
        store(2, "bob", carbon_g=2),
        store(3, "cy", carbon_g=3),
    ]
    changes_df = records.changes(
        create_local_table(spark, store_events, SCHEMAS["emission_events"])
    )
    table = records.RecordTable(spark, str(tmp_path))
    table.merge(changes_df)
    responses_df = table.delete_and_fetch(
        make_names_df("ann", "ann", "Bob", None), make_names_df("ann", "bob", "")
    )
    assert_same_rows(
        responses_df.select(*responses_df.columns[:5], "carbon_g"),
        [
            ("delete", "ann", True, 200, None, None),
            ("delete", "Bob", False, 404, None, None),
            ("fetch", "ann", False, 404, None, None),
            ("fetch", "bob", True, 200, 2, 2),
            ("fetch", "", False, 404, None, None),
        ],
    )
    table.merge(changes_df)
    assert_same_rows(table.delete(make_names_df("ann")), [("ann", False, 404)])
    assert_same_rows(table.records().select("customer_name"), [("bob",), ("cy",)])
