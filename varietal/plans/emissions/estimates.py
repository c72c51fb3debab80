"""Build emission records from submitted forms or remote estimator responses.

Both paths produce one row per event, with a ``status`` and the record fields, which are null
unless the status is 'ok'. Events delivered more than once are deduplicated.
"""

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from varietal.functions import parsing
from varietal.operators.joins import materialize_lookup, deduplicate_keep_first
from varietal.sources.folders import materialize

RECORD_FIELDS = {
    "vehicle_make": "string",
    "vehicle_model": "string",
    "vehicle_model_id": "string",
    "vehicle_year": "int",
    "distance_value": "double",
    "distance_unit": "string",
    "estimated_at": "timestamp",
    "carbon_g": "bigint",
    "carbon_kg": "double",
    "carbon_lb": "double",
    "carbon_mt": "double",
}
STATUS_OK = "ok"

# Unit conversions.
KM_PER_MILE = Decimal("1.609344")
POUNDS_PER_KG = Decimal("2.20462")

# An emission factor has at most 17 digits; using the first type that fits keeps the product exact.
_FACTOR_TYPES = ("decimal(21,12)", "decimal(21,7)", "decimal(21,2)", "decimal(26,0)")
_MAX_GRAMS = 2.0**63 * (1 - 1e-12)

# Parse attributes as strings and cast later, so one malformed value doesn't affect the others.
_ATTRIBUTES_SCHEMA = ", ".join(f"{name}: string" for name in RECORD_FIELDS)
_RESPONSE_SCHEMA = f"struct<data: struct<attributes: struct<{_ATTRIBUTES_SCHEMA}>>>"


def resolve_requests(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Validate each form and join it to the first matching make and model in the catalog.

    The status is 'bad_form', 'unknown_make', 'unknown_model' or 'ok'.
    """
    materialized_catalog_df = materialize(catalog_df, "vehicle-catalog")
    makes_df = materialized_catalog_df.selectExpr(
        "make_name AS vehicle_make", "make_id", "make_pos"
    )
    models_df = materialized_catalog_df.selectExpr(
        "make_id",
        "model_name AS vehicle_model",
        "model_year AS vehicle_year",
        "model_id",
        "grams_per_mile",
        "model_pos",
    )
    resolved_df = _parse_forms(events_df)
    for entries_df, join_keys, order_col in (
        (makes_df, ["vehicle_make"], "make_pos"),
        (models_df, ["make_id", "vehicle_model", "vehicle_year"], "model_pos"),
    ):
        lookup_df = materialize_lookup(
            deduplicate_keep_first(entries_df, join_keys, order_col)
        )
        resolved_df = resolved_df.join(lookup_df, join_keys, "left")
    status = (
        when(col("vehicle_make").isNull(), "bad_form")
        .when(col("make_id").isNull(), "unknown_make")
        .when(col("model_id").isNull(), "unknown_model")
        .otherwise(STATUS_OK)
    )
    return resolved_df.withColumn("status", status)


def build_estimator_requests(resolved_df: DataFrame) -> DataFrame:
    """Build the remote estimator's JSON request ``payload`` for each resolved form."""
    request = struct(
        lit("vehicle").alias("type"),
        "distance_unit",
        col("distance_value").cast("double").alias("distance_value"),
        col("model_id").alias("vehicle_model_id"),
    )
    payload = when(col("status") == STATUS_OK, to_json(request)).alias("payload")
    return resolved_df.select(
        "event_id", "customer_name", "status", "make_id", "model_id", payload
    )


def estimate_emissions(resolved_df: DataFrame) -> DataFrame:
    """Estimate emissions for each resolved journey from its model's emission factor.

    All arithmetic is decimal, and each unit is derived from an already rounded value. A journey is
    rejected as 'no_factor' if the factor is missing, or 'out_of_range' if grams overflow a bigint.
    """
    distance = col("distance_value")
    factor = col("grams_per_mile")
    units_per_mile = when(col("distance_unit") == "km", KM_PER_MILE).otherwise(
        Decimal(1)
    )
    rounding_offset = (
        when(factor < 0, Decimal("-0.5")).otherwise(Decimal("0.5")) * units_per_mile
    )
    # Use integer division to round the exact quotient; '/' would round it to six decimals first.
    grams_candidates = (
        call_function(
            "div",
            distance * factor.try_cast(data_type) + rounding_offset,
            units_per_mile,
        )
        for data_type in _FACTOR_TYPES
    )
    is_in_range = F.abs(distance * factor / units_per_mile) < _MAX_GRAMS
    grams = when(distance == 0, 0).when(is_in_range, coalesce(*grams_candidates))
    kilograms = F.round(col("carbon_g") * Decimal("0.001"), 2)
    status = (
        when(col("status") != STATUS_OK, col("status"))
        .when(factor.isNull(), "no_factor")
        .when(col("carbon_g").isNull(), "out_of_range")
        .otherwise(STATUS_OK)
    )
    return _build_outcomes(
        resolved_df.withColumn("carbon_g", grams),
        status,
        {name: col(name) for name in RECORD_FIELDS}
        | {
            "vehicle_model_id": col("model_id"),
            "estimated_at": col("received_at"),
            "carbon_kg": kilograms,
            "carbon_lb": F.round(kilograms * POUNDS_PER_KG, 2),
            "carbon_mt": F.round(kilograms * Decimal("0.001"), 2),
        },
    )


def ingest_responses(events_df: DataFrame) -> DataFrame:
    """Flatten and deduplicate responses. The status is 'failed', 'malformed', 'no_name' or 'ok'."""
    return parse_responses(events_df).distinct()


def parse_responses(events_df: DataFrame) -> DataFrame:
    """Like ``ingest_responses``, but skip the shuffle for callers that tolerate duplicate rows."""
    attributes = col("attributes")
    parsed_attributes = parsing.parse_strict_json(col("response"), _RESPONSE_SCHEMA)[
        "data"
    ]["attributes"]
    # The explode blocks predicate pushdown, so filtering on status doesn't parse the JSON twice.
    responses_df = events_df.filter("op = 'store'").withColumn(
        "attributes", explode(array(parsed_attributes))
    )
    status = (
        when(col("http_status").isNull() | (col("http_status") >= 400), "failed")
        .when(attributes.isNull(), "malformed")
        .when(~parsing.is_non_empty(col("customer_name")), "no_name")
        .otherwise(STATUS_OK)
    )
    fields = {
        name: _cast_attribute(name, data_type)
        for name, data_type in RECORD_FIELDS.items()
    }
    return _build_outcomes(responses_df, status, fields)


def write_outcomes(outcomes_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``outcome=accepted`` and ``outcome=rejected`` partitions in one pass and read both back."""
    outcome = when(col("status") == STATUS_OK, "accepted").otherwise("rejected")
    output_df = outcomes_df.withColumn("outcome", outcome)
    output_df.write.parquet(output_dir, partitionBy="outcome")
    return (
        outcomes_df.sparkSession.read.schema(output_df.schema)
        .parquet(output_dir)
        .drop("outcome")
    )


def _parse_forms(events_df: DataFrame) -> DataFrame:
    """Deduplicate requests and cast their form fields, which are all null for an invalid form."""
    form = col("form")
    is_valid = (
        parsing.is_non_empty(col("customer_name"))
        & parsing.is_non_empty(form["vehicle_make"])
        & parsing.is_non_empty(form["vehicle_model"])
        & parsing.matches(form["vehicle_year"], "[0-9]{1,4}")
        & parsing.matches(form["distance_value"], r"[0-9]{1,9}(?:\.[0-9]{1,6})?")
        & form["distance_unit"].isin("km", "mi")
    )
    event_cols = ["event_id", "customer_name", "received_at"]
    return (
        events_df.filter(col("op") == "request")
        .select(*event_cols, when(is_valid, form).alias("form"))
        .distinct()
        .select(*event_cols, "form.*")
        .withColumns(
            {
                "vehicle_year": col("vehicle_year").try_cast("int"),
                "distance_value": col("distance_value").try_cast("decimal(15,6)"),
            }
        )
    )


def _cast_attribute(name: str, data_type: str) -> Column:
    """Cast a field of ``attributes`` to ``data_type``, returning null if it isn't valid for that type."""
    raw_value = col("attributes")[name]
    if data_type in ("int", "bigint"):
        return parsing.parse_integer(raw_value, data_type)
    if data_type == "double":
        return when(
            F.abs(parsing.number(raw_value)) < math.inf, parsing.number(raw_value)
        )
    if data_type == "timestamp":
        return parsing.iso_instant(raw_value)
    # Objects and arrays arrive as JSON text, so check the variant type of values that look like one.
    variant_value = try_variant_get(
        try_parse_json("response"), f"$.data.attributes.{name}", "variant"
    )
    return when(
        ~raw_value.rlike(r"\A[\[{]") | (schema_of_variant(variant_value) == "STRING"),
        raw_value,
    )


def _build_outcomes(
    df: DataFrame, status: Column, fields: Mapping[str, Column]
) -> DataFrame:
    is_accepted = col("status") == STATUS_OK
    record_cols = [
        when(is_accepted, fields[name]).cast(data_type).alias(name)
        for name, data_type in RECORD_FIELDS.items()
    ]
    return df.withColumn("status", status).select(
        "event_id", "customer_name", "status", *record_cols
    )
