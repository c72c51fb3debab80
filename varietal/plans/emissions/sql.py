"""DuckDB SQL equivalents of the emission queries, run against views named after the input tables."""

from varietal.plans.emissions.estimates import RECORD_FIELDS

_RECORD_COLUMNS = ", ".join(RECORD_FIELDS)

VEHICLE_CATALOG = """
WITH entries AS (
    SELECT endpoint, (generate_subscripts(list, 1) - 1)::INT AS pos, unnest(list) AS entry
    FROM (SELECT endpoint, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS list
          FROM vehicle_catalog)),
makes AS (
    SELECT pos AS make_pos, entry ->> '$.data.id' AS make_id,
           entry ->> '$.data.attributes.name' AS make_name
    FROM entries WHERE endpoint = 'vehicle_makes')
SELECT makes.*, pos AS model_pos, entry ->> '$.data.id' AS model_id,
       entry ->> '$.data.attributes.name' AS model_name,
       try_cast(entry ->> '$.data.attributes.year' AS INT) AS model_year,
       try_cast(entry ->> '$.data.attributes.grams_per_mile' AS DOUBLE) AS grams_per_mile
FROM makes LEFT JOIN entries ON endpoint = 'vehicle_makes/' || make_id || '/vehicle_models'
"""

_RESOLVED_CTE = rf"""
WITH listed AS ({VEHICLE_CATALOG}),
forms AS (
    SELECT DISTINCT event_id, customer_name, received_at, form.*,
           coalesce(customer_name <> '' AND form.vehicle_make <> '' AND form.vehicle_model <> ''
               AND regexp_full_match(form.vehicle_year, '[0-9]{{1,4}}')
               AND regexp_full_match(form.distance_value, '[0-9]{{1,9}}(\.[0-9]{{1,6}})?')
               AND form.distance_unit IN ('km', 'mi'), false) AS valid
    FROM emission_events WHERE op = 'request'),
makes AS (SELECT make_name, first(make_id ORDER BY make_pos) AS make_id FROM listed GROUP BY ALL),
models AS (
    SELECT DISTINCT ON (make_id, model_name, model_year) * FROM listed ORDER BY model_pos),
resolved AS (
    SELECT forms.*, makes.make_id, model_id, grams_per_mile,
           CASE WHEN NOT valid THEN 'bad_form' WHEN makes.make_id IS NULL THEN 'unknown_make'
                WHEN model_id IS NULL THEN 'unknown_model' ELSE 'ok' END AS status
    FROM forms
    LEFT JOIN makes ON valid AND makes.make_name = vehicle_make
    LEFT JOIN models ON models.make_id = makes.make_id AND model_name = vehicle_model
                        AND model_year = try_cast(vehicle_year AS INT))
"""

RESOLVED_VEHICLES = f"""{_RESOLVED_CTE}
SELECT event_id, customer_name, status, make_id, model_id FROM resolved
"""

JOURNEY_ESTIMATES = f"""{_RESOLVED_CTE},
journeys AS (
    SELECT event_id, vehicle_make, vehicle_model, model_id AS vehicle_model_id,
           try_cast(vehicle_year AS INT) AS vehicle_year,
           try_cast(distance_value AS DOUBLE) AS distance_value, distance_unit,
           received_at AS estimated_at,
           (try_cast(distance_value AS DECIMAL(30,6)) * 1000000)::HUGEINT
               * (grams_per_mile * 1000000)::HUGEINT AS numerator,
           if(distance_unit = 'km', 1609344, 1000000)::HUGEINT * 1000000 AS denominator,
           ((2 * numerator + denominator) // (2 * denominator))::BIGINT AS carbon_g,
           (carbon_g + 5) // 10 AS hundredths, hundredths / 100 AS carbon_kg,
           ((hundredths * 220462 + 50000) // 100000) / 100 AS carbon_lb,
           ((hundredths + 500) // 1000) / 100 AS carbon_mt
    FROM resolved WHERE status = 'ok' AND grams_per_mile IS NOT NULL)
SELECT event_id, customer_name, status, {_RECORD_COLUMNS}
FROM (SELECT event_id, customer_name,
             if(status = 'ok' AND grams_per_mile IS NULL, 'no_factor', status) AS status
      FROM resolved)
LEFT JOIN journeys USING (event_id)
"""

_TYPED_ATTRIBUTES = ", ".join(
    f"try_cast(if(status = 'ok', attributes ->> '{name}', NULL) "
    f"AS {data_type.replace('timestamp', 'timestamptz')}) AS {name}"
    for name, data_type in RECORD_FIELDS.items()
)

INGESTED_RESPONSES = f"""
SELECT event_id, customer_name,
       CASE WHEN coalesce(http_status >= 400, true) THEN 'failed'
            WHEN json_type(attributes) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(customer_name, '') = '' THEN 'no_name' ELSE 'ok' END AS status,
       {_TYPED_ATTRIBUTES}
FROM (SELECT DISTINCT event_id, customer_name, http_status,
             CASE WHEN json_valid(response)
                  THEN json_extract(response, '$.data.attributes') END AS attributes
      FROM emission_events WHERE op = 'store')
"""

_CHANGES = f"""
SELECT * FROM ({INGESTED_RESPONSES}) WHERE status = 'ok'
UNION ALL BY NAME
SELECT DISTINCT event_id, customer_name FROM emission_events WHERE op = 'delete'
"""


def _latest_records_sql(changes_sql: str) -> str:
    return f"""
SELECT customer_name, event_id, {_RECORD_COLUMNS} FROM ({changes_sql})
QUALIFY event_id = max(event_id) OVER (PARTITION BY customer_name) AND status = 'ok'
"""


def _responses_sql(op: str) -> str:
    return f"""
SELECT calls.event_id, calls.customer_name, status IS NOT NULL AS found,
       if(found, 200, 404) AS status_code, if(found, changes.event_id, NULL) AS stored_event_id,
       {_RECORD_COLUMNS}
FROM (SELECT DISTINCT event_id, customer_name FROM emission_events WHERE op = '{op}') AS calls
ASOF LEFT JOIN ({_CHANGES}) AS changes
    ON calls.customer_name = changes.customer_name AND calls.event_id > changes.event_id
"""


CURRENT_RECORDS = _latest_records_sql(_CHANGES)

RECORDS_AFTER_FORMS = _latest_records_sql(
    f"{_CHANGES} UNION ALL BY NAME SELECT * FROM ({JOURNEY_ESTIMATES}) WHERE status = 'ok'"
)

FETCH_ANSWERS = _responses_sql("fetch")

DELETE_ANSWERS = f"""
SELECT event_id, customer_name, found AS removed, status_code FROM ({_responses_sql("delete")})
"""

CARBON_TOTALS = f"""
WITH records AS ({CURRENT_RECORDS}),
totals AS (
    SELECT dimension, coalesce(name, 'Unknown') AS group_name,
           sum(coalesce(carbon_g, 0))::BIGINT AS carbon_g,
           sum(coalesce(carbon_kg, 0)) AS carbon_kg, sum(coalesce(carbon_mt, 0)) AS carbon_mt
    FROM (SELECT 'make' AS dimension, vehicle_make AS name, * FROM records
          UNION ALL SELECT 'model', vehicle_model, * FROM records)
    GROUP BY ALL)
SELECT *, carbon_g / nullif(sum(carbon_g) OVER whole, 0) AS share_g,
       carbon_kg / nullif(sum(carbon_kg) OVER whole, 0) AS share_kg,
       carbon_mt / nullif(sum(carbon_mt) OVER whole, 0) AS share_mt
FROM totals WINDOW whole AS (PARTITION BY dimension)
"""
