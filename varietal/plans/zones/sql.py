"""DuckDB SQL versions of the zone graph queries, run against views named after the input tables."""

from varietal.plans.trips.sql import ENRICHED_TRIPS

TRIPLETS = f"""
SELECT pickup_location AS src_id, pickup_borough AS src_borough, pickup_zone AS src_zone,
       pickup_service_zone AS src_service_zone, dropoff_location AS dst_id,
       dropoff_borough AS dst_borough, dropoff_zone AS dst_zone,
       dropoff_service_zone AS dst_service_zone
FROM ({ENRICHED_TRIPS})
"""

SAME_AREA_TRIPS = f"""
SELECT src_id, dst_id, src_borough AS borough, src_service_zone AS service_zone
FROM ({TRIPLETS}) WHERE src_borough = dst_borough AND src_service_zone = dst_service_zone
"""

GRAPH_SUMMARY = f"""
SELECT (SELECT count(*) FROM taxi_zones) AS vertex_count,
       (SELECT count(*) FROM ride_trips) AS edge_count,
       (SELECT count(*) FROM ride_trips) - count(*) AS dangling_edges,
       count(*) FILTER (src_id = dst_id) AS self_loops,
       (SELECT count(*) FROM ({SAME_AREA_TRIPS})) AS same_area_edges
FROM ({TRIPLETS})
"""
