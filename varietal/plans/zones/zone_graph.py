"""Build and analyze the zone graph."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, coalesce, col, lit, when

from varietal.operators.graph import Graph, endpoints_match, pagerank
from varietal.plans.trips.enrichment import clean_zones, read_trip_csv, read_zone_csv

log = logging.getLogger(__name__)

AREA_COLUMNS = ("borough", "service_zone")


def build_graph(trips: DataFrame, zones: DataFrame) -> Graph:
    """Build a graph with one vertex per zone and one pickup-to-dropoff edge per raw trip."""
    edges = trips.select("pickup_location", "dropoff_location").toDF("src", "dst")
    return Graph(clean_zones(zones), edges)


def read_graph(spark: SparkSession, trips_csv: str, zones_csv: str) -> Graph:
    """Build the zone graph from the raw trip and zone CSV files."""
    return build_graph(read_trip_csv(spark, trips_csv), read_zone_csv(spark, zones_csv))


def summarize(graph: Graph) -> DataFrame:
    """Return one row of vertex, edge, dangling edge, self-loop and same-area edge counts."""

    def count_edges(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("weight"))), lit(0))

    is_dangling = col("src_id").isNull() | col("dst_id").isNull()
    triplets = graph.collapsed().triplets("left")
    counts = triplets.agg(
        count_edges(lit(True)).alias("edge_count"),
        count_edges(is_dangling).alias("dangling_edges"),
        count_edges(endpoints_match(["id"])).alias("self_loops"),
        count_edges(endpoints_match(AREA_COLUMNS)).alias("same_area_edges"),
    )
    return counts.select(
        graph.vertices.agg(F.count("*")).scalar().alias("vertex_count"), "*"
    )


def same_area_edges(graph: Graph) -> DataFrame:
    """Return the edges whose endpoints share a borough and service zone, and log their count."""
    matching = graph.triplets().filter(endpoints_match(AREA_COLUMNS))
    # Count on the collapsed graph so that the full edge table is joined only once.
    count = summarize(graph).first().same_area_edges
    log.info("%d edges stay within one borough and service zone", count)
    return matching.select(
        "src_id", "dst_id", *[col(f"src_{c}").alias(c) for c in AREA_COLUMNS]
    )


def rank_zones(
    graph: Graph, reset_probability: float = 0.17, tolerance: float = 0.01
) -> DataFrame:
    """Compute each zone's PageRank and flag the top five."""
    ranks = pagerank(graph, reset_probability, tolerance)
    # Round so that ranks differing only by floating-point summation order are treated as ties.
    order_by = [F.round("pagerank", 12).desc(), asc_nulls_last("id")]
    top_zones = (
        ranks.orderBy(*order_by).limit(5).selectExpr("id AS leader", "true AS top_five")
    )
    flagged = ranks.join(
        broadcast(top_zones), col("id").eqNullSafe(col("leader")), "left"
    )
    return flagged.selectExpr(
        "id AS location_id", "pagerank", "top_five IS NOT NULL AS top_five"
    )
