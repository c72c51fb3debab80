"""Zone graph queries over a folder of Parquet tables.

Queries that are given the same ``graph`` folder reuse the graph: the first query builds and saves
it there, and later queries load it.
"""

from pyspark.sql import DataFrame, SparkSession

from varietal.operators.graph import Graph
from varietal.plans.zones import zone_graph
from varietal.sources.folders import is_committed
from varietal.sources.tables import read_table


def graph_summary(
    spark: SparkSession, data_dir: str, graph: str | None = None
) -> DataFrame:
    """Count the vertices, edges, dangling edges, self-loops and same-area edges."""
    return zone_graph.summarize(_graph(spark, data_dir, graph))


def triplets(spark: SparkSession, data_dir: str, graph: str | None = None) -> DataFrame:
    """Return each edge joined with the attributes of its source and destination zones."""
    return _graph(spark, data_dir, graph).triplets().drop("src", "dst")


def same_area_trips(
    spark: SparkSession, data_dir: str, graph: str | None = None
) -> DataFrame:
    """Return the trips that start and end in the same borough and service zone."""
    return zone_graph.same_area_edges(_graph(spark, data_dir, graph))


def zone_pagerank(
    spark: SparkSession, data_dir: str, graph: str | None = None
) -> DataFrame:
    """Compute each zone's PageRank over all trips and flag the top five."""
    return zone_graph.rank_zones(_graph(spark, data_dir, graph))


def _graph(spark: SparkSession, data_dir: str, folder: str | None) -> Graph:
    if folder and is_committed(spark, f"{folder}/edges"):
        return Graph.load(spark, folder)
    graph = zone_graph.build_graph(
        read_table(spark, data_dir, "ride_trips"),
        read_table(spark, data_dir, "taxi_zones"),
    )
    return graph.saved(folder) if folder else graph
