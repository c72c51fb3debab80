"""Populate the stored graph from the two source graphs or from ontology editor exports."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from varietal.functions.terms import STATEMENT_SCHEMA
from varietal.operators.concurrency import run_concurrently
from varietal.operators.triples import filter_named_graphs
from varietal.plans.ontology import reports
from varietal.plans.ontology.mapping import map_breweries, map_coffeehouses
from varietal.sources.folders import is_committed, save_table
from varietal.sources.ontology_files import read_ontology
from varietal.sources.rdf_xml import NAMESPACES, read_rdf_xml, write_rdf_xml
from varietal.sources.tables import create_local_table, read_table

log = logging.getLogger(__name__)

AXIOMS = "axioms"
COMPANIES = "company"
ENCYCLOPEDIA = "encyclopedia"
FACT_BASE = "factbase"
REPORTS = {
    "kg_coffeehouses_by_revenue": reports.coffeehouses_by_revenue,
    "kg_multi_listed_breweries": reports.multi_listed_breweries,
    "kg_established_employers": reports.established_employers,
}


def map_sources(quads: DataFrame) -> DataFrame:
    """Map the source coffeehouses and breweries to ontology triples."""
    coffeehouses = map_coffeehouses(filter_named_graphs(quads, ENCYCLOPEDIA))
    return coffeehouses.unionByName(
        map_breweries(filter_named_graphs(quads, FACT_BASE))
    )


def populate(quads: DataFrame, output_dir: str) -> DataFrame:
    """Merge both sources with the stored graph and its axioms, save the result and read it back.

    The first stage is written to ``<output_dir>/with_coffeehouses`` and the result to
    ``<output_dir>/populated`` as RDF/XML. Stages whose output is already committed are skipped.
    """
    spark = quads.sparkSession
    staging_path = f"{output_dir}/with_coffeehouses"
    result_path = f"{output_dir}/populated"
    if is_committed(spark, result_path):
        return read_rdf_xml(spark, result_path)
    if not is_committed(spark, staging_path):
        coffeehouses = map_coffeehouses(filter_named_graphs(quads, ENCYCLOPEDIA))
        merged = (
            filter_named_graphs(quads, AXIOMS, COMPANIES)
            .unionByName(coffeehouses)
            .distinct()
        )
        merged.write.parquet(staging_path, mode="overwrite")
    breweries = map_breweries(filter_named_graphs(quads, FACT_BASE))
    graph = (
        spark.read.schema(STATEMENT_SCHEMA).parquet(staging_path).unionByName(breweries)
    )
    write_rdf_xml(graph, result_path, mode="overwrite")
    return read_rdf_xml(spark, result_path)


def populate_and_report(quads: DataFrame, output_dir: str) -> DataFrame:
    """Run `populate`, then write each of ``REPORTS`` on the saved graph to ``<output_dir>/<name>``.

    Returns ``(job_name, row_count, output_path)`` for the graph and for each report.
    """
    graph = populate(quads, output_dir)

    def write_report(name: str) -> tuple[str, int, str]:
        path = f"{output_dir}/{name}"
        return (
            name,
            save_table(REPORTS[name](graph), path, mode="overwrite").count(),
            path,
        )

    graph_summary = ("kg_populate", graph.count(), f"{output_dir}/populated")
    summary_rows = [
        graph_summary,
        *run_concurrently(quads.sparkSession, write_report, list(REPORTS)),
    ]
    schema = "job_name string, row_count bigint, output_path string"
    return create_local_table(quads.sparkSession, summary_rows, schema)


def import_ontology(
    spark: SparkSession,
    path: str,
    data_dir: str,
    graph_name: str = COMPANIES,
    namespaces: Mapping[str, str] = NAMESPACES,
) -> DataFrame:
    """Append RDF/XML files to the ``kg_triples`` table in ``data_dir`` and return that table.

    Class and property definitions go to the axioms graph, and everything else to ``graph_name``.
    Logs the table's total triple count and the number of skipped elements of each type.
    """
    axioms, facts, skipped_counts = read_ontology(spark, path, namespaces)
    axiom_quads, fact_quads = (
        graph.select(lit(name).alias("graph_name"), "*")
        for name, graph in ((AXIOMS, axioms), (graph_name, facts))
    )
    axiom_quads.union(fact_quads).write.parquet(
        f"{data_dir}/kg_triples.parquet", mode="append"
    )
    quads = read_table(spark, data_dir, "kg_triples")
    log.info("%s now holds %d statements", data_dir, quads.count())
    for element, count in skipped_counts.toLocalIterator():
        log.warning("Skipped %d of %s", count, element)
    return quads
