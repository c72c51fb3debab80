"""Knowledge graph query entry points that read from a directory of Parquet tables.

Queries that write files put them under ``output``, which defaults to a new working directory.
"""

from pyspark.sql import DataFrame, SparkSession

from varietal.operators.triples import filter_named_graphs
from varietal.plans.ontology import (
    closure,
    identity,
    inference,
    mapping,
    populate,
    reports,
    rules,
    validation,
)
from varietal.plans.ontology.axioms import Axioms
from varietal.plans.ontology.populate import AXIOMS, COMPANIES, ENCYCLOPEDIA, FACT_BASE
from varietal.sources.folders import (
    materialize,
    resolve_output_folder,
    save_result_and_clean_up,
)
from varietal.sources.ontology_files import write_ontology
from varietal.sources.rdf_xml import read_rdf_xml, write_rdf_xml
from varietal.sources.tables import read_table


def mapped_coffeehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the encyclopedia's coffeehouses to ontology triples."""
    return mapping.map_coffeehouses(_graph(spark, data_dir, ENCYCLOPEDIA))


def mapped_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the fact base's breweries to ontology triples, with IRIs minted from their labels."""
    return mapping.map_breweries(_graph(spark, data_dir, FACT_BASE))


def populated_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge both sources with the stored graph and axioms, save as RDF/XML and read it back."""
    return populate.populate(
        _load_quads(spark, data_dir), resolve_output_folder(spark, output, "ontology")
    )


def report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Populate and save the graph, write the three company reports, and return the row counts."""
    output_dir = resolve_output_folder(spark, output, "ontology")
    return populate.populate_and_report(_load_quads(spark, data_dir), output_dir)


def rdf_xml_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the company graph as RDF/XML files and read it back."""
    output_dir = resolve_output_folder(spark, output, "rdf-xml")
    write_rdf_xml(_graph(spark, data_dir), output_dir)
    return read_rdf_xml(spark, output_dir)


def ontology_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the axioms and the company graph as OWL files and import them into a new table."""
    owl_dir, import_dir = (
        resolve_output_folder(spark, output, name) for name in ("owl", "imported")
    )
    write_ontology(_graph(spark, data_dir, AXIOMS), _graph(spark, data_dir), owl_dir)
    return populate.import_ontology(spark, owl_dir, import_dir)


def coffeehouse_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source coffeehouses as flat rows, with their optional founders and cities."""
    return reports.match_coffeehouses(_graph(spark, data_dir, ENCYCLOPEDIA))


def coffeehouses_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coffeehouse names by revenue, with rank 1 for the highest."""
    return reports.coffeehouses_by_revenue(_graph(spark, data_dir))


def multi_listed_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brewery names with more than one stock exchange listing."""
    return reports.multi_listed_breweries(_graph(spark, data_dir))


def established_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies founded before 2003 with at least 100 employees."""
    return reports.established_employers(_graph(spark, data_dir))


def same_as_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a canonical IRI to each connected component of owl:sameAs links."""
    return identity.find_same_as_components(_graph(spark, data_dir))


def canonical_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company graph with each entity resolved to its canonical IRI."""
    return identity.canonicalize_graph(_graph(spark, data_dir))


def supertypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's asserted classes and all their superclasses."""
    graph, axioms = _load_ontology(spark, data_dir)
    return inference.with_supertypes(inference.get_stated_types(graph), axioms)


def missing_reverse_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reverse links implied by inverse and symmetric properties but missing from the graph."""
    return inference.find_missing_reverse_links(*_load_ontology(spark, data_dir))


def domain_range_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer entity classes from property domains and ranges."""
    return inference.infer_domain_range_types(*_load_ontology(spark, data_dir))


def functional_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects with multiple values for a functional property."""
    return validation.find_functional_violations(*_load_ontology(spark, data_dir))


def irreflexive_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities linked to themselves by an irreflexive property."""
    return validation.find_irreflexive_violations(*_load_ontology(spark, data_dir))


def domain_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triples that violate their property's domain, range or datatype."""
    return validation.find_domain_range_violations(*_load_ontology(spark, data_dir))


def coffeehouse_rule_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify coffeehouses as high-revenue, large or chains."""
    return rules.infer_classes_by_rule(
        *_load_ontology(spark, data_dir), rules.COFFEEHOUSE_RULES
    )


def brewery_rule_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify breweries by age, size, listing and ownership."""
    return rules.infer_classes_by_rule(
        *_load_ontology(spark, data_dir), rules.BREWERY_RULES
    )


def shared_value_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of companies that share a product, country, city or parent."""
    return rules.infer_groups_by_rule(
        *_load_ontology(spark, data_dir), rules.PAIR_RULES
    )


def competitor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of companies in the same industry that offer the same product."""
    return rules.infer_pairs_by_rule(
        *_load_ontology(spark, data_dir), rules.COMPETITOR_RULES
    )


def shared_country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of breweries headquartered in the same country."""
    return rules.infer_pairs_by_rule(
        *_load_ontology(spark, data_dir), rules.SHARED_COUNTRY_RULES
    )


def shared_city_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of companies, from either industry, headquartered in the same city."""
    return rules.infer_pairs_by_rule(
        *_load_ontology(spark, data_dir), rules.SHARED_CITY_RULES
    )


def sibling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of companies with the same parent."""
    return rules.infer_pairs_by_rule(
        *_load_ontology(spark, data_dir), rules.SIBLING_RULES
    )


def defined_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the members of classes defined by an owl:someValuesFrom restriction."""
    return closure.infer_defined_classes(*_load_ontology(spark, data_dir))


def materialized_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the canonical company graph with all inferred triples."""
    graph, axioms = _load_ontology(spark, data_dir)
    return save_result_and_clean_up(
        spark,
        lambda: closure.materialized_graph(identity.canonicalize_graph(graph), axioms),
        resolve_output_folder(spark, output, "materialized-graph"),
    )


def inferred_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the populated, canonical graph with all inferences except pair-rule links."""
    return save_result_and_clean_up(
        spark,
        lambda: closure.inferred_graph(*_load_populated_ontology(spark, data_dir)),
        resolve_output_folder(spark, output, "inferred-graph"),
    )


def populated_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each entity's classes after merging both sources and canonicalizing IRIs."""
    return save_result_and_clean_up(
        spark,
        lambda: closure.infer_all_classes(*_load_populated_ontology(spark, data_dir)),
        resolve_output_folder(spark, output, "classes"),
    )


def _load_populated_ontology(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Axioms]:
    graph, axioms = _load_ontology(spark, data_dir)
    mapped_triples = materialize(
        populate.map_sources(_load_quads(spark, data_dir)), "mapped"
    )
    return identity.canonicalize_graph(graph.unionByName(mapped_triples)), axioms


def _load_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kg_triples")


def _graph(
    spark: SparkSession, data_dir: str, graph_name: str = COMPANIES
) -> DataFrame:
    return filter_named_graphs(_load_quads(spark, data_dir), graph_name)


def _load_ontology(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Axioms]:
    return _graph(spark, data_dir), Axioms.load(_graph(spark, data_dir, AXIOMS))
