"""Tests for knowledge graph mapping, querying, inference and validation."""

from collections import defaultdict
from itertools import permutations
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    to_tuples,
    run_sql,
    write_tables,
)
from varietal.functions.terms import has_property
from varietal.operators.triples import match_subjects
from varietal.plans.ontology import queries, sql
from varietal.plans.ontology.populate import import_ontology
from varietal.sources.tables import SCHEMAS, create_local_table


def parse_quads(graph_name, text):
    """Parse one triple per line into kg_triples rows for the given graph.

    Quoted objects are literals and may carry an '@' language tag.
    """
    rows = []
    for line in text.strip().splitlines():
        subject, predicate, obj = line.split(maxsplit=2)
        lexical, _, language = obj.partition("@")
        kind = "literal" if obj.startswith('"') else "iri"
        rows.append(
            (graph_name, subject, predicate, kind, lexical.strip('"'), "", language)
        )
    return rows


# Synthetic company data.
COMPANIES = parse_quads(
    "company",
    """
    di:a rdf:type di:brewery
    di:a rdf:type di:brewery
    di:a rdf:type di:Coffeehouse
    di:a di:companyName "A"@en
    di:a di:companyName "A"@de
    di:a di:foundingYear "1935"
    di:a di:foundingYear "2003"
    di:a di:numberOfEmployees "100"
    di:a di:numberOfEmployees "+100"
    di:a di:homePageURL https://a.example/
    di:a di:revenue "1E7"
    di:a di:revenue "NaN"
    di:a di:stockExchange "X"
    di:a di:hasHeadquartersInCountry di:north
    di:a di:hasHeadquartersInCountry di:south
    di:a di:hasHeadquartersInCity di:town
    di:a di:offersProduct "ale"
    di:a di:competesWith di:a
    di:a di:hasSiblingCompany "di:a"
    di:a di:hasParentCompany di:owner
    di:b rdf:type di:retroBrewery
    di:b rdf:type di:coffeeHouseChains
    di:b rdf:type "di:products"
    di:b di:numberOfEmployees "500"
    di:b di:numberOfLocations "100"
    di:b di:offersProduct "ale"
    di:b di:hasHeadquartersInCountry di:north
    di:b di:hasHeadquartersInCity "di:town"
    di:owner di:isParentCompanyof di:b
    di:owner di:isParentCompanyof "di:c"
    di:c rdf:type di:unheardOf
    di:c di:revenue "5"
    di:c di:numberOfEmployees "1500"
    di:c di:numberOfEmployees "7000"
    di:c di:offersProduct "ale"@en
    di:c di:hasHeadquartersInCity di:village
    di:c di:hasSharedHqCountry di:d
    di:d di:hasParentCompany di:b
    di:village owl:sameAs wd:1
    di:town owl:sameAs wd:1
    di:d owl:sameAs di:d
    di:d owl:sameAs "di:a"
    """,
)
SOURCES = (
    parse_quads(
        "encyclopedia",
        """
    dbpr:x dbpo:industry dbpr:Coffeehouse
    dbpr:x foaf:name " "
    dbpr:x foaf:name ""
    dbpr:x dbpp:founder dbpr:person
    dbpr:x dbpp:founder "Pat"
    dbpr:x dbpp:founders "Pat"
    dbpr:x dbpo:location "a town"
    dbpr:x dbpo:parentCompany "a firm"
    dbpr:x dbpo:revenue "9.1E8"@en
    dbpr:x dbpo:revenue "2 million"
    dbpr:nameless dbpo:industry dbpr:Coffeehouse
    dbpr:nameless dbpo:location dbpr:town
    dbpr:other dbpo:industry "dbpr:Coffeehouse"
    dbpr:other foaf:name "Other"
    """,
    )
    + parse_quads(
        "factbase",
        """
    wd:7 wdt:P452 wd:Q131734
    wd:7 rdfs:label "Old Mill"@en
    wd:7 rdfs:label "a"@en
    wd:7 rdfs:label "Mill"@en-gb
    wd:7 wdt:P571 "0985-01-01T00:00:00Z"
    wd:7 wdt:P571 "19th century"
    wd:7 wdt:P159 wd:1
    wd:7 wdt:P17 "wd:1"
    wd:7 wdt:P749 wd:unnamed
    wd:7 wdt:P414 wd:1
    wd:7 wdt:P856 wd:1
    wd:1 rdfs:label "Mill Town"@en
    wd:8 wdt:P452 wd:Q131734
    wd:8 wdt:P17 wd:1
    """,
    )
)
# Covers a subclass cycle, chained inferences, and rule-derived links with an inverse property.
EDGE_CASE_AXIOMS = parse_quads(
    "axioms",
    """
    di:industry rdfs:subClassOf di:firm
    di:firm rdfs:subClassOf di:industry
    di:commonHqCityCoffeeHouse rdfs:subClassOf di:brewery
    di:hasSiblingCompany rdfs:range di:Coffeehouse
    di:competesWith owl:inverseOf di:hasSubsidiary
    di:hasSubsidiary owl:inverseOf di:hasParentCompany
    rdf:type rdfs:range rdfs:Class
    """,
)


@pytest.fixture(scope="module")
def axioms(sample_dir):
    return to_tuples(run_sql(sample_dir, "FROM kg_triples WHERE graph_name = 'axioms'"))


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, axioms):
    return write_tables(
        tmp_path_factory.mktemp("graph"), kg_triples=axioms + COMPANIES + SOURCES
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


EXPECTED_SQL = {
    queries.mapped_coffeehouses: sql.MAPPED_COFFEEHOUSES,
    queries.mapped_breweries: sql.MAPPED_BREWERIES,
    queries.populated_graph: sql.POPULATED_GRAPH,
    queries.rdf_xml_round_trip: sql.COMPANY_STATEMENTS,
    queries.coffeehouse_matches: sql.COFFEEHOUSE_MATCHES,
    queries.coffeehouses_by_revenue: sql.COFFEEHOUSES_BY_REVENUE,
    queries.multi_listed_breweries: sql.MULTI_LISTED_BREWERIES,
    queries.established_employers: sql.ESTABLISHED_EMPLOYERS,
    queries.same_as_components: sql.SAME_AS_COMPONENTS,
    queries.canonical_graph: sql.CANONICAL_GRAPH,
    queries.supertypes: sql.SUPERTYPES,
    queries.missing_reverse_links: sql.MISSING_REVERSE_LINKS,
    queries.domain_range_types: sql.DOMAIN_RANGE_TYPES,
    queries.functional_violations: sql.FUNCTIONAL_VIOLATIONS,
    queries.irreflexive_violations: sql.IRREFLEXIVE_VIOLATIONS,
    queries.domain_range_violations: sql.DOMAIN_RANGE_VIOLATIONS,
    queries.coffeehouse_rule_classes: sql.COFFEEHOUSE_RULE_CLASSES,
    queries.brewery_rule_classes: sql.BREWERY_RULE_CLASSES,
    queries.competitor_pairs: sql.COMPETITOR_PAIRS,
    queries.shared_country_pairs: sql.SHARED_COUNTRY_PAIRS,
    queries.shared_city_pairs: sql.SHARED_CITY_PAIRS,
    queries.sibling_pairs: sql.SIBLING_PAIRS,
    queries.defined_classes: sql.DEFINED_CLASSES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)


def naive_closure(data_dir, with_sources=False):
    """Apply all inference rules to the canonical graph until it reaches a fixed point."""
    with connect(data_dir) as conn:
        conn.execute("CREATE TABLE stored AS FROM kg_triples")
        conn.execute("CREATE OR REPLACE VIEW kg_triples AS FROM stored")

        def replace_graph(query):
            conn.execute(f"CREATE OR REPLACE TABLE next AS {query}")
            conn.execute("DELETE FROM stored WHERE graph_name <> 'axioms'")
            conn.execute("INSERT INTO stored SELECT 'company', * FROM next")
            return set(conn.execute("FROM next").fetchall())

        def extend_graph(query):
            return replace_graph(
                f"FROM ({sql.COMPANY_STATEMENTS}) UNION FROM ({query})"
            )

        if with_sources:
            extend_graph(sql.MAPPED_SOURCES)
        initial_graph = graph = replace_graph(sql.CANONICAL_GRAPH)
        while (next_graph := extend_graph(sql.ONE_STEP_CONSEQUENCES)) != graph:
            graph = next_graph
    return [(*statement, statement not in initial_graph) for statement in graph]


def test_materialized_graph_matches_naive_closure(spark, data_dir):
    assert_same_rows(
        queries.materialized_graph(spark, data_dir), naive_closure(data_dir)
    )


@pytest.mark.parametrize("count", [4, len(EDGE_CASE_AXIOMS)])
def test_closure_with_edge_case_axioms(spark, tmp_path, axioms, count):
    input_dir = write_tables(
        tmp_path, kg_triples=axioms + EDGE_CASE_AXIOMS[:count] + COMPANIES
    )
    assert_same_rows(
        queries.materialized_graph(spark, input_dir), naive_closure(input_dir)
    )


def test_closure_without_axioms(spark, tmp_path):
    input_dir = write_tables(tmp_path, kg_triples=COMPANIES)
    assert_same_rows(
        queries.materialized_graph(spark, input_dir), naive_closure(input_dir)
    )


def test_populated_classes_match_naive_closure_types(spark, data_dir):
    closure = naive_closure(data_dir, with_sources=True)
    expected = {
        (s, obj) for s, p, kind, obj, *_ in closure if (p, kind) == ("rdf:type", "iri")
    }
    assert_same_rows(queries.populated_classes(spark, data_dir), expected)


def test_class_inference_avoids_pair_explosion_on_skewed_country(
    spark, tmp_path, axioms
):
    """A self-join of 60,000 breweries in one country would produce 3.6 billion pairs."""
    text = "\n".join(
        f"di:b{i} rdf:type di:brewery\ndi:b{i} di:hasHeadquartersInCountry di:big"
        for i in range(60_000)
    )
    input_dir = write_tables(tmp_path, kg_triples=axioms + parse_quads("company", text))
    classes_df = queries.populated_classes(spark, input_dir)
    assert (
        classes_df.filter("class_name = 'di:commonHqCountryBrewery'").count() == 60_000
    )
    group_sizes_df = (
        queries.shared_value_groups(spark, input_dir).groupBy("group_size").count()
    )
    assert_same_rows(group_sizes_df, [(60_000, 60_000)])


PAIRS_SQL = {
    "di:competesWith": sql.COMPETITOR_PAIRS,
    "di:hasSharedHqCountry": sql.SHARED_COUNTRY_PAIRS,
    "di:hasSharedHqCity": sql.SHARED_CITY_PAIRS,
    "di:hasSiblingCompany": sql.SIBLING_PAIRS,
}


def test_shared_value_groups_expand_to_expected_pairs(spark, data_dir):
    groups = defaultdict(list)
    for *key, company, size in to_tuples(queries.shared_value_groups(spark, data_dir)):
        groups[*key, size].append(company)
    assert all(len(members) == key[-1] > 1 for key, members in groups.items())
    for predicate, pairs_sql in PAIRS_SQL.items():
        member_lists = (
            members for key, members in groups.items() if key[0] == predicate
        )
        actual_pairs = {
            pair for members in member_lists for pair in permutations(members, 2)
        }
        assert_same_rows(actual_pairs, run_sql(data_dir, pairs_sql))


def test_inferred_graph_matches_closure_without_rule_derived_links(spark, odd_dir):
    closure = naive_closure(odd_dir, with_sources=True)
    asserted_rows = (row for row in closure if not row[-1])
    asserted_links = {
        (s, p, obj) for s, p, kind, obj, *_ in asserted_rows if kind == "iri"
    }
    expected = [
        (s, p, kind, obj, *rest)
        for s, p, kind, obj, *rest in closure
        if p not in PAIRS_SQL or not rest[-1] or (obj, p, s) in asserted_links
    ]
    assert len(expected) < len(closure)
    assert_same_rows(queries.inferred_graph(spark, odd_dir), expected)


def test_rule_thresholds_at_boundary_values(spark, tmp_path, axioms):
    cases = [
        ("Coffeehouse", "revenue", "9999999.5", "1.0E7", "mostProfitableCaffeeHouse"),
        ("Coffeehouse", "numberOfEmployees", "1500", "1501", "largeCoffeeEnterprise"),
        ("Coffeehouse", "numberOfEmployees", "7000", "6999", "largeCoffeeEnterprise"),
        ("Coffeehouse", "numberOfLocations", "100", "+101", "coffeeHouseChains"),
        ("brewery", "foundingYear", "1936", "1935", "retroBrewery"),
        ("brewery", "numberOfEmployees", "500", "501", "mediumBreweryEnterprise"),
    ]
    text = "\n".join(
        f'di:{side}{n} rdf:type di:{industry}\ndi:{side}{n} di:{predicate} "{value}"'
        for n, (industry, predicate, *values, _) in enumerate(cases)
        for side, value in zip(("outside", "inside"), values, strict=True)
    )
    input_dir = write_tables(tmp_path, kg_triples=axioms + parse_quads("company", text))
    result_df = queries.coffeehouse_rule_classes(spark, input_dir)
    result_df = result_df.union(queries.brewery_rule_classes(spark, input_dir))
    assert_same_rows(
        result_df, [(f"di:inside{n}", f"di:{case[-1]}") for n, case in enumerate(cases)]
    )


def test_reports_run_on_saved_graph(spark, odd_dir, tmp_path):
    graph_rows = to_tuples(
        run_sql(odd_dir, f"SELECT 'company', * FROM ({sql.POPULATED_GRAPH})")
    )
    populated_dir = write_tables(tmp_path / "populated", kg_triples=graph_rows)
    summary_df = queries.report_run(spark, odd_dir, str(tmp_path))
    summary = {name: (count, path) for name, count, path in summary_df.collect()}
    assert summary.pop("kg_populate")[0] == len(graph_rows) and len(summary) == 3
    for name, (count, path) in summary.items():
        expected = run_sql(
            populated_dir, getattr(sql, name.removeprefix("kg_").upper())
        )
        assert count == len(expected) and path.startswith(str(tmp_path))
        assert_same_rows(spark.read.parquet(path), expected)


def test_ontology_round_trip(spark, tmp_path, axioms):
    nonstandard_axioms = """
        di:revenue rdfs:range di:amount
        di:twice ax:baseClass di:brewery
        di:twice ax:baseClass di:Coffeehouse
        di:twice owl:onProperty di:competesWith
        di:odd ax:domainAnyOf "a literal"
        """
    rows = axioms + parse_quads("axioms", nonstandard_axioms) + COMPANIES
    input_dir = write_tables(tmp_path, kg_triples=rows + SOURCES)
    assert_same_rows(
        queries.ontology_round_trip(spark, input_dir, str(tmp_path)), set(rows)
    )
    roots = [ElementTree.parse(file).getroot() for file in tmp_path.glob("owl/*.xml")]
    written_tags = {
        node.tag.rpartition("}")[2] for root in roots for node in root.iter()
    }
    assert written_tags >= {
        "unionOf",
        "intersectionOf",
        "DatatypeProperty",
        "Description",
    }


def test_imported_ontology_supports_inference_and_logs_skipped_elements(
    spark, tmp_path, caplog
):
    (tmp_path / "shop.owl").write_text("""<?xml version="1.0"?>
        <rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns="urn:s#"
                 xmlns:owl="http://www.w3.org/2002/07/owl#"
                 xmlns:rdfs="http://www.w3.org/2000/01/rdf-schema#">
          <owl:Ontology rdf:about="urn:s"/> <!-- a comment -->
          <owl:Class rdf:about="urn:s#firm"/>
          <owl:Class rdf:about="urn:s#pub">
            <owl:equivalentClass><owl:Class><owl:intersectionOf rdf:parseType="Collection">
              <rdf:Description rdf:about="urn:s#firm"/>
              <owl:Restriction>
                <owl:onProperty rdf:resource="urn:s#sells"/>
                <owl:minQualifiedCardinality rdf:datatype="urn:int">1</owl:minQualifiedCardinality>
                <owl:onClass rdf:resource="urn:s#beer"/>
              </owl:Restriction>
            </owl:intersectionOf></owl:Class></owl:equivalentClass>
            <rdfs:subClassOf><owl:Restriction><owl:hasValue>1</owl:hasValue></owl:Restriction>
            </rdfs:subClassOf>
            <rdfs:subClassOf rdf:resource="urn:s#firm"/>
          </owl:Class>
          <rdf:Description rdf:about="urn:s#inn"><rdf:type rdf:resource="urn:s#pub"/>
          </rdf:Description>
          <rdf:Description><body><rdf:Description><of>a rule</of></rdf:Description></body>
          </rdf:Description>
        </rdf:RDF>""")
    namespaces = {"di": "urn:s#"}
    imported_df = import_ontology(
        spark, f"{tmp_path}/shop.owl", str(tmp_path), namespaces=namespaces
    )
    axioms = """
        di:pub rdfs:subClassOf di:firm
        di:pub ax:baseClass di:firm
        di:pub owl:onProperty di:sells
        di:pub owl:someValuesFrom di:beer
        """
    assert_same_rows(
        imported_df,
        parse_quads("axioms", axioms)
        + parse_quads("company", "di:inn rdf:type di:pub"),
    )
    expected_supertypes = [("di:inn", "di:pub", True), ("di:inn", "di:firm", False)]
    assert_same_rows(queries.supertypes(spark, str(tmp_path)), expected_supertypes)
    skipped_elements = ("nested rdfs:subClassOf", "owl:Ontology", "rdf:Description")
    skip_logs = sorted(
        message for message in caplog.messages if message.startswith("Skipped")
    )
    assert skip_logs == [f"Skipped 1 of {element}" for element in skipped_elements]


def test_match_subjects_distributes_hot_subject_across_partitions(spark):
    text = "\n".join(f"di:hot di:{name} di:{n}" for name in "abc" for n in range(100))
    graph_df = create_local_table(
        spark, parse_quads("company", text), SCHEMAS["kg_triples"]
    )
    matches_df = match_subjects(
        graph_df, [], {name: has_property(f"di:{name}") for name in "abc"}
    )
    partition_sizes = [
        count for _, count in matches_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100**3 and max(partition_sizes) < 100**3 / 3
