"""Map two source graphs to the ontology's classes and properties.

Each source triple is mapped independently. For a company with many founders, products and cities,
the row count is therefore the sum of those counts rather than their Cartesian product.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, inline, lit, regexp_extract, when

from varietal.functions.lookups import lookup_values
from varietal.functions.terms import (
    OWL_SAME_AS,
    RDF_TYPE,
    has_property,
    iri,
    is_iri,
    is_literal,
    has_iri_object,
    mint_iri,
    numeric_value,
    object_term,
    make_statement,
    typed_literal,
)
from varietal.operators.joins import prepare_skew_join_lookup
from varietal.operators.triples import construct_triples
from varietal.plans.ontology.rules import BREWERY, COFFEEHOUSE
from varietal.sources.folders import materialize


class PropertyMapping(NamedTuple):
    """A source property's target property, mapping mode (``how``) and class for IRI objects."""

    target: str
    how: str = "copy"
    object_class: str | None = None


# Encyclopedia property mappings. Modes: 'copy' accepts any object, 'text' accepts non-empty
# objects, 'literal' and 'iri' accept only that term kind, and 'number' retypes numbers as doubles.
COFFEEHOUSE_PROPERTIES = {
    "foaf:name": PropertyMapping("di:companyName", "text"),
    "dbpp:founder": PropertyMapping("di:founderName", "literal"),
    "dbpp:founders": PropertyMapping("di:founderName"),
    "dbpo:numberOfLocations": PropertyMapping("di:numberOfLocations"),
    "dbpo:numberOfEmployees": PropertyMapping("di:numberOfEmployees"),
    "dbpo:foundingYear": PropertyMapping("di:foundingYear"),
    "dbpo:revenue": PropertyMapping("di:revenue", "number"),
    "dbpp:homepage": PropertyMapping("di:homePageURL"),
    "dbpo:parentCompany": PropertyMapping(
        "di:hasParentCompany", "copy", "di:parentCompany"
    ),
    "dbpo:subsidiary": PropertyMapping("di:hasSubsidiary", "copy", "di:subsidiary"),
    "dbpp:hqLocationCity": PropertyMapping(
        "di:hasHeadquartersInCity", "iri", "di:hqLocationCity"
    ),
    "dbpo:location": PropertyMapping(
        "di:hasHeadquartersInCity", "iri", "di:hqLocationCity"
    ),
    "dbpp:hqLocationCountry": PropertyMapping(
        "di:hasHeadquartersInCountry", "iri", "di:hqLocationCountry"
    ),
    "dbpp:areaServed": PropertyMapping("di:operatesIn", "iri", "di:areaServed"),
    "dbpo:product": PropertyMapping("di:offersProduct", "iri", "di:products"),
    "dbpp:products": PropertyMapping("di:offersProduct", "iri", "di:products"),
}
COFFEEHOUSE_INDUSTRY = ("dbpo:industry", "dbpr:Coffeehouse")

# Fact base property mappings. Modes: 'year' extracts the year from a date, 'name' uses the linked
# item's labels, and 'item' uses the IRIs minted from those labels.
BREWERY_PROPERTIES = {
    "wdt:P1128": PropertyMapping("di:numberOfEmployees"),
    "wdt:P856": PropertyMapping("di:homePageURL"),
    "wdt:P571": PropertyMapping("di:foundingYear", "year"),
    "wdt:P414": PropertyMapping("di:stockExchange", "name"),
    "wdt:P17": PropertyMapping(
        "di:hasHeadquartersInCountry", "item", "di:hqLocationCountry"
    ),
    "wdt:P159": PropertyMapping(
        "di:hasHeadquartersInCity", "item", "di:hqLocationCity"
    ),
    "wdt:P749": PropertyMapping("di:hasParentCompany", "item", "di:parentCompany"),
    "wdt:P355": PropertyMapping("di:hasSubsidiary", "item", "di:subsidiary"),
    "wdt:P1056": PropertyMapping("di:offersProduct", "item", "di:products"),
}
BREWERY_INDUSTRY = ("wdt:P452", "wd:Q131734")


def is_coffeehouse_input() -> Column:
    """Return a filter for the encyclopedia triples relevant to ``map_coffeehouses``."""
    return has_property(*COFFEEHOUSE_PROPERTIES) | has_iri_object(*COFFEEHOUSE_INDUSTRY)


def is_brewery_input() -> Column:
    """Return a filter for the fact base triples relevant to ``map_breweries``."""
    return (
        has_property(*BREWERY_PROPERTIES)
        | has_iri_object(*BREWERY_INDUSTRY)
        | is_item_name()
    )


def is_item_name() -> Column:
    """Return a filter for fact base triples that hold an item's English label."""
    return has_property("rdfs:label") & is_literal() & (col("o_lang") == "en")


def is_article_name() -> Column:
    """Return a filter for encyclopedia triples that hold a non-empty ``foaf:name``."""
    return has_property("foaf:name") & (col("o_lex") != "")


def is_item_link() -> Column:
    """Return a filter for fact base triples whose mapping needs the linked item's labels."""
    link_properties = (
        name
        for name, spec in BREWERY_PROPERTIES.items()
        if spec.how in ("name", "item")
    )
    return has_property(*link_properties) & is_iri()


def mint_iri_from_name() -> Column:
    """Mint an item's IRI from the text of its label triple."""
    return mint_iri("di:", col("o_lex"))


def map_coffeehouses(encyclopedia_triples: DataFrame) -> DataFrame:
    """Map the encyclopedia's named coffeehouses to deduplicated ontology triples."""
    in_industry = has_iri_object(*COFFEEHOUSE_INDUSTRY)
    has_name = is_article_name()
    coffeehouses = prepare_skew_join_lookup(
        encyclopedia_triples.filter(in_industry | has_name)
        .groupBy("s")
        .agg((bool_or(in_industry) & bool_or(has_name)).alias("qualifies"))
        .filter("qualifies")
    )
    return map_coffeehouse_statements(
        encyclopedia_triples.join(coffeehouses, "s", "left_semi")
    ).distinct()


def map_coffeehouse_statements(coffeehouse_triples: DataFrame) -> DataFrame:
    """Map triples already filtered to named coffeehouses, without deduplicating."""
    mode = col("how")
    subject = col("s")
    lexical_form = col("o_lex")
    should_copy = (
        (mode == "copy")
        | (mode == col("o_kind"))
        | ((mode == "text") & (lexical_form != ""))
    )
    should_retype = (mode == "number") & numeric_value().isNotNull()
    value = when(should_copy, object_term()).when(
        should_retype, typed_literal(lexical_form, "xsd:double")
    )
    return construct_triples(
        _with_property_mappings(coffeehouse_triples, COFFEEHOUSE_PROPERTIES).withColumn(
            "value", value
        ),
        make_statement(when(is_article_name(), subject), RDF_TYPE, iri(COFFEEHOUSE)),
        make_statement(subject, col("target"), col("value")),
        make_statement(
            when(is_iri(), lexical_form), RDF_TYPE, iri(col("object_class"))
        ),
    )


def map_breweries(fact_base_triples: DataFrame) -> DataFrame:
    """Map the fact base's named breweries to deduplicated ontology triples.

    Numeric item IDs are replaced with IRIs minted from the items' English labels, each with an
    owl:sameAs link to the source item.
    """
    labels = fact_base_triples.filter(is_item_name()).distinct()
    brewery_ids = prepare_skew_join_lookup(
        fact_base_triples.filter(has_iri_object(*BREWERY_INDUSTRY))
        .select("s")
        .distinct()
    )
    item_lookup = materialize(
        labels.select(
            "s", mint_iri_from_name().alias("company"), object_term().alias("name")
        ).join(brewery_ids.withColumn("is_brewery", lit(True)), "s", "left"),
        "item-names",
    )
    breweries = item_lookup.filter("is_brewery")
    join_condition = is_iri() & (col("o_lex") == col("item"))
    brewery_triples = (
        fact_base_triples.filter(has_property(*BREWERY_PROPERTIES))
        .join(breweries.select("s", "company"), "s")
        .join(
            item_lookup.drop("is_brewery").toDF("item", "item_iri", "item_name"),
            join_condition,
            "left",
        )
    )
    return (
        map_brewery_identities(breweries)
        .unionByName(map_brewery_details(brewery_triples))
        .distinct()
    )


def map_brewery_identities(breweries: DataFrame) -> DataFrame:
    """Build the type, owl:sameAs and name triples for each ``(s, company, name)`` row."""
    company = col("company")
    return construct_triples(
        breweries,
        make_statement(company, RDF_TYPE, iri(BREWERY)),
        make_statement(company, OWL_SAME_AS, iri(col("s"))),
        make_statement(company, "di:companyName", col("name")),
    )


def map_brewery_details(brewery_triples: DataFrame) -> DataFrame:
    """Map brewery property triples, without deduplicating.

    Every row needs ``company``. Rows that link to an item also need ``item``, ``item_iri`` and
    ``item_name``.
    """
    mode = col("how")
    year = regexp_extract("o_lex", r"\A([0-9]{4})-[0-9]{2}-[0-9]{2}", 1).try_cast("int")
    value = (
        when(mode == "copy", object_term())
        .when(
            (mode == "year") & is_literal(),
            typed_literal(year.cast("string"), "xsd:gYear"),
        )
        .when(mode == "name", col("item_name"))
        .when(mode == "item", iri(col("item_iri")))
    )
    linked_iri = when(mode == "item", col("item_iri"))
    return construct_triples(
        _with_property_mappings(brewery_triples, BREWERY_PROPERTIES).withColumn(
            "value", value
        ),
        make_statement(col("company"), col("target"), col("value")),
        make_statement(linked_iri, RDF_TYPE, iri(col("object_class"))),
        make_statement(linked_iri, OWL_SAME_AS, iri(col("item"))),
    )


def _with_property_mappings(
    triples: DataFrame, mappings: Mapping[str, PropertyMapping]
) -> DataFrame:
    lookup = {name: [spec] for name, spec in mappings.items()}
    mapping_schema = "struct<target: string, how: string, object_class: string>"
    matched_triples = triples.filter(has_property(*mappings))
    return matched_triples.select(
        "*", inline(lookup_values(col("p"), lookup, mapping_schema))
    )
