"""Company reports. These match asserted types only, without subclass inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from varietal.functions.terms import (
    TERM_COLUMNS,
    RDF_TYPE,
    has_property,
    is_iri,
    is_literal,
    has_iri_object,
    numeric_value,
)
from varietal.operators.joins import prepare_skew_join_lookup
from varietal.operators.ordering import with_rank
from varietal.operators.triples import match_subjects
from varietal.plans.ontology.mapping import COFFEEHOUSE_INDUSTRY
from varietal.plans.ontology.rules import BREWERY, COFFEEHOUSE
from varietal.sources.folders import materialize


def coffeehouses_by_revenue(graph: DataFrame) -> DataFrame:
    """Rank distinct coffeehouse (name, revenue) pairs by numeric revenue, descending."""
    matches = match_subjects(
        graph,
        having=[has_iri_object(RDF_TYPE, COFFEEHOUSE)],
        required={
            "name": has_property("di:companyName"),
            "income": has_property("di:revenue"),
        },
    )
    output_columns = {
        "company_name": "name.o_lex",
        "revenue_text": "income.o_lex",
        "revenue": "income.number",
    }
    return _rank_distinct(matches, output_columns, "revenue")


def established_employers(
    graph: DataFrame, founded_before: int = 2003, min_employees: int = 100
) -> DataFrame:
    """Rank older, larger coffeehouses and breweries with a home page by headcount, descending."""
    matches = match_subjects(
        graph,
        having=[has_iri_object(RDF_TYPE, COFFEEHOUSE, BREWERY)],
        required={
            "year": has_property("di:foundingYear")
            & (numeric_value() < founded_before),
            "staff": has_property("di:numberOfEmployees")
            & (numeric_value() >= min_employees),
            "name": has_property("di:companyName"),
            "page": has_property("di:homePageURL"),
        },
    )
    output_columns = {
        "company_name": "name.o_lex",
        "founding_year": "year.o_lex",
        "employees": "staff.number",
        "home_page": "page.o_lex",
    }
    return _rank_distinct(matches, output_columns, "employees")


def multi_listed_breweries(graph: DataFrame, more_than: int = 1) -> DataFrame:
    """Return brewery names with multiple listings, where a listing is an (exchange, country) pair.

    The exchange and country counts are multiplied to avoid building their Cartesian product.
    """
    is_brewery = has_iri_object(RDF_TYPE, BREWERY)
    is_exchange = has_property("di:stockExchange")
    is_country = has_property("di:hasHeadquartersInCountry")
    listing_counts = (
        graph.filter(is_brewery | is_exchange | is_country)
        .distinct()
        .groupBy("s")
        .agg(
            bool_or(is_brewery).alias("is_brewery"),
            (count_if(is_exchange) * count_if(is_country)).alias("listings"),
            F.min(when(is_country, col("o_lex"))).alias("country"),
        )
        .filter("is_brewery AND listings > 0")
    )
    return (
        graph.filter(has_property("di:companyName"))
        .distinct()
        .join(prepare_skew_join_lookup(listing_counts), "s")
        .groupBy(*TERM_COLUMNS)
        .agg(
            F.sum("listings").alias("listing_count"), F.min("country").alias("country")
        )
        .filter(col("listing_count") > more_than)
        .selectExpr(
            "o_lex AS company_name", "o_lang AS name_lang", "listing_count", "country"
        )
    )


def match_coffeehouses(encyclopedia_triples: DataFrame) -> DataFrame:
    """Return one row per source coffeehouse, name, optional founder and optional city.

    Founders and cities each come from two properties, and a value present in both appears twice.
    """
    is_founder = (has_property("dbpp:founder") & is_literal()) | has_property(
        "dbpp:founders"
    )
    is_city = has_property("dbpp:hqLocationCity", "dbpo:location") & is_iri()
    matches = match_subjects(
        encyclopedia_triples,
        having=[has_iri_object(*COFFEEHOUSE_INDUSTRY)],
        required={"name": has_property("foaf:name") & (col("o_lex") != "")},
        optional={"founder": is_founder, "city": is_city},
    )
    lexical_forms = matches.select("s", "name.o_lex", "founder.o_lex", "city.o_lex")
    return lexical_forms.toDF("company", "company_name", "founder", "city")


def _rank_distinct(
    matches: DataFrame, output_columns: dict[str, str], rank_by: str
) -> DataFrame:
    """Deduplicate on full RDF terms and rank descending; projected rows may still be identical."""
    projected = (
        matches.drop("s")
        .distinct()
        .select(*output_columns.values())
        .toDF(*output_columns)
    )
    return with_rank(materialize(projected, "solutions"), rank_by).orderBy(
        "place", *output_columns
    )
