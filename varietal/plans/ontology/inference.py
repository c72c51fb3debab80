"""Single-step inference from the axioms: superclasses, reverse links, domains and ranges.

Types are represented as rows of ``entity`` and ``class_name``.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
)

from varietal.functions.lookups import lookup_values
from varietal.functions.terms import RDF_TYPE
from varietal.operators.triples import links
from varietal.plans.ontology.axioms import Axioms, ImpliedProperty

TYPE_COLUMNS = ["entity", "class_name"]


def get_stated_types(graph: DataFrame) -> DataFrame:
    """Return the types explicitly stated in the graph, including duplicates."""
    return links(graph, [RDF_TYPE]).select("s", "o").toDF(*TYPE_COLUMNS)


def with_supertypes(types: DataFrame, axioms: Axioms) -> DataFrame:
    """Return the distinct types and their superclasses; ``stated`` flags those in the input."""
    input_class = col("given")
    ancestors = coalesce(
        lookup_values(input_class, axioms.superclasses()), array(input_class)
    )
    return (
        types.withColumnRenamed("class_name", "given")
        .withColumn("class_name", explode(ancestors))
        .groupBy(*TYPE_COLUMNS)
        .agg(bool_or(col("class_name") == input_class).alias("stated"))
    )


def collect_memberships(
    types: DataFrame, axioms: Axioms, target_classes: Collection[str]
) -> DataFrame:
    """Return one row per ``entity`` with the target ``classes`` it is in, directly or by subclass."""
    targets_by_class = axioms.counts_as(target_classes)
    return (
        types.filter(col("class_name").isin(*targets_by_class))
        .select(
            "entity",
            explode(lookup_values(col("class_name"), targets_by_class)).alias(
                "member_of"
            ),
        )
        .groupBy("entity")
        .agg(collect_set("member_of").alias("classes"))
    )


def infer_implied_links(
    graph: DataFrame, implied_properties: Mapping[str, Sequence[ImpliedProperty]]
) -> DataFrame:
    """Return ``(s, p, o)`` for each implied property of each link, including duplicates."""
    implied_cols = inline(
        lookup_values(
            col("p"), implied_properties, "struct<link: string, flipped: boolean>"
        )
    )
    return (
        links(graph, implied_properties)
        .select("s", "o", implied_cols)
        .selectExpr("if(flipped, o, s) AS s", "link AS p", "if(flipped, s, o) AS o")
    )


def find_missing_reverse_links(graph: DataFrame, axioms: Axioms) -> DataFrame:
    """Return the links implied by inverse and symmetric properties but missing from the graph."""
    inverses = axioms.mirrors()
    return (
        infer_implied_links(graph, inverses)
        .distinct()
        .subtract(links(graph, inverses).distinct())
    )


def infer_types_from_properties(graph: DataFrame, axioms: Axioms) -> DataFrame:
    """Infer subject types from domains and IRI object types from ranges, including duplicates."""
    domains = axioms.said("rdfs:domain")
    ranges = axioms.said("rdfs:range")
    predicate = col("p")
    subject_types = graph.filter(predicate.isin(*domains)).select(
        "s", explode(lookup_values(predicate, domains))
    )
    object_types = links(graph, ranges).select(
        "o", explode(lookup_values(predicate, ranges))
    )
    return subject_types.union(object_types).toDF(*TYPE_COLUMNS)


def infer_domain_range_types(graph: DataFrame, axioms: Axioms) -> DataFrame:
    """Deduplicate ``infer_types_from_properties``; ``stated`` flags types already in the graph."""
    stated_types = get_stated_types(graph).distinct().withColumn("stated", lit(True))
    inferred_types = infer_types_from_properties(graph, axioms).distinct()
    return inferred_types.join(stated_types, TYPE_COLUMNS, "left").fillna(
        {"stated": False}
    )
