"""Detect triples that violate the ontology's constraints, without repairing or merging them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    col,
    exists,
    explode,
    lit,
    when,
)

from varietal.functions.lookups import lookup_values
from varietal.functions.terms import is_iri, is_literal
from varietal.operators.joins import prepare_skew_join_lookup
from varietal.plans.ontology.axioms import Axioms
from varietal.plans.ontology.inference import collect_memberships, get_stated_types


def find_functional_violations(graph: DataFrame, axioms: Axioms) -> DataFrame:
    """Return subjects that have multiple distinct values for a functional property."""
    is_functional = col("p").isin(*axioms.properties_of_kind("owl:FunctionalProperty"))
    counts = graph.filter(is_functional).distinct().groupBy("s", "p").count()
    return counts.filter("count > 1").withColumnRenamed("count", "value_count")


def find_irreflexive_violations(graph: DataFrame, axioms: Axioms) -> DataFrame:
    """Return subjects that link to themselves through an irreflexive property."""
    is_irreflexive = col("p").isin(
        *axioms.properties_of_kind("owl:IrreflexiveProperty")
    )
    self_loops = graph.filter(is_irreflexive & is_iri() & (col("o_lex") == col("s")))
    return self_loops.select("s", "p").distinct()


def find_domain_range_violations(graph: DataFrame, axioms: Axioms) -> DataFrame:
    """Return one row per invalid triple and ``problem``: 'domain', 'range' or 'datatype'."""
    predicate = col("p")
    domains = axioms.said("ax:domainAnyOf")
    ranges = axioms.said("ax:rangeAnyOf")
    wrong_term_type = (predicate.isin(*ranges) & ~is_iri()) | (
        predicate.isin(*axioms.said("rdfs:range")) & is_literal()
    )
    wrong_datatype = exists(
        lookup_values(predicate, axioms.said("ax:datatype")), _lacks_datatype
    )
    row_violations = array(
        when(wrong_term_type, "range"), when(wrong_datatype, "datatype")
    )
    domain_violations = _find_class_violations(graph, "s", domains, axioms)
    range_violations = _find_class_violations(graph, "o_lex", ranges, axioms).filter(
        is_iri()
    )
    return (
        graph.withColumn("problem", explode(array_compact(row_violations)))
        .unionByName(domain_violations.withColumn("problem", lit("domain")))
        .unionByName(range_violations.withColumn("problem", lit("range")))
        .distinct()
    )


def _lacks_datatype(datatype: Column) -> Column:
    return ~(
        is_literal() & ((datatype == "rdfs:Literal") | (datatype == col("o_datatype")))
    )


def _find_class_violations(
    graph: DataFrame,
    entity_col: str,
    allowed_classes: Mapping[str, Sequence[str]],
    axioms: Axioms,
) -> DataFrame:
    """Return triples whose ``entity_col`` belongs to none of their property's allowed classes."""
    classes = {name for names in allowed_classes.values() for name in names}
    memberships = prepare_skew_join_lookup(
        collect_memberships(get_stated_types(graph), axioms, classes)
    )
    is_allowed = arrays_overlap("classes", lookup_values(col("p"), allowed_classes))
    constrained = graph.filter(col("p").isin(*allowed_classes))
    return constrained.join(
        memberships, (col(entity_col) == col("entity")) & is_allowed, "left_anti"
    )
