"""Apply class definitions and inference rules, in a single pass or to a fixed point.

Classification does not need to materialize pair-rule links: whether a company has a partner is
determined by counting the other entities that share its values. It therefore scales linearly even
when most companies share one country or product. Only ``materialized_graph`` outputs those links.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bool_and,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
)

from varietal.functions.lookups import lookup_values
from varietal.functions.terms import STATEMENT_COLUMNS, RDF_TYPE, iri
from varietal.operators.pairs import filter_with_partner
from varietal.operators.triples import links
from varietal.plans.ontology import inference, rules
from varietal.plans.ontology.axioms import Axioms, ClassDefinition
from varietal.plans.ontology.inference import TYPE_COLUMNS
from varietal.plans.ontology.rules import (
    CLASS_RULES,
    PAIR_RULES,
    SHARED_VALUE_KEY,
    ClassRule,
)
from varietal.sources.folders import materialize

_CANDIDATE_COLUMNS = [*TYPE_COLUMNS, "base"]
_RULE_LINKS = sorted({rule.link for rule in PAIR_RULES})


class _Closure(NamedTuple):
    """Inferred statements, types before superclass expansion, and premise class memberships."""

    added: DataFrame
    types: DataFrame
    members: DataFrame


def infer_defined_classes(graph: DataFrame, axioms: Axioms) -> DataFrame:
    """Find the members of each defined class in one pass over stated, reverse and pair-rule links."""
    definitions = axioms.definitions()
    types = inference.get_stated_types(graph)
    members = materialize(
        inference.collect_memberships(types, axioms, _get_premise_classes(definitions)),
        "members",
    )
    expanded_graph = graph.unionByName(
        _links_to_statements(inference.infer_implied_links(graph, axioms.mirrors()))
    )
    return (
        rules.filter_by_base_class(
            _find_class_candidates(expanded_graph, members, definitions), members
        )
        .select(*TYPE_COLUMNS)
        .distinct()
    )


def infer_all_classes(graph: DataFrame, axioms: Axioms) -> DataFrame:
    """Return all stated and inferred types after applying the rules to a fixed point."""
    closure = _compute_closure(materialize(graph, "stated"), axioms)
    return inference.with_supertypes(closure.types, axioms).select(*TYPE_COLUMNS)


def inferred_graph(graph: DataFrame, axioms: Axioms) -> DataFrame:
    """Return `materialized_graph` without pair-rule links, keeping the output linear in the input.

    Stated pair-rule links and their reverse links are retained. All pair-rule links still feed
    the other rules, and `rules.infer_groups_by_rule` returns them in a linear-size form.
    """
    stated = materialize(graph, "stated")
    closure = _compute_closure(stated, axioms)
    is_rule_link = col("p").isin(*_RULE_LINKS)
    reverse_links = _links_to_statements(
        inference.infer_implied_links(stated, axioms.mirrors())
    )
    added = closure.added.filter(~is_rule_link).unionByName(
        reverse_links.filter(is_rule_link)
    )
    return _with_derived_statements(stated, closure._replace(added=added), axioms)


def materialized_graph(graph: DataFrame, axioms: Axioms) -> DataFrame:
    """Return all stated and inferred statements; ``derived`` flags the inferred ones."""
    stated = materialize(graph, "stated")
    return _materialize_closure(stated, _compute_closure(stated, axioms), axioms)


def _compute_closure(stated: DataFrame, axioms: Axioms) -> _Closure:
    """Infer implied links and types, iterating only if the results can trigger further inference."""
    added, row_count = stated.limit(0), None
    while True:
        implied_links = inference.infer_implied_links(
            stated.unionByName(added), axioms.repeated_mirrors()
        )
        added = materialize(
            added.unionByName(_links_to_statements(implied_links)), "mirrored"
        )
        closure = _Closure(
            added, *_classify_to_fixed_point(stated.unionByName(added), axioms)
        )
        if not _requires_iteration(axioms):
            return closure
        derived = (
            _materialize_closure(stated, closure, axioms)
            .filter("derived")
            .select(*STATEMENT_COLUMNS)
        )
        added = materialize(derived, "derived")
        previous_count = row_count
        row_count = added.count()
        if row_count == previous_count:
            return closure


def _requires_iteration(axioms: Axioms) -> bool:
    """Check for unusual axioms under which types or pair-rule links imply further statements."""
    inverses = axioms.mirrors()
    axiom_properties = {
        *inverses,
        *axioms.said("rdfs:domain"),
        *axioms.said("rdfs:range"),
    }
    axiom_properties |= {definition.link for definition in axioms.definitions()}
    return RDF_TYPE in axiom_properties or any(
        inverse.link != link
        for link in _RULE_LINKS
        for inverse in inverses.get(link, ())
    )


def _classify_to_fixed_point(
    graph: DataFrame, axioms: Axioms
) -> tuple[DataFrame, DataFrame]:
    """Return fixed-point types and memberships, rerunning only rules whose premise classes grew."""
    # Pair-rule links are symmetric, so both endpoints get the property's domain and range types.
    domain_range_rules = [
        ClassDefinition(name, None, link, None)
        for predicate in ("rdfs:domain", "rdfs:range")
        for link in _RULE_LINKS
        for name in axioms.said(predicate).get(link, ())
    ]
    pending_rules = all_rules = [
        *CLASS_RULES,
        *axioms.definitions(),
        *dict.fromkeys(domain_range_rules),
    ]
    premise_classes = _get_premise_classes(all_rules)
    types = inference.get_stated_types(graph).unionByName(
        inference.infer_types_from_properties(graph, axioms)
    )
    while pending_rules:
        members = materialize(
            inference.collect_memberships(types, axioms, premise_classes), "members"
        )
        inferred_types = materialize(
            rules.filter_by_base_class(
                _find_class_candidates(graph, members, pending_rules), members
            ),
            "gains",
        )
        types = types.unionByName(inferred_types.select(*TYPE_COLUMNS))
        implied_classes = lookup_values(
            col("class_name"), axioms.counts_as(premise_classes)
        )
        new_class = explode(
            array_except(implied_classes, coalesce("classes", array()))
        ).alias("grown")
        changed_classes = set(
            inferred_types.select(new_class).agg(collect_set("grown")).first()[0]
        )
        pending_rules = [
            rule for rule in all_rules if _get_premise_classes([rule]) & changed_classes
        ]
    return types, members


def _get_premise_classes(rule_set: Sequence[ClassRule | ClassDefinition]) -> set[str]:
    """Return the classes whose memberships the rules depend on."""
    classes = {rule.base for rule in rule_set}
    for rule in rule_set:
        if isinstance(rule, ClassDefinition):
            classes |= {
                rule.target,
                *(
                    pair_rule.among
                    for pair_rule in PAIR_RULES
                    if pair_rule.link == rule.link
                ),
            }
    return classes - {None}


def _find_class_candidates(
    graph: DataFrame,
    members: DataFrame,
    rule_set: Sequence[ClassRule | ClassDefinition],
) -> DataFrame:
    """Return the candidate types from these rules, before checking base class membership."""
    definitions = [rule for rule in rule_set if isinstance(rule, ClassDefinition)]
    defining_links = sorted({definition.link for definition in definitions})
    in_target_class = array_contains("classes", col("target"))
    candidate_dfs = [
        links(graph, defining_links)
        .join(members.withColumnRenamed("entity", "o"), "o")
        .select(
            col("s").alias("entity"),
            "classes",
            _explode_definitions(col("p"), definitions),
        )
        .filter(in_target_class)
    ]
    if pair_rules := [rule for rule in PAIR_RULES if rule.link in defining_links]:
        entity_values = rules.shared_values(graph, members, pair_rules)
        pair_candidates = entity_values.select(
            "*", _explode_definitions(col("link"), definitions)
        )
        group_cols = ["link", *SHARED_VALUE_KEY, "definition_no"]
        is_eligible_partner = in_target_class | col("target").isNull()
        candidate_dfs.append(
            filter_with_partner(
                pair_candidates, group_cols, "entity", is_eligible_partner
            )
        )
    if class_rules := [rule for rule in rule_set if isinstance(rule, ClassRule)]:
        candidate_dfs.append(rules.find_rule_candidates(graph, class_rules))
    return reduce(
        DataFrame.unionByName, [df.select(*_CANDIDATE_COLUMNS) for df in candidate_dfs]
    )


class _LinkDefinition(NamedTuple):
    """A class definition as stored in a lookup keyed by link property."""

    definition_no: int
    class_name: str
    base: str | None
    target: str | None


def _explode_definitions(
    link: Column, definitions: Sequence[ClassDefinition]
) -> Column:
    """Generate one row for each definition that uses the link property."""
    definitions_by_link: dict[str, list[_LinkDefinition]] = {}
    for definition_no, (class_name, base, link_name, target) in enumerate(definitions):
        definitions_by_link.setdefault(link_name, []).append(
            _LinkDefinition(definition_no, class_name, base, target)
        )
    element_type = (
        "struct<definition_no: int, class_name: string, base: string, target: string>"
    )
    return inline(lookup_values(link, definitions_by_link, element_type))


def _materialize_closure(
    stated: DataFrame, closure: _Closure, axioms: Axioms
) -> DataFrame:
    """Return all stated and inferred statements, deduplicated, with a ``derived`` flag."""
    # Pair-rule links dominate the output and are already distinct, so they skip the final shuffle.
    graph = stated.unionByName(closure.added)
    new_rule_links = _links_to_statements(
        rules.infer_rule_links(graph, closure.members, PAIR_RULES)
    ).join(
        graph.filter(col("p").isin(*_RULE_LINKS)), list(STATEMENT_COLUMNS), "left_anti"
    )
    other_statements = _with_derived_statements(stated, closure, axioms)
    return other_statements.unionByName(new_rule_links.withColumn("derived", lit(True)))


def _with_derived_statements(
    stated: DataFrame, closure: _Closure, axioms: Axioms
) -> DataFrame:
    type_pairs = (
        inference.with_supertypes(closure.types, axioms)
        .select(*TYPE_COLUMNS)
        .toDF("s", "o")
    )
    type_statements = _links_to_statements(type_pairs.withColumn("p", lit(RDF_TYPE)))
    return (
        stated.withColumn("derived", lit(False))
        .unionByName(
            closure.added.unionByName(type_statements).withColumn("derived", lit(True))
        )
        .groupBy(*STATEMENT_COLUMNS)
        .agg(bool_and("derived").alias("derived"))
    )


def _links_to_statements(links_df: DataFrame) -> DataFrame:
    return links_df.withColumn("term", iri(col("o"))).select("s", "p", "term.*")
