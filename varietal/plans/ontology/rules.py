"""The ontology's business rules for classifying companies and linking pairs of companies."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from varietal.functions.terms import (
    TERM_COLUMNS,
    iri,
    is_iri,
    numeric_value,
    object_term,
)
from varietal.operators.joins import prepare_skew_join_lookup
from varietal.operators.pairs import partner_pairs
from varietal.operators.salting import with_group_aggregates
from varietal.plans.ontology.axioms import Axioms
from varietal.plans.ontology.inference import (
    TYPE_COLUMNS,
    collect_memberships,
    get_stated_types,
)
from varietal.sources.folders import materialize

COFFEEHOUSE = "di:Coffeehouse"
BREWERY = "di:brewery"


class Interval(NamedTuple):
    """A numeric range whose finite bounds are inclusive if ``closed``, otherwise exclusive."""

    low: float = -math.inf
    high: float = math.inf
    closed: bool = False

    def contains(self, value: Column) -> Column:
        """Return a boolean column that is true when the value is in the range."""
        excluded_bounds = (
            [] if self.closed else [bound for bound in self[:2] if math.isfinite(bound)]
        )
        return value.between(self.low, self.high) & ~value.isin(*excluded_bounds)


class ClassRule(NamedTuple):
    """A rule that assigns ``class_name`` to members of ``base`` with a value for ``predicate``.

    If ``within`` is set, the value must be a number in that interval. If ``as_object`` is set, the
    rule classifies the triple's IRI object instead of its subject.
    """

    class_name: str
    base: str
    predicate: str
    within: Interval | None = None
    as_object: bool = False


class PairRule(NamedTuple):
    """A rule that adds ``link`` between distinct members of ``among`` with equal ``shared`` values.

    If ``inverse`` is set, that property's triples also match with subject and object swapped, and
    only IRI values are considered.
    """

    link: str
    among: str | None
    shared: str
    inverse: str | None = None


# Rule definitions. Class and property names are spelled as in the ontology.
COFFEEHOUSE_RULES = (
    ClassRule(
        "di:mostProfitableCaffeeHouse",
        COFFEEHOUSE,
        "di:revenue",
        Interval(10_000_000, closed=True),
    ),
    ClassRule(
        "di:largeCoffeeEnterprise",
        COFFEEHOUSE,
        "di:numberOfEmployees",
        Interval(1500, 7000),
    ),
    ClassRule(
        "di:coffeeHouseChains", COFFEEHOUSE, "di:numberOfLocations", Interval(100)
    ),
)
BREWERY_RULES = (
    ClassRule(
        "di:retroBrewery", BREWERY, "di:foundingYear", Interval(high=1935, closed=True)
    ),
    ClassRule(
        "di:mediumBreweryEnterprise", BREWERY, "di:numberOfEmployees", Interval(500)
    ),
    ClassRule("di:listedBrewery", BREWERY, "di:stockExchange"),
    ClassRule("di:breweryParentCompany", BREWERY, "di:hasParentCompany"),
    ClassRule(
        "di:breweryParentCompany", BREWERY, "di:isParentCompanyof", as_object=True
    ),
    ClassRule("di:brewerySubsidiary", BREWERY, "di:hasSubsidiary"),
)
COMPETITOR_RULES = (
    PairRule("di:competesWith", COFFEEHOUSE, "di:offersProduct"),
    PairRule("di:competesWith", BREWERY, "di:offersProduct"),
)
SHARED_COUNTRY_RULES = (
    PairRule("di:hasSharedHqCountry", BREWERY, "di:hasHeadquartersInCountry"),
)
SHARED_CITY_RULES = (
    PairRule("di:hasSharedHqCity", "di:industry", "di:hasHeadquartersInCity"),
)
SIBLING_RULES = (
    PairRule(
        "di:hasSiblingCompany", None, "di:hasParentCompany", "di:isParentCompanyof"
    ),
)

CLASS_RULES = COFFEEHOUSE_RULES + BREWERY_RULES
PAIR_RULES = COMPETITOR_RULES + SHARED_COUNTRY_RULES + SHARED_CITY_RULES + SIBLING_RULES

# Join key for pair rules: for a given link, entities are paired when these columns match.
SHARED_VALUE_KEY = ("among", *TERM_COLUMNS)


def find_rule_candidates(graph: DataFrame, rules: Sequence[ClassRule]) -> DataFrame:
    """Return ``(entity, class_name, base)`` candidates, before checking base class membership."""

    def build_candidate(rule: ClassRule) -> Column:
        matches_rule = col("p") == rule.predicate
        if rule.within:
            matches_rule &= rule.within.contains(col("value"))
        entity = when(is_iri(), col("o_lex")) if rule.as_object else col("s")
        return struct(
            when(matches_rule, entity).alias("entity"),
            lit(rule.class_name).alias("class_name"),
            lit(rule.base).alias("base"),
        )

    return (
        graph.filter(col("p").isin(*[rule.predicate for rule in rules]))
        .withColumn("value", numeric_value())
        .select(inline(array(*map(build_candidate, rules))))
        .filter(col("entity").isNotNull())
    )


def filter_by_base_class(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add each entity's ``classes`` and keep candidates whose ``base`` is null or among them."""
    joined = candidates.distinct().join(memberships, "entity", "left")
    return joined.filter(col("base").isNull() | array_contains("classes", col("base")))


def shared_values(
    graph: DataFrame, memberships: DataFrame, rules: Sequence[PairRule]
) -> DataFrame:
    """Return each ``entity`` with its ``classes`` and its join values for each rule's ``link``."""

    def build_entity_value(
        rule: PairRule, predicate: str, entity: Column, value: Column
    ) -> Column:
        matches_rule = (col("p") == predicate) & (
            is_iri() if rule.inverse else lit(True)
        )
        return struct(
            lit(rule.link).alias("link"),
            lit(rule.among or "").alias("among"),
            *[value[field].alias(field) for field in TERM_COLUMNS],
            when(matches_rule, entity).alias("entity"),
        )

    subject, target = col("s"), col("o_lex")
    patterns = []
    for rule in rules:
        patterns.append(
            (rule, rule.shared, subject, iri(target) if rule.inverse else object_term())
        )
        if rule.inverse:
            patterns.append((rule, rule.inverse, target, iri(subject)))
    entity_values = (
        graph.filter(col("p").isin(*[predicate for _, predicate, _, _ in patterns]))
        .select(inline(array(*[build_entity_value(*pattern) for pattern in patterns])))
        .filter(col("entity").isNotNull())
        .distinct()
        .join(memberships, "entity", "left")
        .filter((col("among") == "") | array_contains("classes", col("among")))
    )
    return materialize(entity_values, "shared-values")


def infer_rule_links(
    graph: DataFrame, memberships: DataFrame, rules: Sequence[PairRule]
) -> DataFrame:
    """Return the distinct ``(p, s, o)`` links inferred by the pair rules, in both directions."""
    entity_values = shared_values(graph, memberships, rules).drop("classes")
    return partner_pairs(entity_values, "link", SHARED_VALUE_KEY, "entity").toDF(
        "p", "s", "o"
    )


def infer_classes_by_rule(
    graph: DataFrame, axioms: Axioms, rules: Sequence[ClassRule]
) -> DataFrame:
    """Apply the class rules once and return ``(company, class_name)`` rows."""
    memberships = collect_memberships(
        get_stated_types(graph), axioms, {rule.base for rule in rules}
    )
    inferred_types = (
        filter_by_base_class(find_rule_candidates(graph, rules), memberships)
        .select(*TYPE_COLUMNS)
        .distinct()
    )
    return inferred_types.withColumnRenamed("entity", "company")


def infer_groups_by_rule(
    graph: DataFrame, axioms: Axioms, rules: Sequence[PairRule]
) -> DataFrame:
    """Return the members and size of each group of two or more companies that share a value.

    This carries the same information as `infer_pairs_by_rule`, with one row per member instead of
    one per pair.
    """
    memberships = collect_memberships(
        get_stated_types(graph), axioms, {rule.among for rule in rules} - {None}
    )
    entity_values = shared_values(
        graph, prepare_skew_join_lookup(memberships), rules
    ).drop("classes")
    group_keys = ["link", *SHARED_VALUE_KEY]
    with_group_size = with_group_aggregates(
        entity_values, group_keys, {"group_size": count("*")}, ["entity"]
    )
    group_members = with_group_size.filter(col("group_size") > 1).select(
        *group_keys, "entity", "group_size"
    )
    return group_members.withColumnsRenamed(
        {"among": "member_class", "entity": "company"}
    )


def infer_pairs_by_rule(
    graph: DataFrame, axioms: Axioms, rules: Sequence[PairRule]
) -> DataFrame:
    """Apply pair rules for a single link once and return ``(company, other_company)`` rows."""
    memberships = collect_memberships(
        get_stated_types(graph), axioms, {rule.among for rule in rules} - {None}
    )
    pairs = infer_rule_links(graph, prepare_skew_join_lookup(memberships), rules)
    return pairs.selectExpr("s AS company", "o AS other_company")
