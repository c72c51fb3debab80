"""Read and write ontologies as RDF/XML: classes, properties, individuals and plain descriptions.

Three nested OWL constructs map to flat axioms:

- a union used as a domain or range maps to one ``ax:domainAnyOf`` or ``ax:rangeAnyOf`` per member;
- the range of a datatype property maps to ``ax:datatype``;
- an equivalent class that intersects a class with a restriction maps to ``ax:baseClass``,
  ``owl:onProperty`` and ``owl:someValuesFrom``. A minimum qualified cardinality of 1 with
  ``owl:onClass`` is treated as ``owl:someValuesFrom``.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    flatten,
    forall,
    get,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from varietal.functions.terms import (
    STATEMENT_COLUMNS,
    RDF_TYPE,
    has_property,
    iri,
    is_iri,
    make_statement,
)
from varietal.operators.joins import prepare_skew_join_lookup
from varietal.operators.ordering import with_running_total
from varietal.sources import rdf_xml
from varietal.sources.folders import materialize
from varietal.sources.rdf_xml import (
    CLASS,
    DATATYPE_PROPERTY,
    DESCRIPTION,
    INDIVIDUAL,
    NAMESPACES,
    NODE_ELEMENTS,
    OBJECT_PROPERTY,
)

_UNION_PREDICATES = {"rdfs:domain": "ax:domainAnyOf", "rdfs:range": "ax:rangeAnyOf"}
_DATATYPE = "ax:datatype"
_EQUIVALENT = "owl:equivalentClass"
_BASE, _LINK, _TARGET = _DEFINITION = (
    "ax:baseClass",
    "owl:onProperty",
    "owl:someValuesFrom",
)
_ABOUT, _RESOURCE = "_rdf:about", "_rdf:resource"

_NAMED_CLASSES_SCHEMA = f"array<struct<`{_ABOUT}` string>>"
_REFERENCE_SCHEMA = f"struct<`{_RESOURCE}` string>"
_RESTRICTION_SCHEMA = f"""struct<`{_LINK}` {_REFERENCE_SCHEMA}, `{_TARGET}` {_REFERENCE_SCHEMA},
    `owl:onClass` {_REFERENCE_SCHEMA}, `owl:minQualifiedCardinality` struct<_VALUE string>>"""
_MEMBERS_SCHEMA = f"""struct<`{DESCRIPTION}` {_NAMED_CLASSES_SCHEMA}, `{CLASS}` {_NAMED_CLASSES_SCHEMA},
    `owl:Restriction` array<{_RESTRICTION_SCHEMA}>>"""
_CLASS_EXPRESSION_SCHEMA = f"""array<struct<
    `{CLASS}` struct<`owl:unionOf` {_MEMBERS_SCHEMA}, `owl:intersectionOf` {_MEMBERS_SCHEMA}>>>"""


class Ontology(NamedTuple):
    """A parsed ontology: distinct statements about classes and properties (``axioms``) and about
    all other subjects (``facts``), plus ``(element, count)`` per skipped element type.
    """

    axioms: DataFrame
    facts: DataFrame
    skipped: DataFrame


def read_ontology(
    spark: SparkSession, path: str, namespaces: Mapping[str, str] = NAMESPACES
) -> Ontology:
    """Read RDF/XML files produced by ontology editors or by `write_ontology`."""
    children = rdf_xml.read_children(spark, path, NODE_ELEMENTS, namespaces)
    expressions = materialize(
        _read_class_expressions(spark, path, namespaces), "owl-forms"
    )
    is_fact = col("kind").isin(INDIVIDUAL, DESCRIPTION)
    is_datatype = (col("kind") == DATATYPE_PROPERTY) & has_property("rdfs:range")
    flat = children.filter(~col("is_nested")).withColumn(
        "p", when(is_datatype, _DATATYPE).otherwise(col("p"))
    )
    axioms = (
        flat.filter(~is_fact)
        .select(*STATEMENT_COLUMNS)
        .union(expressions.select(inline("axioms")))
    )
    unparsed = (
        children.filter("is_nested").select("p").exceptAll(expressions.select("p"))
    )
    skipped_nested = unparsed.select(concat(lit("nested "), "p").alias("element"))
    skipped = (
        skipped_nested.union(_find_unsupported_top_level_elements(spark, path))
        .groupBy("element")
        .count()
    )
    return Ontology(
        axioms.distinct(),
        flat.filter(is_fact).select(*STATEMENT_COLUMNS).distinct(),
        skipped,
    )


def write_ontology(
    axioms: DataFrame,
    facts: DataFrame,
    folder: str,
    namespaces: Mapping[str, str] = NAMESPACES,
) -> None:
    """Write RDF/XML files to a new folder. Fact subjects with a type are written as individuals."""
    typed_subjects = prepare_skew_join_lookup(
        facts.filter(has_property(RDF_TYPE)).select("s").distinct()
    )
    rdf_xml.write_rdf_xml(
        facts.join(typed_subjects, "s", "left_semi"), folder, namespaces=namespaces
    )
    classified = materialize(
        _with_axiom_form(axioms.distinct(), namespaces), "axiom-forms"
    )

    def filter_by_form(form: str) -> DataFrame:
        return classified.filter(col("form") == form).select(*STATEMENT_COLUMNS)

    flat_by_element = {
        DESCRIPTION: facts.join(typed_subjects, "s", "left_anti"),
        CLASS: filter_by_form(CLASS),
        OBJECT_PROPERTY: filter_by_form(OBJECT_PROPERTY),
        DATATYPE_PROPERTY: filter_by_form(DATATYPE_PROPERTY).replace(
            _DATATYPE, "rdfs:range", "p"
        ),
    }
    for element, graph in flat_by_element.items():
        rdf_xml.write_rdf_xml(graph, folder, "append", namespaces, element=element)
    expanded = classified.withColumns(
        {name: rdf_xml.expand_iri(col(name), namespaces) for name in ("s", "o_lex")}
    )
    unions = expanded.filter("form = 'union'")
    nested_by_element = {
        CLASS: _build_definition_elements(expanded.filter("form = 'definition'")),
        OBJECT_PROPERTY: _build_union_elements(unions.filter(~col("has_datatype"))),
        DATATYPE_PROPERTY: _build_union_elements(unions.filter("has_datatype")),
    }
    for element, df in nested_by_element.items():
        rdf_xml.write_elements(df, folder, element, "append", namespaces)


def _with_axiom_form(axioms: DataFrame, namespaces: Mapping[str, str]) -> DataFrame:
    """Add a ``form`` column: 'union', 'definition', or the parent element of a flat axiom."""

    def count_per_subject(*predicates: str, condition: Column | bool = True) -> Column:
        return count_if(has_property(*predicates) & condition).over(
            Window.partitionBy("s")
        )

    is_nestable = is_iri() & (concat("o_datatype", "o_lang") == "")
    for name in ("s", "o_lex"):
        is_nestable &= rdf_xml.round_trips_as_iri(col(name), namespaces)
    is_defined = array(
        *(count_per_subject(part, condition=is_nestable) for part in _DEFINITION)
    ) == lit([1, 1, 1])
    is_property = (
        count_per_subject(
            *_UNION_PREDICATES, *_UNION_PREDICATES.values(), "owl:inverseOf", RDF_TYPE
        )
        > 0
    )
    has_datatype = count_per_subject(_DATATYPE) > 0
    form = (
        when(is_nestable & has_property(*_UNION_PREDICATES.values()), "union")
        .when(is_nestable & has_property(*_DEFINITION) & is_defined, "definition")
        .when(has_datatype & ~has_property("rdfs:range"), DATATYPE_PROPERTY)
        .when(is_property, OBJECT_PROPERTY)
        .otherwise(CLASS)
    )
    return axioms.withColumns({"form": form, "has_datatype": has_datatype})


def _build_class_expression(operator: str, *members: Column) -> Column:
    collection = struct(lit("Collection").alias("_rdf:parseType"), *members)
    return struct(struct(collection.alias(operator)).alias(CLASS))


def _build_union_elements(axioms: DataFrame) -> DataFrame:
    def build_union(child_tag: str, predicate: str) -> Column:
        member = when(has_property(predicate), struct(col("o_lex").alias(_ABOUT)))
        members = sort_array(collect_list(member)).alias(DESCRIPTION)
        return when(
            count(member) > 0, _build_class_expression("owl:unionOf", members)
        ).alias(child_tag)

    return axioms.groupBy(col("s").alias(_ABOUT)).agg(
        *(build_union(*pair) for pair in _UNION_PREDICATES.items())
    )


def _build_definition_elements(axioms: DataFrame) -> DataFrame:
    def build_reference(predicate: str, attribute: str) -> Column:
        return struct(
            F.max(when(has_property(predicate), col("o_lex"))).alias(attribute)
        )

    restriction = struct(
        *(build_reference(part, _RESOURCE).alias(part) for part in (_LINK, _TARGET))
    )
    members = build_reference(_BASE, _ABOUT).alias(DESCRIPTION), restriction.alias(
        "owl:Restriction"
    )
    definition = _build_class_expression("owl:intersectionOf", *members).alias(
        _EQUIVALENT
    )
    return axioms.groupBy(col("s").alias(_ABOUT)).agg(definition)


def _read_class_expressions(
    spark: SparkSession, path: str, namespaces: Mapping[str, str]
) -> DataFrame:
    """Return ``(p, axioms)`` for each nested child that is a supported class expression."""
    child_tags = [*_UNION_PREDICATES, _EQUIVALENT]
    schema = ", ".join(f"`{tag}` {_CLASS_EXPRESSION_SCHEMA}" for tag in child_tags)
    element_types = (CLASS, OBJECT_PROPERTY, DATATYPE_PROPERTY)
    element_dfs = (
        rdf_xml.read_elements(spark, path, element_type, schema)
        for element_type in element_types
    )
    elements = reduce(DataFrame.union, element_dfs)
    exploded_children = explode(
        map_from_arrays(lit(child_tags), array(*child_tags))
    ).alias("p", "forms")
    expressions = elements.select(
        rdf_xml.extract_subject(namespaces), exploded_children
    ).select("s", "p", explode(col("forms")[CLASS]).alias("form"))
    union_predicate = create_map(
        *(lit(name) for pair in _UNION_PREDICATES.items() for name in pair)
    )[col("p")]

    def build_axiom(predicate: Column | str, target: Column) -> Column:
        return make_statement(
            col("s"), predicate, iri(rdf_xml.compact_iri(target, namespaces))
        )

    union = col("form")["owl:unionOf"]
    intersection = col("form")["owl:intersectionOf"]
    definition_axioms = array(
        *map(build_axiom, _DEFINITION, _extract_definition_parts(intersection))
    )
    union_axioms = transform(
        _extract_named_classes(union),
        lambda member: build_axiom(union_predicate, member),
    )
    axioms = when(has_property(_EQUIVALENT), definition_axioms).when(
        (size(union_axioms) > 0) & union["owl:Restriction"].isNull(), union_axioms
    )
    parsed = expressions.select("p", axioms.alias("axioms"))
    return parsed.filter(forall("axioms", lambda axiom: axiom["o_lex"].isNotNull()))


def _extract_named_classes(members: Column) -> Column:
    return flatten(array_compact(array(members[DESCRIPTION], members[CLASS])))[_ABOUT]


def _extract_definition_parts(intersection: Column) -> tuple[Column, Column, Column]:
    """Return the base class, property and target class of an intersection.

    At least one is null unless it has exactly one named class and one supported restriction.
    """
    bases = _extract_named_classes(intersection)
    restrictions = intersection["owl:Restriction"]
    restriction = when(
        (size(bases) == 1) & (size(restrictions) == 1), get(restrictions, 0)
    )
    has_min_cardinality_one = (
        trim(restriction["owl:minQualifiedCardinality"]["_VALUE"]) == "1"
    )
    target = coalesce(
        restriction[_TARGET], when(has_min_cardinality_one, restriction["owl:onClass"])
    )
    return get(bases, 0), restriction[_LINK][_RESOURCE], target[_RESOURCE]


def _find_unsupported_top_level_elements(spark: SparkSession, path: str) -> DataFrame:
    """Return an ``element`` row for each child of the root with an unknown type or no subject."""
    tag = regexp_extract(
        "value", r"""\A/?[\p{L}_](?:[^>"']++|"[^"]*+"|'[^']*+')*+>""", 0
    )
    depth_delta = when(tag.startswith("/"), -1).when(tag.endswith("/>"), 0).otherwise(1)
    tag_name = regexp_extract(tag, r"[^\s/>]+", 0)
    is_supported = tag_name.isin(*NODE_ELEMENTS) & tag.rlike(r"\srdf:about\s*=")
    tags = (
        spark.read.text(path, lineSep="<")
        .filter(tag != "")
        .select(
            xxhash64("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("number"),
            depth_delta.alias("step"),
            when(~is_supported & (depth_delta >= 0), tag_name).alias("element"),
        )
    )
    tags_with_depth = with_running_total(
        tags, col("step"), ["file"], ["split", "number"], "depth"
    )
    return tags_with_depth.filter("depth - step = 1 AND element IS NOT NULL").select(
        "element"
    )
