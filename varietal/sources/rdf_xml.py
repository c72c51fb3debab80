"""Read and write flat RDF/XML: one individual per subject, one child element per statement.

Statements use prefixed names, while the files contain full IRIs. Round trips are lossless.
Some values need extra encoding to be preserved: whitespace-only text, control characters that are
invalid in XML, and full IRIs within a known namespace. Their elements also store the hex-encoded
original value in an attribute that other RDF parsers ignore because its name starts with 'xml'.
"""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    from_json,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    overlay,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

from varietal.functions.parsing import empty_as_null, matches
from varietal.functions.terms import (
    STATEMENT_COLUMNS,
    TERM_COLUMNS,
    RDF_TYPE,
    is_iri,
    is_literal,
    object_term,
)
from varietal.operators.salting import with_salt_block
from varietal.session import setting
from varietal.sources.folders import materialize, scratch_tables

log = logging.getLogger(__name__)

# Public vocabulary namespaces, plus placeholders for the ontology's own two namespaces.
NAMESPACES = {
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs": "http://www.w3.org/2000/01/rdf-schema#",
    "owl": "http://www.w3.org/2002/07/owl#",
    "xsd": "http://www.w3.org/2001/XMLSchema#",
    "foaf": "http://xmlns.com/foaf/0.1/",
    "dbpo": "http://dbpedia.org/ontology/",
    "dbpp": "http://dbpedia.org/property/",
    "dbpr": "http://dbpedia.org/resource/",
    "wd": "http://www.wikidata.org/entity/",
    "wdt": "http://www.wikidata.org/prop/direct/",
    "di": "https://example.org/companies#",
    "ax": "https://example.org/axioms#",
}
DEFAULT_PREFIX = "di"

ROOT = "rdf:RDF"
INDIVIDUAL = "owl:NamedIndividual"
DESCRIPTION = "rdf:Description"
CLASS = "owl:Class"
OBJECT_PROPERTY = "owl:ObjectProperty"
DATATYPE_PROPERTY = "owl:DatatypeProperty"
# Node elements describe a subject, so their names can't be used for property elements.
NODE_ELEMENTS = (INDIVIDUAL, DESCRIPTION, CLASS, OBJECT_PROPERTY, DATATYPE_PROPERTY)

# Spark's XML reader maps each property to a column, so very large vocabularies need multiple scans.
_PROPERTIES_PER_SCAN = 1000
_ABOUT = "_rdf:about"
_RESOURCE = "_rdf:resource"
_DATATYPE = "_rdf:datatype"
_LANG = "_xml:lang"
_VERBATIM = "_xmlVerbatim"
_TEXT = "_VALUE"
_NESTED = "xs_any"
_CHILD_FIELDS_DDL = ", ".join(
    f"`{field}`: string"
    for field in (_RESOURCE, _DATATYPE, _LANG, _VERBATIM, _TEXT, _NESTED)
)

_QUALIFIED_NAME_PATTERN = (
    r"(?![Xx][Mm][Ll])[A-Za-z][A-Za-z0-9_-]*:[A-Za-z_][A-Za-z0-9_-]*"
)
_ESCAPED_NAME_PREFIX = "hex:_"
_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F￾￿]"


def write_rdf_xml(
    graph: DataFrame,
    path: str,
    mode: str = "errorifexists",
    namespaces: Mapping[str, str] = NAMESPACES,
    max_children: int = 50_000,
    element: str = INDIVIDUAL,
) -> None:
    """Write distinct statements as one document per task, using ``element`` as the subject tag.

    The writer and reader treat each individual as a single row, so a subject with more than
    ``max_children`` statements is split across multiple elements, which is equivalent in RDF.
    """
    subject = col("s")
    needs_verbatim = ~round_trips_as_iri(subject, namespaces)
    with scratch_tables(graph.sparkSession, "rdf-statements") as write_scratch:
        statements = write_scratch(
            graph.distinct().withColumn("name", _encode_element_name())
        )
        individuals = (
            with_salt_block(statements, ["s"], STATEMENT_COLUMNS, max_children)
            .withColumns(_sanitize_xml_columns("o_lex", "o_datatype", "o_lang"))
            .withColumn("child", _build_child_element(namespaces))
            .repartition("s", "block")
            .groupBy("s", "block", "name")
            .agg(collect_list("child").alias("children"))
            .groupBy("s", "block")
            .agg(
                map_from_entries(collect_list(struct("name", "children"))).alias(_TEXT)
            )
            .withColumns(_sanitize_xml_columns("s"))
            .select(
                expand_iri(col("shown_s"), namespaces).alias(_ABOUT),
                when(needs_verbatim, F.hex(subject)).alias(_VERBATIM),
                _TEXT,
            )
        )
        (prefixes,) = statements.agg(
            collect_set(substring_index("name", ":", 1))
        ).first()
        all_namespaces = (
            {prefix: f"{prefix}:" for prefix in prefixes}
            | NAMESPACES
            | dict(namespaces)
        )
        write_elements(individuals, path, element, mode, all_namespaces)


def write_elements(
    df: DataFrame, path: str, element: str, mode: str, namespaces: Mapping[str, str]
) -> None:
    """Write each row as an XML element, declaring the namespaces on the root element."""
    xmlns_attrs = " ".join(
        f'xmlns:{prefix}="{iri}"' for prefix, iri in sorted(namespaces.items())
    )
    options = {
        "rootTag": f"{ROOT} {xmlns_attrs}",
        "rowTag": element,
        "validateName": False,
    }
    df.write.mode(mode).options(**options).xml(path)


def read_rdf_xml(
    spark: SparkSession, path: str, namespaces: Mapping[str, str] = NAMESPACES
) -> DataFrame:
    """Parse files of flat individuals into a materialized statement table and log the count.

    Use `ontology_files` for files that also contain other element types.
    """
    children = read_children(spark, path, [INDIVIDUAL], namespaces)
    total_count, nested_count = children.agg(count("*"), count_if("is_nested")).first()
    log.info(
        "%s holds %d statements about individuals", path, total_count - nested_count
    )
    if nested_count:
        log.warning("Skipped %d nested elements", nested_count)
    return children.filter(~col("is_nested")).select(*STATEMENT_COLUMNS)


def read_elements(
    spark: SparkSession, path: str, element: str, schema: str
) -> DataFrame:
    """Read elements with the given tag and an ``rdf:about``, parsing children with ``schema``."""
    df = (
        spark.read.schema(f"`{_ABOUT}` string, {_VERBATIM} string, {schema}")
        .options(rowTag=element, ignoreSurroundingSpaces=False, mode="FAILFAST")
        .xml(path)
    )
    return df.filter(col(_ABOUT).isNotNull())


def extract_subject(namespaces: Mapping[str, str]) -> Column:
    """Extract the subject ``s`` from a row returned by `read_elements`."""
    verbatim = unhex(_VERBATIM).cast("string")
    return coalesce(verbatim, compact_iri(col(_ABOUT), namespaces)).alias("s")


def read_children(
    spark: SparkSession,
    path: str,
    row_tags: Sequence[str],
    namespaces: Mapping[str, str],
) -> DataFrame:
    """Return one statement per child of the elements in ``row_tags``, with the parent's tag as
    ``kind`` and an ``is_nested`` flag for children that contain other elements.

    Ontology editors omit the prefix on the ontology's own properties; these get ``DEFAULT_PREFIX``.
    """

    def scan_properties(element: str, child_names: Sequence[str]) -> DataFrame:
        columns = [f"`{name}`" for name in child_names]
        schema = ", ".join(
            f"{column} array<struct<{_CHILD_FIELDS_DDL}>>" for column in columns
        )
        properties = from_json(
            lit(json.dumps([*map(_element_to_property, child_names)])), "array<string>"
        )
        by_property = arrays_zip(properties, expr(f"array({', '.join(columns)})"))
        entries = by_property.cast(
            f"array<struct<p: string, children: array<struct<{_CHILD_FIELDS_DDL}>>>>"
        )
        is_nested = col(_NESTED).isNotNull().alias("is_nested")
        return (
            read_elements(spark, path, element, schema)
            .select(extract_subject(namespaces), entries.alias("listed"))
            .select("s", inline_outer("listed"))
            .select("s", "p", inline("children"))
            .select("s", "p", _parse_object_term(namespaces).alias("term"), is_nested)
            .select("s", "p", "term.*", lit(element).alias("kind"), "is_nested")
        )

    names = _infer_child_names(spark, path) or [RDF_TYPE]
    offsets = range(0, len(names), _PROPERTIES_PER_SCAN)
    chunks = [names[offset : offset + _PROPERTIES_PER_SCAN] for offset in offsets]
    with setting(spark, "spark.sql.caseSensitive", "true"):
        scans = (
            scan_properties(row_tag, chunk) for row_tag in row_tags for chunk in chunks
        )
        return materialize(reduce(DataFrame.union, scans), "rdf-children")


def round_trips_as_iri(name: Column, namespaces: Mapping[str, str]) -> Column:
    """Check whether a name round-trips through an XML attribute without a verbatim copy."""
    return ~name.rlike(_INVALID_XML_CHARS_PATTERN) & ~_is_in_namespace(name, namespaces)


def expand_iri(name: Column, namespaces: Mapping[str, str]) -> Column:
    """Expand a prefixed name to a full IRI."""
    return _replace_prefix(
        name, {f"{prefix}:": iri for prefix, iri in namespaces.items()}
    )


def compact_iri(name: Column, namespaces: Mapping[str, str]) -> Column:
    """Compact a full IRI to a prefixed name if it belongs to one of the namespaces."""
    return _replace_prefix(
        name, {iri: f"{prefix}:" for prefix, iri in namespaces.items()}
    )


def _sanitize_xml_columns(*columns: str) -> dict[str, Column]:
    """Build a ``shown_<column>`` expression per column, with invalid XML characters replaced."""
    replacement = "\N{REPLACEMENT CHARACTER}"
    return {
        f"shown_{name}": regexp_replace(name, _INVALID_XML_CHARS_PATTERN, replacement)
        for name in columns
    }


def _build_child_element(namespaces: Mapping[str, str]) -> Column:
    """Build a struct with the attributes and text of a statement's XML element."""
    text = col("o_lex")
    needs_verbatim = (
        concat(*TERM_COLUMNS).rlike(_INVALID_XML_CHARS_PATTERN)
        | _is_in_namespace(col("o_datatype"), namespaces)
        | (is_iri() & _is_in_namespace(text, namespaces))
        | (is_literal() & matches(text, r"\s+"))
        | ~(is_iri() | is_literal())
    )
    return struct(
        when(is_iri(), expand_iri(col("shown_o_lex"), namespaces)).alias(_RESOURCE),
        expand_iri(empty_as_null(col("shown_o_datatype")), namespaces).alias(_DATATYPE),
        empty_as_null(col("shown_o_lang")).alias(_LANG),
        when(needs_verbatim, F.hex(to_json(object_term()))).alias(_VERBATIM),
        when(~is_iri(), col("shown_o_lex")).alias(_TEXT),
    )


def _parse_object_term(namespaces: Mapping[str, str]) -> Column:
    """Parse the object term from an element. This is the inverse of ``_build_child_element``."""
    values = (
        when(col(_RESOURCE).isNull(), "literal").otherwise("iri"),
        coalesce(compact_iri(col(_RESOURCE), namespaces), _TEXT),
        compact_iri(col(_DATATYPE), namespaces),
        col(_LANG),
    )
    fields = [
        coalesce(value, lit("")).alias(name)
        for value, name in zip(values, TERM_COLUMNS, strict=True)
    ]
    schema = ", ".join(f"{name} string" for name in TERM_COLUMNS)
    return coalesce(from_json(unhex(_VERBATIM).cast("string"), schema), struct(*fields))


def _infer_child_names(spark: SparkSession, path: str) -> list[str]:
    """Infer the schema by scanning the files for element names that may represent properties."""
    name = regexp_extract("value", r"\A([\p{L}_][^\s<>/`]*)[\s/>]", 1)
    (names,) = spark.read.text(path, lineSep="<").agg(collect_set(name)).first()
    return sorted(set(names) - {"", ROOT, *NODE_ELEMENTS})


def _encode_element_name() -> Column:
    """Return the property as an element name, hex-encoded if it is reserved or invalid in XML."""
    name = col("p")
    is_reserved = name.startswith(_ESCAPED_NAME_PREFIX) | name.isin(
        ROOT, *NODE_ELEMENTS
    )
    escaped = concat(lit(_ESCAPED_NAME_PREFIX), F.hex(name))
    return when(matches(name, _QUALIFIED_NAME_PATTERN) & ~is_reserved, name).otherwise(
        escaped
    )


def _element_to_property(element: str) -> str:
    if element.startswith(_ESCAPED_NAME_PREFIX):
        return bytes.fromhex(element.removeprefix(_ESCAPED_NAME_PREFIX)).decode()
    return element if ":" in element else f"{DEFAULT_PREFIX}:{element}"


def _replace_prefix(name: Column, replacements: Mapping[str, str]) -> Column:
    case_expr = when(name.isNull(), name)
    for old, new in replacements.items():
        case_expr = case_expr.when(
            name.startswith(old), overlay(name, lit(new), 1, len(old))
        )
    return case_expr.otherwise(name)


def _is_in_namespace(name: Column, namespaces: Mapping[str, str]) -> Column:
    return name.rlike(rf"\A(?:{'|'.join(map(re.escape, namespaces.values()))})")
