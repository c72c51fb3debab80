"""Column expressions for RDF statements.

A statement consists of a subject ``s``, a predicate ``p`` and an object term. The term consists of
``o_kind`` ('iri' or 'literal'), the lexical form ``o_lex``, and ``o_datatype`` and ``o_lang``,
which are '' when absent. Two terms are equal only if all four fields match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, replace, struct, when

from varietal.functions.parsing import number

TERM_COLUMNS = ("o_kind", "o_lex", "o_datatype", "o_lang")
STATEMENT_COLUMNS = ("s", "p", *TERM_COLUMNS)
STATEMENT_SCHEMA = ", ".join(f"{name} string" for name in STATEMENT_COLUMNS)

RDF_TYPE = "rdf:type"
OWL_SAME_AS = "owl:sameAs"


def is_iri() -> Column:
    """Check whether the object is an IRI."""
    return col("o_kind") == "iri"


def is_literal() -> Column:
    """Check whether the object is a literal."""
    return col("o_kind") == "literal"


def has_property(*predicates: str) -> Column:
    """Check whether the statement has one of the given predicates."""
    return col("p").isin(*predicates)


def has_iri_object(predicate: str, *iris: str) -> Column:
    """Check whether the statement has the given predicate and one of ``iris`` as its object."""
    return has_property(predicate) & is_iri() & col("o_lex").isin(*iris)


def numeric_value() -> Column:
    """Parse a literal's lexical form as a number, regardless of its datatype."""
    return when(is_literal(), number(col("o_lex")))


def object_term() -> Column:
    """Return the statement's object term as a struct."""
    return struct(*TERM_COLUMNS)


def iri(text: Column | str) -> Column:
    """Build an IRI term. A Python string is treated as the IRI value, not as a column name."""
    return _make_term("iri", text, "")


def typed_literal(text: Column, datatype: str) -> Column:
    """Build a literal term with the given datatype."""
    return _make_term("literal", text, datatype)


def make_statement(subject: Column, predicate: Column | str, term: Column) -> Column:
    """Build a statement struct from a subject, predicate and object term."""
    term_fields = [term[name].alias(name) for name in TERM_COLUMNS]
    return struct(subject.alias("s"), lit(predicate).alias("p"), *term_fields)


def mint_iri(prefix: str, label: Column) -> Column:
    """Build a deterministic IRI from a prefix and a label, replacing spaces with underscores."""
    return concat(lit(prefix), replace(label, lit(" "), lit("_")))


def _make_term(kind: str, text: Column | str, datatype: str) -> Column:
    fields = zip((kind, text, datatype, ""), TERM_COLUMNS, strict=True)
    return struct(*[lit(value).alias(name) for value, name in fields])
