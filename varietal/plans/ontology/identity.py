"""Resolve IRIs connected by owl:sameAs links to a single canonical IRI."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from varietal.functions.terms import OWL_SAME_AS, STATEMENT_COLUMNS, is_iri
from varietal.operators.components import connected_components
from varietal.operators.triples import links
from varietal.sources.folders import materialize


def find_same_as_components(graph: DataFrame) -> DataFrame:
    """Return each linked ``iri`` with its connected component's smallest IRI and size."""
    components = connected_components(links(graph, [OWL_SAME_AS]).select("s", "o"))
    return components.toDF("iri", "canonical_iri", "member_count")


def canonicalize_graph(graph: DataFrame) -> DataFrame:
    """Canonicalize subjects and IRI objects, dropping owl:sameAs statements and duplicates."""
    iri_mapping = (
        find_same_as_components(graph)
        .filter("iri <> canonical_iri")
        .drop("member_count")
    )
    # Materialize the aliases so the joins use plain shuffles, whose skewed partitions Spark can split.
    aliases = materialize(iri_mapping, "aliases")
    return (
        graph.filter(col("p") != OWL_SAME_AS)
        .join(aliases.toDF("s", "new_s"), "s", "left")
        .join(
            aliases.toDF("old_o", "new_o"),
            is_iri() & (col("o_lex") == col("old_o")),
            "left",
        )
        .withColumns({"s": coalesce("new_s", "s"), "o_lex": coalesce("new_o", "o_lex")})
        .select(*STATEMENT_COLUMNS)
        .distinct()
    )
