"""Filter, pattern-match and construct DataFrames of RDF triples."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    max_by,
    pmod,
    product,
    sequence,
    struct,
    when,
    xxhash64,
)

from varietal.functions.terms import (
    STATEMENT_COLUMNS,
    TERM_COLUMNS,
    has_property,
    is_iri,
    numeric_value,
)
from varietal.operators.joins import materialize_lookup
from varietal.sources.folders import materialize


def filter_named_graphs(quads: DataFrame, *graph_names: str) -> DataFrame:
    """Return the triples in the given named graphs, including duplicates."""
    return quads.filter(col("graph_name").isin(*graph_names)).select(*STATEMENT_COLUMNS)


def links(graph: DataFrame, predicates: Collection[str]) -> DataFrame:
    """Return ``(s, p, o)`` for the triples with one of the given predicates and an IRI object."""
    iri_triples = graph.filter(has_property(*predicates) & is_iri())
    return iri_triples.select("s", "p", col("o_lex").alias("o"))


def match_subjects(
    graph: DataFrame,
    having: Sequence[Column],
    required: Mapping[str, Column],
    optional: Mapping[str, Column] | None = None,
    block_size: int = 20_000,
) -> DataFrame:
    """Return every combination of a subject's distinct triples, one triple per named condition.

    The subject ``s`` must also have a matching triple for each condition in ``having``. Each named
    column is a struct of the triple's predicate, its object and the object's ``number``; it is null
    for an unmatched optional condition. To express alternatives, combine conditions with ``|``.

    The graph is scanned once. Subjects with more than ``block_size`` combinations are salted: the
    triples of the condition with the most matches are hashed into blocks and the rest are
    replicated to every block. This spreads the join output across tasks even if the input is small.
    """
    optional = optional or {}
    named_conditions = {**required, **optional}
    conditions = {
        f"_having{i}": condition for i, condition in enumerate(having)
    } | named_conditions
    matched_names = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    condition_name = col("part")
    binding = struct("p", *TERM_COLUMNS, numeric_value().alias("number"))
    matches = materialize(
        graph.filter(reduce(or_, conditions.values()))
        .withColumn("part", explode(matched_names))
        .select(
            "s",
            condition_name,
            when(condition_name.isin(*named_conditions), binding).alias("found"),
        )
        .distinct(),
        "matches",
    )
    salted = _salt_large_subjects(matches, block_size)
    join_keys = ["s", "block"]
    first_name, *other_names = conditions

    def select_matches(name: str) -> DataFrame:
        return salted.filter(condition_name == name).select(
            *join_keys, col("found").alias(name)
        )

    solutions = salted.filter(condition_name == first_name).select(
        *join_keys, "dealt", col("found").alias(first_name)
    )
    for name in other_names:
        solutions = solutions.join(
            select_matches(name), join_keys, "left" if name in optional else "inner"
        )
    for name in optional:
        # Drop the nulls from empty blocks of a salted condition: its matches are in other blocks.
        solutions = solutions.filter(
            col(name).isNotNull() | ~col("dealt").eqNullSafe(name)
        )
    return solutions.select("s", *named_conditions)


def construct_triples(solutions: DataFrame, *templates: Column) -> DataFrame:
    """Build one triple per row and template, dropping any with a null term. Duplicates are kept."""
    return solutions.select(inline(array(*templates))).dropna(
        subset=["s", "p", "o_lex"]
    )


def _salt_large_subjects(matches: DataFrame, block_size: int) -> DataFrame:
    """Add the salt ``block`` and, for hot subjects, the largest condition's name as ``dealt``."""
    required_blocks = ceil(least(product("count") / block_size, F.max("count"))).alias(
        "blocks"
    )
    hot_subjects = materialize_lookup(
        matches.groupBy("s", "part")
        .count()
        .filter(col("count") > 1)
        .groupBy("s")
        .agg(required_blocks, max_by("part", "count").alias("dealt"))
        .filter(col("blocks") > 1)
    )
    num_blocks = coalesce("blocks", lit(1))
    hashed_block = when(
        col("part") == col("dealt"), array(pmod(xxhash64("found"), num_blocks))
    )
    block = explode(hashed_block.otherwise(sequence(lit(0), num_blocks - 1)))
    salted = matches.join(hot_subjects, "s", "left").withColumn("block", block)
    if hot_subjects.isEmpty():
        return salted
    # An explicit partition count stops AQE from coalescing the small input partitions.
    num_partitions = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted.repartition(num_partitions, "s", "block")
