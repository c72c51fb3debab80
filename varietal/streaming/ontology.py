"""Streaming job that maps source RDF statements to the ontology."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from varietal.functions.terms import (
    STATEMENT_COLUMNS,
    STATEMENT_SCHEMA,
    has_iri_object,
    object_term,
)
from varietal.operators.batches import deduplicate_within_batches
from varietal.plans.ontology import mapping
from varietal.plans.ontology.populate import ENCYCLOPEDIA, FACT_BASE
from varietal.sources.folders import scratch_tables
from varietal.sources.keyed_table import KeyedTable
from varietal.streaming.job import StreamJob

_SUBJECT_KEY = ["graph_name", "s"]
# Number of salt buckets per join key (a subject or a linked item). The checkpointed state depends
# on this value.
_NUM_SALT_BUCKETS = 16


class MappedGraphStream(StreamJob):
    """Maintains the mapped coffeehouse and brewery graph as statements arrive in any order.

    A statement is emitted once its subject has an industry and a name, and any item it links to
    also has a name. These may arrive much later, so they are matched with stream-stream joins. The
    state store holds both sides by join key, and each micro-batch looks up only its own keys.
    """

    table = "kg_triples"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._graph = KeyedTable(
            spark, f"{folder}/graph", STATEMENT_SCHEMA, STATEMENT_COLUMNS
        )

    def writer(self, arrivals: DataFrame) -> DataStreamWriter:
        articles, items = _split_by_source(arrivals)
        statements = articles.filter(mapping.is_coffeehouse_input()).unionByName(
            _with_item_names(items.filter(mapping.is_brewery_input())),
            allowMissingColumns=True,
        )
        facts = _salted_join(
            statements, _extract_companies(articles, items), _SUBJECT_KEY
        )
        return facts.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self._graph.read()

    def _apply(self, facts: DataFrame, batch_id: int) -> None:
        with scratch_tables(facts.sparkSession, "facts") as write_scratch:
            # Materialize to run the joins exactly once; replayed batches need this to commit state.
            articles, items = _split_by_source(write_scratch(facts))
            names = items.filter(
                mapping.is_item_name()
                & (col("company") == mapping.mint_iri_from_name())
            )
            mapped = (
                mapping.map_coffeehouse_statements(articles)
                .unionByName(
                    mapping.map_brewery_identities(
                        names.withColumn("name", object_term())
                    )
                )
                .unionByName(mapping.map_brewery_details(items))
            )
            # The table is keyed by statement, so there's no need to deduplicate across batches.
            self._graph.upsert(mapped.distinct(), batch_id)


def _split_by_source(quads: DataFrame) -> tuple[DataFrame, DataFrame]:
    graph_name = col("graph_name")
    return quads.filter(graph_name == ENCYCLOPEDIA), quads.filter(
        graph_name == FACT_BASE
    )


def _extract_companies(articles: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``(graph_name, s, company)`` per company IRI once a subject has industry and name."""
    in_industry = articles.filter(has_iri_object(*mapping.COFFEEHOUSE_INDUSTRY)).union(
        items.filter(has_iri_object(*mapping.BREWERY_INDUSTRY))
    )
    named_articles = articles.filter(mapping.is_article_name()).withColumn(
        "company", col("s")
    )
    named_items = items.filter(mapping.is_item_name()).withColumn(
        "company", mapping.mint_iri_from_name()
    )
    named_subjects = _deduplicate(
        named_articles.union(named_items).select(*_SUBJECT_KEY, "company")
    )
    return named_subjects.join(
        _deduplicate(in_industry.select(*_SUBJECT_KEY)), _SUBJECT_KEY
    )


def _with_item_names(items: DataFrame) -> DataFrame:
    """Add ``item``, ``item_iri`` and ``item_name`` to links, buffering them until names arrive."""
    names = _deduplicate(items.filter(mapping.is_item_name())).select(
        col("s").alias("item"),
        mapping.mint_iri_from_name().alias("item_iri"),
        object_term().alias("item_name"),
    )
    links = items.filter(mapping.is_item_link()).withColumn("item", col("o_lex"))
    non_links = items.filter(~mapping.is_item_link())
    return _salted_join(links, names, ["item"]).unionByName(
        non_links, allowMissingColumns=True
    )


def _salted_join(
    statements: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Inner join with salting to split hot keys, since AQE doesn't handle skew in streams."""
    salted = statements.withColumn(
        "salt", pmod(F.hash(*STATEMENT_COLUMNS), _NUM_SALT_BUCKETS)
    )
    replicated = lookup.withColumn("salt", explode(lit(list(range(_NUM_SALT_BUCKETS)))))
    return salted.join(replicated, [*join_keys, "salt"]).drop("salt")


def _deduplicate(df: DataFrame) -> DataFrame:
    return deduplicate_within_batches(df).distinct()
