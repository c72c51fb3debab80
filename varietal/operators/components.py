"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration rehashes the nodes, merges every node into its lowest-hash neighbour, and drops the
resulting self-loops. This removes a constant fraction of the nodes, so even long chains converge
in logarithmically many iterations, and fully contracted components need no further work. Before
each shuffle, every task contracts its own edges locally, like a map-side partial aggregation.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, min_by, xxhash64

from varietal.operators.batches import rebatch
from varietal.operators.salting import with_group_aggregates
from varietal.sources.folders import Materializer, materialize, scratch_tables


def connected_components(edges: DataFrame, batch_size: int = 500_000) -> DataFrame:
    """Return ``(node, component, size)`` for every node in an undirected edge list.

    ``edges`` must have two columns of the same type. The component ID is its smallest node. Each
    task holds at most ``batch_size`` edges in memory.
    """
    roots = component_roots(edges, batch_size)
    aggregates = {"component": F.min("node"), "size": count("*")}
    return with_group_aggregates(roots, ["root"], aggregates, salt=["node"]).drop(
        "root"
    )


def component_roots(
    edges: DataFrame,
    batch_size: int = 500_000,
    store_result: Materializer | None = None,
) -> DataFrame:
    """Return a materialized ``(node, root)`` table, with an arbitrary root node per component."""
    remaining_edges = edges.toDF("a", "b")
    root_mappings: list[DataFrame] = []
    with scratch_tables(edges.sparkSession, "components") as checkpoint:
        while not root_mappings or not remaining_edges.isEmpty():
            root_mapping, remaining_edges = _contract(
                remaining_edges, len(root_mappings), batch_size, checkpoint
            )
            root_mappings.append(root_mapping)
        roots = reduce(_compose_root_mappings, reversed(root_mappings))
        return (
            store_result(roots)
            if store_result
            else materialize(roots, "component-roots")
        )


def _contract(
    edges: DataFrame, seed: int, batch_size: int, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction and return the ``(node, root)`` mapping and the edges between roots."""
    ranked_edges = edges.withColumns(
        {f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_batch, rebatch(batches, batch_size))

    local_roots = checkpoint(
        ranked_edges.mapInArrow(
            contract_partition, f"node {node_type}, root {node_type}, rank bigint"
        )
    )
    root_mapping = checkpoint(
        local_roots.groupBy("node").agg(min_by("root", "rank").alias("root"))
    )
    contracted_edges = (
        local_roots.join(root_mapping.toDF("node", "a"), "node")
        .join(root_mapping.toDF("root", "b"), "root")
        .filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    return root_mapping, checkpoint(contracted_edges.distinct())


def _compose_root_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined_df = earlier.join(later.toDF("root", "final"), "root", "left")
    return joined_df.select("node", coalesce("final", "root").alias("root"))


def _contract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-rank node of its connected component within the batch."""
    endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate([batch["a_rank"], batch["b_rank"]])
    rank_order = np.argsort(ranks)
    a, b = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)
    root = np.arange(len(ranks))
    while (a != b).any():
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(root), "rank": ranks[rank_order][root]}
    )
