"""A directed multigraph backed by vertex and edge DataFrames, with triplets and PageRank."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from varietal.operators.joins import broadcast_if_small, join_dimension
from varietal.sources.folders import (
    Materializer,
    materialize,
    save_table,
    scratch_tables,
)

# Iterations after convergence are no-ops, so it is safe to run several between checkpoints.
_STEPS_PER_TABLE = 6


@dataclass(frozen=True)
class Graph:
    """A graph of vertices with a unique ``id`` and directed edges from ``src`` to ``dst``.

    Parallel edges and self-loops are retained. An edge may reference a missing vertex.
    """

    vertices: DataFrame
    edges: DataFrame

    def triplets(self, how: str = "inner") -> DataFrame:
        """Join edges to their ``src_`` and ``dst_`` vertex columns; 'left' keeps dangling edges."""
        vertices = broadcast_if_small(self.vertices)
        edges_with_src = join_dimension(self.edges, vertices, "src", "id", "src", how)
        return join_dimension(edges_with_src, vertices, "dst", "id", "dst", how)

    def saved(self, path: str) -> "Graph":
        """Write the graph under ``path`` and return a graph backed by the written tables."""
        vertices = save_table(self.vertices, f"{path}/vertices")
        return Graph(vertices, save_table(self.edges, f"{path}/edges"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Graph":
        """Load a graph that `saved` wrote under ``path``."""
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in ("vertices", "edges"))
        )

    def collapsed(self) -> "Graph":
        """Return the graph with parallel edges merged and counted in ``weight``."""
        weighted_edges = self.edges.groupBy("src", "dst").agg(
            count("*").alias("weight")
        )
        return Graph(self.vertices, weighted_edges)


def endpoints_match(attributes: Sequence[str]) -> Column:
    """Return whether a triplet's endpoints are equal on all attributes. Nulls never match."""
    return reduce(
        and_, [col(f"src_{name}") == col(f"dst_{name}") for name in attributes]
    )


def pagerank(graph: Graph, reset_probability: float, tolerance: float) -> DataFrame:
    """Return ``(id, pagerank)`` for every vertex, normalized to sum to the number of vertices.

    Each vertex's rank and delta (``change``) start at ``reset_probability``. In each iteration,
    vertices whose delta exceeds ``tolerance`` distribute it over their outgoing edges. A vertex's
    next delta is ``1 - reset_probability`` times the sum it receives, and is added to its rank.
    The total delta decays geometrically, which guarantees convergence.
    """
    if not (0 < reset_probability <= 1 and tolerance > 0):
        raise ValueError(
            "PageRank needs a reset probability in (0, 1] and a positive tolerance."
        )
    state = graph.vertices.select(
        "id",
        lit(reset_probability).alias("rank"),
        lit(reset_probability).alias("change"),
    )
    is_active = col("change") > tolerance
    delta = (1 - reset_probability) * F.sum(
        when(is_active, col("change") * col("share")).otherwise(0.0)
    )
    previous_rank = F.sum(when(col("keeps_rank"), col("rank")))
    with scratch_tables(state.sparkSession, "pagerank-steps") as checkpoint:
        transitions = checkpoint(_build_transition_edges(graph, checkpoint))
        while not state.filter(is_active).isEmpty():
            for _ in range(_STEPS_PER_TABLE):
                state = (
                    state.join(transitions, col("id").eqNullSafe(col("src")))
                    .groupBy(col("dst").alias("id"))
                    .agg((previous_rank + delta).alias("rank"), delta.alias("change"))
                )
            state = checkpoint(state)
        mean_rank = state.agg(avg("rank")).scalar()
        normalized_rank = (col("rank") / mean_rank).alias("pagerank")
        return materialize(state.select("id", normalized_rank), "pagerank")


def _build_transition_edges(graph: Graph, checkpoint: Materializer) -> DataFrame:
    """Return edges with their transition probabilities, plus a self-loop for every vertex.

    The self-loops carry each vertex's rank forward, so an iteration needs only one join and one
    aggregation, and reads the previous state only once.
    """
    edges = checkpoint(graph.collapsed().triplets().select("src", "dst", "weight"))
    out_degrees = edges.groupBy("src").agg(F.sum("weight").alias("degree"))
    outgoing_edges = edges.join(out_degrees, "src").selectExpr(
        "src", "dst", "weight / degree AS share", "false AS keeps_rank"
    )
    self_loops = graph.vertices.selectExpr(
        "id AS src", "id AS dst", "0D AS share", "true AS keeps_rank"
    )
    return outgoing_edges.unionByName(self_loops)
