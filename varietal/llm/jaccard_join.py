"""Exact Jaccard self-join of word n-gram sets, using prefix filtering on token combinations.

1. Documents with identical sets collapse into one node, so exact duplicates add no join cost.
2. A node is pruned if a sample of its tokens contains too many that occur in no other node.
3. Token frequencies are computed over the remaining nodes. A node's rarest tokens form its prefix,
   indexed individually if rare and in combinations if frequent (`SimilarityConfig.signatures`).
4. Nodes that share a signature are verified on their full sets. Comparisons run in tiles (pairs of
   bounded-size blocks), so no bucket is ever expanded into pairs or held by a single task.

Grouping needs no edges between nodes that are already connected. Each node is therefore verified
first against the most central nodes of its buckets (the pivots), and only candidates still in
different components go on to step 4. The cost of a huge near-duplicate group is linear in its size.

All functions split words on ASCII whitespace, lowercase A to Z, and never truncate texts. A null
or empty text has the empty set and matches nothing. IDs may be null or duplicated, extra columns
are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    ifnull,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varietal.llm.corpus import doc_key, semi_join_docs, anti_join_docs
from varietal.llm.shingles import SimilarityConfig
from varietal.llm.text_batches import to_list_array, map_texts
from varietal.operators.components import component_roots
from varietal.operators.joins import prepare_skew_join_lookup, broadcast_if_small
from varietal.operators.ordering import with_running_total
from varietal.sources.folders import Materializer, materialize, scratch_tables

BLOCK_TOKENS = 1 << 18
# Step 2 samples the percentage of tokens allowed to differ, plus this many percentage points.
_PROBE_MARGIN = 10
_PIVOTS_TRIED = 3
# Per-node overhead, in tokens, counted toward the block size. This caps the nodes per tile.
_NODE_WEIGHT = 64
_NODES_AT_ONCE = 256
_SIGNED = "node bigint, size bigint, unshared bigint, reaches map<bigint, bigint>"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Assign each row of ``docs(doc_id, text)`` to its connected component of near duplicates.

    Returns ``(doc_key, n_shingles, group_key, group_size, is_first)``. ``group_key`` is the key of
    the group's first row, ordered by ID with nulls last. Exactly one row per group has
    ``is_first`` set, even when rows are duplicated.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as materializer:
        index = _build_index(docs, similarity, materializer)
        labels = component_roots(
            _pivot_links(index, similarity), store_result=materializer
        )
        unresolved = _cross_component_postings(
            index.postings, labels.toDF("node", "label"), materializer
        )
        members = _relabel_members(index.members, labels)
        if not unresolved.isEmpty():
            tiles = _tiles(unresolved, index.sets, block_tokens, materializer)
            merge_edges = tiles.groupBy("tile").applyInArrow(
                lambda tile: _spanning_links(tile, similarity), "a bigint, b bigint"
            )
            members = _relabel_members(
                members, component_roots(merge_edges, store_result=materializer)
            )
        members = materializer(members)
        sort_key = struct(col("doc_key.doc_id").isNull(), "doc_key", "row_id")
        groups = members.groupBy("node").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
        result = members.join(prepare_skew_join_lookup(groups), "node").select(
            "doc_key",
            col("size").alias("n_shingles"),
            col("first.doc_key").alias("group_key"),
            col("rows").alias("group_size"),
            (col("row_id") == col("first.row_id")).alias("is_first"),
        )
        return materialize(result, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each group from `near_duplicate_groups`, preserving all columns."""
    duplicates = near_duplicate_groups(docs, similarity).where(~col("is_first"))
    first_row_copies = semi_join_docs(docs, duplicates.where("doc_key = group_key"))
    return anti_join_docs(docs, duplicates).union(
        first_row_copies.dropDuplicates(["doc_id", "text"])
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets as ``(a, b, n_common)`` with a < b, and the
    mapping ``(doc_key, node, n_shingles)`` from each row to its set.

    Near duplicates of a text all pair with each other, so this can be far larger than the groups.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as materializer:
        index = _build_index(docs, similarity, materializer)
        singleton_postings = index.postings.withColumns(
            {"label": col("node"), "is_stray": lit(True)}
        )
        tiles = _tiles(singleton_postings, index.sets, block_tokens, materializer)
        edges = tiles.groupBy("tile").applyInArrow(
            lambda tile: _all_links(tile, similarity),
            "a bigint, b bigint, n_common bigint",
        )
        members = index.members.select(
            "doc_key", "node", col("size").alias("n_shingles")
        )
        return materialize(edges.distinct(), "links"), materialize(
            members, "link-members"
        )


@dataclass(frozen=True)
class _InvertedIndex:
    """Index tables. ``members(row_id, doc_key, size, node)`` covers all rows, while
    ``sets(node, size, tokens)`` and ``postings(signature, node, size, reach, pivot)`` cover only
    the nodes that may have a match."""

    members: DataFrame
    sets: DataFrame
    postings: DataFrame


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig, materializer: Materializer
) -> _InvertedIndex:
    keyed_docs = docs.select(doc_key().alias("doc_key"), "text")
    summaries = materializer(_summarize_sets(keyed_docs, similarity))
    first_row = F.min(struct(col("row_id").alias("node"), "doc_key", "size")).alias(
        "first"
    )
    nodes = materializer(
        summaries.where("size > 0")
        .groupBy("digest")
        .agg(first_row)
        .join(
            _count_unshared_probes(summaries),
            xxhash64("digest") == col("owner"),
            "left",
        )
        .select("digest", "first.*", coalesce("unshared", lit(0)).alias("unshared"))
    )
    members = summaries.join(nodes.select("digest", "node"), "digest", "left").select(
        "row_id", "doc_key", "size", coalesce("node", "row_id").alias("node")
    )
    max_overlap = col("size") - col("unshared")
    candidates = nodes.where(similarity.links(max_overlap, col("size"), max_overlap))
    tokens = map_texts(
        "text",
        lambda texts: to_list_array(similarity.token_sets(texts), np.int64),
        "array<bigint>",
    )
    sets = materializer(
        keyed_docs.join(
            broadcast_if_small(candidates.select("doc_key", "node", "size")), "doc_key"
        )
        .select("node", "size", tokens.alias("tokens"))
        .dropDuplicates(["node"])
    )
    postings = materializer(_build_postings(sets, similarity, materializer))
    return _InvertedIndex(
        members, sets, materializer(_filter_shared_postings(postings))
    )


def _summarize_sets(keyed_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the ``digest``, ``size`` and ``probes`` of each row's set. Probes are the tokens in
    a fixed part of the hash range, so a token is sampled consistently across all sets.
    """
    probe_percent = 100 - similarity.percent + _PROBE_MARGIN

    def summarize(texts: pa.Array) -> pa.Array:
        sets = similarity.token_sets(texts)
        columns = {
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "size": pa.array(map(len, sets), pa.int64()),
            "probes": to_list_array(
                [tokens[tokens % 100 < probe_percent] for tokens in sets], np.int64
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    summary = map_texts(
        "text", summarize, "struct<digest binary, size long, probes array<long>>"
    )
    summaries = keyed_docs.select("doc_key", summary.alias("summary"))
    return summaries.select(
        monotonically_increasing_id().alias("row_id"), "doc_key", "summary.*"
    )


def _count_unshared_probes(summaries: DataFrame) -> DataFrame:
    """Count each set's probes that occur in no other set, as ``(owner, unshared)``."""
    return (
        summaries.select(xxhash64("digest").alias("owner"), "probes")
        .select("owner", explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("unshared"))
    )


def _build_postings(
    sets: DataFrame, similarity: SimilarityConfig, materializer: Materializer
) -> DataFrame:
    """Return ``(node, size, unshared, signature, reach)`` for each signature of each node."""
    tokens = sets.select("node", "size", explode("tokens").alias("token"))
    frequencies = materializer(tokens.groupBy("token").count().where("count > 1"))
    shared_tokens = (
        tokens.join(frequencies, "token")
        .groupBy("node", "size")
        .agg(collect_list(struct("token", "count")).alias("shared"))
    )
    schema = to_arrow_schema(StructType.fromDDL(_SIGNED))

    def build_signature_row(node: int, size: int, token_counts: pa.ListScalar) -> dict:
        tokens, counts = (field.to_numpy() for field in token_counts.values.flatten())
        order = np.lexsort((tokens, counts))
        reaches = similarity.signatures(
            size, tokens[order].tolist(), counts[order].tolist()
        )
        return {
            "node": node,
            "size": size,
            "unshared": size - len(tokens),
            "reaches": reaches,
        }

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NODES_AT_ONCE):
                nodes, sizes, token_lists = batch.slice(start, _NODES_AT_ONCE).columns
                rows = map(
                    build_signature_row,
                    nodes.to_pylist(),
                    sizes.to_pylist(),
                    token_lists,
                )
                yield pa.RecordBatch.from_pylist(list(rows), schema)

    signatures = shared_tokens.mapInArrow(compute_signatures, _SIGNED)
    return signatures.select("*", explode("reaches").alias("signature", "reach")).drop(
        "reaches"
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose bucket may contain a match, adding its most central node as ``pivot``."""
    centrality = struct(col("unshared") / col("size"), -col("size"), "node")
    buckets = postings.groupBy("signature").agg(
        count("*").alias("nodes"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min(centrality)["node"].alias("pivot"),
    )
    return (
        postings.join(prepare_skew_join_lookup(buckets.where("nodes > 1")), "signature")
        .where("reach >= least_size AND size <= most_reach")
        .select("signature", "node", "size", "reach", "pivot")
    )


def _pivot_links(index: _InvertedIndex, similarity: SimilarityConfig) -> DataFrame:
    """Return verified edges from each node to the pivots it shares the most signatures with."""
    rank_window = Window.partitionBy("node").orderBy(desc("count"), "pivot")
    overlap = F.size(array_intersect("tokens", "pivot_tokens")).cast("bigint")
    return (
        index.postings.where(col("node") != col("pivot"))
        .groupBy("node", "pivot")
        .count()
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= _PIVOTS_TRIED)
        .join(index.sets, "node")
        .join(index.sets.toDF("pivot", "pivot_size", "pivot_tokens"), "pivot")
        .where(similarity.links(overlap, col("size"), col("pivot_size")))
        .select("node", "pivot")
    )


def _cross_component_postings(
    postings: DataFrame, labels: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the postings of buckets that span multiple components.

    ``is_stray`` marks nodes outside the pivot's component.
    """
    labelled = postings.join(broadcast_if_small(labels), "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    buckets = labelled.groupBy("signature").agg(
        (F.min("label") < F.max("label")).alias("is_mixed"),
        F.max(when(col("node") == col("pivot"), col("label"))).alias("pivot_label"),
    )
    outside_pivot_component = ~col("label").eqNullSafe(col("pivot_label"))
    cross_component = labelled.join(
        prepare_skew_join_lookup(buckets.where("is_mixed")), "signature"
    )
    return materializer(
        cross_component.select(
            *labelled.columns, outside_pivot_component.alias("is_stray")
        )
    )


def _tiles(
    postings: DataFrame, sets: DataFrame, block_tokens: int, materializer: Materializer
) -> DataFrame:
    """Return ``(tile, node, label, tokens)``, co-locating each ``is_stray`` node with its candidates.

    Nodes are partitioned into blocks in pivot order, so each bucket spans few blocks. A tile is
    a pair of blocks and contains only the nodes that share a bucket across that pair.
    """
    nodes = postings.groupBy("node", "label", "size").agg(F.min("pivot").alias("home"))
    weight = col("size") + _NODE_WEIGHT
    with_offsets = with_running_total(
        nodes, weight, [], ["home", "label", "node"], "filled"
    )
    blocks = with_offsets.select(
        "node", floor(col("filled") / block_tokens).alias("block")
    )
    sub_buckets = materializer(
        postings.join(blocks, "node")
        .groupBy("signature", "block", "is_stray")
        .agg(
            collect_list(struct("node", "label")).alias("nodes"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
        )
    )
    return (
        sub_buckets.where("is_stray")
        .alias("a")
        .join(sub_buckets.alias("b"), "signature")
        .where(
            "a.size <= b.reach AND b.size <= a.reach AND (NOT b.is_stray OR a.block <= b.block)"
        )
        .where("(a.only_label = b.only_label) IS NOT TRUE")
        .groupBy(sort_array(array("a.block", "b.block")).alias("tile"))
        .agg(collect_list(concat("a.nodes", "b.nodes")).alias("nodes"))
        .select("tile", inline(array_distinct(flatten("nodes"))))
        .join(sets.select("node", "tokens"), "node")
    )


def _spanning_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the similarity edges between a tile's component labels."""
    labels = tile["label"].to_numpy().copy()
    merge_edges = []
    for idx, neighbors, _ in similarity.linked_sets(tile["tokens"].combine_chunks()):
        for other_label in np.setdiff1d(labels[neighbors], labels[idx]):
            merge_edges.append((labels[idx], other_label))
            labels[labels == other_label] = labels[idx]
    return pa.table(
        list(np.array(merge_edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
    )


def _all_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    sorted_tile = tile.sort_by("node")
    nodes = sorted_tile["node"].to_numpy()
    edges = [np.empty((3, 0), np.int64)]
    for idx, neighbors, overlaps in similarity.linked_sets(
        sorted_tile["tokens"].combine_chunks()
    ):
        edges.append(
            np.stack([np.full(len(neighbors), nodes[idx]), nodes[neighbors], overlaps])
        )
    return pa.table(list(np.hstack(edges)), names=["a", "b", "n_common"])


def _relabel_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = members.join(roots, "node", "left")
    return with_roots.withColumn("node", ifnull("root", "node")).drop("root")
