"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source's documents are reshuffled every epoch, concatenated, and split into blocks. Slot i of
the mix is assigned to the source whose cumulative weight interval contains the i-th van der Corput
point. A source's n-th slot receives its n-th block. Any contiguous range of the mix therefore stays
close to the target proportions, much closer than with random sampling.

Scales to any number and size of sources: running totals are partitioned by row range, not source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    collect_list,
    conv,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract_all,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
)

from varietal.llm.corpus import doc_key
from varietal.llm.text_columns import tokenize
from varietal.operators.joins import broadcast_if_small
from varietal.operators.ordering import with_row_number, with_running_total
from varietal.sources.folders import materialize

_CELLS_PER_BIN = 1024


@dataclass(frozen=True)
class MixPlan:
    """The assignment of document spans to the blocks of a mix.

    ``documents`` has ``(row_id, doc_key, source, size, source_size, target)`` for every input row.
    ``pieces`` has ``(slot, place, source, row_id, doc_key, first_word, n_words)``: each row is a
    document span stored at word offset ``place`` of the block in ``slot``. Slots define the block
    order but are not consecutive.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the documents with ``taken``, their word count in the mix including repeats."""
        words_taken = self.pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
        return (
            self.documents.join(words_taken, "row_id", "left")
            .fillna({"taken": 0})
            .drop("row_id")
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Extract the text of each piece as ``(slot, place, doc_id, source, n_words, text)``.

        Each word keeps its trailing whitespace.
        """
        piece = struct("slot", "place", "source", "first_word", "n_words")
        pieces_by_doc = self.pieces.groupBy("row_id", "doc_key").agg(
            collect_list(piece).alias("pieces")
        )
        unique_docs = docs.select(doc_key().alias("doc_key"), "text").dropDuplicates(
            ["doc_key"]
        )
        words = regexp_extract_all("text", lit(r"\S+\s*"), 0)
        piece_words = F.slice(
            "words", (col("first_word") + 1).cast("int"), col("n_words").cast("int")
        )
        return (
            pieces_by_doc.join(unique_docs, "doc_key")
            .select("doc_key.doc_id", "pieces", words.alias("words"))
            .select("doc_id", "words", inline("pieces"))
            .withColumn("text", array_join(piece_words, ""))
            .select("slot", "place", "doc_id", "source", "n_words", "text")
        )


def compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Return ``(row_id, doc_key, source, size)`` for each row of ``docs(doc_id, text, source)``.

    ``size`` is the word count of the full text, or zero for null. Extra columns are ignored.
    """
    size = F.size(tokenize("text")).cast("bigint")
    row_id = monotonically_increasing_id().alias("row_id")
    sizes = docs.select(
        row_id, doc_key().alias("doc_key"), "source", size.alias("size")
    )
    return materialize(sizes, "document-sizes")


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin in code point order, nulls last."""
    order = [asc_nulls_last("source")]
    numbered = with_row_number(sizes.select("source").distinct(), [], order, "number")
    weight = get(lit(list(cycle)), ((col("number") - 1) % len(cycle)).cast("int"))
    return numbered.select("source", weight.alias("weight"))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` of all words from `compute_doc_sizes` and ``(source, weight)``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the others by weight. Targets are rounded to the nearest word, so a source's last block may be
    partial. Null is treated as a regular source. Sources without a positive weight are excluded,
    and a source listed twice gets the sum of its weights. Documents without words are never
    selected; long ones span multiple blocks. Duplicate rows count as separate documents. Empty
    input produces an empty mix. The plan depends only on the rows and the seed, not on partitioning.
    """
    targets = compute_source_targets(sizes, weights, budget_share, max_epochs)
    documents = _join_on_source(sizes, broadcast_if_small(targets))
    blocks = _split_into_blocks(documents, block_words, seed)
    pieces = _join_on_source(blocks, build_slot_schedule(targets, block_words), "block")
    columns = ["slot", "place", "source", "row_id", "doc_key", "first_word", "n_words"]
    return MixPlan(documents, pieces.select(*columns))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, up to each source's cap, as ``(source, source_size, target)``."""
    positive_weights = weights.select("source", col("weight").cast("double")).filter(
        "weight > 0"
    )
    sources = materialize(
        sizes.select("source", "size")
        .unionByName(positive_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .filter(col("source_size").isNotNull())
        .fillna({"weight": 0.0}),
        "sources",
    )
    cap = max_epochs * col("source_size")
    weight = col("weight")
    # Water-filling: the words per unit of weight increase as more sources reach their cap.
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or n_capped <= prev_n_capped:
            target = least(cap, words_per_weight * weight).alias("target")
            return sources.select("source", "source_size", target)
        words_per_weight = (budget_share * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def build_slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each block of each source to a slot in the mix, as ``(slot, source, block)``.

    The first 2 ** k van der Corput points hit each of 2 ** k equal cells once. A source is assigned
    consecutive cells, one per block, so it gets exactly its share; leftover cells stay empty.
    """
    n_blocks = ceil(F.round("target") / block_words).alias("blocks")
    block_counts = targets.select("source", n_blocks).filter("blocks > 0")
    (total_blocks,) = block_counts.agg(F.sum("blocks")).first()
    n_bits = max(((total_blocks or 1) - 1).bit_length(), 1)
    cell_ranges = with_running_total(
        block_counts, col("blocks"), [], ["source"], "stop"
    )
    first_cell = col("stop") - col("blocks")
    last_cell = col("stop") - 1
    bins = sequence(
        _int_div(first_cell, _CELLS_PER_BIN), _int_div(last_cell, _CELLS_PER_BIN)
    )
    cell = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("bigint")
    points = targets.sparkSession.range(1 << n_bits).select(
        col("id").alias("slot"),
        cell.alias("cell"),
        _int_div(cell, _CELLS_PER_BIN).alias("bin"),
    )
    slots = points.join(cell_ranges.withColumn("bin", explode(bins)), "bin")
    assigned_slots = slots.filter(col("cell").between(first_cell, last_cell)).select(
        "slot", "source"
    )
    ranked = with_row_number(assigned_slots, ["source"], ["slot"], "rank")
    return ranked.select("slot", "source", (col("rank") - 1).alias("block"))


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its target and split them into blocks."""
    with_quota = documents.withColumn("quota", F.round("target").cast("bigint"))
    epochs = sequence(lit(1), ceil(col("quota") / col("source_size")).cast("int"))
    epoch_docs = with_quota.filter("size > 0 AND quota > 0").select(
        "row_id", "doc_key", "source", "size", "quota", explode(epochs).alias("epoch")
    )
    shuffle_order = [
        "epoch",
        xxhash64(lit(seed), "epoch", "doc_key"),
        "doc_key",
        "row_id",
    ]
    with_offsets = with_running_total(
        epoch_docs, col("size"), ["source"], shuffle_order, "stop"
    )
    start = col("stop") - col("size")
    stop = least("stop", "quota")
    block = explode(
        sequence(_int_div(start, block_words), _int_div(stop - 1, block_words))
    )
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    piece_columns = {
        "place": piece_start - block_start,
        "first_word": piece_start - start,
        "n_words": least(stop, block_start + block_words) - piece_start,
    }
    return (
        with_offsets.filter(start < stop)
        .withColumn("block", block)
        .withColumns(piece_columns)
    )


def _join_on_source(left: DataFrame, right: DataFrame, *extra_keys: str) -> DataFrame:
    join_key = struct("source", *extra_keys)
    keyed_right = right.withColumn("key", join_key).drop("source", *extra_keys)
    return left.withColumn("key", join_key).join(keyed_right, "key").drop("key")


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
