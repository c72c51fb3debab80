"""Find passages of a benchmark in documents by a prefix-filtered set join, in SQL functions only.

Each window of an item is the set of its shingles with their offsets. A stretch of a document that
may miss m of them must hold one of any m + 1, so only a window's m + 1 rarest shingles, its
prefix, are joined. The offset of a match says where the window would start; it must fit into the
document there; and that stretch is then compared with the window word by word. Hashes only propose
candidates, so the result is exact.

The documents are read once and never shuffled. A Bloom filter of bounded size lets through only
the shingles that the benchmark may hold, each with the few words around it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    ifnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from varietal.llm.corpus import doc_key, anti_join_docs
from varietal.llm.text_columns import ascii_lower, evaluate_once, ngrams, tokenize
from varietal.operators.joins import broadcast_if_small
from varietal.sources.folders import materialize, scratch_tables

SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The filter has at most 2 ** 21 rows of two longs, whatever the size of the benchmark.
_BLOOM_BLOCK_BITS = 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: ``(doc_key, n_words, n_hit, spans, item_ids)``.

    Words are the runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A
    window is ``window_words`` consecutive words of a ``benchmark(item_id, text)`` row, or a whole
    shorter item. It occurs where equally many words of a document hold ``min_containment`` of its
    shingles in their places, which by default means word for word. ``spans`` are the merged word
    ranges ``[start, stop)`` of all occurrences, and ``n_hit`` is their total length.

    Null and empty texts have no words and match nothing. Texts of any length are read whole. An
    item with a null id marks words but isn't listed. Repeated items count once, repeated documents
    stay repeated, further columns are ignored, and either table may be empty.
    """
    if not (0 < shingle_words <= window_words and 0 < min_containment <= 1):
        raise ValueError(
            "A shingle must fit into a window, and containment must be in (0, 1]."
        )
    with scratch_tables(docs.sparkSession, "contamination") as store:
        item_windows = store(_item_windows(benchmark, window_words))
        shingles = store(_window_shingles(item_windows, shingle_words, min_containment))
        scanned = store(_scan(docs, shingles, window_words))
        occurrences = scanned.filter(col("shingle").isNotNull())
        prefixes = store(_rarest_shingles(shingles, occurrences))
        hits = store(
            _verify_candidates(
                occurrences.join(broadcast_if_small(prefixes), "shingle")
            )
        )
        items = (
            hits.join(broadcast_if_small(item_windows), "window")
            .groupBy("doc_key")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        report = (
            scanned.filter("is_first")
            .select("doc_key", col("n_words").cast("bigint"))
            .join(_merge_spans(hits), "doc_key", "left")
            .join(items, "doc_key", "left")
            .fillna({"n_hit": 0})
            .withColumns(
                {name: coalesce(name, array()) for name in ("spans", "item_ids")}
            )
        )
        return materialize(report, "contamination-report")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows in which `find_contamination` hits no word, with all their columns."""
    return anti_join_docs(
        docs, find_contamination(docs, benchmark, **settings).filter("n_hit > 0")
    )


def _normalized_words() -> Column:
    return tokenize(ascii_lower("text"), SEPARATOR_PATTERN)


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def windows(words: Column) -> Column:
        return ngrams(words, least(size(words), lit(window_words)))

    window = explode(evaluate_once(_normalized_words(), windows))
    return benchmark.select("item_id", window.alias("window")).distinct()


def _window_shingles(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """``(window, width, may_miss, offset, shingle)`` for every shingle of each distinct window."""
    width = least(size("window"), lit(shingle_words))
    count = size("window") - width + 1
    may_miss = count - ceil(count * lit(containment).cast("decimal(10,9)"))
    hashes = transform(ngrams(col("window"), width), lambda words: xxhash64(words))
    return (
        item_windows.select("window")
        .distinct()
        .select("window", width.alias("width"), may_miss.alias("may_miss"))
        .select("*", posexplode(hashes).alias("offset", "shingle"))
    )


def _scan(docs: DataFrame, shingles: DataFrame, window_words: int) -> DataFrame:
    """The shingles of the documents that pass the Bloom filter, with their ``position`` and the
    ``context`` in which a window around them would lie. Every document has a row ``is_first``.
    """
    widths = sorted(shingles.agg(collect_set("width")).first()[0]) or [1]
    bloom = shingles.groupBy(_bloom_block().alias("block")).agg(
        bit_or(_bloom_mask()).alias("bits")
    )
    position = col("position")
    words = col("words")
    context_start = greatest(position + col("width") - window_words, lit(0))
    context = F.slice(words, context_start + 1, position + window_words - context_start)
    placed = (
        docs.select(doc_key().alias("doc_key"), _normalized_words().alias("words"))
        .select("*", explode(lit(widths)).alias("width"))
        .select("*", posexplode_outer(words).alias("position", "word"))
        .select(
            "doc_key",
            size(words).alias("n_words"),
            ((ifnull(position, lit(0)) == 0) & (col("width") == widths[0])).alias(
                "is_first"
            ),
            "position",
            xxhash64(F.slice(words, position + 1, "width")).alias("shingle"),
            context_start.alias("context_start"),
            context.alias("context"),
        )
    )
    passes = col("bits").bitwiseAND(_bloom_mask()) == _bloom_mask()
    return (
        placed.join(broadcast(bloom), _bloom_block() == col("block"), "left")
        .filter(passes | col("is_first"))
        .withColumns({name: when(passes, col(name)) for name in ("shingle", "context")})
        .drop("block", "bits")
    )


def _bloom_block() -> Column:
    return shiftrightunsigned("shingle", 64 - _BLOOM_BLOCK_BITS)


def _bloom_mask() -> Column:
    """Three bits of a long, chosen by the lowest bits of the hash."""
    return expr(
        " | ".join(f"shiftleft(1L, int(shingle >> {by} & 63))" for by in (0, 6, 12))
    )


def _rarest_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """The prefix of each window, with rarity counted over all documents."""
    counts = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        shingles.join(counts, "shingle", "left")
        .withColumn("place", row_number().over(rarest_first))
        .filter("place <= may_miss + 1 AND frequency > 0")
        .select(*shingles.columns)
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """``(doc_key, start, window)`` of the candidates that fit their document and match there."""
    start = col("position") - col("offset")
    length = size("window")
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    stretch = F.slice("context", start - col("context_start") + 1, length)
    found, wanted = (ngrams(words, col("width")) for words in (stretch, col("window")))
    missed = size(array_remove(zip_with(found, wanted, lambda a, b: a == b), True))
    matches = candidates.filter(when(in_bounds, missed <= col("may_miss")))
    return matches.select("doc_key", start.alias("start"), "window").distinct()


def _merge_spans(hits: DataFrame) -> DataFrame:
    """``(doc_key, n_hit, spans)``; a document has at most one range for each of its words."""
    stop = F.max(col("start") + size("window")).alias("stop")
    in_order = Window.partitionBy("doc_key").orderBy("start")
    covered = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        hits.groupBy("doc_key", "start")
        .agg(stop)
        .withColumn("after_gap", col("start") > covered)
        .withColumn("span", count_if("after_gap").over(in_order))
        .groupBy("doc_key", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_key")
        .agg(
            F.sum(col("stop") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "stop"))).alias("spans"),
        )
    )
