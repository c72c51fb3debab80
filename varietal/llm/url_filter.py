"""Allow or block URLs by explicit rules, falling back to gradient-boosted trees.

The lexical features are SQL expressions and the model is from MLlib, so inference stays in the JVM.
"""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_remove,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    greatest,
    ifnull,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from varietal.llm.corpus import packed
from varietal.llm.text_columns import ascii_lower, evaluate_once
from varietal.operators.joins import broadcast_if_small
from varietal.sources.folders import materialize, scratch_tables

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Pseudo-count that smooths each host suffix's block rate toward the overall block rate.
_SMOOTHING_URLS = 20


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and the block-rate statistics that its features use.

    ``trees`` is None if the training sample did not contain both classes.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_share: float


def fit_url_model(
    labelled: DataFrame,
    max_rows: int = 50_000,
    trees: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a URL classifier on ``labelled(url, label)``, 1 meaning block.

    Suffix statistics use all labelled URLs; the trees use a hash-based sample of at most
    ``max_rows``. URLs are deduplicated and count as blocked if any of their rows is. Null labels
    are ignored. If either class is absent, every URL is scored with the overall block rate, which
    is 0 when there are no labels.
    """
    valid_labels = labelled.filter(col("label").isin(0, 1))
    with scratch_tables(labelled.sparkSession, "url-model") as write_scratch:
        urls = write_scratch(
            valid_labels.groupBy("url").agg(F.max("label").alias("label"))
        )
        block_rate = urls.agg(avg("label")).first()[0] or 0.0
        parsed = urls.withColumns(split_url("url"))
        smoothed_count = F.sum("label") + _SMOOTHING_URLS * block_rate
        smoothed_rate = smoothed_count / (count("*") + _SMOOTHING_URLS)
        suffix_stats = materialize(
            parsed.groupBy(_host_suffix().alias("suffix")).agg(
                smoothed_rate.alias("suffix_block_share"),
                count("*").alias("suffix_urls"),
            ),
            "url-suffixes",
        )
        hash_ordered = _with_features(parsed, suffix_stats, block_rate).orderBy(
            xxhash64("url")
        )
        sample = write_scratch(hash_ordered.limit(max_rows).select("features", "label"))
        if sample.agg(F.min("label") < F.max("label")).first()[0]:
            gbt = GBTClassifier(
                maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed
            )
            return UrlModel(gbt.fit(sample), suffix_stats, block_rate)
    return UrlModel(None, suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, block_threshold: float = 0.5
) -> DataFrame:
    """Classify ``pages(url)``, returning ``(row, host, path, rule, verdict, block_score)`` per row.

    ``row`` holds the input row as a struct to avoid column name collisions. Duplicate rows are
    preserved. A URL that is null or lacks '://' has an empty host and path.

    A rule in ``rules(host, path, verdict)`` matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest matching rule takes precedence, with ties broken by
    the longer host and then in favor of 'block'. If no rule matches, the URL is blocked when
    ``block_score`` is at least ``block_threshold``. Rules with a null host or verdict are ignored,
    and either table may be empty.
    """
    urls = pages.select(packed(pages), ifnull("url", lit("")).alias("url"))
    with_rule = _with_best_rule(urls.withColumns(split_url("url")), rules)
    if model.trees:
        featurized = _with_features(with_rule, model.suffixes, model.block_share)
        scored = model.trees.transform(featurized).withColumn(
            "block_score", vector_to_array(col("probability"))[1]
        )
    else:
        scored = with_rule.withColumn("block_score", lit(model.block_share))
    model_verdict = when(col("block_score") >= block_threshold, "block").otherwise(
        "allow"
    )
    verdict = coalesce("best.verdict", model_verdict).alias("verdict")
    return scored.select("row", "host", "path", "best.rule", verdict, "block_score")


def split_url(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host``, the ``path`` and ``query`` after the first '://'."""
    host, path, query = (
        regexp_extract(ifnull(url, lit("")), _URL_PATTERN, n) for n in (1, 2, 3)
    )
    return {"host": ascii_lower(host), "path": path, "query": query}


def lexical_features() -> dict[str, Column]:
    """Return feature expressions over the ``url``, ``host``, ``path`` and ``query`` columns."""
    url = ifnull("url", lit(""))

    def count_matches(text: Column | str, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column | str) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length("host"),
        "host_depth": count_matches("host", r"[^.]+"),
        "host_hyphens": count_matches("host", "-"),
        "path_depth": count_matches("path", "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio("host"),
        "entropy": evaluate_once(url, _entropy),
        "host_entropy": evaluate_once(col("host"), _entropy),
        "parameters": count_matches("query", "[^&]+"),
        "query_length": length("query"),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the characters, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_term
    )


def _host_suffix() -> Column:
    return substring_index("host", ".", -1)


def _with_features(
    parsed: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    suffix_features = [
        ifnull("suffix_block_share", lit(block_rate)),
        zeroifnull("suffix_urls"),
    ]
    features = (
        feature.cast("double")
        for feature in (*lexical_features().values(), *suffix_features)
    )
    joined = parsed.join(
        broadcast_if_small(suffix_stats), _host_suffix() == col("suffix"), "left"
    )
    return joined.withColumn("features", array_to_vector(array(*features)))


def _with_best_rule(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-precedence matching rule as the ``best`` column.

    Uses one lookup join per distinct host depth in the rules, so URL rows never fan out.
    """
    host = ascii_lower("host")
    path = ifnull("path", lit(""))
    rule_struct = struct(
        length(concat(host, path)).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        concat(host, path).alias("rule"),
        path.alias("path"),
    )
    rules_by_host = materialize(
        rules.dropna(subset=["host", "verdict"])
        .groupBy(host.alias("ruled_host"))
        .agg(collect_set(rule_struct).alias("entries")),
        "url-rules",
    )
    (host_depths,) = rules_by_host.agg(
        collect_set(size(split("ruled_host", r"\.")))
    ).first()
    lookup = broadcast_if_small(rules_by_host)
    matching_rules = F.filter(
        "entries", lambda rule: col("path").startswith(rule["path"])
    )
    null_rule = lit(None).cast(lookup.schema["entries"].dataType.elementType)
    with_rule = parsed.withColumn("best", null_rule)
    for depth in sorted(host_depths):
        with_rule = (
            with_rule.withColumn("ruled_host", substring_index("host", ".", -depth))
            .join(lookup, "ruled_host", "left")
            .withColumn("best", greatest("best", array_max(matching_rules)))
            .drop("ruled_host", "entries")
        )
    return with_rule
