"""Quality filtering by tokenizer fertility: low-quality text tokenizes differently from prose.

Symbol noise and encoded data split into short tokens, corrupt characters trigger byte fallback, and
menus and keyword spam repeat a few tokens. Normal values vary by language, so each language's
bounds are estimated from its own texts and smoothed with a prior from all texts in its script.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
    xxhash64,
)

from trailhouse.llm import text_measures
from trailhouse.llm.rows import find_hot_row_keys, row_key, join_group_rows
from trailhouse.llm.text import map_text_column
from trailhouse.llm.vocabularies import resolve_vocabulary_path
from trailhouse.workspace import materialized

TOKEN_METRICS = ("chars_per_token", "fallback_share", "token_entropy")

# Fixed limits for prose in any language, in TOKEN_METRICS order. Vocabularies trained mostly on
# English split other scripts into shorter tokens and use byte fallback more often. The minimum
# Latin entropy is a tenth below that of any text labelled as clean; the other limits are estimates.
_LIMITS_BY_SCRIPT = {
    "latin": ((0.8, 6.5), (0.0, 0.3), (4.7, 12.0)),
    "cyrillic": ((1.0, 5.0), (0.0, 0.3), (4.0, 12.0)),
    "greek": ((0.7, 4.0), (0.0, 0.4), (3.5, 12.0)),
    "arabic": ((0.6, 4.0), (0.0, 0.5), (3.0, 12.0)),
    "hebrew": ((0.6, 4.0), (0.0, 0.5), (3.0, 12.0)),
    "devanagari": ((0.4, 3.0), (0.0, 0.8), (3.0, 12.0)),
    "thai": ((0.5, 3.0), (0.0, 0.7), (3.0, 12.0)),
    "hangul": ((0.4, 3.0), (0.0, 0.7), (3.0, 12.0)),
    "han": ((0.4, 3.0), (0.0, 0.7), (4.0, 12.0)),
    "other": ((0.2, 3.0), (0.0, 1.0), (1.5, 12.0)),
}
# Maximum deviation of a language's true median from its script's, as (factor, margin). Vocabulary
# coverage varies widely between languages of one script, but their token entropy is similar.
_LANGUAGE_GAPS = {
    "chars_per_token": (3.5, 0.0),
    "fallback_share": (1.0, 0.3),
    "token_entropy": (1.0, 0.0),
}
_BINS_PER_UNIT = 200


@dataclass(frozen=True)
class QualityRules:
    """Configuration for ``evaluate_quality``.

    ``vocabularies`` are SentencePiece models or tiktoken rank files, given as paths or as names in
    ``$TOKENIZER_DIR``. Each (language, script) group gets bounds around its medians. They extend
    ``spreads`` times the distance to the nearer quartile, and at least ``tolerance`` times the
    median below and twice that above. The fallback share may always exceed its median by
    ``fallback_tolerance`` and has no lower bound. Medians and spreads are shrunk towards a
    script-level prior, weighted as ``prior_texts`` of the language's own texts.
    """

    vocabularies: tuple[str, ...] = (
        "piece_bpe_32k.model",
        "byte_bpe_multi_50k.tiktoken",
    )
    min_words: int = 50
    max_repeat_percent: int = 50
    prior_texts: int = 20
    spreads: float = 7.0
    tolerance: float = 0.15
    fallback_tolerance: float = 0.1


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute text metrics for each document and check them against the quality rules.

    Returns ``doc_id``, the metrics, ``base_failed``, ``kept``, ``reason`` and ``row_key`` for each
    input row.

    ``base_failed`` flags texts with too few words, including null and empty ones, or with too many
    words in repeated trigrams. Any other text is kept if it contains a letter and all its metrics
    are within both its script's limits and its language's bounds, inclusive. A null ``lang`` is
    treated as a separate language. Identical texts get the same result. Each cluster of duplicates
    (exact, whitespace-only or near-duplicate) counts once when estimating the bounds.
    """
    paths = [resolve_vocabulary_path(name) for name in rules.vocabularies]
    texts = docs.select(
        "doc_id", row_key(), "lang", xxhash64("text").alias("text_hash"), "text"
    )
    compute_metrics = partial(text_measures.measure_texts, paths)
    metrics = map_text_column(
        texts, "text", compute_metrics, text_measures.METRICS_SCHEMA
    )
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    metrics = metrics.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | repetitive
    )
    metrics = materialized(
        metrics.withColumn("group", struct("lang", "script")), "measures"
    )
    bounds = materialized(compute_quality_bounds(metrics, rules), "bands")

    reason = when(col("n_words") < rules.min_words, "too_short").when(
        repetitive, "repetitive"
    )
    reason = reason.when(col("script") == "none", "no_letters")
    for get_bounds in (_script_limits, lambda name: col(f"{name}_band")):
        for name in TOKEN_METRICS:
            reason = reason.when(col(name) < get_bounds(name)[0], f"low_{name}")
            reason = reason.when(col(name) > get_bounds(name)[1], f"high_{name}")
    return (
        join_group_rows(metrics, bounds, ["group"], "n_rows")
        .select(*metrics.columns, reason.isNull().alias("kept"), reason.alias("reason"))
        .drop("lang", "text_hash", "family_keys", "group")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, including duplicates, with all columns."""
    results = evaluate_quality(docs, rules)
    rejected = materialized(
        results.filter("NOT kept").select("row_key").distinct(), "rejected"
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    return (
        find_hot_row_keys(results)
        .join(keyed_docs, rejected, "left_anti")
        .select("row.*")
    )


def compute_quality_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``n_rows`` and each metric's ``[low, high]`` per (language, script) ``group``."""
    group_counts = metrics.groupBy("group").agg(count("*").alias("n_rows"))
    group_stats = materialized(
        _compute_group_stats(_select_representative_texts(metrics)), "norms"
    )
    script_means = [
        (F.sum(col("n_texts") * col(name)[stat]) / F.sum("n_texts")).alias(
            f"{name}_{stat}"
        )
        for name in TOKEN_METRICS
        for stat in ("median", "spread")
    ]
    group_stats = group_stats.withColumn("script", col("group.script"))
    stats = group_stats.join(
        broadcast(group_stats.groupBy("script").agg(*script_means)), "script"
    )
    bounds = [
        _learned_bounds(name, rules).alias(f"{name}_band") for name in TOKEN_METRICS
    ]
    return group_counts.join(stats.select("group", *bounds), "group", "left")


def _script_limits(name: str) -> Column:
    """Return a metric's fixed ``[low, high]`` limits for the row's ``script``."""
    limits = [
        lit(list(ranges[TOKEN_METRICS.index(name)]))
        for ranges in _LIMITS_BY_SCRIPT.values()
    ]
    return map_from_arrays(lit(list(_LIMITS_BY_SCRIPT)), array(*limits))[col("script")]


def _learned_bounds(name: str, rules: QualityRules) -> Column:
    weight = col("n_texts") / (col("n_texts") + rules.prior_texts)
    group_median, group_spread, script_median, script_spread = (
        col(column) / _BINS_PER_UNIT
        for column in (
            f"{name}.median",
            f"{name}.spread",
            f"{name}_median",
            f"{name}_spread",
        )
    )
    factor, margin = _LANGUAGE_GAPS[name]
    min_median = script_median / factor - margin
    max_median = script_median * factor + margin
    clamped_median = least(greatest(group_median, min_median), max_median)
    median = weight * group_median + (1 - weight) * clamped_median
    half_width = rules.spreads * (weight * group_spread + (1 - weight) * script_spread)
    if name == "fallback_share":
        return array(
            lit(0.0), median + greatest(half_width, lit(rules.fallback_tolerance))
        )
    min_margin = rules.tolerance * median
    # A group may mix languages, as the null group does, so avoid rejecting its best-tokenized texts.
    upper_quartile = col(f"{name}.upper") / _BINS_PER_UNIT
    high = greatest(
        median + half_width, median + 2 * min_margin, upper_quartile + min_margin
    )
    return array(median - greatest(half_width, min_margin), high)


def _select_representative_texts(metrics: DataFrame) -> DataFrame:
    """Return the ``group`` and metrics of one text per near-duplicate cluster.

    Only texts that pass the base checks and script limits are considered. A text represents its
    cluster if it sorts first in every one of its LSH buckets. An edit may change one LSH key, but
    it would have to change all of them for the duplicate to be counted separately.
    """
    candidates = metrics.filter("NOT base_failed")
    for name in TOKEN_METRICS:
        candidates = candidates.filter(
            col(name).between(_script_limits(name)[0], _script_limits(name)[1])
        )
    text_metrics = struct("text_hash", *TOKEN_METRICS).alias("text")
    return (
        candidates.select(
            "group", text_metrics, posexplode("family_keys").alias("kind", "key")
        )
        .groupBy("group", "kind", "key")
        .agg(F.min("text").alias("text"))
        .groupBy("group", "text")
        .count()
        .filter(col("count") == text_measures.N_LSH_KEYS)
        .select("group", "text.*")
        .drop("text_hash")
    )


def _compute_group_stats(metrics: DataFrame) -> DataFrame:
    """Return ``n_texts`` and each metric's ``median``, ``spread`` and ``upper`` quartile per group.

    The statistics are in units of histogram bins. The fine-grained histograms are small and do not
    depend on row order.
    """
    unpivoted = metrics.unpivot("group", list(TOKEN_METRICS), "measure", "value")
    bin_idx = F.round(col("value") * _BINS_PER_UNIT).cast("long").alias("value")
    metric_window = Window.partitionBy("group", "measure")
    cum_count = col("through")
    total = col("total")
    q1, median, q3 = (
        F.min(when(4 * cum_count >= quartile * total, col("value")))
        for quartile in (1, 2, 3)
    )
    # Low-quality texts skew the quartile on one side, so the nearer quartile is more robust.
    spread = least(median - q1, q3 - median)
    return (
        unpivoted.groupBy("group", "measure", bin_idx)
        .count()
        .withColumn("through", F.sum("count").over(metric_window.orderBy("value")))
        .withColumn("total", F.sum("count").over(metric_window))
        .groupBy("group", total.alias("n_texts"))
        .pivot("measure", list(TOKEN_METRICS))
        .agg(struct(median.alias("median"), spread.alias("spread"), q3.alias("upper")))
    )
