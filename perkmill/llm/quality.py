"""Document quality filters with adaptive thresholds per language and source.

Fixed thresholds for word length, capitals or symbols suit one kind of text and misclassify German,
source code or tables. Instead, each signal's quartiles are estimated from a mergeable sketch for
the document's language and source, and extreme outliers are rejected. No fixed percentage is
dropped, so a clean source loses no documents.

Texts are scanned once with built-in Spark functions, and only their metrics are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import evaluate_once
from perkmill.llm.documents import WORD, or_empty, split_words
from perkmill.llm.quantile_sketch import build_sketches, estimate_quantiles
from perkmill.operators.joins import lookup_join
from perkmill.operators.rows import with_computed
from perkmill.sources.scratch import materialize


class QualitySignal(NamedTuple):
    """A non-negative SQL expression over ``compute_quality_metrics`` columns; higher is worse.

    ``least_spread`` is a floor on the interquartile range (IQR), e.g. when most values are zero.
    """

    name: str
    value: str
    least_spread: float
    low_is_bad: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 1.0, low_is_bad=True),
    QualitySignal("symbols", "n_symbols / n_words", 0.04),
    QualitySignal("capitals", "n_capitals / word_chars", 0.1),
    QualitySignal("non_letters", "n_non_letters / word_chars", 0.1),
    QualitySignal("duplicate_lines", "dup_line_chars / n_chars", 0.1),
    QualitySignal("doubled_words", "n_doubled_words / n_words", 0.08),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two base rules and the adaptive thresholds.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated n-grams of ``window_words`` words. Thresholds are set ``reach`` IQRs beyond the
    quartiles of the documents that pass. A language and source with fewer than ``min_group_size``
    passing documents falls back to the language-level quartiles.

    ``word`` is the regex that matches a word. Chinese and Japanese need
    ``documents.WORD_OR_IDEOGRAPH``; otherwise each paragraph would count as one word.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    window_words: int = 8
    reach: float = 3.0
    min_group_size: int = 50
    signals: tuple[QualitySignal, ...] = SIGNALS
    word: str = WORD


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and ``failed_signals`` names.

    A null language or source forms its own group. Null and empty texts have no words and fail the
    base rules, long texts are not truncated, and a value equal to a threshold passes. Each input
    row produces one output row and counts toward the sketches, including duplicates and rows with
    a null id. Empty input produces no rows. Other columns are ignored.
    """
    return _fit_and_apply_thresholds(
        compute_quality_metrics(docs, rules).drop("doc"), rules
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns.

    Rows are materialized to scratch storage along with their metrics, which avoids a join on id.
    """
    return (
        _fit_and_apply_thresholds(compute_quality_metrics(docs, rules), rules)
        .filter("kept")
        .select("doc.*")
    )


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each ``doc`` with its word, character and repetition counts and ``base_failed``."""
    df = docs.select(F.struct("*").alias("doc"), or_empty("text").alias("text"))
    df = with_computed(df, "words", split_words("text", rules.word))
    df = with_computed(
        df, "lines", F.filter(F.split("text", "\n"), lambda s: s.rlike(WORD))
    )

    def count_chars(parts: Column | str) -> Column:
        return F.length(F.array_join(parts, ""))

    def count_matching_chars(char_class: str) -> Column:
        return count_chars(F.regexp_extract_all("text", F.lit(f"{char_class}+"), 0))

    metrics = {
        "n_words": F.size("words"),
        "word_chars": count_chars("words"),
        "n_symbols": count_matching_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), rules.window_words),
        "n_chars": F.length("text"),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_non_letters": count_matching_chars(r"[^\p{L}\s\p{M}]"),
        "dup_line_chars": count_chars("lines") - count_chars(F.array_distinct("lines")),
        "n_doubled_words": F.expr(
            "size(filter(words, (word, i) -> word = get(words, i - 1)))"
        ),
    }
    df = df.select(
        "doc", *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
    )
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return df.selectExpr(
        "doc.doc_id",
        "doc.lang",
        "doc.source",
        "*",
        f"n_words < {max(rules.min_words, 1)} or {is_repetitive} as base_failed",
    )


def build_signal_sketches(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per ``lang, source, signal``. Results from several batches can be unioned."""
    values = metrics.filter("not base_failed").select(
        "lang", "source", F.inline(_signal_values(rules))
    )
    return build_sketches(values, ["lang", "source", "signal"], "value")


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``low`` (null if unbounded) and ``high`` thresholds per ``lang, source, signal``."""
    sketches = materialize(sketches)
    quantiles = {"q1": 0.25, "q3": 0.75}
    per_source = estimate_quantiles(sketches, ["lang", "source", "signal"], quantiles)
    per_source = per_source.selectExpr("*", "struct(lang, signal) as pool")
    per_language = estimate_quantiles(sketches, ["lang", "signal"], quantiles)
    per_language = per_language.selectExpr(
        "struct(lang, signal) as pool", "struct(q1, q3) as pooled"
    )
    quartiles = F.expr(f"if(n >= {rules.min_group_size}, struct(q1, q3), pooled)")

    def lookup_setting(getter: Callable[[QualitySignal], object]) -> Column:
        entries = (
            F.lit(item)
            for signal in rules.signals
            for item in (signal.name, getter(signal))
        )
        return F.create_map(*entries)[F.col("signal")]

    iqr = F.greatest(
        quartiles["q3"] - quartiles["q1"], lookup_setting(lambda s: s.least_spread)
    )
    low = F.when(
        lookup_setting(lambda s: s.low_is_bad), quartiles["q1"] - rules.reach * iqr
    )
    high = quartiles["q3"] + rules.reach * iqr
    groups = lookup_join(per_source, per_language, ["pool"], "inner")
    return groups.select(
        "lang", "source", "signal", low.alias("low"), high.alias("high")
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``failed_signals`` and ``kept``. Groups without thresholds use only the base rules."""
    group_key = F.struct("lang", "source").alias("group")
    entries = F.collect_list(F.struct("signal", F.struct("low", "high")))
    per_group = materialize(
        thresholds.groupBy(group_key).agg(F.map_from_entries(entries).alias("limits"))
    )

    def is_outlier(measurement: Column) -> Column:
        bounds = F.col("limits")[measurement["signal"]]
        return (measurement["value"] < bounds["low"]) | (
            measurement["value"] > bounds["high"]
        )

    failed = F.when(
        ~F.col("base_failed"), F.filter(_signal_values(rules), is_outlier)["signal"]
    )
    return (
        lookup_join(metrics.select("*", group_key), per_group, ["group"])
        .select(*metrics.columns, F.coalesce(failed, F.array()).alias("failed_signals"))
        .withColumn("kept", F.expr("not base_failed and size(failed_signals) = 0"))
    )


def _fit_and_apply_thresholds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = materialize(metrics)
    return apply_thresholds(
        metrics, compute_thresholds(build_signal_sketches(metrics, rules), rules), rules
    )


def _signal_values(rules: QualityRules) -> Column:
    pairs = ((F.lit(s.name), F.expr(s.value).cast("double")) for s in rules.signals)
    return F.array(
        *(F.struct(name.alias("signal"), value.alias("value")) for name, value in pairs)
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Most texts have no repeats, which a cheap hash check confirms. For the rest, the n-grams
    themselves are sorted so that duplicates are adjacent.
    """
    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(" ", *(words[start + i] for i in range(ngram_size)))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, i - 1)["words"], F.get(ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, is_repeated)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(ngram_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, n: total + n)

    n_hashes = F.size(F.array_distinct(_window_prefix_hashes(words, ngram_size)))
    ngrams = F.transform(
        starts, lambda i: F.struct(get_ngram(i).alias("words"), i.alias("start"))
    )
    n_repeated = evaluate_once(
        evaluate_once(F.sort_array(ngrams), find_repeat_starts), count_covered_words
    )
    return F.when(
        (F.size(words) <= ngram_size) | (n_hashes == F.size(words)), 0
    ).otherwise(n_repeated)


def _window_prefix_hashes(words: Column, ngram_size: int) -> Column:
    """Hash the k words from each position, with k the largest power of two <= ``ngram_size``."""
    half = 1 << ngram_size.bit_length() >> 2
    if not half:
        return F.transform(words, lambda word: F.xxhash64(word))

    def combine_hashes(hashes: Column) -> Column:
        shifted = F.slice(hashes, half + 1, F.size(hashes))
        return F.zip_with(hashes, shifted, lambda left, right: F.xxhash64(left, right))

    return evaluate_once(_window_prefix_hashes(words, half), combine_hashes)
