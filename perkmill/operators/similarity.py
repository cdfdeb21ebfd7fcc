"""An exact Jaccard similarity join using prefix filtering.

Tokens are sorted by ascending frequency. Two sets with ``overlap`` tokens in common must share one
of their first ``size - overlap + 1`` tokens, and two of their first ``size - overlap + 2`` (Xiao et
al., WWW 2008; Wang, Li and Feng, SIGMOD 2012). Only these rare tokens, or pairs of them, are used
as join keys, so a token found in a third of all sets generates no candidates by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.operators.joins import lookup_join, salted_join
from perkmill.operators.rows import with_computed
from perkmill.sources.scratch import materialize

# Token pairs are far more selective than single tokens, but large sets generate too many of them.
LARGEST_PAIRED_SET = 32

_EPSILON = 1e-9


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``left_key, right_key, similarity`` for all set pairs at or above the threshold.

    ``sets`` holds both join sides as ``is_left``, ``key`` and ``tokens`` (an array of unique values).
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    sorted_sets = materialize(_sort_tokens_by_frequency(materialize(sets)))
    as_smaller, as_larger = _build_signatures(threshold)

    def build_side(
        side: str, if_left_smaller: Column, if_right_smaller: Column
    ) -> DataFrame:
        cases = F.posexplode(F.array(if_left_smaller, if_right_smaller)).alias(
            "case", "signatures"
        )
        return (
            sorted_sets.filter(F.col("is_left") == (side == "left"))
            .select("key", "tokens", cases)
            .select("key", "tokens", "case", F.explode("signatures").alias("signature"))
            .toDF(f"{side}_key", f"{side}_tokens", "case", "signature")
        )

    left = build_side("left", as_smaller, as_larger)
    right = build_side("right", as_larger, as_smaller)
    n_left = F.size("left_tokens")
    n_right = F.size("right_tokens")
    length_filter = (
        F.least(n_left, n_right) >= F.greatest(n_left, n_right) * threshold - _EPSILON
    )
    candidates = salted_join(left, right, ["case", "signature"]).filter(
        (F.col("case") == (n_left > n_right).cast("int")) & length_filter
    )
    overlap = F.size(F.array_intersect("left_tokens", "right_tokens"))
    similarity = F.col("shared") / (n_left + n_right - F.col("shared"))
    return (
        with_computed(candidates, "shared", overlap)
        .select("left_key", "right_key", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
        .distinct()
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    tokens = sets.select("is_left", "key", F.explode("tokens").alias("token"))
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    tokens_with_counts = lookup_join(tokens, tokens.groupBy("token").count(), ["token"])
    return tokens_with_counts.groupBy("is_left", "key").agg(
        sorted_tokens.alias("tokens")
    )


def _build_signatures(threshold: float) -> tuple[Column, Column]:
    """Build a set's prefix signatures for when it is the smaller and the larger set of a pair.

    The smaller set determines whether single tokens or token pairs are used. The larger set emits
    every signature type that a smaller set of compatible size could use.
    """

    def min_overlap(ratio: float, size: Column) -> Column:
        return F.ceil(size * ratio - _EPSILON).cast("int")

    def hash_tokens(overlap: Column) -> Column:
        return F.transform(
            F.slice("tokens", 1, size - overlap + 1), lambda t: F.xxhash64(t)
        )

    def hash_pairs(overlap: Column) -> Column:
        return F.flatten(
            F.transform(
                F.slice("tokens", 1, size - overlap + 2),
                lambda second, index: F.transform(
                    F.slice("tokens", 1, index), lambda first: F.xxhash64(first, second)
                ),
            )
        )

    size = F.size("tokens")
    overlap_ratio = 2 * threshold / (1 + threshold)
    with_larger = min_overlap(overlap_ratio, size)
    with_smaller = min_overlap(threshold, size)
    use_pairs = (with_larger >= 2) & (size <= LARGEST_PAIRED_SET)
    as_smaller = F.when(use_pairs, hash_pairs(with_larger)).otherwise(
        hash_tokens(with_larger)
    )

    # The minimum overlap with a smaller set is also a lower bound on that set's size.
    needs_pairs = with_smaller <= LARGEST_PAIRED_SET
    needs_tokens = (min_overlap(overlap_ratio, with_smaller) < 2) | (
        size > LARGEST_PAIRED_SET
    )
    signature_arrays = F.array(
        F.when(needs_pairs, hash_pairs(with_smaller)),
        F.when(needs_tokens, hash_tokens(with_smaller)),
    )
    return as_smaller, F.flatten(F.array_compact(signature_arrays))
