"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows.

A sketch counts values in logarithmically spaced buckets (Masson, Rim and Lee, "DDSketch", 2019),
so every quantile is accurate to within ``RELATIVE_ERROR``. Merging sums the bucket counts and is
lossless and order-independent. Sketches from different tasks, sources or days therefore merge into
exactly the sketch of their combined values, and quantiles are deterministic across runs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

# Smaller values are treated as zero to bound the sketch size: values up to 10^9 need 1,500 buckets.
MIN_INDEXABLE_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch per key as ``bucket, n`` rows. Nulls are skipped; zeros get a null bucket."""
    bucket = F.when(
        F.col(value_col) >= MIN_INDEXABLE_VALUE,
        F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)),
    )
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*keys, bucket.alias("bucket")).agg(
        F.count("*").alias("n")
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` and the ``quantiles`` (column name to probability) for each key."""
    key_window = Window.partitionBy(*keys)
    cumulative_counts = merge_sketches(sketches, keys).withColumns(
        {
            "so_far": F.sum("n").over(key_window.orderBy(F.asc_nulls_first("bucket"))),
            "total": F.sum("n").over(key_window),
            "value": F.zeroifnull(
                2
                * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket")
                / (_BUCKET_GROWTH_FACTOR + 1)
            ),
        }
    )
    quantile_cols = (
        F.min(
            F.when(F.col("so_far") >= probability * F.col("total"), F.col("value"))
        ).alias(name)
        for name, probability in quantiles.items()
    )
    return cumulative_counts.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
