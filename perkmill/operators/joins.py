"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROUTE = "_route"
_SALTS = ("_left_salt", "_right_salt")

# Above this many partitions, a shuffle by default reports only the average size of its blocks.
_MAX_EXACTLY_SIZED_PARTITIONS = 2000


def warn_if_skew_unhandled(spark: SparkSession) -> None:
    """Warn if the session's settings would leave all rows of a hot join key in one task."""
    aqe_flags = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    missing = [
        f"{name}=true" for name in aqe_flags if spark.conf.get(name).lower() != "true"
    ]
    n_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(n_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    skew_factor_key = "spark.shuffle.accurateBlockSkewedFactor"
    if (
        n_partitions > _MAX_EXACTLY_SIZED_PARTITIONS
        and float(spark.conf.get(skew_factor_key, "0")) <= 0
    ):
        missing.append(f"{skew_factor_key}=5")
    if missing:
        warnings.warn(
            f"Hot join keys will not be split; set {' and '.join(missing)}",
            stacklevel=2,
        )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, splitting hot keys in ``df`` across tasks.

    No broadcast is forced: Spark broadcasts ``lookup`` only if it is small enough. Otherwise
    adaptive query execution (AQE) splits the skewed partitions, but only when both sides come
    directly from a shuffle. A lookup that was just aggregated by the same key would keep its
    partitioning and silently disable skew handling. Adding a hash of the key to the join keys
    forces a dedicated shuffle on both sides, which no downstream step depends on.
    """
    warn_if_skew_unhandled(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    left = df.withColumn(_ROUTE, key_hash)
    right = lookup.withColumn(_ROUTE, key_hash)
    return left.join(right, [*keys, _ROUTE], how).drop(_ROUTE)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 256
) -> DataFrame:
    """Inner join two tables of distinct rows, either of which may have heavily skewed keys.

    The output of such a join is far larger than its input, and AQE, which sizes partitions by
    input, would coalesce it into too few tasks. Instead, each key is salted into buckets of about
    ``rows_per_salt`` rows per side, and the bucket pairs are spread over a fixed number of
    partitions. Only rows of keys with multiple buckets are replicated.
    """
    spark = left.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)

    tagged_keys = left.selectExpr(*keys, "0 as side").union(
        right.selectExpr(*keys, "1 as side")
    )
    n_salts = F.array(
        *(F.expr(f"ceil(count_if(side = {n}) / {rows_per_salt})") for n in (0, 1))
    )
    hot_keys = (
        tagged_keys.groupBy(*keys)
        .agg(n_salts.alias("_n_salts"))
        .filter("array_max(_n_salts) > 1")
    )

    def add_salts(df: DataFrame, side: int, other_side: int) -> DataFrame:
        n_own_salts, n_other_salts = (
            F.expr(f"greatest(_n_salts[{n}], 1)") for n in (side, other_side)
        )
        return (
            lookup_join(df, hot_keys, keys)
            .withColumn(_SALTS[side], F.pmod(F.xxhash64(*df.columns), n_own_salts))
            .withColumn(
                _SALTS[other_side], F.explode(F.sequence(F.lit(0), n_other_salts - 1))
            )
            .drop("_n_salts")
            .repartition(n_partitions, *keys, *_SALTS)
        )

    return (
        add_salts(left, 0, 1)
        .hint("merge")
        .join(add_salts(right, 1, 0), [*keys, *_SALTS])
        .drop(*_SALTS)
    )
