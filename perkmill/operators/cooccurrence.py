"""Co-occurrence counts for a fixed, low-cardinality set of values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.columns import ColumnOrName


def count_combinations(df: DataFrame, members: ColumnOrName) -> DataFrame:
    """Return each distinct set in an array column as ``members``, with its row count ``n``."""
    combination = F.sort_array(F.array_distinct(members)).alias("members")
    return df.groupBy(combination).agg(F.count("*").alias("n"))


def co_occurrence(combinations: DataFrame) -> DataFrame:
    """Return the joint count ``n_both`` and totals ``n_a``, ``n_b`` per co-occurring ``a < b``.

    Intended for values from a settings table, such as cities or labels: the counts table is
    quadratic in the number of distinct values, regardless of the input row count.
    """
    counts = (
        combinations.withColumn("a", F.explode("members"))
        .withColumn("b", F.explode("members"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_both"))
    )
    # A member's highest count is its self-pair, which equals its total count.
    totals = {
        f"n_{side}": F.max("n_both").over(Window.partitionBy(side)) for side in "ab"
    }
    return counts.withColumns(totals).filter("a < b")
