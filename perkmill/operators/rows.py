"""Per-group row selection and deduplication. Each operator reduces its groups before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.columns import ColumnOrName, as_column


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter on that
    column and pushes it down to the scan. Wrapping it in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def deduplicate_by_id(
    df: DataFrame, id_column: str, *columns: ColumnOrName
) -> DataFrame:
    """Deduplicate an at-least-once log, selecting only the id and ``columns``.

    Rows with the same id are exact duplicates, so a hash aggregate on the projection is enough.
    """
    return df.select(id_column, *columns).distinct()


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` ascending with nulls first."""
    return _keep_one_per_key(df, keys, order_by, F.min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by`` ascending with nulls first."""
    return _keep_one_per_key(df, keys, order_by, F.max_by)


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_kept")
    )
    return deduped.select(*keys, "_kept.*")


def keep_latest_version(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], earliest: str
) -> DataFrame:
    """Like ``keep_last``, but take the per-key minimum of the ``earliest`` column.

    Reapplying this to partial results is equivalent to applying it to all of their input rows, so
    deliveries can be merged idempotently and in any order.
    """
    values = F.struct(*(name for name in df.columns if name not in (*keys, earliest)))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_kept"),
        F.min(earliest).alias(earliest),
    )
    return latest.select(*keys, "_kept.*", earliest).select(df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number in the ``rank`` column.

    Because the limit is a literal, each task shuffles at most that many rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= limit)


def take_quota(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    quota: ColumnOrName,
    max_quota: int,
    rank: str,
) -> DataFrame:
    """Like ``top_per_group``, but with a per-group ``quota`` capped at ``max_quota``."""
    ranked = top_per_group(df, keys, order_by, max_quota, rank)
    return ranked.filter(F.col(rank) <= as_column(quota))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_group(groups: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Sum every non-key column of ``metric_dfs`` for each row of ``groups``.

    Groups without metrics get zeros, and metrics for unknown groups are ignored.
    """
    keys = groups.columns
    combined = union_by_name(groups.withColumn("_listed", F.lit(True)), *metric_dfs)
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined.columns
        if name not in (*keys, "_listed")
    ]
    totals = combined.groupBy(*keys).agg(F.max("_listed").alias("_listed"), *sums)
    return totals.filter("_listed").drop("_listed")
