"""Skew-tolerant running aggregates over ordered groups of any size.

A window function sorts each group in a single task, which adaptive query execution cannot split.
Here the rows are first range-partitioned into slices of roughly equal size, so a hot key spans many
slices. Windows run within each slice, and per-slice aggregates carry state across the boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.columns import ColumnOrName, as_column
from perkmill.operators.rows import keep_last, union_by_name
from perkmill.sources.scratch import materialize_and_measure

_SLICE = "_slice"
_BATCHES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class OrderedFrame:
    """A DataFrame range-partitioned by ``keys`` and ``order``. Create with ``OrderedFrame.by``."""

    sliced: DataFrame
    n_slices: int
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedFrame:
        """Range-partition ``df``, which must be unique on ``keys`` and ``order`` combined.

        Range boundaries are sampled, so the result is materialized to keep the slices stable
        across downstream steps and retries.
        """
        sliced = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        materialized, max_slice_id = materialize_and_measure(sliced, F.max(_SLICE))
        return cls(materialized, max_slice_id + 1, tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def with_previous(self, name: str, value: ColumnOrName) -> OrderedFrame:
        """Add the last non-null ``value`` from the preceding rows with the same key."""
        value = as_column(value)
        sortable_value = F.when(
            value.isNotNull(), F.struct(*self.order, value.alias("_value"))
        )
        df = self._fold_earlier(sortable_value, F.max, F.coalesce)
        df = df.withColumn(name, F.col("_earlier._value"))
        return replace(self, sliced=df.drop("_earlier"))

    def with_running_total(self, name: str, value: ColumnOrName) -> OrderedFrame:
        """Add the cumulative sum of ``value`` per key, including the current row."""
        value = as_column(value)
        df = self._fold_earlier(
            value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )
        df = df.withColumn(name, F.col("_earlier") + value)
        return replace(self, sliced=df.drop("_earlier"))

    def _fold_earlier(
        self,
        value: Column,
        agg_func: Callable[[ColumnOrName], Column],
        combine_func: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def preceding_window(partition_by: Sequence[str], order_by: Sequence[str]):
            window = Window.partitionBy(*partition_by).orderBy(*order_by)
            return window.rowsBetween(Window.unboundedPreceding, -1)

        slice_keys = [*self.keys, _SLICE]
        slice_aggregates = self.sliced.groupBy(slice_keys).agg(
            agg_func(value).alias("_summary")
        )
        # Only a slice's first key can start in an earlier slice, so at most one row per slice remains.
        carryover = slice_aggregates.select(
            F.struct(*slice_keys).alias("_part"),
            agg_func("_summary")
            .over(preceding_window(self.keys, [_SLICE]))
            .alias("_carried"),
        ).filter("_carried is not null")
        return (
            self.sliced.repartitionById(self.n_slices, _SLICE)
            .withColumn(
                "_within",
                agg_func(value).over(preceding_window(slice_keys, self.order)),
            )
            .withColumn("_part", F.struct(*slice_keys))
            .join(F.broadcast(carryover), "_part", "left")
            .withColumn("_earlier", combine_func(F.col("_within"), F.col("_carried")))
            .drop("_part", "_within", "_carried")
        )


def as_of_join(
    probes: DataFrame, versions: DataFrame, key: str, time: str, version_id: str
) -> DataFrame:
    """Join each probe row to the latest version of its key at or before its timestamp.

    Both inputs must have the ``key`` and ``time`` columns. Timestamp ties are broken by the highest
    ``version_id``. The match is added as the struct ``version``, which is null if there is none.
    The inputs are unioned into one sorted timeline, which avoids a many-to-many join.
    """
    deduped = keep_last(versions, [key, time], [version_id])
    changes = deduped.select(key, time, F.struct(*deduped.columns[1:]).alias("version"))
    # Versions sort first (null _tie); the hash lets probes with the same timestamp span slices.
    salted_probes = probes.withColumn("_tie", F.xxhash64(*probes.columns))
    timeline = OrderedFrame.by(
        union_by_name(salted_probes, changes), [key], [time, "_tie"]
    )
    return (
        timeline.with_previous("version", "version")
        .rows.filter("_tie is not null")
        .drop("_tie")
    )


def ordered_batches(df: DataFrame, id_column: str, size: int) -> DataFrame:
    """Split rows into batches in id order and return ``batch_no, first_id, last_id, n_rows``.

    Duplicate ids are pre-aggregated into counts and can span any number of batches.
    """
    if size < 1:
        raise ValueError("A batch must hold at least one row")
    id_counts = df.groupBy(F.col(id_column).alias("id")).agg(F.count("*").alias("n"))
    row_ranges = (
        OrderedFrame.by(id_counts, [], ["id"]).with_running_total("stop", "n").rows
    )
    row_ranges = row_ranges.selectExpr(
        "*",
        "stop - n as start",
        f"(stop - n) div {size} as first_batch",
        f"(stop - 1) div {size} as last_batch",
    )
    # Ids contained in one batch are aggregated into one row. An id spanning millions of batches is
    # split into chunks, which the shuffle distributes across tasks before they are exploded.
    chunk_starts = F.sequence("first_batch", "last_batch", F.lit(_BATCHES_PER_CHUNK))
    chunks = (
        row_ranges.withColumn("chunk", F.explode(chunk_starts))
        .groupBy("chunk", "last_batch")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
        )
    )
    chunk_end = F.least("last_batch", F.col("chunk") + (_BATCHES_PER_CHUNK - 1))
    batch_segments = chunks.withColumn(
        "batch", F.explode(F.sequence("chunk", chunk_end))
    )
    segment_size = F.expr(
        f"least(stop, (batch + 1) * {size}) - greatest(start, batch * {size})"
    )
    return batch_segments.groupBy((F.col("batch") + 1).alias("batch_no")).agg(
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.sum(segment_size).alias("n_rows"),
    )
