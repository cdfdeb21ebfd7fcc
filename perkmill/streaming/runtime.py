"""Shared streaming utilities: log readers, checkpointing and incremental recomputation.

Log records can be duplicated or arrive arbitrarily late, and neither may affect the results. A
watermark would drop late rows, so jobs store the columns they need in a history table and recompute
only the groups affected by each batch. History and target tables are partitioned by week or key
bucket, and a batch reads and compacts only the partitions it has rows for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from perkmill.operators.joins import lookup_join
from perkmill.schemas import INPUT_SCHEMAS, build_schema
from perkmill.sources.files import MAX_BYTES_PER_BATCH, build_file_stream_reader
from perkmill.sources.ndjson import list_files
from perkmill.sources.scratch import materialize, scratch_scope
from perkmill.sources.table import Table
from perkmill.sources.warehouse import get_history_table

Transform = Callable[[DataFrame], DataFrame]


def stream_log(
    spark: SparkSession,
    table_name: str,
    folder: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the input schema of ``table_name``."""
    return (
        build_file_stream_reader(spark, max_bytes_per_batch)
        .schema(INPUT_SCHEMAS[table_name])
        .parquet(folder)
    )


def stream_with_all_columns(
    spark: SparkSession, table_name: str, folder: str
) -> DataFrame:
    """Stream like ``stream_log``, including any extra columns present in the files at startup."""
    declared_schema = INPUT_SCHEMAS[table_name]
    reader = spark.read.options(recursiveFileLookup=True, mergeSchema=True)
    inferred_schema = (
        [] if list_files(spark, folder).isEmpty() else reader.parquet(folder).schema
    )
    extra_fields = StructType(
        [
            field
            for field in inferred_schema
            if field.name.lower() not in declared_schema.names
        ]
    )
    stream_reader = build_file_stream_reader(spark, MAX_BYTES_PER_BATCH)
    return stream_reader.schema(build_schema(declared_schema, extra_fields)).parquet(
        folder
    )


def start(
    stream: DataFrame,
    target: Table,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch, tag)`` for each micro-batch, checkpointing next to the target.

    A batch replayed after a failure gets the same tag, so tagged writes are idempotent. With an
    ``interval`` such as '1 minute' the query keeps running; otherwise it stops after processing
    all available data.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch.sparkSession):
            process_batch(batch, f"{query_id}.{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{target.path}.progress")
        .trigger(**trigger)
        .start()
    )


def deduplicate_batch(batch: DataFrame) -> DataFrame:
    return batch.distinct()


def recompute_groups_incrementally(
    stream: DataFrame,
    target: Table,
    reduce_batch: Transform,
    compute_results: Transform,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the target as ``compute_results`` applied to the full history.

    Groups are defined by the target's single key column and must be independent. ``reduce_batch``
    reduces a batch to the data the history needs. All existing target rows of an affected group
    are deleted, even if recomputing it produces no new rows.
    """
    (group_key,), history = target.key, get_history_table(target)

    def process_batch(batch: DataFrame, tag: str) -> None:
        commit = history.append(reduce_batch(batch), tag)
        input_df = appended_df = history.read_commit(commit)
        affected_keys = None
        if commit.number > 1:
            affected_keys = materialize(appended_df.select(group_key).distinct())
            # Partitions are sorted by key, so a range filter enables data skipping within them.
            key_bounds = (
                affected_keys.agg(agg_fn(group_key)).scalar()
                for agg_fn in (F.min, F.max)
            )
            pruned_history = history.read(commit.parts).filter(
                F.col(group_key).between(*key_bounds)
            )
            input_df = lookup_join(
                pruned_history, affected_keys, [group_key], "left_semi"
            )
        target.update(compute_results(input_df), tag, withdraw=affected_keys)

    return start(stream, target, process_batch, interval)
