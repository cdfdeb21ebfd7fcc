"""Readers and writers for newline-delimited JSON (NDJSON)."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkmill.functions.temporal import format_temporals_as_iso
from perkmill.sources import files
from perkmill.sources.scratch import materialize


def write_ndjson(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write UTF-8 NDJSON with explicit nulls, unescaped Chinese and ISO-8601 dates and times.

    The folder must not exist yet; existing output is never overwritten.
    """
    columns = [
        format_temporals_as_iso(df[i], f.dataType).alias(f.name)
        for i, f in enumerate(df.schema)
    ]
    writer = df.select(columns).write.partitionBy(*partition_by)
    writer.json(
        folder, compression=compression, encoding="UTF-8", ignoreNullFields=False
    )


def list_files(spark: SparkSession, folder: str, subfolder: str = "") -> DataFrame:
    """Return the ``file_name`` of every non-empty file under the folder or its ``subfolder``."""
    files_df = spark.read.load(
        f"{folder}/{subfolder}", "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(_relative_file_name(spark, folder))


def read_ndjson(
    spark: SparkSession, folder: str, only: Sequence[str] = ()
) -> DataFrame:
    """Read every ``raw_line`` under the folder, or from the files listed in ``only``.

    ``file_name`` is relative to the folder. Lines are left unparsed so that malformed records can
    be quarantined intact.
    """
    return _select_line_columns(_read_text(spark, folder, only), folder)


def stream_ndjson(
    spark: SparkSession,
    folder: str,
    max_bytes_per_batch: int = files.MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream lines from incoming files, with the same columns as ``read_ndjson``."""
    return _select_line_columns(
        files.build_file_stream_reader(spark, max_bytes_per_batch).text(folder), folder
    )


def read_numbered_lines(
    spark: SparkSession, folder: str, only: Sequence[str] = ()
) -> DataFrame:
    """Read lines like ``read_ndjson``, adding a 1-based ``line_no`` within each file.

    Lines are never shuffled, and lines from gzipped files are not materialized either.
    """
    text_df = _read_text(spark, folder, only)
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    gzipped_lines = _number_whole_files(
        _select_line_columns(text_df.filter(is_gzipped), folder)
    )
    return _number_blocks(text_df.filter(~is_gzipped), folder).unionByName(
        gzipped_lines
    )


def _number_whole_files(lines: DataFrame) -> DataFrame:
    """Number the lines of non-splittable files, each of which is read in order by a single task."""

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(lambda: itertools.count(1))
        for batch in batches:
            line_numbers = [
                next(counters[name]) for name in batch["file_name"].to_pylist()
            ]
            yield batch.append_column("line_no", pa.array(line_numbers, pa.int64()))

    return lines.mapInArrow(
        add_line_numbers, "file_name string, raw_line string, line_no bigint"
    )


def _number_blocks(text_df: DataFrame, folder: str) -> DataFrame:
    """Number the lines of each file block, offset by the line count of the preceding blocks."""
    block_start = F.col("_metadata.file_block_start").alias("block")
    row_id = F.monotonically_increasing_id().alias("serial")
    lines = materialize(_select_line_columns(text_df, folder, block_start, row_id))
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last"))
        .withColumn("offset", F.sum("n_lines").over(cumulative_window) - F.col("last"))
    )
    # Safe to broadcast: the driver already holds one entry per block to plan the scan.
    return lines.join(F.broadcast(offsets), ["file_name", "block"]).selectExpr(
        "file_name", "serial + offset as line_no", "raw_line"
    )


def _select_line_columns(
    text_df: DataFrame, folder: str, *extra_columns: Column
) -> DataFrame:
    file_name = _relative_file_name(text_df.sparkSession, folder)
    return text_df.select(file_name, F.col("value").alias("raw_line"), *extra_columns)


def _relative_file_name(spark: SparkSession, folder: str) -> Column:
    # Spark reports a URI in which '+' is literal, so escape it or it would decode to a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    path_without_scheme = F.regexp_replace(path, r"\A[^:]+:/+", "")
    prefix = files.qualify_path(spark, folder).partition(":")[2].strip("/") + "/"
    return F.substr(path_without_scheme, F.lit(len(prefix) + 1)).alias("file_name")


def _read_text(spark: SparkSession, folder: str, only: Sequence[str]) -> DataFrame:
    paths = [files.escape_glob(f"{folder}/{name}") for name in only] or [folder]
    return spark.read.text(paths, recursiveFileLookup=True)
