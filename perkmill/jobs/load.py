"""Load NDJSON files into the article table and quarantine invalid lines."""

from __future__ import annotations

import itertools
import uuid
import warnings

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from perkmill.plans.articles import (
    parse_article_versions,
    get_latest_versions,
    parse_lines,
    rejected_lines,
)
from perkmill.sources.files import list_hidden_paths
from perkmill.sources.ndjson import list_files, read_ndjson, read_numbered_lines
from perkmill.sources.scratch import materialize, scratch_scope
from perkmill.sources.table import Commit
from perkmill.sources.warehouse import Warehouse

FILES_PER_LOAD = 20_000

_WRITER = "load"


def quarantine_lines(lines: DataFrame, warehouse: Warehouse, tag: str = "") -> None:
    """Append invalid lines to the quarantine table with their raw text and rejection reason."""
    warehouse.rejected_lines.append(rejected_lines(lines), tag)


def load_lines(lines: DataFrame, warehouse: Warehouse, tag: str = "") -> None:
    """Append each line to the article table or the quarantine. Idempotent when given a tag."""
    if warehouse.articles.find(tag):
        may_have_bad_lines = True
    else:
        counts = Observation()
        parsed = parse_lines(lines).observe(
            counts, F.count_if(F.isnull("article")).alias("bad")
        )
        valid = parsed.filter("article is not null").select(*lines.columns, "article.*")
        warehouse.articles.append(valid, tag)
        may_have_bad_lines = counts.get["bad"] > 0
    # Skip the second scan if all lines are valid; the empty commit still marks the load complete.
    quarantine_lines(lines if may_have_bad_lines else lines.limit(0), warehouse, tag)


def load_folder(folder: str, warehouse: Warehouse) -> None:
    """Load all files under a folder, whether or not they were loaded before."""
    report_skipped_files(warehouse.spark, folder)
    load_lines(read_ndjson(warehouse.spark, folder), warehouse)


def load_new_files(
    folder: str,
    warehouse: Warehouse,
    files_per_load: int = FILES_PER_LOAD,
    within: str = "",
) -> int:
    """Load each file under the folder exactly once, and return how many this call loaded.

    Each batch of files is recorded in ``loaded_files`` before it is read, and its writes share
    that commit's tag. A restart therefore completes the interrupted batch before loading new
    files. ``within`` limits file discovery to one subfolder.
    """
    spark = warehouse.spark
    manifest = warehouse.loaded_files

    def load_batch(commit: Commit) -> int:
        file_names = [row.file_name for row in manifest.read_commit(commit).collect()]
        with scratch_scope(spark):
            load_lines(
                read_numbered_lines(spark, folder, file_names), warehouse, commit.tag
            )
        return len(file_names)

    latest = manifest.last(_WRITER)
    n_loaded = (
        load_batch(latest)
        if latest and not warehouse.rejected_lines.find(latest.tag)
        else 0
    )

    report_skipped_files(spark, f"{folder}/{within}")
    backlog = list_files(spark, folder, within).join(
        manifest.read(), "file_name", "left_anti"
    )
    pending_files = (
        row.file_name for row in backlog.hint("rebalance").toLocalIterator()
    )
    while file_names := list(itertools.islice(pending_files, files_per_load)):
        batch = spark.createDataFrame(pa.table({"file_name": file_names})).coalesce(1)
        n_loaded += load_batch(manifest.append(batch, f"{_WRITER}.{uuid.uuid4().hex}"))
    return n_loaded


def report_skipped_files(spark: SparkSession, folder: str) -> None:
    """Warn about skipped hidden files. By convention, their names mark incomplete uploads."""
    if skipped := list_hidden_paths(spark, folder):
        message = f"Not loaded until renamed without the leading '_' or '.': {', '.join(skipped)}"
        warnings.warn(message, stacklevel=3)


def merge_articles(numbered_lines: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of lines into the table holding the latest version of each article.

    The merge is idempotent, and batches can be applied in any order.
    """
    versions = materialize(parse_article_versions(numbered_lines))
    warehouse.unmerged_lines.update(versions.filter("reason is not null"))
    valid = versions.filter("reason is null").drop("reason", "raw_line")
    warehouse.latest_articles.merge(valid, get_latest_versions)
