"""Streaming ingestion of article files."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from perkmill.jobs.load import load_lines, report_skipped_files
from perkmill.sources.ndjson import stream_ndjson
from perkmill.sources.warehouse import Warehouse
from perkmill.streaming.runtime import start


def load_articles(
    folder: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Load each NDJSON file under the folder exactly once. Invalid lines do not fail the query."""
    report_skipped_files(warehouse.spark, folder)
    lines = stream_ndjson(warehouse.spark, folder)
    return start(
        lines,
        warehouse.articles,
        lambda batch, tag: load_lines(batch, warehouse, tag),
        interval,
    )
