"""Output table definitions for all jobs, stored under one warehouse folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from perkmill import schemas
from perkmill.settings import CUISINE, FORMAT, PROMO
from perkmill.sources.scratch import allocate_scratch_folder
from perkmill.sources.table import Table

# Partitioning for streaming and history tables. Neither value can change once a table is written.
PERIOD, KEY_BUCKETS = timedelta(days=7), 64

_HISTORY_SUFFIX = ".history"


def period_sql(timestamp_column: str) -> str:
    return f"floor(unix_seconds({timestamp_column}) / {PERIOD.total_seconds():.0f})"


def bucket_sql(key: str) -> str:
    return f"pmod(xxhash64({key}), {KEY_BUCKETS})"


def get_history_table(target: Table) -> Table:
    """Return the input history table for a streaming ``target``, with the same partitioning."""
    path = target.path + _HISTORY_SUFFIX
    return Table(
        target.spark,
        path,
        schemas.build_schema(),
        target.key,
        is_open=True,
        part=target.part,
    )


class Warehouse:
    """Registry of table names, schemas and keys. Each table reads as empty until first written."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, Table] = {}
        table = self._declare

        # Crawl
        self.title_history = table("title_history", schemas.TITLE_HISTORY)
        self.ranked_runs = table("ranked_runs", schemas.RANKED_RUN)
        self.url_sketches = table("url_sketches", schemas.URL_SKETCH)

        # Articles
        self.articles = table("articles", schemas.LOADED_ARTICLE, compression="zstd")
        self.rejected_lines = table("rejected_lines", schemas.REJECTED_LINE)
        self.loaded_files = table("loaded_files", schemas.LOADED_FILE)
        self.latest_articles = table(
            "latest_articles", schemas.LATEST_ARTICLE, "city_key", "source_url"
        )
        self.unmerged_lines = table(
            "unmerged_lines", schemas.REJECTED_LINE, "file_name", "line_no"
        )

        # Deals and places
        self.enriched_deals = table(
            "enriched_deals", schemas.ENRICHED_DEAL, "id", is_open=True
        )
        self.place_directory = table(
            "place_directory", schemas.DIRECTORY_ENTRY, "place_id"
        )
        self.restaurants = table("restaurants", schemas.STORED_RESTAURANT, "brand_id")
        self.article_deals = table("article_deals", schemas.ARTICLE_DEAL)
        self.enriched_article_deals = table(
            "enriched_article_deals", schemas.ENRICHED_ARTICLE_DEAL, "id"
        )
        self.offers = table("offers", schemas.OFFER)
        self.catalog = table("catalog", schemas.CATALOG_ENTRY)

        # Labels
        self.labels = table("labels", schemas.PASS_LABELS)
        self.rejected_calls = table("rejected_calls", schemas.REJECTED_REPLY)
        self.current_labels = table(
            "current_labels", schemas.CURRENT_LABELS, "brand_id"
        )
        self.term_labels = table("term_labels", schemas.LABELS)
        self.unlabelled = table("unlabelled", schemas.INCOMPLETE_LABELS)
        self.accepted_answers = table("accepted_answers", schemas.ACCEPTED_REPLY)
        self.rejected_answers = table("rejected_answers", schemas.REJECTED_REPLY)
        self.labelling_calls = table("labelling_calls", schemas.MODEL_CALL)
        self.rewriting_calls = table("rewriting_calls", schemas.MODEL_CALL)
        self.descriptions = table("descriptions", schemas.DESCRIPTION)
        self.models = {
            d: table(f"{d}_model", schemas.CUE_RULE) for d in (CUISINE, FORMAT, PROMO)
        }

        # Streams
        self.url_queue = table("url_queue", schemas.QUEUED_URL)
        self.live_deals = table("live_deals", schemas.ENRICHED_DEAL, "id", is_open=True)
        run_bucket = bucket_sql("run_id")
        brand_bucket = bucket_sql("brand_id")
        self.live_rankings = table(
            "live_rankings", schemas.LIVE_RANKING, "run_id", part=run_bucket
        )
        self.live_labels = table(
            "live_labels", schemas.PASS_LABELS, "brand_id", part=brand_bucket
        )
        self.fresh_places = table(
            "fresh_places", schemas.FRESH_PLACE, "id", part=period_sql("loaded_at")
        )
        self.error_windows = table(
            "error_windows",
            schemas.ERROR_WINDOW,
            "window_start",
            part=period_sql("window_start"),
        )
        self.throttle_episodes = table(
            "throttle_episodes", schemas.THROTTLE_EPISODE, "run_id", part=run_bucket
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage."""
        return cls(spark, allocate_scratch_folder(spark))

    def named(self, name: str) -> Table:
        """Look up a table by name; ``<name>.history`` returns a streaming table's history."""
        if name.endswith(_HISTORY_SUFFIX):
            return get_history_table(self.named(name.removesuffix(_HISTORY_SUFFIX)))
        if name not in self._tables:
            raise ValueError(
                f"Unknown table {name!r}; choose from {', '.join(self._tables)}"
            )
        return self._tables[name]

    def _declare(self, name: str, schema: StructType, *key: str, **options) -> Table:
        table = Table(self.spark, f"{self.folder}/{name}", schema, key, **options)
        self._tables[name] = table
        return table
