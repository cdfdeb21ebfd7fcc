"""Streaming jobs that process a crawl's search responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perkmill.operators.rows import keep_first
from perkmill.plans import search, service_health
from perkmill.plans.ranking import attach_pages, select_articles
from perkmill.settings import DEFAULT_RULES, City, RankingRules
from perkmill.sources.table import Table
from perkmill.streaming.runtime import (
    recompute_groups_incrementally,
    start,
    deduplicate_batch,
)

URL_SALT_BUCKETS = 32


def rank_articles(
    responses: DataFrame,
    runs: DataFrame,
    pages: DataFrame,
    cities: Sequence[City],
    target: Table,
    rules: RankingRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each run's article ranking in a table keyed by ``run_id``.

    One late page can affect every city in its run, so affected runs are fully re-ranked. ``pages``
    (``url, title, text_length``) is read for every batch and should be materialized.
    """

    def deduplicate_responses(batch: DataFrame) -> DataFrame:
        valid_responses = search.get_valid_search_responses(batch, rules)
        return keep_first(
            valid_responses, [*search.SEARCH_KEY, "page_no"], ["attempt", "response_id"]
        )

    def compute_rankings(valid_responses: DataFrame) -> DataFrame:
        candidates = search.select_city_candidates(runs, valid_responses, cities, rules)
        return select_articles(attach_pages(candidates, pages), cities, rules)

    return recompute_groups_incrementally(
        responses, target, deduplicate_responses, compute_rankings, interval
    )


def queue_new_urls(
    responses: DataFrame,
    queue: Table,
    rules: RankingRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each blog URL to the queue exactly once, in the first batch that contains it.

    URLs are deduplicated in Spark's state store without a watermark. A salted first pass avoids
    skew by keeping the occurrences of a popular URL from all landing in one task.
    """
    links = search.flatten_search_responses(responses).filter(
        F.col("url").contains(rules.domain)
    )
    new_urls = (
        links.select(
            "url",
            "response_id",
            F.pmod(F.hash("response_id"), URL_SALT_BUCKETS).alias("salt"),
        )
        .dropDuplicates(["url", "salt"])
        .dropDuplicates(["url"])
        .withColumn("queued_at", F.current_timestamp())
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        if queue.find(tag):
            # Already committed, but the replayed batch must still run to update the state store.
            batch.write.format("noop").mode("append").save()
        else:
            queue.append(batch.hint("rebalance"), tag)

    return start(new_urls, queue, process_batch, interval)


def error_windows(
    responses: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain sliding-window failure counts in a table keyed by ``window_start``."""
    calls = service_health.assign_call_windows(responses)
    return recompute_groups_incrementally(
        calls,
        target,
        deduplicate_batch,
        service_health.aggregate_window_errors,
        interval,
    )


def throttle_episodes(
    responses: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each run's rate-limited calls into a table keyed by ``run_id``."""
    calls = service_health.filter_throttled_calls(responses)
    return recompute_groups_incrementally(
        calls,
        target,
        deduplicate_batch,
        service_health.sessionize_throttled_calls,
        interval,
    )
