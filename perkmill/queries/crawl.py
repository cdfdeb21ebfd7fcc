"""Queries on searches, page fetches and remote service health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.plans import crawl_reports, search, service_health
from perkmill.plans.pages import page_texts
from perkmill.queries import shared
from perkmill.sources.dataset import Dataset
from perkmill.sources.warehouse import Warehouse


def search_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request each run may send: one per city, template and result page."""
    data = Dataset(spark, data_dir)
    return search.expand_search_requests(data.crawl_runs, data.cities, data.templates)


def search_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result page's outcome after retries and whether the crawl reads it."""
    return search.summarize_page_outcomes(Dataset(spark, data_dir).search_responses)


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numbered row per link on the result pages that were read."""
    return shared.load_search_hits(Dataset(spark, data_dir)).drop("requested_at")


def search_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request needed to resume each incomplete search."""
    data = Dataset(spark, data_dir)
    return search.build_retry_list(
        data.crawl_runs, data.search_responses, data.cities, data.templates
    )


def city_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct blog URLs per run and city in search order, up to three times the quota."""
    return shared.load_candidates(Dataset(spark, data_dir)).select(
        "run_id", "city_key", "candidate_no", "url", "query_ord", "is_fallback"
    )


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate URLs without a successful fetch, with their priority for ranking."""
    data = Dataset(spark, data_dir)
    return crawl_reports.get_fetch_backlog(
        shared.load_candidates(data), data.page_fetches
    )


def rank_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts after each ranking step and the quota shortfall, per run and city."""
    data = Dataset(spark, data_dir)
    return crawl_reports.rank_funnel(
        data.crawl_runs,
        shared.load_valid_search_responses(data),
        page_texts(data.page_fetches),
        data.cities,
    )


def search_template_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the articles selected per result page read, by search template and city."""
    data = Dataset(spark, data_dir)
    valid_responses = shared.load_valid_search_responses(data)
    pages = page_texts(data.page_fetches)
    return crawl_reports.compute_template_yield(
        data.crawl_runs, valid_responses, pages, data.cities, data.templates
    )


def link_host_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per host, including the domain filter's false positives and false negatives."""
    return crawl_reports.summarize_link_hosts(
        shared.load_search_hits(Dataset(spark, data_dir))
    )


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URLs per city and month by merging stored sketches."""
    sketches = Warehouse.temporary(spark).url_sketches
    sketches.append(
        crawl_reports.url_sketches(shared.load_search_hits(Dataset(spark, data_dir)))
    )
    return crawl_reports.estimate_distinct_urls(sketches.read())


def service_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily calls, failures, throttling and peak rate for each remote service."""
    log_tables = (
        "search_responses",
        "page_fetches",
        "place_responses",
        "model_replies",
    )
    return service_health.summarize_service_calls(
        *map(Dataset(spark, data_dir).read, log_tables)
    )
