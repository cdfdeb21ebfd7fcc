"""Intermediate DataFrames shared by several queries, built with the default settings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from perkmill.plans import enrichment, labels, ranking, search
from perkmill.plans.pages import page_texts
from perkmill.sources.dataset import Dataset

# Cutoff between historical and new data for queries that replay a job over time.
MID_YEAR = datetime(2025, 7, 1, tzinfo=UTC)


def load_valid_search_responses(data: Dataset) -> DataFrame:
    return search.get_valid_search_responses(data.search_responses)


def load_search_hits(data: Dataset) -> DataFrame:
    return search.search_hits(load_valid_search_responses(data))


def load_candidates(data: Dataset) -> DataFrame:
    return search.select_city_candidates(
        data.crawl_runs, load_valid_search_responses(data), data.cities
    )


def load_ranked_articles(data: Dataset) -> DataFrame:
    with_pages = ranking.attach_pages(
        load_candidates(data), page_texts(data.page_fetches)
    )
    return ranking.select_articles(with_pages, data.cities)


def load_deal_lookups(data: Dataset) -> DataFrame:
    return enrichment.build_deal_lookups(data.deals, data.place_responses)


def load_aggregated_lookups(data: Dataset) -> DataFrame:
    return enrichment.aggregate_deal_lookups(data.deals, data.place_responses)


def enriched_deals(data: Dataset) -> DataFrame:
    pending = enrichment.incremental_scan(data.deals, mark=0)
    return enrichment.enrich_places(
        pending, enrichment.get_current_places(data.place_responses)
    )


def load_accepted_labels(data: Dataset) -> DataFrame:
    validated_calls = labels.validate_calls(
        data.restaurants, data.model_replies, data.vocabulary
    )
    return labels.get_accepted_labels(validated_calls)


def current_labels(data: Dataset) -> DataFrame:
    """Return each restaurant's latest labels, dropping descriptions since no report uses them."""
    return labels.current_labels(load_accepted_labels(data).drop("description"))
