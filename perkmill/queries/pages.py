"""Queries on the downloaded pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.plans import brands, offers, pages
from perkmill.queries import shared
from perkmill.sources.dataset import Dataset
from perkmill.sources.warehouse import Warehouse


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text from the latest download of each URL."""
    return pages.page_texts(Dataset(spark, data_dir).page_fetches)


def page_seo_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page on URL length, text length and whether its domain is trusted."""
    return pages.compute_page_seo_scores(page_texts(spark, data_dir))


def keyword_seo_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the pages found by each crawl run against that run's keywords."""
    data = Dataset(spark, data_dir)
    hits = shared.load_search_hits(data)
    return pages.compute_keyword_seo_scores(
        data.crawl_runs, hits, pages.page_texts(data.page_fetches)
    )


def page_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page title history table, which reveals old posts retitled with a new year."""
    history_table = Warehouse.temporary(spark).title_history
    history_table.replace(pages.title_history(Dataset(spark, data_dir).page_fetches))
    return history_table.read()


def article_link_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the link graph of the stored pages."""
    return pages.compute_pagerank(Dataset(spark, data_dir).page_fetches)


def article_brand_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listed restaurants mentioned on each page."""
    data = Dataset(spark, data_dir)
    return brands.find_brand_mentions(
        pages.page_texts(data.page_fetches), data.restaurants
    )


def extract_offer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from each page's text, with their brand, conditions and expiry date."""
    data = Dataset(spark, data_dir)
    return offers.extract_offers(
        pages.get_latest_downloads(data.page_fetches), data.vocabulary
    )


def roundup_offer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from roundup posts, which list conditions, dates and specialities."""
    data = Dataset(spark, data_dir)
    return offers.extract_offers(
        pages.get_latest_downloads(data.offer_fetches), data.vocabulary
    )
