"""Queries exposing intermediate job results, for debugging why a row was kept or dropped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions import text
from perkmill.operators.rows import deduplicate_by_id
from perkmill.plans import articles, enrichment, progress, ranking, search
from perkmill.plans.pages import page_texts
from perkmill.queries import shared
from perkmill.sources.dataset import Dataset


def flatten_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all links in successful search responses, including unused attempts and pages."""
    links = search.flatten_search_responses(Dataset(spark, data_dir).search_responses)
    return links.select(
        "response_id", "position", *search.SEARCH_KEY, "page_no", "url"
    ).distinct()


def truncate_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and links each successful search returned before pagination stopped."""
    searches = search.truncate_result_pages(
        shared.load_valid_search_responses(Dataset(spark, data_dir))
    )
    return searches.selectExpr(
        *search.SEARCH_KEY,
        "size(pages) as n_pages",
        "size(flatten(pages.links)) as n_links",
    )


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate blog URLs per run and city in search order, ignoring the candidate limit."""
    data = Dataset(spark, data_dir)
    return search.get_first_seen_hits(
        search.group_searches_by_city(
            shared.load_valid_search_responses(data), data.cities
        )
    )


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidates that have a page, with its title, before the title filter and the quota."""
    data = Dataset(spark, data_dir)
    return ranking.attach_pages(
        shared.load_candidates(data), page_texts(data.page_fetches)
    ).select(*search.RUN_CITY_KEY, "candidate_no", "url", "fetch_id", "title")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the article load, returning each conformed row with its file and line number."""
    return articles.conform_articles(Dataset(spark, data_dir).article_lines)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city spelling in the deals with its normalized form and deal count."""
    deals = deduplicate_by_id(Dataset(spark, data_dir).deals, "id", "city_name")
    spellings = deals.groupBy("city_name").agg(F.count("*").alias("n_deals"))
    return spellings.withColumn("city", text.normalize_text("city_name"))


def city_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checked pair of deal city and place address, and whether they match."""
    return (
        shared.load_aggregated_lookups(Dataset(spark, data_dir))
        .filter("place is not null")
        .groupBy("city_name", "place.formatted_address")
        .agg(F.sum("n_deals").alias("n_deals"))
        .withColumn("is_match", text.city_match("formatted_address", "city_name"))
    )


def incremental_scan(
    spark: SparkSession, data_dir: str, cutoff: datetime = shared.MID_YEAR
) -> DataFrame:
    """Return the deals pending enrichment after a run at ``cutoff``, with its high-water mark."""
    deals = Dataset(spark, data_dir).deals
    processed = enrichment.incremental_scan(
        deals.filter(F.col("loaded_at") < cutoff), mark=0
    )
    high_water_mark = enrichment.high_water_mark(processed)
    return enrichment.incremental_scan(deals, high_water_mark).withColumn(
        "mark", F.lit(high_water_mark).cast("bigint")
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input and successful rows for the ranking, loading, enrichment and labelling stages."""
    data = Dataset(spark, data_dir)
    parsed_lines = articles.parse_lines(data.article_lines, "source_url")
    return progress.compute_stage_counts(
        rank=(shared.load_candidates(data), shared.load_ranked_articles(data)),
        load=(data.article_lines, parsed_lines.filter("article is not null")),
        enrich=(
            deduplicate_by_id(data.deals, "id").filter("id > 0"),
            shared.load_deal_lookups(data).filter("id > 0 and outcome = 'matched'"),
        ),
        label=(data.restaurants, shared.current_labels(data)),
    )
