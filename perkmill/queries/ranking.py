"""Queries for the ranking job and the reports on ranked articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.jobs import rank
from perkmill.plans import ranking, ranking_reports, search
from perkmill.plans.pages import page_texts
from perkmill.queries import shared
from perkmill.sources.dataset import Dataset
from perkmill.sources.scratch import allocate_scratch_folder
from perkmill.sources.warehouse import Warehouse


def rank_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quota of scored articles per run and city to NDJSON and read it back."""
    output_folder = allocate_scratch_folder(spark)
    rank.write_rankings(Dataset(spark, data_dir), output_folder)
    return rank.read_rankings(spark, output_folder)


def rank_then_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rankings to NDJSON, load the files and return the resulting article table."""
    warehouse = Warehouse.temporary(spark)
    rank.rank_and_load(
        Dataset(spark, data_dir), allocate_scratch_folder(spark), warehouse
    )
    return warehouse.articles.read().drop("file_name", "line_no")


def rank_articles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time rankings using only the downloads available when each run started."""
    data = Dataset(spark, data_dir)
    candidates = ranking.attach_pages_as_of(
        shared.load_candidates(data), data.page_fetches
    )
    return ranking.select_articles(candidates, data.cities).select(
        *search.RUN_CITY_KEY,
        "hot_rank",
        "source_url",
        "fetch_id",
        "title",
        "seo_score",
        "final_score",
    )


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which articles entered, left, rose, fell or kept their rank per city between runs."""
    data = Dataset(spark, data_dir)
    return ranking_reports.rank_movements(
        shared.load_ranked_articles(data), data.crawl_runs
    )


def article_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles per city by total score across all runs."""
    return ranking_reports.build_leaderboard(
        shared.load_ranked_articles(Dataset(spark, data_dir))
    )


def score_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each city's ranking changes under alternative score weights."""
    return ranking_reports.compute_weight_sensitivity(
        shared.load_ranked_articles(Dataset(spark, data_dir))
    )


def fallback_city_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether articles from fallback (city-less) searches mention their assigned city."""
    data = Dataset(spark, data_dir)
    pages = page_texts(data.page_fetches)
    return ranking_reports.fallback_city_audit(
        shared.load_candidates(data), pages, data.cities
    )


def city_result_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of articles shared by each pair of cities."""
    data = Dataset(spark, data_dir)
    return ranking_reports.compute_city_overlap(
        shared.load_ranked_articles(data), data.cities
    )
