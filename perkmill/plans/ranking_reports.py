"""Reports on the articles returned by ``ranking.select_articles``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.columns import nested_lit
from perkmill.operators.cooccurrence import co_occurrence, count_combinations
from perkmill.operators.ordered import OrderedFrame
from perkmill.operators.rows import top_per_group
from perkmill.plans.cities import cities_array, mentioned_city_keys
from perkmill.plans.ranking import attach_pages, select_articles
from perkmill.plans.search import RUN_CITY_KEY
from perkmill.settings import DEFAULT_RULES, City, RankingRules


def rank_movements(articles: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each article's rank in a city with the previous run, ordered by start time."""
    run_pairs = (
        OrderedFrame.by(
            runs.select("started_at", "run_id"), [], ["started_at", "run_id"]
        )
        .with_previous("previous_run_id", "run_id")
        .rows
    )
    # Each ranking is read once and used in two comparisons: as the current and the previous run.
    comparisons = run_pairs.selectExpr(
        "*", "explode(array(run_id, previous_run_id)) as ranked_in"
    )
    is_current = F.col("ranked_in") == F.col("run_id")
    rank = F.col("hot_rank")
    previous_rank = F.col("previous_rank")
    movement = (
        F.when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "dropped")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        articles.selectExpr("run_id as ranked_in", "city_key", "source_url", "hot_rank")
        .join(comparisons, "ranked_in")
        .groupBy(*RUN_CITY_KEY, "source_url", "previous_run_id")
        .agg(
            F.max(F.when(is_current, rank)).alias("hot_rank"),
            F.max(F.when(~is_current, rank)).alias("previous_rank"),
        )
        .withColumn("movement", movement)
    )


def build_leaderboard(articles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top articles per city by total final score across all runs."""
    # Sum as decimal for exact totals, so ties do not depend on partitioning.
    total_score = F.sum(F.col("final_score").cast("decimal(8,2)")).cast("double")
    totals = articles.groupBy("city_key", "source_url").agg(
        total_score.alias("total_score"),
        F.count("*").alias("n_runs"),
        F.min("hot_rank").alias("best_rank"),
        F.max("started_at").alias("last_ranked_at"),
    )
    order_by = [F.desc("total_score"), "source_url"]
    top_articles = top_per_group(totals, ["city_key"], order_by, top_n, "standing")
    return top_articles.select("city_key", "standing", *totals.columns[1:])


def compute_weight_sensitivity(
    articles: DataFrame, hot_percents: Sequence[int] = (0, 20, 40, 60, 80, 100)
) -> DataFrame:
    """Measure rank shifts when articles are re-ranked by score at each ``hot_score`` weight."""
    score = F.expr("hot_percent * hot_score + (100 - hot_percent) * seo_score")
    window = Window.partitionBy(*RUN_CITY_KEY, "hot_percent").orderBy(
        score.desc(), "hot_rank"
    )
    rank_shift = F.expr("abs(new_rank - hot_rank)")
    return (
        articles.withColumn(
            "hot_percent", F.explode(nested_lit(list(hot_percents), "array<int>"))
        )
        .withColumn("new_rank", F.row_number().over(window))
        .groupBy("hot_percent", "city_key")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_if(rank_shift > 0).alias("n_moved"),
            F.avg(rank_shift).alias("mean_shift"),
            F.count_if(F.expr("new_rank = 1 and hot_rank != 1")).alias("n_new_leaders"),
        )
    )


def fallback_city_audit(
    candidates: DataFrame,
    pages: DataFrame,
    cities: Sequence[City],
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return articles from fallback searches, with the cities mentioned in their text."""
    pages = pages.withColumn("named_cities", mentioned_city_keys("text", cities))
    articles = select_articles(attach_pages(candidates, pages), cities, rules)
    return articles.filter("is_fallback").selectExpr(
        *RUN_CITY_KEY,
        "hot_rank",
        "source_url",
        "named_cities",
        "array_contains(named_cities, city_key) as names_own_city",
    )


def compute_city_overlap(articles: DataFrame, cities: Sequence[City]) -> DataFrame:
    """Count the articles each city pair shares within a run, with their Jaccard similarity."""
    city_sets = articles.groupBy("run_id", "source_url").agg(
        F.collect_set("city_key").alias("keys")
    )
    # Add a zero-count combination of all cities so that pairs with no overlap are included.
    all_cities = articles.sparkSession.range(1, numPartitions=1).select(
        cities_array(cities)["city_key"].alias("members"), F.lit(0).alias("n")
    )
    pairs = co_occurrence(count_combinations(city_sets, "keys").unionByName(all_cities))
    return pairs.selectExpr(
        "a as city_a",
        "b as city_b",
        "n_both as n_shared",
        "n_a + n_b - n_both as n_either",
    ).withColumn("jaccard", F.try_divide("n_shared", "n_either"))
