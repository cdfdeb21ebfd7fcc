"""Crawl reports: ranking funnel, fetch backlog and URL coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import nested_lit
from perkmill.functions.temporal import utc_month
from perkmill.functions.text import url_host
from perkmill.operators.joins import lookup_join
from perkmill.operators.rows import sum_by_group, deduplicate_by_id
from perkmill.plans import search
from perkmill.plans.cities import city_by_key, explode_cities
from perkmill.plans.ranking import attach_pages, select_articles
from perkmill.plans.search import RUN_CITY_KEY
from perkmill.settings import DEFAULT_RULES, City, RankingRules, SearchTemplate

# 2^15 registers give a standard error of about 0.6% in at most 32 KB per sketch.
SKETCH_PRECISION = 15


def rank_funnel(
    runs: DataFrame,
    responses: DataFrame,
    pages: DataFrame,
    cities: Sequence[City],
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the hits remaining after each ranking step, per run and city."""
    city_searches = search.group_searches_by_city(responses, cities, rules)
    hit_counts = (
        city_searches.withColumn("links", F.flatten("searches.links"))
        .withColumn("on_domain", search.filter_domain("links", rules.domain))
        .selectExpr(
            *RUN_CITY_KEY,
            "size(links) as n_hits",
            "size(on_domain) as n_on_domain",
            "size(array_distinct(on_domain)) as n_distinct",
        )
    )
    fetch_counts = (
        attach_pages(search.top_up_candidates(city_searches, rules), pages)
        .groupBy(RUN_CITY_KEY)
        .agg(
            F.count("*").alias("n_fetched"),
            F.count_if(F.col("title").contains(rules.title_token)).alias("n_title_ok"),
        )
    )
    counts = sum_by_group(
        explode_cities(runs, cities).select(RUN_CITY_KEY), hit_counts, fetch_counts
    )
    return counts.withColumn("quota", city_by_key(cities)["quota"]).selectExpr(
        *RUN_CITY_KEY,
        "n_hits",
        "n_on_domain",
        "n_distinct",
        f"least(n_distinct, quota * {rules.candidates_per_slot}) as n_candidates",
        "n_fetched",
        "n_title_ok",
        "least(n_title_ok, quota) as n_kept",
        "greatest(quota - n_title_ok, 0) as shortfall",
    )


def compute_template_yield(
    runs: DataFrame,
    responses: DataFrame,
    pages: DataFrame,
    cities: Sequence[City],
    templates: Sequence[SearchTemplate],
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Count result pages read and articles ranked per city and template.

    Each URL is attributed to the first template that returned it.
    """
    keys = ["city_key", "query_ord"]
    ordinals = nested_lit(
        [template.query_ord for template in templates], "array<bigint>"
    )
    all_templates = runs.sparkSession.range(1, numPartitions=1).select(
        F.explode(ordinals).alias(keys[1])
    )
    city_searches = search.group_searches_by_city(responses, cities, rules)
    candidates = search.top_up_candidates(
        city_searches.join(runs.select("run_id"), "run_id"), rules
    )
    articles = select_articles(attach_pages(candidates, pages), cities, rules)
    return sum_by_group(
        explode_cities(all_templates, cities).select(keys),
        city_searches.select("city_key", F.inline("searches")).select(*keys, "n_pages"),
        candidates.selectExpr(*keys, "1 as n_candidates"),
        articles.selectExpr(*keys, "1 as n_ranked"),
    ).withColumn("ranked_per_page", F.try_divide("n_ranked", "n_pages"))


def get_fetch_backlog(candidates: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return candidate URLs with no fetches, only failed fetches, or a current error page."""
    candidate_stats = candidates.groupBy("url").agg(
        F.count("*").alias("n_candidacies"),
        F.min("candidate_no").alias("best_candidate_no"),
    )
    has_html = F.isnotnull("html").alias("arrived")
    download = F.when(
        F.col("arrived"), F.struct("fetched_at", "fetch_id", "http_status")
    )
    fetch_stats = (
        deduplicate_by_id(
            fetches, "fetch_id", "url", "fetched_at", "http_status", has_html
        )
        .groupBy("url")
        .agg(
            F.count("*").alias("n_fetches"),
            F.max("fetched_at").alias("last_tried_at"),
            F.max(download).alias("download"),
        )
    )
    reason = (
        F.when(F.isnull("n_fetches"), "never_fetched")
        .when(F.isnull("download"), "fetch_failed")
        .when(~F.col("download.http_status").eqNullSafe(200), "error_page")
    )
    return (
        lookup_join(candidate_stats, fetch_stats, ["url"])
        .select(
            "url",
            reason.alias("reason"),
            "n_candidacies",
            "best_candidate_no",
            F.zeroifnull("n_fetches").alias("n_fetches"),
            "last_tried_at",
        )
        .filter("reason is not null")
    )


def summarize_link_hosts(
    hits: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Count hits per host and how many of them the substring domain filter misclassifies."""
    n_passed = F.when(F.col("url").contains(rules.domain), F.col("count")).otherwise(0)
    return (
        hits.groupBy("url")
        .count()
        .groupBy(url_host("url").alias("host"))
        .agg(
            F.sum("count").alias("n_hits"),
            F.count("*").alias("n_urls"),
            F.sum(n_passed).alias("n_passed"),
        )
        .withColumn(
            "is_blog_host", F.concat(F.lit("."), "host").endswith(f".{rules.domain}")
        )
        .withColumn(
            "n_misjudged", F.expr("if(is_blog_host, n_hits - n_passed, n_passed)")
        )
    )


def url_sketches(hits: DataFrame) -> DataFrame:
    """Count hits and build an HLL sketch of URLs per city (``scope``) and month (``period``)."""
    scope = F.coalesce("city_key", F.lit("cityless")).alias("scope")
    period = F.substring_index(utc_month("requested_at").cast("string"), "-", 2).alias(
        "period"
    )
    return (
        hits.filter("url != ''")
        .groupBy(scope, period)
        .agg(
            F.count("*").alias("n_hits"),
            F.hll_sketch_agg("url", SKETCH_PRECISION).alias("urls"),
        )
    )


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs per scope and period, with 'all' rollups over either or both."""
    return (
        sketches.cube("scope", "period")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("approx_urls"),
        )
        .fillna("all", ["scope", "period"])
    )
