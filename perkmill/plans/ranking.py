"""Rank and score candidate pages to select articles up to each city's quota."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions import scoring
from perkmill.functions.markup import extract_text, extract_title
from perkmill.operators.joins import lookup_join
from perkmill.operators.ordered import OrderedFrame, as_of_join
from perkmill.operators.rows import keep_last, take_quota, with_computed
from perkmill.plans.cities import city_by_key, get_max_quota
from perkmill.plans.search import (
    RUN_CITY_KEY,
    select_city_candidates,
    get_valid_search_responses,
)
from perkmill.schemas import RANKED_ARTICLE
from perkmill.settings import DEFAULT_RULES, City, RankingRules
from perkmill.sources.scratch import materialize, materialize_and_measure

# Maximum runs per task. The number of articles in a run is bounded by the sum of the quotas.
RUNS_PER_BATCH = 32


def filter_title(pages: DataFrame, token: str) -> DataFrame:
    """Keep pages whose title contains the token, usually the current year."""
    return pages.filter(F.col("title").contains(token))


def get_current_pages(
    fetches: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of ``page_texts`` that pass the title filter.

    A fetch that fails the filter still supersedes earlier fetches, but its title and HTML are
    dropped before deduplication.
    """
    with_title = with_computed(
        fetches.filter("html is not null"), "title", extract_title("html")
    )
    page = F.when(F.col("title").contains(rules.title_token), F.struct("title", "html"))
    downloads = with_title.select("url", "fetch_id", "fetched_at", page.alias("page"))
    latest = keep_last(downloads, ["url"], ["fetched_at", "fetch_id"]).filter(
        "page is not null"
    )
    pages = latest.select(
        "url", "fetch_id", "page.title", extract_text("page.html").alias("text")
    )
    return pages.withColumn("text_length", F.length("text"))


def attach_pages(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Inner join candidates to pages on ``url``, dropping unmatched candidates."""
    return lookup_join(candidates, pages, ["url"], "inner")


def attach_pages_by_batch(
    ranked: DataFrame, pages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Join like ``attach_pages``, with one partition per batch of consecutive ``runs``.

    Page text is shuffled once per batch, regardless of how many runs and cities rank the page.
    It is exploded to one row per run and city only after the shuffle.
    """
    numbered = OrderedFrame.by(runs.select("run_id").distinct(), [], ["run_id"])
    numbered = numbered.with_running_total("run_no", F.lit(1)).rows
    numbered, n_runs = materialize_and_measure(numbered, F.count("*"))
    n_cores = runs.sparkSession.sparkContext.defaultParallelism
    n_batches = max(math.ceil(n_runs / RUNS_PER_BATCH), min(n_runs, n_cores), 1)
    batch = F.expr(f"int((run_no - 1) * {n_batches} div {max(n_runs, 1)})").alias(
        "batch"
    )

    batch_urls = (
        ranked.join(numbered.select("run_id", batch), "run_id")
        .groupBy("batch", "url")
        .agg(F.collect_list(F.struct(*ranked.drop("url").columns)).alias("uses"))
    )
    partitioned = attach_pages(batch_urls, pages).repartitionById(n_batches, "batch")
    return partitioned.select(*pages.columns, F.inline("uses"))


def rank_in_group(candidates: DataFrame, cities: Sequence[City]) -> DataFrame:
    """Assign ``hot_rank`` in search order per run and city, keeping rows up to the quota."""
    ranked = take_quota(
        candidates,
        RUN_CITY_KEY,
        ["candidate_no"],
        "quota",
        get_max_quota(cities),
        rank="hot_rank",
    )
    return ranked.withColumn("hot_rank", F.expr("bigint(hot_rank)"))


def score_articles(ranked: DataFrame, rules: RankingRules = DEFAULT_RULES) -> DataFrame:
    """Add the hot, SEO and final scores to ranked pages and rename ``url`` to ``source_url``."""
    scores = {
        "hot_score": scoring.hot_score("hot_rank", rules),
        "seo_score": scoring.seo_score("url", "text_length", rules),
    }
    return (
        ranked.withColumns(scores)
        .withColumn("final_score", scoring.final_score("hot_score", "seo_score", rules))
        .withColumnRenamed("url", "source_url")
    )


def select_articles(
    candidates: DataFrame, cities: Sequence[City], rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Filter, rank and score candidates, which must include ``title`` and ``text_length``.

    Rank follows search order, not score. Candidates are capped before the title filter, so a city
    can fall short of its quota even if later hits would have passed.
    """
    return score_articles(
        rank_in_group(filter_title(candidates, rules.title_token), cities), rules
    )


def build_article_record(
    articles: DataFrame, cities: Sequence[City], rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Select ``run_id`` and the published fields.

    Brand, promotion and expiry are left null for downstream jobs to populate.
    """
    null_string = F.lit(None).cast("string")
    fields = {
        "city_name": city_by_key(cities)["city_name"],
        "description": F.col("text"),
        "source": F.lit(rules.source_tag),
        "fetched_at": F.col("started_at"),
        **dict.fromkeys(("brand", "promo_type", "expire_date"), null_string),
    }
    return articles.withColumns(fields).select("run_id", *RANKED_ARTICLE.names)


def rank_articles(
    runs: DataFrame,
    responses: DataFrame,
    fetches: DataFrame,
    cities: Sequence[City],
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build article records for every run and city from the latest download of each page.

    All articles of a run are in the same partition.
    """
    candidates = select_city_candidates(
        runs, get_valid_search_responses(responses, rules), cities, rules
    )
    current_pages = materialize(get_current_pages(fetches, rules))
    # Ranking only needs the URLs that pass the filter, so join the text after applying the quota.
    ranked = rank_in_group(
        attach_pages(candidates, current_pages.select("url")), cities
    )
    selected = ranked.select(*RUN_CITY_KEY, "started_at", "hot_rank", "url")
    articles = score_articles(
        attach_pages_by_batch(selected, current_pages, runs), rules
    )
    return build_article_record(articles, cities, rules)


def attach_pages_as_of(
    candidates: DataFrame, fetches: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Join like ``attach_pages``, using each page's version as of the run's start time.

    A fetch that fails the title filter still supersedes earlier fetches, but its text is not
    extracted.
    """
    title_matches = F.col("title").contains(rules.title_token)
    versions = (
        fetches.filter("html is not null")
        .withColumn("title", extract_title("html"))
        .withColumn(
            "text_length", F.when(title_matches, F.length(extract_text("html")))
        )
        .selectExpr(
            "url", "fetched_at as started_at", "fetch_id", "title", "text_length"
        )
    )
    matched = as_of_join(candidates, versions, "url", "started_at", "fetch_id")
    return matched.filter("version is not null").select(
        *candidates.columns, "version.fetch_id", "version.title", "version.text_length"
    )
