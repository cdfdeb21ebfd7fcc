"""Text extraction, scoring and title history for downloaded pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions import scoring
from perkmill.functions.markup import extract_links, extract_text, extract_title
from perkmill.operators.joins import lookup_join
from perkmill.operators.ordered import OrderedFrame
from perkmill.operators.pagerank import page_rank
from perkmill.operators.rows import deduplicate_by_id, keep_last
from perkmill.settings import DEFAULT_RULES, RankingRules
from perkmill.sources.scratch import materialize


def get_latest_downloads(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch with an HTML body for each URL, including error pages."""
    downloads = fetches.filter("html is not null").select(
        "url", "fetch_id", "fetched_at", "html"
    )
    return keep_last(downloads, ["url"], ["fetched_at", "fetch_id"])


def page_texts(fetches: DataFrame) -> DataFrame:
    """Extract the title and visible text of each URL, parsing only its latest download."""
    pages = get_latest_downloads(fetches).select(
        "url",
        "fetch_id",
        extract_title("html").alias("title"),
        extract_text("html").alias("text"),
    )
    return pages.withColumn("text_length", F.length("text"))


def compute_page_seo_scores(
    pages: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each page's SEO score and its three components."""
    return pages.select(
        "url",
        scoring.url_points("url").alias("url_points"),
        scoring.length_points("text_length").alias("length_points"),
        scoring.domain_points("url", rules).alias("domain_points"),
        scoring.seo_score("url", "text_length", rules).alias("seo_score"),
    )


def compute_keyword_seo_scores(
    runs: DataFrame,
    hits: DataFrame,
    pages: DataFrame,
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Score each page found by a run against that run's keywords, ignoring case."""
    # Lowercase once per page and once per run, rather than once per joined row.
    lowercased_pages = pages.select(
        "url",
        F.lower("url").alias("address"),
        F.lower("title").alias("title"),
        scoring.seo_score("url", "text_length", rules).alias("base_score"),
    )
    keywords = runs.selectExpr(
        "run_id",
        "lower(main_keyword) as main_keyword",
        "transform(sub_keywords, word -> lower(word)) as sub_keywords",
    )
    main_points = scoring.main_keyword_points(
        "address", "title", "main_keyword", are_lower=True
    )
    return (
        lookup_join(
            hits.select("run_id", "url").distinct(), lowercased_pages, ["url"], "inner"
        )
        .join(keywords, "run_id")
        .withColumn("main_points", main_points)
        .withColumn(
            "sub_hits",
            scoring.sub_keyword_hits("title", "sub_keywords", are_lower=True),
        )
        .withColumn(
            "seo_score",
            scoring.seo_keyword_score("base_score", "main_points", "sub_hits"),
        )
        .select("run_id", "url", "main_points", "sub_hits", "seo_score")
    )


def title_history(fetches: DataFrame, rules: RankingRules = DEFAULT_RULES) -> DataFrame:
    """Build an SCD Type 2 history of each URL's title.

    Consecutive successful fetches with the same title form one version.
    """
    successful_fetches = fetches.filter("http_status = 200 and html is not null")
    titles = deduplicate_by_id(
        successful_fetches,
        "fetch_id",
        "url",
        "fetched_at",
        extract_title("html").alias("title"),
    )
    title_changed = ~F.col("title").eqNullSafe(F.col("previous_title"))
    versioned = (
        OrderedFrame.by(titles, ["url"], ["fetched_at", "fetch_id"])
        .with_previous("previous_title", "title")
        .with_running_total("stretch", title_changed.cast("int"))
        .rows
    )
    # The first fetch of a version is also assigned to the previous version to set its valid_to.
    version = F.col("stretch").cast("int")
    boundary_versions = F.when(
        title_changed & (version > 1), F.array(version, version - 1)
    )
    is_in_version = F.col("version_no") == version
    return (
        versioned.withColumn(
            "version_no", F.explode(boundary_versions.otherwise(F.array(version)))
        )
        .withColumn(
            "title",
            F.when(is_in_version, F.col("title")).otherwise(F.col("previous_title")),
        )
        .groupBy("url", "version_no", "title")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(~is_in_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_in_version).alias("n_fetches"),
        )
        .withColumn("has_token", F.col("title").contains(rules.title_token))
    )


def compute_pagerank(
    fetches: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for the stored pages, ignoring self-links and links to unknown URLs."""
    pages = materialize(
        get_latest_downloads(fetches).select(
            F.col("fetch_id").alias("node"), "url", extract_links("html").alias("links")
        )
    )
    links = pages.selectExpr("node as src", "explode(links) as url")
    edges = lookup_join(links, pages.selectExpr("url", "node as dst"), ["url"], "inner")
    ranked = page_rank(
        pages.drop("links"),
        edges.filter("src != dst").select("src", "dst"),
        iterations,
        damping,
    )
    return ranked.selectExpr(
        "url",
        "in_degree as n_links_in",
        "out_degree as n_links_out",
        "rank as authority",
    )
