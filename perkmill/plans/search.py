"""Extract each city's candidate URLs from stored search responses.

A *search* is keyed by run, city and template. A fallback search has no city, is stored once per
run and supplements every city's results. Retries and duplicate log rows are deduplicated by
aggregation before the first shuffle. After that, each run and city has at most
templates x pages x page size hits, regardless of log size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.columns import ColumnOrName, nested_lit
from perkmill.functions.json_values import parse_object
from perkmill.functions.text import or_empty
from perkmill.operators.rows import with_computed
from perkmill.plans.cities import cities_array, city_by_key
from perkmill.schemas import SEARCH_BODY
from perkmill.settings import DEFAULT_RULES, City, RankingRules, SearchTemplate

SEARCH_KEY = ["run_id", "city_key", "query_ord"]
RUN_CITY_KEY = ["run_id", "city_key"]


def parse_search_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``links``, which is null for invalid responses.

    A valid response has status 200 and a JSON object body. An item with no link yields ''.
    """
    body = F.when(F.col("http_status") == 200, parse_object("body", SEARCH_BODY))
    links = F.coalesce(F.transform("body.items.link", or_empty), F.array())
    parsed = with_computed(responses, "body", body)
    return parsed.withColumn("links", F.when(F.col("body").isNotNull(), links)).drop(
        "body"
    )


def flatten_search_responses(responses: DataFrame) -> DataFrame:
    """Explode valid responses to one row per item, with its ``url`` and 1-based ``position``."""
    parsed = parse_search_responses(responses.filter("http_status = 200"))
    items = parsed.select("*", F.posexplode("links").alias("position", "url"))
    return items.withColumn("position", F.col("position") + 1).drop("links")


def get_valid_search_responses(
    responses: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid responses within the page limit, with their parsed ``links``."""
    eligible = responses.filter(
        f"http_status = 200 and page_no between 1 and {rules.max_pages}"
    )
    return (
        parse_search_responses(eligible).filter("links is not null").drop("http_status")
    )


def truncate_result_pages(
    valid_responses: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per search, with the ``pages`` before its first failed or empty page.

    Each page is a struct of ``requested_at`` and ``links`` from its earliest valid attempt.
    """
    page_numbers = range(1, rules.max_pages + 1)
    page = F.struct("requested_at", "links")
    attempt = F.struct("attempt", "response_id")
    deduped_pages = [
        F.min_by(page, F.when(F.col("page_no") == n, attempt)) for n in page_numbers
    ]
    searches = valid_responses.groupBy(SEARCH_KEY).agg(
        F.array(*deduped_pages).alias("pages")
    )
    has_items = F.expr(
        "transform(pages, page -> coalesce(array_size(page.links) > 0, false))"
    )
    n_read = F.array_position(F.array_append(has_items, False), False).cast("int") - 1
    return searches.withColumn("pages", F.slice("pages", 1, n_read))


def search_hits(
    valid_responses: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per link on the pages read; ``hit_no`` increments across a search's pages."""
    hits = F.flatten(
        F.transform(
            "pages",
            lambda page, index: F.transform(
                page["links"],
                lambda url: F.struct(
                    (index + 1).alias("page_no"),
                    url.alias("url"),
                    page["requested_at"].alias("requested_at"),
                ),
            ),
        )
    )
    return (
        truncate_result_pages(valid_responses, rules)
        .select(*SEARCH_KEY, F.posexplode(hits).alias("index", "hit"))
        .selectExpr(*SEARCH_KEY, "index + 1 as hit_no", "hit.*")
    )


def group_searches_by_city(
    valid_responses: DataFrame,
    cities: Sequence[City],
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per run and city with its ``quota`` and applicable ``searches``.

    City-specific searches precede the run's fallback searches, each in template order. There is at
    most one of each kind per template, as a struct of ``is_fallback, query_ord, n_pages, links``.
    """
    is_fallback = F.isnull("city_key")
    city_keys = F.when(is_fallback, cities_array(cities)["city_key"]).otherwise(
        F.array("city_key")
    )
    search_struct = F.struct(
        is_fallback.alias("is_fallback"),
        "query_ord",
        F.size("pages").alias("n_pages"),
        F.flatten("pages.links").alias("links"),
    )
    return (
        truncate_result_pages(valid_responses, rules)
        .select(
            "run_id",
            F.explode(city_keys).alias("city_key"),
            search_struct.alias("search"),
        )
        .groupBy(RUN_CITY_KEY)
        .agg(F.sort_array(F.collect_list("search")).alias("searches"))
        .withColumn("quota", city_by_key(cities)["quota"])
        # Filter null run IDs here. Otherwise a downstream join on run_id would push that predicate
        # into only its own branch of the plan, preventing shuffle reuse across branches.
        .filter("run_id is not null and quota is not null")
    )


def filter_domain(links: ColumnOrName, domain: str) -> Column:
    """Keep links that contain the domain as a case-sensitive substring."""
    return F.filter(links, lambda url: url.contains(domain))


def dedup_first_seen(searches: Column, domain: str) -> Column:
    """Deduplicate on-domain links in first-seen order, as ``url, query_ord, is_fallback``."""

    def get_new_hits(search: Column, index: Column) -> Column:
        seen = F.flatten(F.slice(searches["links"], 1, index))
        search_fields = [
            search[name].alias(name) for name in ("query_ord", "is_fallback")
        ]
        unseen = filter_domain(F.array_except(search["links"], seen), domain)
        return F.transform(
            unseen, lambda url: F.struct(url.alias("url"), *search_fields)
        )

    return F.flatten(F.transform(searches, get_new_hits))


def get_first_seen_hits(
    city_searches: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct on-domain URLs per run and city, with a 1-based ``position``.

    Expects the output of ``group_searches_by_city``.
    """
    hits = F.posexplode(dedup_first_seen(F.col("searches"), rules.domain)).alias(
        "index", "hit"
    )
    return city_searches.select(*RUN_CITY_KEY, hits).selectExpr(
        *RUN_CITY_KEY, "index + 1 as position", "hit.*"
    )


def top_up_candidates(
    city_searches: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Number city-specific URLs followed by fallback URLs, up to each city's candidate cap.

    Expects the output of ``group_searches_by_city``.
    """
    first_seen = dedup_first_seen(F.col("searches"), rules.domain)
    capped = F.slice(
        first_seen, 1, F.expr(f"greatest(quota, 0) * {rules.candidates_per_slot}")
    )
    other_columns = city_searches.drop("searches").columns
    numbered = city_searches.select(
        *other_columns, F.posexplode(capped).alias("index", "hit")
    )
    return numbered.selectExpr(*other_columns, "index + 1 as candidate_no", "hit.*")


def select_city_candidates(
    runs: DataFrame,
    valid_responses: DataFrame,
    cities: Sequence[City],
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Select the URLs to fetch for each given run and city, with a 1-based ``candidate_no``."""
    city_searches = group_searches_by_city(valid_responses, cities, rules)
    return top_up_candidates(
        city_searches.join(runs.select("run_id", "started_at"), "run_id"), rules
    )


def summarize_page_outcomes(
    responses: DataFrame, rules: RankingRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each logged result page: attempts, outcome and whether the crawl reads it."""
    page_key = [*SEARCH_KEY, "page_no"]
    attempts = (
        parse_search_responses(responses)
        .select(
            *page_key, "attempt", "response_id", F.array_size("links").alias("n_items")
        )
        .distinct()
    )
    valid_attempt = F.when(
        F.col("n_items").isNotNull(), F.struct("attempt", "response_id", "n_items")
    )
    pages = (
        attempts.groupBy(page_key)
        .agg(F.count("*").alias("n_attempts"), F.min(valid_attempt).alias("answer"))
        .select(
            *page_key,
            "n_attempts",
            "answer.response_id",
            F.coalesce("answer.n_items", F.lit(0)).alias("n_items"),
            F.when(F.col("answer").isNull(), "failed")
            .when(F.col("answer.n_items") == 0, "empty")
            .otherwise("items")
            .alias("outcome"),
        )
    )
    # Each out-of-range page gets its own window partition, so none exceeds max_pages rows.
    in_range = F.col("page_no").between(1, rules.max_pages)
    window = Window.partitionBy(
        *SEARCH_KEY, F.when(~in_range, F.col("page_no"))
    ).orderBy("page_no")
    running_nonempty_count = F.count_if(F.col("outcome") == "items").over(window)
    return pages.withColumn(
        "is_read", in_range & (running_nonempty_count == F.col("page_no"))
    )


def expand_search_requests(
    runs: DataFrame,
    cities: Sequence[City],
    templates: Sequence[SearchTemplate],
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Generate every request a run may send: one per city, template and result page."""
    searches = _expand_planned_searches(
        runs, [(c, template) for c in cities for template in templates]
    )
    page_numbers = F.sequence(F.lit(1), F.lit(rules.max_pages))
    return searches.withColumn("page_no", F.explode(page_numbers)).select(
        *SEARCH_KEY,
        "page_no",
        "query_text",
        _start_index(rules),
        "is_fallback",
        "quota",
        (F.col("quota") * rules.candidates_per_slot).alias("candidate_cap"),
    )


def build_retry_list(
    runs: DataFrame,
    responses: DataFrame,
    cities: Sequence[City],
    templates: Sequence[SearchTemplate],
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first failed or missing page of each incomplete search, where it must resume."""
    expected = _expand_planned_searches(
        runs, [(c, t) for t in templates for c in ([None] if t.is_fallback else cities)]
    )
    outcomes = [
        F.min_by(
            F.when(F.col("links").isNull(), "failed")
            .when(F.size("links") == 0, "empty")
            .otherwise("items"),
            F.when(
                F.col("page_no") == n,
                F.struct(F.isnull("links"), "attempt", "response_id"),
            ),
        )
        for n in range(1, rules.max_pages + 1)
    ]
    logged = (
        parse_search_responses(
            responses.filter(F.col("page_no").between(1, rules.max_pages))
        )
        .groupBy(F.struct(*SEARCH_KEY).alias("search"))
        .agg(F.array(*outcomes).alias("outcomes"))
    )
    has_items = F.transform("outcomes", lambda outcome: outcome.eqNullSafe("items"))
    resume_page = F.coalesce(F.array_position(has_items, False).cast("int"), F.lit(1))
    return (
        expected.join(logged, F.struct(*SEARCH_KEY) == F.col("search"), "left")
        .withColumn("page_no", resume_page)
        .withColumn("reason", F.expr("coalesce(get(outcomes, page_no - 1), 'missing')"))
        .filter("page_no > 0 and reason != 'empty'")
        .select(*SEARCH_KEY, "page_no", "reason", "query_text", _start_index(rules))
    )


def _expand_planned_searches(
    runs: DataFrame, searches: Sequence[tuple[City | None, SearchTemplate]]
) -> DataFrame:
    planned = nested_lit(
        [
            {
                "city_key": city and city.city_key,
                "quota": city and city.quota,
                "query_ord": query_ord,
                "is_fallback": is_fallback,
                "query_text": text.replace("{city}", city.city_name) if city else text,
            }
            for city, (query_ord, is_fallback, text) in searches
        ],
        "array<struct<city_key:string,quota:int,query_ord:bigint,"
        "is_fallback:boolean,query_text:string>>",
    )
    return runs.select("run_id", F.inline(planned))


def _start_index(rules: RankingRules) -> Column:
    return ((F.col("page_no") - 1) * rules.page_size + 1).alias("start_index")
