"""Article scores: page quality (SEO), search position (hot) and their weighted sum."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkmill.functions.columns import (
    ColumnOrName,
    as_column,
    contains_any,
    array_size_or_zero,
)
from perkmill.settings import DEFAULT_RULES, RankingRules

# SEO score components.
SHORT_URL_LENGTH, SHORT_URL_POINTS = 60, 10
POINTS_ABOVE_TEXT_LENGTH = ((2500, 30), (1500, 22), (800, 15))
SHORT_TEXT_POINTS = 8
TRUSTED_DOMAIN_POINTS = 20
KEYWORD_IN_URL_POINTS = 10
KEYWORD_IN_TITLE_POINTS = 20
SUB_KEYWORD_POINTS = 3.3
MAX_SUB_KEYWORD_POINTS = 10
MAX_SEO_SCORE = 100


def _points_if(condition: Column, points: int) -> Column:
    return F.when(condition, points).otherwise(0)


def url_points(url: ColumnOrName) -> Column:
    return _points_if(F.length(url) < SHORT_URL_LENGTH, SHORT_URL_POINTS)


def length_points(text_length: ColumnOrName) -> Column:
    length = as_column(text_length)
    tiers = [
        F.when(length > threshold, points)
        for threshold, points in POINTS_ABOVE_TEXT_LENGTH
    ]
    return F.coalesce(*tiers, F.lit(SHORT_TEXT_POINTS))


def domain_points(url: ColumnOrName, rules: RankingRules = DEFAULT_RULES) -> Column:
    return _points_if(contains_any(url, rules.trusted_domains), TRUSTED_DOMAIN_POINTS)


def seo_score(
    url: ColumnOrName, text_length: ColumnOrName, rules: RankingRules = DEFAULT_RULES
) -> Column:
    """Sum the points for a short URL, long text and a trusted domain."""
    total = url_points(url) + length_points(text_length) + domain_points(url, rules)
    return total.cast("double")


def main_keyword_points(
    url: ColumnOrName,
    title: ColumnOrName,
    keyword: ColumnOrName,
    are_lower: bool = False,
) -> Column:
    """Score case-insensitive keyword matches in the URL and title; 0 for a null or empty keyword.

    Set ``are_lower`` to skip lowercasing when the inputs are already lowercase.
    """
    url, title, keyword = map(
        as_column if are_lower else F.lower, (url, title, keyword)
    )
    search_term = F.nullif(keyword, F.lit(""))
    url_match_points = _points_if(url.contains(search_term), KEYWORD_IN_URL_POINTS)
    return url_match_points + _points_if(
        title.contains(search_term), KEYWORD_IN_TITLE_POINTS
    )


def sub_keyword_hits(
    title: ColumnOrName, keywords: ColumnOrName, are_lower: bool = False
) -> Column:
    """Count the keywords found in the title, ignoring case. Duplicate keywords each count."""
    to_lower = as_column if are_lower else F.lower
    return array_size_or_zero(
        F.filter(keywords, lambda kw: to_lower(title).contains(to_lower(kw)))
    )


def seo_keyword_score(
    base_score: ColumnOrName, main_points: ColumnOrName, sub_hits: ColumnOrName
) -> Column:
    """Add keyword points to the base SEO score, capped at ``MAX_SEO_SCORE``."""
    sub_points = F.least(
        as_column(sub_hits) * SUB_KEYWORD_POINTS, F.lit(MAX_SUB_KEYWORD_POINTS)
    )
    total = as_column(base_score) + as_column(main_points) + sub_points
    return F.round(F.when(total > MAX_SEO_SCORE, MAX_SEO_SCORE).otherwise(total), 2)


def hot_score(rank: ColumnOrName, rules: RankingRules = DEFAULT_RULES) -> Column:
    """Return the top score for rank 1, minus one point per subsequent rank. May be negative."""
    return rules.top_hot_score + 1 - as_column(rank).cast("double")


def weighted_score(
    hot: ColumnOrName, seo: ColumnOrName, rules: RankingRules = DEFAULT_RULES
) -> Column:
    return as_column(hot) * rules.hot_weight + as_column(seo) * rules.seo_weight


def final_score(
    hot: ColumnOrName, seo: ColumnOrName, rules: RankingRules = DEFAULT_RULES
) -> Column:
    """Return the weighted sum of the hot and SEO scores, rounded to two decimals."""
    return F.round(weighted_score(hot, seo, rules), 2)
