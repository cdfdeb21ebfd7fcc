"""Parse raw article lines, conform them to the article schema and validate their contents.

Input lines have a ``raw_line`` column. Their other columns, such as ``file_name`` and ``line_no``,
are lineage metadata and are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perkmill.functions import scoring
from perkmill.functions.columns import evaluate_once
from perkmill.functions.json_values import (
    conform_schema,
    json_type,
    parse_object,
    parse_value,
    variant_schema,
)
from perkmill.operators.rows import keep_latest_version, with_computed
from perkmill.schemas import ARTICLE, RULE
from perkmill.settings import DEFAULT_RULES, RankingRules

ARTICLE_KEY = ["city_key", "source_url"]

# Scores are stored to two decimal places, so allow for rounding error.
SCORE_TOLERANCE = 0.005


def parse_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Add the ``article`` struct, null for invalid lines. If given, only ``fields`` are parsed."""
    schema = StructType([ARTICLE[name] for name in fields]) if fields else ARTICLE
    return with_computed(lines, "article", conform_schema("raw_line", schema))


def conform_articles(lines: DataFrame, *fields: str) -> DataFrame:
    """Return one row of article columns for each line that is a JSON object."""
    parsed = parse_lines(lines, *fields).filter("article is not null")
    return parsed.select(*_lineage_columns(lines), "article.*")


def rejection_reason() -> Column:
    """Classify an invalid ``raw_line`` as 'blank', 'malformed' or 'not_object'; null if valid."""
    return (
        F.when(
            F.isnotnull(parse_object("raw_line", variant_schema(ARTICLE.names))), None
        )
        .when(F.ltrim("raw_line", F.lit(" \t")) == "", "blank")
        .when(F.isnull(parse_value("raw_line")), "malformed")
        .otherwise("not_object")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``conform_articles`` drops, with their rejection ``reason``."""
    classified = with_computed(lines, "reason", rejection_reason())
    return classified.filter("reason is not null").select(
        *_lineage_columns(lines), "reason", "raw_line"
    )


def explode_rules(articles: DataFrame) -> DataFrame:
    """Explode ``rules`` to one row per offer. Articles without offers get a row with ``rule_no`` 0."""
    offers = articles.select("*", F.posexplode_outer("rules").alias("index", "rule"))
    article_cols = articles.drop("rules").columns
    return offers.selectExpr(
        *article_cols, "coalesce(index + 1, 0) as rule_no", "rule.*"
    )


def article_rules(lines: DataFrame) -> DataFrame:
    """Parse article lines into one row per offer, as produced by ``explode_rules``."""
    offers = explode_rules(conform_articles(lines, "city_name", "source_url", "rules"))
    return offers.select(
        *_lineage_columns(lines), "rule_no", "city_name", "source_url", *RULE.names
    )


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count occurrences of each key by JSON type, and flag whether the schema declares it."""

    def extract_keys(fields: Column, level: str) -> Column:
        return F.transform(
            F.map_entries(fields),
            lambda entry: F.struct(
                F.lit(level).alias("key_level"),
                entry["key"].alias("key_name"),
                entry["value"].alias("value"),
            ),
        )

    def extract_all_keys(article: Column) -> Column:
        rules = F.array_compact(article["rules"].try_cast("array<map<string,variant>>"))
        rule_keys = F.flatten(
            F.transform(rules, lambda rule: extract_keys(rule, "rule"))
        )
        return F.concat(
            extract_keys(article, "article"), F.coalesce(rule_keys, F.array())
        )

    keys = evaluate_once(
        parse_value("raw_line", "map<string,variant>"), extract_all_keys
    )
    key_name = F.col("key_name")
    is_declared = F.when(F.col("key_level") == "article", key_name.isin(ARTICLE.names))
    return (
        lines.select("file_name", F.inline(keys))
        .withColumn("json_type", json_type(F.col("value")))
        .groupBy("key_level", "key_name", "json_type")
        .agg(
            F.count("*").alias("n_values"),
            F.count_distinct("file_name").alias("n_files"),
        )
        .withColumn("is_declared", is_declared.otherwise(key_name.isin(RULE.names)))
    )


def audit_scores(lines: DataFrame, rules: RankingRules = DEFAULT_RULES) -> DataFrame:
    """Return the articles whose scores are missing or do not match the scoring formulas."""
    score_cols = ["hot_rank", "hot_score", "seo_score", "final_score"]
    expected = {
        "expected_hot_score": scoring.hot_score("hot_rank", rules),
        "expected_final_score": scoring.weighted_score("hot_score", "seo_score", rules),
    }
    problem = F.when(F.greatest(*map(F.isnull, score_cols)), "missing_value")
    for score in ("hot_score", "final_score"):
        deviation = F.abs(F.col(score) - F.col(f"expected_{score}"))
        problem = problem.when(deviation > SCORE_TOLERANCE, score)
    return (
        conform_articles(lines, *score_cols)
        .withColumns(expected)
        .select(*_lineage_columns(lines), problem.alias("problem"), *expected)
        .filter("problem is not null")
    )


def parse_article_versions(lines: DataFrame) -> DataFrame:
    """Parse each numbered line into an article version, with a rejection ``reason`` if invalid."""
    fields = [*ARTICLE_KEY, "title", "fetched_at", "hot_rank", "final_score"]
    reason = F.when(F.isnull("article"), rejection_reason()).when(
        F.isnull("article.city_key") | F.isnull("article.source_url"), "missing_key"
    )
    classified = parse_lines(lines, *fields, "rules").withColumn("reason", reason)
    return classified.selectExpr(
        *(f"article.{name}" for name in fields),
        "array_size(article.rules) as n_rules",
        "file_name",
        "line_no",
        "article.fetched_at as first_fetched_at",
        "reason",
        "if(reason is null, null, raw_line) as raw_line",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per city and URL, keeping the earliest ``first_fetched_at``."""
    order_by = ["fetched_at", "file_name", "line_no"]
    return keep_latest_version(
        versions, ARTICLE_KEY, order_by, earliest="first_fetched_at"
    )


def _lineage_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "raw_line"]
