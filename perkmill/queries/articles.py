"""Queries on the raw lines of ingested article files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.jobs import load
from perkmill.plans import articles
from perkmill.sources.dataset import Dataset
from perkmill.sources.warehouse import Warehouse


def rejected_article_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that are not JSON objects and return them with the rejection reason."""
    warehouse = Warehouse.temporary(spark)
    load.quarantine_lines(Dataset(spark, data_dir).article_lines, warehouse)
    return warehouse.rejected_lines.read()


def article_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the articles' nested rules to one row per offer."""
    return articles.article_rules(Dataset(spark, data_dir).article_lines)


def article_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in the files, flagging those the schema drops."""
    return articles.profile_json_keys(Dataset(spark, data_dir).article_lines)


def article_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles whose stored scores are missing or do not match the scoring formulas."""
    return articles.audit_scores(Dataset(spark, data_dir).article_lines)


def merge_latest_articles(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Upsert all files in ``deliveries`` batches and return the latest article per city and URL."""
    lines = Dataset(spark, data_dir).article_lines
    warehouse = Warehouse.temporary(spark)
    file_batch = F.pmod(F.xxhash64("file_name"), F.lit(deliveries))
    for batch_id in range(deliveries):
        load.merge_articles(lines.filter(file_batch == batch_id), warehouse)
    return warehouse.latest_articles.read()
