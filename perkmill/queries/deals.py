"""Queries on deals and their brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.jobs.catalog import extend_restaurant_list, publish_offers
from perkmill.operators.ordered import ordered_batches
from perkmill.plans import brands, deals, enrichment, taxonomy
from perkmill.queries import shared
from perkmill.sources.dataset import Dataset
from perkmill.sources.ndjson import write_ndjson
from perkmill.sources.scratch import allocate_scratch_folder
from perkmill.sources.warehouse import Warehouse


def export_deals_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all deal columns to NDJSON and read back the serialized dates and timestamps."""
    folder = allocate_scratch_folder(spark)
    write_ndjson(Dataset(spark, data_dir).scan_table("deals"), folder)
    read_schema = (
        "id bigint, brand string, expire_date string, "
        "origin struct<published_on: string, fetched_at: string>, loaded_at string"
    )
    exported = spark.read.json(folder, read_schema, mode="FAILFAST")
    return exported.select("id", "brand", "expire_date", "origin.*", "loaded_at")


def deal_batches(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Split the deals for an initial enrichment run into consecutive batches ordered by id."""
    pending = enrichment.incremental_scan(Dataset(spark, data_dir).deals, mark=0)
    return ordered_batches(pending, "id", size)


def deal_offer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign offer categories to each deal by matching the taxonomy's example phrases."""
    data = Dataset(spark, data_dir)
    examples = taxonomy.collect_offer_examples(
        taxonomy.load_taxonomy(data.taxonomy_files)
    )
    return deals.offer_categories(data.deals, examples)


def active_deals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active deals per city and month."""
    return deals.count_active_by_month(Dataset(spark, data_dir).deals)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deal score percentiles per city."""
    return deals.estimate_score_quantiles(Dataset(spark, data_dir).deals)


def brand_condition_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offer conditions that posts report for each brand, showing any conflicts."""
    return brands.count_condition_votes(Dataset(spark, data_dir).deals)


def consolidate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offer table, deduplicated per brand and city, with the latest stated conditions."""
    offers_table = Warehouse.temporary(spark).offers
    publish_offers(Dataset(spark, data_dir).deals, offers_table)
    return offers_table.read()


def restaurant_list_from_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one restaurant per deal brand, with its existing or newly assigned id."""
    data = Dataset(spark, data_dir)
    restaurants_table = Warehouse.temporary(spark).restaurants
    return extend_restaurant_list(data.deals, data.restaurants, restaurants_table)


def match_unlisted_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match deal brands that have no exact match in the restaurant list."""
    data = Dataset(spark, data_dir)
    return brands.unlisted_brand_matches(data.deals, data.restaurants)


def brand_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brand spellings that are linked by shared places, directly or transitively."""
    return brands.brand_groups(shared.enriched_deals(Dataset(spark, data_dir)))
