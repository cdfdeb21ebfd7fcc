"""Queries on the catalog of deals enriched with places and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.jobs.catalog import publish_catalog
from perkmill.plans import catalog
from perkmill.plans.places import place_directory
from perkmill.queries import shared
from perkmill.sources.dataset import Dataset
from perkmill.sources.warehouse import Warehouse


def deal_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the catalog table, with each deal's place and labels."""
    warehouse = Warehouse.temporary(spark)
    publish_catalog(Dataset(spark, data_dir), warehouse)
    return warehouse.catalog.read()


def best_deals_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five deals with a matched place for each city and cuisine."""
    return catalog.select_top_deals(
        _build_catalog(Dataset(spark, data_dir), "final_score", "rating")
    )


def deal_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals, brands and places per combination of city, cuisine and promotion filters."""
    return catalog.compute_facet_counts(
        _build_catalog(Dataset(spark, data_dir), "final_score", "rating")
    )


def brand_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each restaurant's deals, posts, cities, branches and review-weighted rating."""
    data = Dataset(spark, data_dir)
    places = place_directory(data.place_responses)
    return catalog.compute_brand_footprint(_build_catalog(data, "source_url"), places)


def _build_catalog(data: Dataset, *columns: str) -> DataFrame:
    deals = shared.enriched_deals(data)
    labels = shared.current_labels(data)
    required_columns = ["city_key", "place_id", *columns]
    return catalog.deal_catalog(
        deals, data.restaurants, labels, data.cities, required_columns
    )
