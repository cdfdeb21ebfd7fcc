"""Queries on the places returned by the places API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.jobs.enrich import merge_places
from perkmill.operators.spatial import cluster_dbscan, find_nearest_neighbors
from perkmill.plans import places
from perkmill.schemas import PLACE_COLUMNS
from perkmill.sources.dataset import Dataset
from perkmill.sources.warehouse import Warehouse


def place_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored API responses into one row per response and place."""
    return places.flatten_place_responses(
        Dataset(spark, data_dir).place_responses
    ).distinct()


def merge_place_directory(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Build the place directory by upserting all responses in ``deliveries`` batches."""
    responses = Dataset(spark, data_dir).place_responses
    directory_table = Warehouse.temporary(spark).place_directory
    batch_col = F.pmod(F.xxhash64("lookup_id"), F.lit(deliveries))
    for batch_id in range(deliveries):
        merge_places(responses.filter(batch_col == batch_id), directory_table)
    return directory_table.read().select(
        *PLACE_COLUMNS, "first_seen_at", "last_seen_at"
    )


def place_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rating and review count trends for each place."""
    return places.compute_rating_trends(Dataset(spark, data_dir).place_responses)


def nearby_places(
    spark: SparkSession, data_dir: str, count: int = 3, radius_m: float = 300
) -> DataFrame:
    """Find up to ``count`` nearest neighbors of each place within ``radius_m``."""
    neighbors = find_nearest_neighbors(
        _load_place_points(spark, data_dir), count, radius_m
    )
    return neighbors.withColumnRenamed("id", "place_id")


def dining_districts(
    spark: SparkSession, data_dir: str, radius_m: float = 200, min_places: int = 5
) -> DataFrame:
    """Cluster places into dining districts using DBSCAN."""
    clusters = cluster_dbscan(_load_place_points(spark, data_dir), radius_m, min_places)
    return clusters.withColumnsRenamed({"id": "place_id", "cluster_id": "district_id"})


def _load_place_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.get_place_points(
        places.place_directory(Dataset(spark, data_dir).place_responses)
    )
