"""Jobs that join deals with restaurants and publish the results."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.jobs.enrich import backfill_deals, enrich_new_deals, refresh_places
from perkmill.jobs.label import label_from_replies
from perkmill.plans import brands
from perkmill.plans.catalog import deal_catalog
from perkmill.plans.enrichment import get_current_places
from perkmill.plans.labels import current_labels
from perkmill.sources.dataset import Dataset
from perkmill.sources.scratch import materialize, materialize_and_measure
from perkmill.sources.table import Table
from perkmill.sources.warehouse import Warehouse


def publish_catalog(data: Dataset, warehouse: Warehouse) -> None:
    """Enrich deals, label restaurants and overwrite the catalog. Reruns write only what changed."""
    deals = data.scan_table("deals")
    places = get_current_places(data.place_responses)
    enriched_table = warehouse.enriched_deals
    if enriched_table.exists():
        # Stored deals may have newer responses, and late deals may be below the id high-water mark.
        places = materialize(places)
        refresh_places(places, enriched_table)
        enrich_new_deals(deals, places, enriched_table)
        backfill_deals(deals, places, enriched_table)
    else:
        enrich_new_deals(deals, places, enriched_table)

    restaurants = restaurant_list(data, warehouse)
    label_from_replies(restaurants, data.model_replies, data.vocabulary, warehouse)
    labels = current_labels(warehouse.labels.read().drop("description"))
    valid_deals = enriched_table.read().filter("id > 0")
    # The tag fingerprints all catalog inputs, so the rebuild is skipped if none have changed.
    brand_checksum = restaurants.agg(
        F.bit_xor(F.xxhash64("brand_id", "brand"))
    ).first()[0]
    fingerprint = repr(
        (enriched_table.last(), warehouse.labels.last(), brand_checksum, data.cities)
    )
    tag = f"catalog.{hashlib.sha256(fingerprint.encode()).hexdigest()}"
    warehouse.catalog.replace(
        deal_catalog(valid_deals, restaurants, labels, data.cities), tag
    )


def publish_offers(deals: DataFrame, target: Table) -> None:
    """Overwrite the target table with offers deduplicated per shop and city."""
    target.replace(brands.consolidate_offers(deals))


def restaurant_list(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Return the restaurants to label: the current source list plus derived ones not in it."""
    listed = data.restaurants
    if not warehouse.restaurants.exists():
        return listed
    derived = brands.with_brand_key(_derived_restaurants(listed, warehouse.restaurants))
    unlisted = derived.join(brands.get_listed_brands(listed), "brand_key", "left_anti")
    return listed.union(unlisted.select(listed.columns))


def extend_restaurant_list(
    deals: DataFrame, listed: DataFrame, target: Table
) -> DataFrame:
    """Upsert the source restaurant list and any new brands from the deals into the target table.

    Returns one restaurant per brand in the deals. A derived brand keeps its id until that brand
    appears in the source list.
    """
    deal_brands = brands.derive_restaurants_from_deals(
        deals, listed, _derived_restaurants(listed, target)
    )
    new_brands = deal_brands.filter("listed_id is null").join(
        target.read(), "brand_id", "left_anti"
    )
    source_rows = listed.withColumn("is_derived", F.lit(False)).to(target.schema)
    changed_rows = source_rows.subtract(target.read())
    upserts = changed_rows.union(
        new_brands.withColumn("is_derived", F.lit(True)).to(target.schema)
    )
    upserts, upsert_count = materialize_and_measure(upserts, F.count("*"))
    if upsert_count:
        target.update(upserts)
    return deal_brands


def _derived_restaurants(listed: DataFrame, table: Table) -> DataFrame:
    derived = table.read().filter("is_derived")
    if table.exists() and (
        conflict := derived.join(listed, "brand_id", "left_semi").first()
    ):
        raise ValueError(
            f"The list now uses the id {conflict.brand_id}, given to {conflict.brand!r}"
        )
    return derived
