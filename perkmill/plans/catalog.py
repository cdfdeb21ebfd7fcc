"""The deal catalog with place and label attributes, and the derived views for a deals site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import nested_lit
from perkmill.functions.text import brand_key, normalize_text
from perkmill.operators.joins import lookup_join
from perkmill.operators.rows import deduplicate_by_id, keep_first, top_per_group
from perkmill.plans.brands import get_listed_brands
from perkmill.settings import City

FACETS = ["city_key", "cuisine_category", "promo_type"]

_DEAL_COLUMNS = ["brand", "title", "source_url", "final_score"]
_PLACE_COLUMNS = ["place_id", "rating", "lat", "lng"]
_LABEL_COLUMNS = ["cuisine_category", "restaurant_category", "promo_type"]


def deal_catalog(
    enriched_deals: DataFrame,
    restaurants: DataFrame,
    current_labels: DataFrame,
    cities: Sequence[City],
    columns: Sequence[str] = (*_DEAL_COLUMNS, "city_key", *_PLACE_COLUMNS),
) -> DataFrame:
    """Return one row per enriched deal with its id, ``columns``, and restaurant id and labels.

    Deduplication shuffles the deals, so selecting fewer ``columns`` reduces the shuffle size.
    """
    keys_by_name = nested_lit(
        {c.city_name: c.city_key for c in cities}, "map<string,string>"
    )
    with_city_key = enriched_deals.withColumn(
        "city_key", F.try_element_at(keys_by_name, normalize_text("city_name"))
    )
    deals = deduplicate_by_id(
        with_city_key, "id", *columns, brand_key("brand").alias("brand_key")
    )
    labels = current_labels.select("brand_id", *_LABEL_COLUMNS)
    brands = get_listed_brands(restaurants).join(labels, "brand_id", "left")
    catalog = lookup_join(deals, brands, ["brand_key"])
    return catalog.select("id", *columns, "brand_id", *_LABEL_COLUMNS)


def select_top_deals(catalog: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top deals per city and cuisine, with at most one deal per place in each group."""
    group_keys = ["city_key", "cuisine_category"]
    output_columns = [
        "id",
        "brand_id",
        "place_id",
        "promo_type",
        "final_score",
        "rating",
    ]
    score = F.col("final_score")
    rating = F.col("rating")
    order_by = [score.isNull(), -score, rating.isNull(), -rating, F.col("id")]
    eligible_deals = catalog.select(*group_keys, *output_columns).filter(
        "city_key is not null and cuisine_category is not null and place_id is not null"
    )
    best_per_place = keep_first(eligible_deals, [*group_keys, "place_id"], order_by)
    top_deals = top_per_group(best_per_place, group_keys, order_by, top_n, "standing")
    return top_deals.select(*group_keys, "standing", *output_columns)


def compute_facet_counts(catalog: DataFrame) -> DataFrame:
    """Count deals, brands and places per facet combination; 'all' marks an unfiltered facet."""
    metrics = ("rating", "final_score")
    # Pre-aggregate the deals, since the cube and its distinct counts multiply the input rows.
    pre_aggregated = (
        catalog.fillna("unknown", FACETS)
        .groupBy(*FACETS, "brand_id", "place_id")
        .agg(
            F.count("*").alias("n"),
            *(F.sum(name).alias(f"sum_{name}") for name in metrics),
            *(F.count(name).alias(f"n_{name}") for name in metrics),
        )
    )
    counts = pre_aggregated.cube(*FACETS).agg(
        F.sum("n").alias("n_deals"),
        F.count_distinct("brand_id").alias("n_brands"),
        F.count_distinct("place_id").alias("n_places"),
        *(
            F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(f"mean_{m}")
            for m in metrics
        ),
    )
    return counts.fillna("all", FACETS)


def compute_brand_footprint(catalog: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute each restaurant's deal, post, city and branch counts and review-weighted rating."""
    facets = {"n_posts": "source_url", "n_cities": "city_key", "n_places": "place_id"}
    # Use one row per restaurant and distinct post, city or place to get all counts in one pass.
    facet_counts = (
        catalog.filter("brand_id is not null")
        .unpivot("brand_id", list(facets.values()), "facet", "value")
        .groupBy("brand_id", "facet", "value")
        .count()
    )
    reviews = directory.dropna(subset=["rating", "user_ratings_total"]).selectExpr(
        "'place_id' as facet",
        "place_id as value",
        "rating",
        "user_ratings_total as reviews",
    )
    return (
        lookup_join(facet_counts, reviews, ["facet", "value"])
        .groupBy("brand_id")
        .agg(
            F.expr("sum(if(facet = 'place_id', count, 0)) as n_deals"),
            *(
                F.expr(f"count(if(facet = '{f}', value, null)) as {n}")
                for n, f in facets.items()
            ),
            F.expr("coalesce(sum(reviews), 0) as n_reviews"),
            F.expr(
                "try_divide(sum(rating * reviews), sum(reviews)) as weighted_rating"
            ),
        )
    )
