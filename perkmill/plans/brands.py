"""Brand transformations. The brand is the only link between deals, restaurants and post text.

Brands are joined on a normalized key (``text.brand_key``) that ignores case, padding and 臺/台.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.text import (
    brand_key,
    character_ngrams,
    normalize_text,
    trim,
    normalize_tai,
)
from perkmill.operators.components import connected_components
from perkmill.operators.joins import lookup_join
from perkmill.operators.mentions import find_mentions
from perkmill.operators.ordered import OrderedFrame
from perkmill.operators.rows import (
    deduplicate_by_id,
    keep_last,
    union_by_name,
    with_computed,
)
from perkmill.operators.similarity import find_similar_sets
from perkmill.sources.scratch import materialize

CONDITION_FLAGS = ("need_member", "only_birthday_month")

# Restaurants found only in deals get ids far above those assigned by the list's maintainer.
DERIVED_ID_RANGE = range(8 * 10**15, 9 * 10**15)


def with_brand_key(df: DataFrame) -> DataFrame:
    """Add ``brand_key`` and drop rows without a brand."""
    return with_computed(df, "brand_key", brand_key("brand")).filter(
        "brand_key is not null"
    )


def get_listed_brands(restaurants: DataFrame) -> DataFrame:
    """Return the lowest ``brand_id`` for each brand key in the restaurant list."""
    return (
        with_brand_key(restaurants)
        .groupBy("brand_key")
        .agg(F.min("brand_id").alias("brand_id"))
    )


def derive_restaurants_from_deals(
    deals: DataFrame, restaurants: DataFrame, derived: DataFrame
) -> DataFrame:
    """Derive one restaurant per brand key in ``deals``, named with the most frequent spelling.

    Text fields come from the brand's latest deal. Listed brands keep their id, also returned as
    ``listed_id``, as do previously ``derived`` brands. New brands get the next available ids in
    ``DERIVED_ID_RANGE``, in key order.
    """
    spelling_counts = deduplicate_by_id(deals, "id", "brand").groupBy("brand").count()
    canonical_names = (
        with_brand_key(spelling_counts)
        .groupBy("brand_key")
        .agg(
            F.expr("min_by(brand, (-count, brand)) as brand"),
            F.sum("count").alias("n_deals"),
        )
    )
    deal_texts = with_brand_key(deals).selectExpr(
        "brand_key", "id", "title", "rule_text as description", "promo_type"
    )
    brands = (
        canonical_names.join(keep_last(deal_texts, ["brand_key"], ["id"]), "brand_key")
        .join(
            get_listed_brands(restaurants).toDF("brand_key", "listed_id"),
            "brand_key",
            "left",
        )
        .join(
            get_listed_brands(derived).toDF("brand_key", "derived_id"),
            "brand_key",
            "left",
        )
    )
    is_new = F.isnull(F.coalesce("listed_id", "derived_id")).cast("int")
    numbered = (
        OrderedFrame.by(brands, [], ["brand_key"])
        .with_running_total("new_no", is_new)
        .rows
    )
    all_ids = restaurants.select("brand_id").union(derived.select("brand_id"))
    used_ids = all_ids.filter(
        F.col("brand_id").between(DERIVED_ID_RANGE[0], DERIVED_ID_RANGE[-1])
    )
    max_id = used_ids.agg(
        F.coalesce(F.max("brand_id"), F.lit(DERIVED_ID_RANGE[0] - 1))
    ).scalar()
    brand_id = F.coalesce("listed_id", "derived_id", max_id + F.col("new_no")).alias(
        "brand_id"
    )
    return numbered.select(
        "brand_key",
        brand_id,
        "listed_id",
        "brand",
        "title",
        "description",
        "promo_type",
        "n_deals",
    )


def consolidate_offers(deals: DataFrame) -> DataFrame:
    """Deduplicate offers by brand, city and text, keeping each condition's latest non-null value.

    Deals are pre-aggregated per post to reduce skew from heavily repeated offers.
    """
    offer_keys = ["brand_key", "city", "offer_text"]
    conditions = [*CONDITION_FLAGS, "expire_date"]
    text_cols = normalize_text("city_name").alias("city"), trim("rule_text").alias(
        "offer_text"
    )
    deal_cols = ["id", "brand_key", "source_url", "loaded_at", *conditions]
    offers = with_brand_key(deals).select(*deal_cols, *text_cols)
    per_post = (
        offers.filter("offer_text != ''")
        .distinct()
        .groupBy(*offer_keys, "source_url")
        .agg(
            F.count("*").alias("n_deals"),
            F.min("loaded_at").alias("first_seen_at"),
            F.max("loaded_at").alias("last_seen_at"),
            *(
                F.max(F.when(F.isnotnull(c), F.struct("id", c))).alias(c)
                for c in conditions
            ),
        )
    )
    return per_post.groupBy(offer_keys).agg(
        F.sum("n_deals").alias("n_deals"),
        F.count("source_url").alias("n_posts"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        *(F.max(name)[name].alias(name) for name in conditions),
    )


def count_condition_votes(deals: DataFrame) -> DataFrame:
    """Count votes per brand and condition, using each post's latest non-null value as its vote."""
    votes = (
        with_brand_key(deals)
        .groupBy("brand_key", "source_url")
        .agg(
            *(
                F.max_by(f, F.when(F.isnotnull(f), F.col("id"))).alias(f)
                for f in CONDITION_FLAGS
            )
        )
        .unpivot("brand_key", list(CONDITION_FLAGS), "flag_name", "vote")
    )
    return (
        votes.filter("vote is not null")
        .groupBy("brand_key", "flag_name")
        .agg(F.expr("count_if(vote) as n_yes"), F.expr("count_if(not vote) as n_no"))
        .withColumn("majority", F.expr("if(n_yes = n_no, null, n_yes > n_no)"))
        .withColumn("is_disputed", F.expr("n_yes > 0 and n_no > 0"))
    )


def find_brand_mentions(pages: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the mention count and first position of each listed brand found in a page's text."""
    brands = materialize(
        get_listed_brands(restaurants).withColumnRenamed("brand_key", "phrase")
    )
    normalized_text = normalize_tai(F.lower("text")).alias("text")
    texts = materialize(
        pages.select(F.col("fetch_id").alias("doc"), "url", normalized_text)
    )
    mentions = lookup_join(find_mentions(texts, brands), brands, ["phrase"])
    return mentions.join(texts.drop("text"), "doc").selectExpr(
        "url", "phrase as brand_key", "brand_id", "n_mentions", "first_at"
    )


def unlisted_brand_matches(
    deals: DataFrame, restaurants: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Fuzzy-match unlisted deal brands to listed brands by Jaccard similarity of character bigrams."""
    listed = get_listed_brands(restaurants)
    deal_keys = with_brand_key(deals.select("brand").distinct()).select("brand_key")
    keys = (
        union_by_name(deal_keys, listed)
        .groupBy("brand_key")
        .agg(F.min("brand_id").alias("brand_id"))
    )
    bigram_sets = keys.select(
        F.isnull("brand_id").alias("is_left"),
        F.struct("brand_key", "brand_id").alias("key"),
        character_ngrams("brand_key", 2).alias("tokens"),
    )
    return find_similar_sets(bigram_sets, threshold).selectExpr(
        "left_key.brand_key as deal_key",
        "right_key.brand_key as listed_key",
        "right_key.brand_id",
        "similarity",
    )


def brand_groups(enriched_deals: DataFrame) -> DataFrame:
    """Group brand keys that share a place, directly or transitively.

    Each group is identified by its brand key with the most deals.
    """
    brand_places = materialize(
        deduplicate_by_id(with_brand_key(enriched_deals), "id", "brand_key", "place_id")
        .groupBy("brand_key", "place_id")
        .count()
    )
    # Linking a place's keys to one hub key gives the same components as linking every pair.
    with_place = brand_places.filter("place_id is not null")
    hubs = with_place.groupBy("place_id").agg(F.min("brand_key").alias("dst"))
    edges = lookup_join(with_place, hubs, ["place_id"]).selectExpr(
        "brand_key as src", "dst"
    )
    components = connected_components(edges.filter("src != dst").distinct())

    members = (
        brand_places.groupBy("brand_key")
        .agg(F.sum("count").alias("n_deals"))
        .join(components.toDF("brand_key", "component"), "brand_key", "left")
        .withColumn("component", F.coalesce("component", "brand_key"))
    )
    groups = members.groupBy("component").agg(
        F.expr("min_by(brand_key, (-n_deals, brand_key)) as group_key"),
        F.count("*").alias("group_size"),
    )
    grouped = lookup_join(members, groups, ["component"])
    return grouped.select("brand_key", "group_key", "group_size", "n_deals")
