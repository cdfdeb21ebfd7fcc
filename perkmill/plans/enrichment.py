"""Enrich deals with place data.

Deals with the same lookup key share its latest valid response. Only the first place in that
response is used, and only if its address contains the deal's city; otherwise one branch of a chain
would be assigned to the chain's deals in every city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.text import city_match, is_missing_brand, place_query
from perkmill.operators.joins import lookup_join
from perkmill.operators.rows import deduplicate_by_id, keep_last
from perkmill.plans.places import parse_place_responses, get_valid_place_responses
from perkmill.schemas import PLACE_COLUMNS

_KEY, _PLACE = "_place_query", "_place"


def lookup_key() -> Column:
    """Return the query text used to look up a deal's place."""
    return place_query("brand", "title", "city_name")


def extract_first_places(responses: DataFrame) -> DataFrame:
    """Return each valid response with only its first ``place``, which is null if it has none."""
    return (
        get_valid_place_responses(responses)
        .withColumn("place", F.get("places", 0))
        .drop("places")
    )


def get_current_places(responses: DataFrame) -> DataFrame:
    """Return the first ``place``, if any, in the latest valid response per ``place_query``."""
    latest = keep_last(
        extract_first_places(responses), ["place_query"], ["requested_at", "lookup_id"]
    )
    return latest.filter("place is not null").select("place_query", "place")


def place_columns_if_in_city(place: Column) -> dict[str, Column]:
    """Return the six place columns, all null unless the address matches the row's ``city_name``."""
    valid_place = F.when(city_match(place["formatted_address"], "city_name"), place)
    return {name: valid_place[name] for name in PLACE_COLUMNS}


def enrich_places(deals: DataFrame, places: DataFrame) -> DataFrame:
    """Set the six place columns from ``get_current_places``, keeping all rows and other columns."""
    joined = lookup_join(
        deals.withColumn(_KEY, lookup_key()),
        places.withColumnsRenamed({"place_query": _KEY, "place": _PLACE}),
        [_KEY],
    )
    return joined.withColumns(place_columns_if_in_city(F.col(_PLACE))).drop(
        _KEY, _PLACE
    )


def high_water_mark(target: DataFrame, id_column: str = "id", default: int = 0) -> int:
    """Return the maximum id in the table, or ``default`` if it is empty."""
    return target.agg(F.coalesce(F.max(id_column), F.lit(default))).first()[0]


def incremental_scan(source: DataFrame, mark: int, id_column: str = "id") -> DataFrame:
    """Return rows above the high-water mark. Using a literal lets the scan skip row groups."""
    return source.filter(F.col(id_column) > mark)


def detect_place_changes(enriched_deals: DataFrame, places: DataFrame) -> DataFrame:
    """Refresh the place columns and return the changed rows, with previous values in ``old``."""
    place_struct = F.struct(*PLACE_COLUMNS)
    refreshed = enrich_places(enriched_deals.withColumn("old", place_struct), places)
    return refreshed.filter(~F.col("old").eqNullSafe(place_struct))


def classify_place_changes(changed_deals: DataFrame) -> DataFrame:
    """Classify each deal's place change as gained, lost, replaced or updated (details only)."""
    change_kind = (
        F.when(F.isnull("old.formatted_address"), "gained")
        .when(F.isnull("formatted_address"), "lost")
        .when(~F.col("old.place_id").eqNullSafe(F.col("place_id")), "replaced")
        .otherwise("updated")
    )
    return deduplicate_by_id(
        changed_deals,
        "id",
        change_kind.alias("change_kind"),
        F.col("old.place_id").alias("old_place_id"),
        F.col("old.rating").alias("old_rating"),
        *PLACE_COLUMNS,
    )


def build_deal_lookups(deals: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per deal with its lookup key, the returned ``places`` and the ``outcome``."""
    return _with_outcome(_build_lookup_requests(deals), responses)


def aggregate_deal_lookups(deals: DataFrame, responses: DataFrame) -> DataFrame:
    """Like ``build_deal_lookups``, but count identical requests as ``n_deals`` before the join."""
    grouped = _build_lookup_requests(deals).groupBy(
        "city_name", "place_query", "used_title"
    )
    return _with_outcome(grouped.agg(F.count("*").alias("n_deals")), responses)


def _build_lookup_requests(deals: DataFrame) -> DataFrame:
    used_title = is_missing_brand("brand").alias("used_title")
    return deduplicate_by_id(
        deals, "id", "city_name", lookup_key().alias("place_query"), used_title
    )


def _with_outcome(requests: DataFrame, responses: DataFrame) -> DataFrame:
    # Valid responses take precedence over failures, so places is null only if all calls failed.
    calls = parse_place_responses(responses).drop("http_status")
    precedence = [F.isnotnull("places"), "requested_at", "lookup_id"]
    latest_responses = keep_last(calls, ["place_query"], precedence).selectExpr(
        "place_query",
        "true as was_asked",
        "if(places is null, null, lookup_id) as lookup_id",
        "places",
        "get(places, 0) as place",
    )
    outcome = (
        F.when(F.isnull("was_asked"), "not_asked")
        .when(F.isnull("lookup_id"), "failed")
        .when(F.isnull("place"), "no_result")
        .when(city_match("place.formatted_address", "city_name"), "matched")
        .otherwise("wrong_city")
    )
    joined = lookup_join(requests, latest_responses, ["place_query"])
    return joined.withColumn("outcome", outcome).drop("was_asked")
