"""Parse stored places API responses and build the place directory from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.json_values import parse_object
from perkmill.functions.temporal import utc_month
from perkmill.operators.rows import keep_last, keep_latest_version, with_computed
from perkmill.schemas import PLACE_COLUMNS, PLACES_BODY


def parse_place_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``places``, which is null for invalid responses.

    A valid response has status 200 and a JSON object as its body. Its places are structs of the six
    place columns, best match first.
    """

    def flatten_place(place: Column) -> Column:
        return F.struct(
            place["id"].alias("place_id"),
            place["rating"].alias("rating"),
            place["userRatingCount"].alias("user_ratings_total"),
            place["formattedAddress"].alias("formatted_address"),
            place["location"]["latitude"].alias("lat"),
            place["location"]["longitude"].alias("lng"),
        )

    body = F.when(F.col("http_status") == 200, parse_object("body", PLACES_BODY))
    places = F.coalesce(F.transform("body.places", flatten_place), F.array())
    parsed = with_computed(responses, "body", body)
    return parsed.withColumn("places", F.when(F.isnotnull("body"), places)).drop("body")


def get_valid_place_responses(responses: DataFrame) -> DataFrame:
    """Return the valid responses with their parsed ``places``."""
    parsed = parse_place_responses(responses.filter("http_status = 200"))
    return parsed.filter("places is not null").drop("http_status")


def flatten_place_responses(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per place, with a 1-based ``candidate_rank``.

    Duplicate log records are not removed.
    """
    places = get_valid_place_responses(responses).select(
        "*", F.posexplode("places").alias("index", "place")
    )
    return places.selectExpr(
        "lookup_id",
        "index + 1 as candidate_rank",
        "place_query",
        "requested_at",
        "place.*",
    )


def extract_place_observations(responses: DataFrame) -> DataFrame:
    """Return every occurrence of a place with an id, in the place directory schema."""
    candidates = flatten_place_responses(responses).filter("place_id is not null")
    return candidates.selectExpr(
        *PLACE_COLUMNS,
        "requested_at as first_seen_at",
        "requested_at as last_seen_at",
        "lookup_id",
        "candidate_rank",
    )


def get_latest_observations(entries: DataFrame) -> DataFrame:
    """Return the latest directory entry per place, keeping its earliest ``first_seen_at``."""
    return keep_latest_version(
        entries, ["place_id"], _recency_order(), earliest="first_seen_at"
    )


def place_directory(responses: DataFrame) -> DataFrame:
    """Return the latest address, coordinates and rating of every place in the responses."""
    return get_latest_observations(extract_place_observations(responses))


def get_place_points(directory: DataFrame) -> DataFrame:
    """Return the places that have coordinates, as points for the spatial operators."""
    return directory.filter("lat is not null and lng is not null").selectExpr(
        "place_id as id", "lat", "lng"
    )


def compute_rating_trends(responses: DataFrame) -> DataFrame:
    """Return each place's latest rating and review count per month, with their changes.

    Changes are relative to the previous month with a rating.
    """
    rated = extract_place_observations(responses).filter("rating is not null")
    rated = rated.withColumn("month_start", utc_month("last_seen_at"))
    monthly_ratings = keep_last(
        rated.drop("formatted_address", "lat", "lng"),
        ["place_id", "month_start"],
        _recency_order(),
    )
    # Each window partition has one row per month, regardless of how often the place was returned.
    month_window = Window.partitionBy("place_id").orderBy("month_start")

    def compute_delta(name: str) -> Column:
        return F.col(name) - F.lag(name).over(month_window)

    return monthly_ratings.select(
        "place_id",
        "month_start",
        "rating",
        "user_ratings_total",
        F.round(compute_delta("rating"), 2).alias("rating_change"),
        compute_delta("user_ratings_total").alias("reviews_added"),
    )


def _recency_order() -> list[Column]:
    return [F.col("last_seen_at"), F.col("lookup_id"), -F.col("candidate_rank")]
