"""Streaming enrichment of deals with place data."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perkmill.jobs.enrich import build_enriched_rows
from perkmill.operators.joins import lookup_join
from perkmill.operators.ordered import as_of_join
from perkmill.operators.rows import union_by_name
from perkmill.plans.enrichment import (
    extract_first_places,
    lookup_key,
    place_columns_if_in_city,
)
from perkmill.sources.table import Table
from perkmill.sources.warehouse import PERIOD, get_history_table
from perkmill.streaming.runtime import start

MAX_RESPONSE_AGE = timedelta(hours=720)
MAX_RESPONSE_DELAY = timedelta(hours=2)


def enrich_deals(
    deals: DataFrame, places: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Enrich incoming deals with place data and append them to the target.

    Progress is tracked by file, so late-arriving ids are not skipped. ``places`` (from
    ``enrichment.get_current_places``) is read for every batch and should be materialized.
    """
    return start(
        deals,
        target,
        lambda batch, tag: target.append(build_enriched_rows(batch, places), tag),
        interval,
    )


def fresh_places(
    deals: DataFrame,
    responses: DataFrame,
    target: Table,
    max_age: timedelta = MAX_RESPONSE_AGE,
    max_delay: timedelta = MAX_RESPONSE_DELAY,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each deal to its latest fresh place response and upsert into a table keyed by ``id``.

    A response is fresh if requested between ``max_age`` before and ``max_delay`` after the deal
    was loaded. Either side may arrive first. Each batch reads only the weekly partitions within
    that range of its rows, and writes only new deals and existing ones matched to a new response.
    """
    # Union both streams, shifting each response back to the earliest deal time it can match.
    event_stream = union_by_name(
        deals.select(lookup_key().alias("place_query"), "loaded_at", "id", "city_name"),
        extract_first_places(responses).select(
            _subtract_duration("requested_at", max_delay).alias("loaded_at"),
            "place_query",
            "lookup_id",
            "place",
        ),
    )
    history = get_history_table(target)
    tolerance = max_age + max_delay
    tolerance_weeks = math.ceil(tolerance / PERIOD)

    def process_batch(batch: DataFrame, tag: str) -> None:
        commit = history.append(batch.withColumn("batch", F.lit(tag)), tag)
        events = history.read_commit(commit)
        is_new = F.col("batch") == tag
        if commit.number > 1:
            weeks = {
                week + offset
                for week in commit.parts
                for offset in range(-tolerance_weeks, tolerance_weeks + 1)
            }
            affected_keys = events.groupBy("place_query").agg(
                F.max(F.isnull("id")).alias("has_answer")
            )
            events = lookup_join(
                history.read(weeks), affected_keys, ["place_query"], "inner"
            )
            events = events.filter(F.isnull("id") | F.col("has_answer") | is_new)
        target.update(
            _detect_changed_deals(events.withColumn("is_new", is_new), tolerance), tag
        )

    return start(event_stream, target, process_batch, interval)


def _subtract_duration(timestamp_column: str, duration: timedelta) -> Column:
    """Subtract exact elapsed time; an interval would count days in the session time zone."""
    return F.timestamp_micros(
        F.unix_micros(timestamp_column) - duration // timedelta(microseconds=1)
    )


def _detect_changed_deals(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return deals that are new or whose latest fresh response is new, with its place columns."""
    common_columns = ["place_query", "loaded_at", "is_new"]
    deals = events.filter("id is not null").groupBy(
        "place_query", "loaded_at", "id", "city_name"
    )
    deals = deals.agg(F.max("is_new").alias("is_new"))
    responses = events.filter("id is null").select(
        *common_columns, "lookup_id", "place"
    )
    is_fresh = F.col("version.loaded_at") >= _subtract_duration("loaded_at", tolerance)
    return (
        as_of_join(
            deals,
            responses,
            key="place_query",
            time="loaded_at",
            version_id="lookup_id",
        )
        .withColumn("answer", F.when(is_fresh, F.col("version")))
        .filter("is_new or answer.is_new")
        .withColumns(place_columns_if_in_city(F.col("answer.place")))
        .select(
            "id",
            "loaded_at",
            "answer.lookup_id",
            "place_id",
            "rating",
            "formatted_address",
        )
    )
