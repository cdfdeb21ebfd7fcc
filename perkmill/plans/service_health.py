"""Health metrics for remote services: call volume, failures and throttling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.columns import contains_any
from perkmill.functions.temporal import MICROS_PER_SECOND, time_bucket, utc_date
from perkmill.operators.rows import union_by_name

# Error message substrings that indicate rate limiting by the model service.
THROTTLE_MARKERS = ("429", "Resource exhausted")


def has_failed() -> Column:
    """Check whether a call timed out or returned a status other than 200."""
    return ~F.col("http_status").eqNullSafe(200)


def is_throttled() -> Column:
    return F.col("http_status").eqNullSafe(429)


def summarize_service_calls(
    searches: DataFrame, fetches: DataFrame, lookups: DataFrame, replies: DataFrame
) -> DataFrame:
    """Aggregate calls, failures, throttling and peak calls per minute by service and day."""
    status_checks = has_failed(), is_throttled()
    error_text_checks = F.isnotnull("error_text"), contains_any(
        "error_text", THROTTLE_MARKERS
    )
    calls = union_by_name(
        _normalize_call_log(
            searches, "search", "response_id", "requested_at", *status_checks
        ),
        _normalize_call_log(fetches, "fetch", "fetch_id", "fetched_at", *status_checks),
        _normalize_call_log(
            lookups, "places", "lookup_id", "requested_at", *status_checks
        ),
        _normalize_call_log(
            replies, "model", "reply_id", "replied_at", *error_text_checks
        ),
    )
    return (
        calls.distinct()
        .groupBy("service", "call_date", "minute")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if("failed").alias("n_failed"),
            F.count_if("throttled").alias("n_throttled"),
        )
        .groupBy("service", "call_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_calls", "n_failed", "n_throttled")
            ),
            F.max("n_calls").alias("peak_per_minute"),
        )
    )


def _normalize_call_log(
    log: DataFrame,
    service: str,
    id_column: str,
    time_column: str,
    failed: Column,
    throttled: Column,
) -> DataFrame:
    return log.select(
        F.lit(service).alias("service"),
        F.col(id_column).alias("call_id"),
        utc_date(time_column).alias("call_date"),
        time_bucket(time_column, 60).alias("minute"),
        failed.alias("failed"),
        throttled.alias("throttled"),
    )


def assign_call_windows(
    responses: DataFrame,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Assign each search call to every sliding window that contains it."""
    windowed = responses.withColumn(
        "window", F.window("requested_at", window_duration, slide_duration)
    )
    return windowed.selectExpr(
        "window.start as window_start", "response_id", "http_status"
    )


def aggregate_window_errors(calls: DataFrame) -> DataFrame:
    """Deduplicate ``assign_call_windows`` rows and count failed and throttled calls per window."""
    return (
        calls.distinct()
        .groupBy("window_start")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(is_throttled()).alias("n_throttled"),
            F.count_if(has_failed()).alias("n_failed"),
        )
        .withColumn("failure_rate", F.try_divide("n_failed", "n_calls"))
    )


def filter_throttled_calls(responses: DataFrame) -> DataFrame:
    """Return the search calls that hit the rate limit."""
    throttled = responses.filter(is_throttled())
    return throttled.select("response_id", "run_id", "requested_at", "attempt")


def sessionize_throttled_calls(calls: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Sessionize ``filter_throttled_calls`` rows per run, splitting on gaps over ``gap_seconds``.

    Calls in the same time bucket of ``gap_seconds`` always share a session. They are pre-aggregated
    so the window processes at most one row per run and bucket, regardless of call volume.
    """
    buckets = (
        calls.distinct()
        .groupBy("run_id", time_bucket("requested_at", gap_seconds).alias("period"))
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            F.count("*").alias("n_calls"),
            F.max("attempt").alias("max_attempt"),
        )
    )
    window = Window.partitionBy("run_id").orderBy("period")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(window)
    )
    return (
        buckets.withColumn("is_new", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("episode", F.count_if("is_new").over(window))
        .groupBy("run_id", "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_calls").alias("n_calls"),
            F.max("max_attempt").alias("max_attempt"),
        )
        .drop("episode")
    )
