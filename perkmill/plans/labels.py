"""Select a language model's final replies and validate their labels against the vocabulary.

A *call* is one restaurant in one labelling pass. It is retried while the model returns transient
errors, and the first reply that is not a transient error is final.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import ColumnOrName, as_column, nested_lit, contains_any
from perkmill.functions.json_values import as_string, parse_object, variant_schema
from perkmill.operators.joins import lookup_join
from perkmill.operators.rows import (
    deduplicate_by_id,
    keep_first,
    keep_latest_version,
    with_computed,
)
from perkmill.schemas import ANSWER_FIELDS, PASS_LABELS
from perkmill.settings import (
    CUISINE,
    DEFAULT_RETRIES,
    FORMAT,
    PROMO,
    RetryPolicy,
    Vocabulary,
)

CALL_KEY = ["brand_id", "pass_no"]
ACCEPTED, CALL_FAILED = "accepted", "call_failed"

# Description length requested from the model. Other lengths are still accepted.
DESCRIPTION_LENGTH_BOUNDS = (50, 100)

_REPLY_ORDER = ["attempt", "reply_id"]


def is_transient_error(retries: RetryPolicy = DEFAULT_RETRIES) -> Column:
    """Check whether a reply's ``error_text`` indicates a retryable error."""
    return contains_any("error_text", retries.markers)


def is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def validate_labels(replies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Validate ``body`` and ``error_text``, adding a ``verdict`` and the four answer fields.

    The verdict is 'accepted' or the first validation error. Values are not repaired or trimmed.
    """
    raw_fields = {name: F.col("_raw")[name] for name in ANSWER_FIELDS}
    typed_fields = {name: as_string(value) for name, value in raw_fields.items()}
    formats = raw_fields["restaurant_category"].try_cast("array<variant>")
    typed_fields["restaurant_category"] = F.transform(formats, as_string)

    def is_unknown(label: ColumnOrName, dimension: str) -> Column:
        known_labels = nested_lit(vocabulary.names(dimension), "array<string>")
        return F.isnull(label) | ~F.array_contains(known_labels, as_column(label))

    is_missing = [
        value.isNull() | F.is_variant_null(value) for value in raw_fields.values()
    ]
    verdict = (
        F.when(F.isnotnull("error_text"), CALL_FAILED)
        .when(F.isnull("_raw"), "not_object")
        .when(F.greatest(*is_missing), "missing_field")
        .when(F.greatest(*map(F.isnull, ANSWER_FIELDS)), "wrong_type")
        .when(is_unknown("cuisine_category", CUISINE), "bad_cuisine")
        .when(
            F.exists("restaurant_category", lambda name: is_unknown(name, FORMAT)),
            "bad_format",
        )
        .when(is_unknown("promo_type", PROMO), "bad_promo")
        .otherwise(ACCEPTED)
    )
    parsed = with_computed(
        replies, "_raw", parse_object("body", variant_schema(ANSWER_FIELDS))
    )
    return with_computed(parsed.withColumns(typed_fields), "verdict", verdict).drop(
        "_raw"
    )


def get_final_replies(
    replies: DataFrame, retries: RetryPolicy = DEFAULT_RETRIES
) -> DataFrame:
    """Return the final reply of each call, omitting calls that are still retrying."""
    terminal = replies.filter(~is_transient_error(retries))
    return keep_first(
        terminal.select(*CALL_KEY, *_REPLY_ORDER, "error_text", "body"),
        CALL_KEY,
        _REPLY_ORDER,
    )


def validate_calls(
    restaurants: DataFrame,
    replies: DataFrame,
    vocabulary: Vocabulary,
    retries: RetryPolicy = DEFAULT_RETRIES,
) -> DataFrame:
    """Validate the final reply of each call whose restaurant is in ``restaurants``."""
    final_replies = get_final_replies(replies, retries).join(
        restaurants.select("brand_id"), "brand_id"
    )
    return validate_labels(final_replies, vocabulary)


def get_accepted_labels(validated_calls: DataFrame) -> DataFrame:
    """Return one label table row per call with an accepted reply."""
    return validated_calls.filter(is_accepted()).select(PASS_LABELS.names)


def to_label_versions(labels: DataFrame) -> DataFrame:
    """Convert accepted labels to the schema of the current labels table."""
    return labels.withColumn("first_pass_no", F.col("pass_no"))


def get_latest_labels(versions: DataFrame) -> DataFrame:
    """Return each restaurant's labels from its latest pass, and the first pass that labelled it."""
    return keep_latest_version(
        versions, ["brand_id"], ["pass_no"], earliest="first_pass_no"
    )


def current_labels(labels: DataFrame) -> DataFrame:
    """Reduce accepted labels from any number of passes to the latest row per restaurant."""
    return get_latest_labels(to_label_versions(labels))


def label_set() -> Column:
    """Combine cuisine, promotion type and formats into one array without duplicates or nulls."""
    scalar_labels = F.array("cuisine_category", "promo_type")
    return F.array_compact(F.array_union(scalar_labels, "restaurant_category"))


def summarize_call_outcomes(
    replies: DataFrame, retries: RetryPolicy = DEFAULT_RETRIES
) -> DataFrame:
    """Return each call's outcome (answered, failed or pending), retry count and total backoff."""
    outcome = (
        F.when(F.isnull("error_text"), "answered")
        .when(is_transient_error(retries), "pending")
        .otherwise("failed")
    )
    attempts = deduplicate_by_id(
        replies, "reply_id", *CALL_KEY, "attempt", outcome.alias("outcome")
    )
    attempts = attempts.select(
        *CALL_KEY, F.struct(*_REPLY_ORDER, "outcome").alias("reply")
    )
    final_reply = F.min(F.when(F.col("reply.outcome") != "pending", F.col("reply")))
    final_replies = attempts.groupBy(CALL_KEY).agg(final_reply.alias("decision"))
    return (
        lookup_join(attempts, final_replies, CALL_KEY)
        .groupBy(
            *CALL_KEY,
            F.coalesce("decision.outcome", F.lit("pending")).alias("outcome"),
            "decision.reply_id",
        )
        .agg(F.expr("count_if(decision is null or reply < decision) as n_retries"))
        .withColumn("wait_seconds", _total_backoff(F.col("n_retries"), retries))
    )


def _total_backoff(n_retries: Column, retries: RetryPolicy) -> Column:
    initial_wait = retries.first_wait_seconds
    max_wait = retries.longest_wait_seconds
    if not initial_wait or not max_wait:
        return F.lit(0).cast("bigint")
    n_uncapped = F.least(
        n_retries, F.lit(max(math.ceil(math.log2(max_wait / initial_wait)), 0))
    )
    total_wait = initial_wait * (F.pow(2.0, n_uncapped) - 1) + max_wait * (
        n_retries - n_uncapped
    )
    return F.round(total_wait).cast("bigint")
