"""Streaming updates of restaurant labels from model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from perkmill.plans import labels
from perkmill.settings import Vocabulary
from perkmill.sources.table import Table
from perkmill.streaming.runtime import recompute_groups_incrementally


def current_labels(
    replies: DataFrame,
    restaurants: DataFrame,
    vocabulary: Vocabulary,
    target: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the labels of each restaurant's highest valid pass in a table keyed by ``brand_id``.

    A late-arriving reply with a lower attempt number supersedes the current reply for its call,
    which can retract labels.
    """

    def compute_labels(history: DataFrame) -> DataFrame:
        validated_calls = labels.validate_calls(restaurants, history, vocabulary)
        return labels.current_labels(labels.get_accepted_labels(validated_calls))

    return recompute_groups_incrementally(
        replies, target, labels.get_final_replies, compute_labels, interval
    )
