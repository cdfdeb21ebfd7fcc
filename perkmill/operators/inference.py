"""Batch inference with a caller-supplied model."""

from __future__ import annotations

import itertools
import random
import time
from collections.abc import Callable, Iterator
from dataclasses import astuple

import pandas as pd
from pyspark.sql import DataFrame

from perkmill.schemas import MODEL_OUTCOME, build_schema
from perkmill.settings import DEFAULT_RETRIES, RetryPolicy

Predictor = Callable[[str], str]


def batch_infer(
    prompts: DataFrame,
    make_predictor: Callable[[], Predictor],
    retry_policy: RetryPolicy = DEFAULT_RETRIES,
    concurrency: int | None = None,
) -> DataFrame:
    """Replace ``prompt`` with the model's ``response`` or ``error_text``, and ``n_attempts``.

    ``make_predictor`` runs once per task, so it can open a client or load weights. Transient
    predictor errors are retried, and a failure affects only its own row. ``concurrency`` sets the
    number of partitions, which caps the number of calls in flight.

    Every action on the result calls the model again, so materialize it before reusing it.
    """
    retryable_messages, initial_delay, max_delay, jitter, max_attempts = astuple(
        retry_policy
    )
    outcome_columns = MODEL_OUTCOME.names

    def predict_with_retry(
        predict: Predictor, prompt: str
    ) -> tuple[str | None, str | None, int]:
        delay = min(initial_delay, max_delay)
        for attempt in itertools.count(1):
            try:
                return predict(prompt), None, attempt
            except Exception as error:
                error_text = str(error) or type(error).__name__
                if attempt == max_attempts or not any(
                    msg in error_text for msg in retryable_messages
                ):
                    return None, error_text, attempt
            time.sleep(delay + random.uniform(0, jitter))
            delay = min(2 * delay, max_delay)

    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = make_predictor()
        for batch in batches:
            outcomes = [
                predict_with_retry(predict, prompt) for prompt in batch.pop("prompt")
            ]
            yield batch.join(pd.DataFrame(outcomes, batch.index, outcome_columns))

    if concurrency:
        prompts = prompts.repartition(concurrency)
    return prompts.mapInPandas(
        predict_batches, build_schema(prompts.drop("prompt").schema, MODEL_OUTCOME)
    )
