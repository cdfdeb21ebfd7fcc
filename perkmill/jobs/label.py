"""Jobs that label restaurants using stored model replies, a live model or term lists.

Each variant skips records already in its label table or quarantine, so an interrupted run is safe
to restart and rerunning a completed one adds no rows. A failed write fails the job.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import contains_any
from perkmill.functions.markup import clean_text
from perkmill.functions.text import or_empty
from perkmill.operators.inference import Predictor, batch_infer
from perkmill.operators.rows import deduplicate_by_id, union_by_name, with_computed
from perkmill.plans import labels
from perkmill.plans.labels import CALL_KEY, DESCRIPTION_LENGTH_BOUNDS
from perkmill.plans.prompts import REWRITING_TASK, build_labelling_task, render_prompts
from perkmill.plans.term_labels import label_by_terms, truncate_text
from perkmill.settings import DEFAULT_RETRIES, RetryPolicy, Vocabulary
from perkmill.sources.scratch import materialize, materialize_and_measure
from perkmill.sources.table import Table
from perkmill.sources.warehouse import Warehouse

# Creates a generative model client from a system instruction and a response JSON Schema (None for
# plain text). Called on the executors, once per task.
PredictorFactory = Callable[[str, dict | None], Predictor]

# Minimum number of commits for model call results, and approximate maximum calls per commit.
MIN_CALL_COMMITS, CALLS_PER_COMMIT = 4, 20_000

_HASH_BUCKETS = 1 << 40


def label_from_replies(
    restaurants: DataFrame,
    replies: DataFrame,
    vocabulary: Vocabulary,
    warehouse: Warehouse,
    start_over: bool = False,
) -> None:
    """Append valid answers one pass at a time, and quarantine failed calls and invalid answers.

    ``start_over`` truncates both tables first.
    """
    if start_over:
        _empty(warehouse.rejected_calls, warehouse.labels)
    _write_validation_results(
        labels.validate_calls(restaurants, replies, vocabulary), warehouse
    )


def label_with_model(
    restaurants: DataFrame,
    model: PredictorFactory,
    vocabulary: Vocabulary,
    warehouse: Warehouse,
    pass_no: int = 1,
    **call_options,
) -> None:
    """Label each restaurant with the model and store the results as ``label_from_replies`` does.

    The model receives the response schema but may not follow it, so responses are still validated.
    ``call_options`` are passed to ``call_model``.
    """
    inputs = restaurants.withColumn("pass_no", F.lit(pass_no))
    prompts = render_prompts(
        _exclude_existing(inputs, CALL_KEY, warehouse.labels, warehouse.rejected_calls)
    )
    make_predictor = partial(model, *build_labelling_task(vocabulary))
    calls = call_model(
        prompts, make_predictor, warehouse.labelling_calls, pass_no, **call_options
    )
    replies = calls.withColumnRenamed("response", "body")
    _write_validation_results(labels.validate_labels(replies, vocabulary), warehouse)


def rewrite_descriptions(
    restaurants: DataFrame,
    model: PredictorFactory,
    warehouse: Warehouse,
    pass_no: int = 1,
    **call_options,
) -> DataFrame:
    """Rewrite descriptions with the model, falling back to the cleaned and truncated original."""
    prompts = render_prompts(restaurants)
    make_predictor = partial(model, *REWRITING_TASK)
    calls = call_model(
        prompts, make_predictor, warehouse.rewriting_calls, pass_no, **call_options
    )
    rewritten = with_computed(calls, "rewritten", clean_text("response"))
    is_rewritten = or_empty("rewritten") != ""
    text = F.when(is_rewritten, F.col("rewritten")).otherwise(
        truncate_text(clean_text("description"))
    )
    return (
        restaurants.join(rewritten, "brand_id", "left")
        .withColumns({"description": text, "is_rewritten": is_rewritten})
        .select("brand_id", "description", "is_rewritten", "error_text")
        .withColumn(
            "length_ok", F.length("description").between(*DESCRIPTION_LENGTH_BOUNDS)
        )
    )


def call_model(
    prompts: DataFrame,
    make_predictor: Callable[[], Predictor],
    calls: Table,
    pass_no: int = 1,
    retries: RetryPolicy = DEFAULT_RETRIES,
    concurrency: int | None = None,
    commits: int = MIN_CALL_COMMITS,
) -> DataFrame:
    """Store a response or permanent error for each prompt, and return all results for this pass.

    Calls cost money, so stored calls are never repeated. A call that exhausts its retries on a
    transient error is not stored and is retried on the next run. Results are committed in
    ``commits`` batches, or more for large inputs, so a restart repeats at most one batch.
    """
    pending = _exclude_existing(
        prompts.withColumn("pass_no", F.lit(pass_no)), CALL_KEY, calls
    )
    bucketed = pending.withColumn(
        "_lot", F.pmod(F.xxhash64("brand_id"), F.lit(_HASH_BUCKETS))
    )
    # Sort by hash bucket so that each batch's scan can skip data outside its range.
    bucketed, n_pending = materialize_and_measure(
        bucketed.orderBy("_lot"), F.count("*")
    )
    n_batches = min(n_pending, max(commits, math.ceil(n_pending / CALLS_PER_COMMIT)))
    concurrency = concurrency or prompts.sparkSession.sparkContext.defaultParallelism
    for batch_no in range(n_batches):
        low, high = (_HASH_BUCKETS * i // n_batches for i in (batch_no, batch_no + 1))
        batch = bucketed.filter(F.col("_lot").between(low, high - 1)).drop("_lot")
        if not batch.isEmpty():
            results = batch_infer(batch, make_predictor, retries, concurrency)
            calls.append(results.filter(~contains_any("error_text", retries.markers)))
    if retries.max_attempts and (
        n_left := _exclude_existing(bucketed, CALL_KEY, calls).count()
    ):
        warnings.warn(
            f"Calls left for the next run after passing errors: {n_left}", stacklevel=2
        )
    return calls.read().filter(F.col("pass_no") == pass_no)


def label_from_terms(
    restaurants: DataFrame,
    vocabulary: Vocabulary,
    warehouse: Warehouse,
    start_over: bool = False,
) -> None:
    """Append labels from the term lists, and quarantine restaurants without a promotion type."""
    tables = warehouse.term_labels, warehouse.unlabelled
    if start_over:
        _empty(*tables)
    pending = _exclude_existing(restaurants, ["brand_id"], *tables)
    labelled = materialize(label_by_terms(pending, vocabulary))
    warehouse.term_labels.append(labelled.filter("promo_type is not null"))
    warehouse.unlabelled.append(
        labelled.filter("promo_type is null").withColumn(
            "reason", F.lit("no_promo_type")
        )
    )


def validate_answers(
    replies: DataFrame, vocabulary: Vocabulary, warehouse: Warehouse
) -> None:
    """Validate all logged answers, final or not, and overwrite the accepted and rejected tables."""
    answers = replies.filter("error_text is null")
    answers = deduplicate_by_id(answers, "reply_id", *CALL_KEY, "error_text", "body")
    validated = materialize(labels.validate_labels(answers, vocabulary))
    accepted = validated.filter(labels.is_accepted()).drop("error_text", "body")
    length_ok = F.length("description").between(*DESCRIPTION_LENGTH_BOUNDS)
    warehouse.accepted_answers.replace(accepted.withColumn("length_ok", length_ok))
    warehouse.rejected_answers.replace(_filter_rejected(validated))


def merge_labels(accepted: DataFrame, target: Table) -> None:
    """Upsert accepted labels into the table of current restaurant labels, one pass at a time."""
    for pass_df in _split_by_pass(materialize(accepted)):
        target.merge(labels.to_label_versions(pass_df), labels.get_latest_labels)


def _write_validation_results(validated: DataFrame, warehouse: Warehouse) -> None:
    pending = materialize(
        _exclude_existing(
            validated, CALL_KEY, warehouse.labels, warehouse.rejected_calls
        )
    )
    passes = list(_split_by_pass(pending))
    for pass_df in passes:
        warehouse.labels.append(labels.get_accepted_labels(pass_df))
    if passes:
        warehouse.rejected_calls.append(_filter_rejected(pending))


def _filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(~labels.is_accepted()).withColumnRenamed(
        "verdict", "reason"
    )


def _split_by_pass(df: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per ``pass_no``, in ascending order."""
    for (pass_no,) in (
        df.select("pass_no").distinct().orderBy("pass_no").toLocalIterator()
    ):
        yield df.filter(F.col("pass_no") == pass_no)


def _exclude_existing(df: DataFrame, join_keys: list[str], *tables: Table) -> DataFrame:
    existing = [table.read().select(join_keys) for table in tables if table.exists()]
    return df.join(union_by_name(*existing), join_keys, "left_anti") if existing else df


def _empty(*tables: Table) -> None:
    for table in tables:
        table.replace(table.read().limit(0))
