"""Labelling reports: progress, stability, and agreement between the term lists and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.columns import nested_lit
from perkmill.functions.terms import sort_by_declared_order
from perkmill.functions.text import character_ngrams
from perkmill.operators.cooccurrence import co_occurrence, count_combinations
from perkmill.operators.rows import sum_by_group, keep_first, top_per_group
from perkmill.plans.labels import (
    CALL_KEY,
    CALL_FAILED,
    is_accepted,
    is_transient_error,
    label_set,
    validate_labels,
)
from perkmill.settings import DEFAULT_RETRIES, RetryPolicy, Vocabulary

_HAN_CHARACTER = "[\u4e00-\u9fff]"


def label_progress(
    restaurants: DataFrame,
    replies: DataFrame,
    vocabulary: Vocabulary,
    retries: RetryPolicy = DEFAULT_RETRIES,
) -> DataFrame:
    """Count labelled, rejected, failed, pending and not yet requested restaurants per pass."""
    attempts = replies.withColumn("retrying", is_transient_error(retries)).drop(
        "replied_at"
    )
    calls = validate_labels(
        keep_first(attempts, CALL_KEY, ["retrying", "attempt", "reply_id"]), vocabulary
    )
    state = (
        F.when(F.isnull("listed"), None)
        .when(F.col("retrying"), "pending")
        .when(F.col("verdict") == CALL_FAILED, "failed")
        .when(is_accepted(), "labelled")
        .otherwise("rejected")
    )
    states = ("labelled", "rejected", "failed", "pending")
    return (
        calls.join(
            restaurants.selectExpr("brand_id", "true as listed"), "brand_id", "left"
        )
        .withColumn("state", state)
        .groupBy("pass_no")
        .agg(
            F.count("state").alias("n_asked"),
            *(F.count_if(F.col("state") == name).alias(f"n_{name}") for name in states),
        )
        .withColumn("n_restaurants", restaurants.agg(F.count("*")).scalar())
        .selectExpr(
            "pass_no",
            "n_restaurants",
            *(f"n_{name}" for name in states),
            "n_restaurants - n_asked as n_not_asked",
            "try_divide(100 * n_labelled, n_restaurants) as percent_labelled",
        )
    )


def format_pairs(current_labels: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of restaurant formats."""
    combinations = count_combinations(current_labels, "restaurant_category")
    n_restaurants = combinations.agg(F.sum("n")).scalar()
    lift = F.col("n_both") / F.col("n_a") * n_restaurants / F.col("n_b")
    pairs = co_occurrence(combinations).withColumnsRenamed(
        {"a": "format_a", "b": "format_b"}
    )
    return pairs.withColumn("lift", lift)


def label_agreement(
    model_labels: DataFrame, term_labels: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute per-label precision and recall of the term lists, with the model as ground truth."""
    comparisons = (
        model_labels.select("brand_id", label_set().alias("model"))
        .join(term_labels.select("brand_id", label_set().alias("terms")), "brand_id")
        .selectExpr("*", "explode(array_union(model, terms)) as label")
        .selectExpr(
            "label",
            "int(array_contains(model, label) and array_contains(terms, label)) as n_both",
            "int(not array_contains(terms, label)) as n_model_only",
            "int(not array_contains(model, label)) as n_terms_only",
        )
    )
    dimensions = nested_lit(
        {e.label: e.dimension for e in vocabulary.labels}, "map<string,string>"
    )
    all_labels = model_labels.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.map_keys(dimensions)).alias("label")
    )
    counts = sum_by_group(all_labels, comparisons).withColumn(
        "dimension", dimensions[F.col("label")]
    )
    return counts.selectExpr(
        "label",
        "dimension",
        *comparisons.columns[1:],
        "try_divide(n_both, n_both + n_terms_only) as term_precision",
        "try_divide(n_both, n_both + n_model_only) as term_recall",
    )


def label_changes(labels: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the labels added and removed between a restaurant's consecutive accepted passes."""
    # Each window partition has one row per labelling pass, regardless of the number of replies.
    pass_window = Window.partitionBy("brand_id").orderBy("pass_no")
    previous_labels = F.lag("labels").over(pass_window)
    return (
        labels.select(
            *CALL_KEY,
            sort_by_declared_order(label_set(), vocabulary.names()).alias("labels"),
        )
        .select(
            *CALL_KEY,
            F.lag("pass_no").over(pass_window).alias("previous_pass_no"),
            F.array_except("labels", previous_labels).alias("labels_added"),
            F.array_except(previous_labels, "labels").alias("labels_removed"),
        )
        .filter("array_size(labels_added) + array_size(labels_removed) > 0")
    )


def suggest_terms(
    restaurants: DataFrame,
    current_labels: DataFrame,
    vocabulary: Vocabulary,
    max_per_label: int = 10,
    min_support: int = 3,
    min_precision: float = 0.75,
) -> DataFrame:
    """Suggest character trigrams that predict a label and are not covered by its existing terms."""
    # Append a null label to count all restaurants with the phrase in the same aggregation.
    labels = F.array_append(label_set(), F.lit(None).cast("string")).alias("labels")
    trigrams = character_ngrams("description", 3, _HAN_CHARACTER)
    counts = (
        restaurants.join(current_labels.select("brand_id", labels), "brand_id")
        .select("labels", F.explode(trigrams).alias("phrase"))
        .select("phrase", F.explode("labels").alias("label"))
        .groupBy("phrase", "label")
        .agg(F.count("*").alias("n_with_label"))
        .filter(F.col("n_with_label") >= min_support)
        .withColumn(
            "n_with_phrase", F.max("n_with_label").over(Window.partitionBy("phrase"))
        )
    )
    phrase = F.col("phrase")
    terms = F.try_element_at(
        nested_lit(vocabulary.terms(), "map<string,array<string>>"), "label"
    )
    is_covered = F.exists(
        terms, lambda term: term.contains(phrase) | phrase.contains(term)
    )
    is_precise = F.col("n_with_label") >= F.col("n_with_phrase") * min_precision
    candidates = counts.filter(F.isnotnull("label") & is_precise & ~is_covered)
    order_by = [F.desc("n_with_label"), "n_with_phrase", "phrase"]
    top_phrases = top_per_group(
        candidates, ["label"], order_by, max_per_label, "standing"
    )
    return top_phrases.select(
        "label", "standing", "phrase", "n_with_label", "n_with_phrase"
    )
