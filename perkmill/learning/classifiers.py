"""Lightweight classifiers that learn from labelled rows to predict missing labels.

Each one trains on 80% of the labelled rows, saves its model and uses it to label every row. The
remaining 20% is held out and marked 'test', so accuracy can be computed from the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.terms import sort_by_declared_order
from perkmill.functions.text import or_empty
from perkmill.learning.decision_list import DecisionList
from perkmill.operators.joins import lookup_join
from perkmill.operators.rows import deduplicate_by_id
from perkmill.plans.term_labels import TEXT_FIELDS, valid_promo_hint
from perkmill.settings import CUISINE, FORMAT, PROMO, Vocabulary
from perkmill.sources.scratch import materialize
from perkmill.sources.table import Table

HOLD_OUT_EVERY = 5


def train_and_predict_cuisine(
    restaurants: DataFrame,
    current_labels: DataFrame,
    vocabulary: Vocabulary,
    model: Table,
) -> DataFrame:
    """Train a classifier and predict each restaurant's cuisine from its text fields."""
    known_labels = current_labels.selectExpr(
        "brand_id", "cuisine_category as known_label"
    )
    df = _assign_splits(
        _restaurant_texts(restaurants, known_labels), "brand_id", "known_label"
    )
    classifier = _train(df, F.array("known_label"), vocabulary.names(CUISINE), model)
    return classifier.predict_one(df, "predicted_label")


def train_and_predict_formats(
    restaurants: DataFrame,
    current_labels: DataFrame,
    vocabulary: Vocabulary,
    model: Table,
) -> DataFrame:
    """Train a classifier and predict each restaurant's dining formats from its text fields."""
    formats = vocabulary.names(FORMAT)
    known_labels = current_labels.select(
        "brand_id",
        sort_by_declared_order("restaurant_category", formats).alias("known_labels"),
    )
    df = _assign_splits(
        _restaurant_texts(restaurants, known_labels), "brand_id", "known_labels"
    )
    classifier = _train(df, F.col("known_labels"), formats, model)
    return classifier.predict_many(df, "predicted_labels")


def train_and_predict_promo_type(
    deals: DataFrame, vocabulary: Vocabulary, model: Table
) -> DataFrame:
    """Train on valid promotion hints and predict each deal's promotion type from its offer text."""
    # Offers repeat across crawls. Key deals by digest so each distinct text is shuffled only once.
    digest = F.unhex(F.sha2(or_empty("rule_text"), 256)).alias("digest")
    texts = materialize(
        deals.select(digest, or_empty("rule_text").alias("text")).distinct()
    )
    keyed = deduplicate_by_id(
        deals, "id", valid_promo_hint(vocabulary).alias("known_label"), digest
    )
    df = materialize(_assign_splits(keyed, "id", "known_label"))
    counts = df.groupBy("digest", "subset", "known_label").count().join(texts, "digest")
    classifier = _train(counts, F.array("known_label"), vocabulary.names(PROMO), model)
    predictions = classifier.predict_one(texts, "predicted_label")
    return lookup_join(df, predictions, ["digest"]).drop("digest")


def _restaurant_texts(restaurants: DataFrame, known_labels: DataFrame) -> DataFrame:
    texts = restaurants.select(
        "brand_id", F.concat_ws("\n", *TEXT_FIELDS).alias("text")
    )
    return texts.join(materialize(known_labels), "brand_id", "left")


def _assign_splits(df: DataFrame, id_column: str, label_column: str) -> DataFrame:
    subset = (
        F.when(F.isnull(label_column), "unlabelled")
        .when(F.col(id_column) % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    other_columns = df.drop(id_column, label_column).columns
    return df.select(id_column, subset.alias("subset"), label_column, *other_columns)


def _train(
    df: DataFrame, labels: Column, label_names: Sequence[str], model: Table
) -> DecisionList:
    examples = df.filter("subset = 'train'").withColumn("labels", labels)
    DecisionList.fit(examples, label_names).save(model)
    return DecisionList.load(model, label_names)
