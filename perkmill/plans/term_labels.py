"""Rule-based labelling using the vocabulary's term lists instead of a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import evaluate_once
from perkmill.functions.markup import clean_text
from perkmill.functions.terms import best_label, term_matches
from perkmill.plans.labels import DESCRIPTION_LENGTH_BOUNDS
from perkmill.settings import CUISINE, DEFAULT_CUISINE, FORMAT, PROMO, Vocabulary

TEXT_FIELDS = ("brand", "title", "description")


def classify_cuisine(vocabulary: Vocabulary) -> Column:
    """Return the cuisine with the most matching terms in the text fields, or the default."""
    matches = term_matches(TEXT_FIELDS, vocabulary.terms(CUISINE))
    return F.coalesce(evaluate_once(matches, best_label), F.lit(DEFAULT_CUISINE))


def classify_formats(vocabulary: Vocabulary) -> Column:
    """Return every dining format with a matching term in the text fields."""
    return term_matches(TEXT_FIELDS, vocabulary.terms(FORMAT))["label"]


def classify_promo(vocabulary: Vocabulary) -> Column:
    """Return the promotion type with the most matching terms, falling back to a valid hint."""
    matches = term_matches(TEXT_FIELDS, vocabulary.terms(PROMO))
    return F.coalesce(evaluate_once(matches, best_label), valid_promo_hint(vocabulary))


def valid_promo_hint(vocabulary: Vocabulary) -> Column:
    """Return ``promo_type`` if it exactly matches a promotion label, otherwise null."""
    hint = F.col("promo_type")
    return F.when(hint.isin(vocabulary.names(PROMO)), hint)


def truncate_text(
    text: Column, max_chars: int = DESCRIPTION_LENGTH_BOUNDS[1]
) -> Column:
    """Truncate cleaned text to ``max_chars``, by default the description display length."""
    return F.rtrim(F.substring(text, 1, max_chars))


def clean_descriptions(restaurants: DataFrame) -> DataFrame:
    """Clean and truncate each description for display, recording its length before truncation."""
    cleaned = restaurants.withColumn("description", clean_text("description"))
    return cleaned.select(
        "brand_id",
        truncate_text(F.col("description")).alias("description"),
        F.length("description").alias("full_length"),
    )


def label_by_terms(restaurants: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Label every restaurant by term matching, without a shuffle.

    ``promo_type`` is null if no term matches and there is no valid hint.
    """
    return restaurants.select(
        "brand_id",
        classify_cuisine(vocabulary).alias("cuisine_category"),
        classify_formats(vocabulary).alias("restaurant_category"),
        classify_promo(vocabulary).alias("promo_type"),
        truncate_text(clean_text("description")).alias("description"),
    )
