"""Queries for the labelling jobs, taxonomy, label reports and trained classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.jobs import label
from perkmill.learning import classifiers
from perkmill.operators.rows import union_by_name
from perkmill.plans import label_reports, labels, prompts, taxonomy, term_labels
from perkmill.settings import CUISINE, FORMAT, PROMO
from perkmill.queries import shared
from perkmill.sources.dataset import Dataset
from perkmill.sources.warehouse import Warehouse


def taxonomy_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested taxonomy documents into one table of tags and offer examples."""
    return taxonomy.load_taxonomy(Dataset(spark, data_dir).taxonomy_files)


def taxonomy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the taxonomy tags with the label vocabulary."""
    data = Dataset(spark, data_dir)
    return taxonomy.detect_taxonomy_drift(
        taxonomy.load_taxonomy(data.taxonomy_files), data.vocabulary
    )


def label_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the labelling prompt for each restaurant."""
    return prompts.render_prompts(Dataset(spark, data_dir).restaurants)


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip tags and garbled characters from descriptions and truncate to 100 characters."""
    return term_labels.clean_descriptions(Dataset(spark, data_dir).restaurants)


def label_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label table from all passes, with the valid answer per restaurant and pass."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    label.label_from_replies(
        data.restaurants, data.model_replies, data.vocabulary, warehouse
    )
    return warehouse.labels.read()


def label_restaurants_by_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each restaurant by term matching and flag whether its labels were accepted."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    label.label_from_terms(data.restaurants, data.vocabulary, warehouse)
    all_labels = union_by_name(
        warehouse.term_labels.read(), warehouse.unlabelled.read()
    )
    return all_labels.withColumn("accepted", F.isnull("reason")).drop("reason")


def merge_current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the labelling passes sequentially and return each restaurant's current labels."""
    labels_table = Warehouse.temporary(spark).current_labels
    label.merge_labels(
        shared.load_accepted_labels(Dataset(spark, data_dir)), labels_table
    )
    return labels_table.read()


def model_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelling call's status (answered, failed or retrying) and backoff time."""
    return labels.summarize_call_outcomes(Dataset(spark, data_dir).model_replies)


def label_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result of every model answer in the accepted and rejected tables."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    label.validate_answers(data.model_replies, data.vocabulary, warehouse)
    rejected = warehouse.rejected_answers.read().withColumnRenamed("reason", "verdict")
    accepted = warehouse.accepted_answers.read().withColumn(
        "verdict", F.lit(labels.ACCEPTED)
    )
    return union_by_name(accepted, rejected).select(
        "reply_id", "brand_id", "verdict", "length_ok"
    )


def label_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize label coverage per pass, including the outcomes for unlabelled restaurants."""
    data = Dataset(spark, data_dir)
    return label_reports.label_progress(
        data.restaurants, data.model_replies, data.vocabulary
    )


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants whose labels changed between labelling passes."""
    data = Dataset(spark, data_dir)
    return label_reports.label_changes(
        shared.load_accepted_labels(data), data.vocabulary
    )


def format_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dining format co-occurrence to help identify overlapping labels."""
    return label_reports.format_pairs(shared.current_labels(Dataset(spark, data_dir)))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-label agreement between term matching and the model's answers."""
    data = Dataset(spark, data_dir)
    term_based_labels = term_labels.label_by_terms(data.restaurants, data.vocabulary)
    return label_reports.label_agreement(
        shared.current_labels(data), term_based_labels, data.vocabulary
    )


def suggest_label_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top ten new terms per label, mined from model-labelled descriptions."""
    data = Dataset(spark, data_dir)
    restaurants = data.restaurants
    return label_reports.suggest_terms(
        restaurants, shared.current_labels(data), data.vocabulary
    )


def learn_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on accepted model answers and predict each restaurant's cuisine."""
    data = Dataset(spark, data_dir)
    model = Warehouse.temporary(spark).models[CUISINE]
    restaurants = data.restaurants
    training_labels = shared.current_labels(data)
    return classifiers.train_and_predict_cuisine(
        restaurants, training_labels, data.vocabulary, model
    )


def learn_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on accepted model answers and predict each restaurant's formats."""
    data = Dataset(spark, data_dir)
    model = Warehouse.temporary(spark).models[FORMAT]
    restaurants = data.restaurants
    training_labels = shared.current_labels(data)
    return classifiers.train_and_predict_formats(
        restaurants, training_labels, data.vocabulary, model
    )


def learn_promo_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on deals with a valid hint and predict each deal's promotion type."""
    data = Dataset(spark, data_dir)
    model = Warehouse.temporary(spark).models[PROMO]
    return classifiers.train_and_predict_promo_type(data.deals, data.vocabulary, model)
