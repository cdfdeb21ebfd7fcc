"""A decision-list text classifier (Yarowsky, 1994) over character bigrams.

Chinese has no spaces, so the features (the ``cue`` column) are letter bigrams. Training counts
features by label in one distributed aggregation and keeps those significantly associated with a
label. A text gets the label of its highest-confidence feature. The model is a human-readable table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from perkmill.functions.columns import nested_lit
from perkmill.functions.terms import sort_by_declared_order
from perkmill.functions.text import character_ngrams
from perkmill.operators.joins import lookup_join
from perkmill.operators.rows import union_by_name
from perkmill.sources.scratch import materialize
from perkmill.sources.table import Table

# Pseudo-count used to smooth a feature's confidence towards the label's base rate.
PRIOR_WEIGHT = 2

# Minimum log-likelihood ratio for a feature-label association to count as significant.
MIN_SUPPORT = 4

# The bias feature is added to every text. Its confidence is the label's base rate.
_BIAS_FEATURE = ""

_CONFIDENCE_SCALE = 10**9


def _extract_features(text_column: str) -> Column:
    return F.array_append(
        character_ngrams(F.lower(text_column), 2, r"\p{L}"), _BIAS_FEATURE
    )


@dataclass(frozen=True)
class DecisionList:
    """A classifier whose ``rules`` have the columns ``cue, label, confidence``.

    Larger training sets yield more significant features.
    """

    rules: DataFrame
    labels: Sequence[str]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        labels: Sequence[str],
        min_evidence: float = MIN_SUPPORT,
    ) -> DecisionList:
        """Train on rows with ``text`` and ``labels``, an array of distinct labels.

        The optional ``count`` column gives each row's sample weight, which defaults to 1.
        """
        counts = materialize(_count_features(examples, labels))
        base_rates = counts.filter(F.col("cue") == _BIAS_FEATURE).selectExpr(
            "label", "(n_both + 0.5D) / (n_cue + 1) as base_rate"
        )
        evidence = """
            n_both * ln(n_both / (n_cue * base_rate))
            + zeroifnull((n_cue - n_both) * ln((n_cue - n_both) / (n_cue * (1 - base_rate))))"""
        significant_features = (
            counts.join(F.broadcast(base_rates), "label")
            .withColumn(
                "evidence", F.expr(f"if(n_both > n_cue * base_rate, {evidence}, 0)")
            )
            .filter(
                (F.col("cue") != _BIAS_FEATURE) & (F.col("evidence") >= min_evidence)
            )
        )
        confidence = f"(n_both + {PRIOR_WEIGHT} * base_rate) / (n_cue + {PRIOR_WEIGHT})"
        rules = union_by_name(
            significant_features.selectExpr(
                "cue", "label", f"{confidence} as confidence"
            ),
            base_rates.toDF("label", "confidence").withColumn(
                "cue", F.lit(_BIAS_FEATURE)
            ),
        )
        return cls(rules, labels)

    @classmethod
    def load(cls, table: Table, labels: Sequence[str]) -> DecisionList:
        return cls(table.read(), labels)

    def save(self, table: Table) -> None:
        table.replace(self.rules)

    def predict_one(self, df: DataFrame, output: str) -> DataFrame:
        """Replace ``text`` with its most likely label, grouping rows by all other columns."""
        # Pack confidence and label into one number to allow a hash aggregate and break ties.
        label_names = nested_lit(list(self.labels), "array<string>")
        n_labels = len(self.labels)
        tie_break = n_labels - F.array_position(label_names, F.col("label"))
        score = F.floor(F.col("confidence") * _CONFIDENCE_SCALE) * n_labels + tie_break
        best_index = n_labels - F.max("strength") % n_labels
        matches = self._fired(
            df, self.rules.groupBy("cue").agg(F.max(score).alias("strength"))
        )
        return matches.agg(
            F.element_at(label_names, best_index.cast("int")).alias(output)
        )

    def predict_many(
        self, df: DataFrame, output: str, min_confidence: float = 0.5
    ) -> DataFrame:
        """Like ``predict_one``, but predict an array of all labels above ``min_confidence``."""
        confident_rules = self.rules.filter(F.col("confidence") > min_confidence)
        feature_rules = confident_rules.groupBy("cue").agg(
            F.collect_set("label").alias("labels")
        )
        predicted_labels = sort_by_declared_order(
            F.flatten(F.collect_set("labels")), self.labels
        )
        return self._fired(df, feature_rules).agg(predicted_labels.alias(output))

    @staticmethod
    def _fired(df: DataFrame, feature_rules: DataFrame) -> GroupedData:
        group_columns = df.drop("text").columns
        features = df.select(
            *group_columns, F.explode(_extract_features("text")).alias("cue")
        )
        return lookup_join(features, feature_rules, ["cue"]).groupBy(group_columns)


def _count_features(examples: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count examples per feature-label pair (``n_both``) and per feature (``n_cue``)."""
    # A zero-weight example ensures that unseen labels also get a base rate.
    all_labels = examples.sparkSession.range(1, numPartitions=1).select(
        nested_lit(list(labels), "array<string>").alias("labels"),
        F.lit(0).alias("count"),
    )
    # An extra null label yields the per-feature total in the same aggregation.
    labels_with_total = F.array_append("labels", F.lit(None).cast("string"))
    if "count" not in examples.columns:
        examples = examples.withColumn("count", F.lit(1))
    return (
        union_by_name(examples, all_labels)
        .select("labels", "count", F.explode(_extract_features("text")).alias("cue"))
        .select("cue", "count", F.explode(labels_with_total).alias("label"))
        .groupBy("cue", "label")
        .agg(F.sum("count").alias("n_both"))
        .filter((F.col("n_both") > 1) | (F.col("cue") == _BIAS_FEATURE))
        .withColumn("n_cue", F.max("n_both").over(Window.partitionBy("cue")))
        .filter("label is not null")
    )
