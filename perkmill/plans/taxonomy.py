"""Parse the manually maintained taxonomy documents: tag groups and offer categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import nested_lit
from perkmill.functions.json_values import parse_object
from perkmill.operators.rows import union_by_name
from perkmill.schemas import TAXONOMY_BODY
from perkmill.settings import CUISINE, FORMAT, Vocabulary
from perkmill.sources.dataset import collect_setting_rows

# Tag group selection rules: 單選 means single-select and 多選 means multi-select.
MULTI_SELECT_BY_RULE = {"單選": False, "多選": True}


def load_taxonomy(documents: DataFrame) -> DataFrame:
    """Return one row per tag or offer example. Empty groups keep one row with ``entry_no`` 0."""
    parsed = documents.withColumn("body", parse_object("body", TAXONOMY_BODY))

    def explode_groups(field: str) -> DataFrame:
        return parsed.select(
            "file_name", F.posexplode(f"body.{field}").alias("at", "group")
        )

    multi_select_map = nested_lit(MULTI_SELECT_BY_RULE, "map<string,boolean>")
    tag_groups = explode_groups("food_type_groups").select(
        "file_name",
        "at",
        F.lit("tag").alias("kind"),
        "group.group_name",
        F.try_element_at(multi_select_map, "group.selection_rule").alias("is_multi"),
        F.col("group.tags").alias("entries"),
    )
    offer_groups = explode_groups("offer_categories").selectExpr(
        "file_name",
        "at",
        "'offer' as kind",
        "group.key as group_key",
        "group.label as group_name",
        "group.examples as entries",
    )
    entries = union_by_name(tag_groups, offer_groups).select(
        "*", F.posexplode_outer("entries").alias("index", "entry")
    )
    return entries.selectExpr(
        "file_name",
        "kind",
        "at + 1 as group_no",
        "coalesce(index + 1, 0) as entry_no",
        "group_key",
        "group_name",
        "is_multi",
        "entry",
    )


def detect_taxonomy_drift(entries: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Report whether each tag appears in the taxonomy documents, the vocabulary or both."""
    tags = (
        entries.filter("kind = 'tag' and entry is not null")
        .groupBy(F.col("entry").alias("label"))
        .agg(F.sort_array(F.collect_set("group_name")).alias("group_names"))
    )
    dimension_by_label = {
        name: d for d in (CUISINE, FORMAT) for name in vocabulary.names(d)
    }
    vocabulary_labels = entries.sparkSession.range(1, numPartitions=1).select(
        F.explode(nested_lit(dimension_by_label, "map<string,string>")).alias(
            "label", "dimension"
        )
    )
    status = (
        F.when(F.isnull("dimension"), "file_only")
        .when(F.isnull("group_names"), "vocabulary_only")
        .otherwise("both")
    )
    return tags.join(vocabulary_labels, "label", "full").select(
        "label",
        status.alias("status"),
        "dimension",
        F.coalesce("group_names", F.array()).alias("group_names"),
    )


def collect_offer_examples(entries: DataFrame) -> dict[str, list[str]]:
    """Collect the example phrases for each offer category, sorted by category key."""
    offers = entries.filter("kind = 'offer' and group_key is not null and entry != ''")
    examples: dict[str, list[str]] = {}
    for key, phrase in sorted(
        collect_setting_rows(offers.select("group_key", "entry"))
    ):
        examples.setdefault(key, []).append(phrase)
    return examples
