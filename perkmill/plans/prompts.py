"""LLM system instructions, response schemas and per-row prompts."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.plans.labels import DESCRIPTION_LENGTH_BOUNDS
from perkmill.settings import CUISINE, DEFAULT_CUISINE, FORMAT, PROMO, Vocabulary

# Per-restaurant prompt template (headed "data to process") and its columns, in placeholder order.
PROMPT_TEMPLATE = (
    "【待處理資料】\n"
    "- Brand: %s\n"
    "- Title: %s\n"
    "- Original Description: %s\n"
    "- Original Promo Type Hint: %s"
)
PROMPT_FIELDS = ("brand", "title", "description", "promo_type")
MISSING_VALUE = "None"

_REWRITE_INSTRUCTION = (
    "Rewrite the description in fluent, appealing Traditional Chinese of about {} to {} "
    "characters. Keep the facts of the offer, and leave out HTML tags and garbled characters."
).format(*DESCRIPTION_LENGTH_BOUNDS)


class ModelTask(NamedTuple):
    """A system instruction and an optional JSON Schema for structured output."""

    instruction: str
    response_schema: dict[str, Any] | None = None


REWRITING_TASK = ModelTask(
    f"You are given a restaurant's birthday deal. {_REWRITE_INSTRUCTION} Say no more."
)


def render_prompts(
    restaurants: DataFrame, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Return ``brand_id`` and ``prompt``. Values are inserted in full and need no escaping."""
    values = [F.coalesce(name, F.lit(MISSING_VALUE)) for name in PROMPT_FIELDS]
    return restaurants.select(
        "brand_id", F.format_string(template, *values).alias("prompt")
    )


def build_labelling_task(vocabulary: Vocabulary) -> ModelTask:
    """Build the restaurant labelling task, with labels restricted to the vocabulary."""

    def build_enum_schema(dimension: str) -> dict[str, Any]:
        return {"type": "string", "enum": vocabulary.names(dimension)}

    def format_choices(dimension: str) -> str:
        return "".join(
            f"\n  - {label}"
            + (f": {definition}" if definition else "")
            + (f" (such as {'、'.join(terms)})" if set(terms) - {label} else "")
            for label, label_dimension, terms, definition in vocabulary.labels
            if label_dimension == dimension
        )

    fields = {
        "cuisine_category": build_enum_schema(CUISINE),
        "restaurant_category": {"type": "array", "items": build_enum_schema(FORMAT)},
        "promo_type": build_enum_schema(PROMO),
        "description": {"type": "string"},
    }
    instruction = "\n".join(
        [
            "You are given a restaurant's birthday deal. Answer with one JSON object.",
            f"cuisine_category: one of these; {DEFAULT_CUISINE} if none fits.{format_choices(CUISINE)}",
            f"restaurant_category: all of these that apply.{format_choices(FORMAT)}",
            f"promo_type: the one of these that the description supports.{format_choices(PROMO)}",
            f"description: {_REWRITE_INSTRUCTION}",
        ]
    )
    return ModelTask(
        instruction, {"type": "object", "properties": fields, "required": [*fields]}
    )
