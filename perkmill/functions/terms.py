"""Assign labels to text by term matching."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkmill.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    nested_lit,
)


def term_matches(
    texts: Sequence[ColumnOrName], terms: Mapping[str, Iterable[str]]
) -> Column:
    """Return the labels with a term in any of the texts, ignoring case, in the order of ``terms``.

    Each element is ``(label, score)``, where the score is the number of distinct matching terms.
    """
    lexicon = [
        {"label": label, "term": term}
        for label, words in terms.items()
        for term in sorted({word.lower() for word in words if word})
    ]
    # Use a separator that appears in no term, so one search covers all texts without spanning them.
    term_chars = {char for entry in lexicon for char in entry["term"]}
    separator = next(
        char for char in map(chr, itertools.count()) if char not in term_chars
    )
    entries = nested_lit(lexicon, "array<struct<label:string,term:string>>")
    matched_entries = evaluate_once(
        F.lower(F.concat_ws(separator, *texts)),
        lambda text: F.filter(entries, lambda entry: text.contains(entry["term"])),
    )

    def count_by_label(labels: Column) -> Column:
        def score_label(label: Column) -> Column:
            score = F.size(labels) - F.size(F.array_remove(labels, label))
            return F.struct(label.alias("label"), score.alias("score"))

        return F.transform(F.array_distinct(labels), score_label)

    return evaluate_once(matched_entries["label"], count_by_label)


def best_label(matches: ColumnOrName) -> Column:
    """Return the first label with the highest score, or null if nothing matched."""
    matches = as_column(matches)
    position = F.array_position(matches["score"], F.array_max(matches["score"]))
    return F.get(matches["label"], position.cast("int") - 1)


def sort_by_declared_order(labels: ColumnOrName, label_order: Sequence[str]) -> Column:
    """Deduplicate the labels and sort them by ``label_order``, dropping any not listed there."""
    return F.array_intersect(nested_lit(list(label_order), "array<string>"), labels)
