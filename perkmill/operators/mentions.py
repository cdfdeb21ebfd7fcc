"""Match a dictionary of phrases against texts without a cross join.

A phrase's *anchor* is its prefix of a few characters. The first join finds the anchors in each text
and the lengths of the phrases that start with them. Candidate substrings are extracted at those
positions, and a semi join keeps the ones that are phrases. Both lookup tables have unique join
keys, so the dictionary can be any size and shared prefixes cause no join fan-out.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.text import character_ngrams
from perkmill.operators.joins import lookup_join
from perkmill.sources.scratch import materialize

_ANCHOR_LENGTH = 4


def find_mentions(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``doc, phrase, n_mentions, first_at`` for each ``phrase`` found in a doc's ``text``.

    ``doc`` is a unique integer. Phrases must be distinct and non-empty. Mentions are counted left
    to right without overlap, and positions are 1-based code point offsets. Both inputs are read
    twice, so materialize them first if they are expensive to compute.
    """
    anchors = materialize(
        phrases.groupBy(F.substring("phrase", 1, _ANCHOR_LENGTH).alias("anchor")).agg(
            F.collect_set(F.length("phrase")).alias("lengths")
        )
    )
    ngram_sizes = anchors.agg(F.collect_set(F.length("anchor"))).first()[0] or [
        _ANCHOR_LENGTH
    ]
    ngrams = F.concat(*(character_ngrams("text", size) for size in ngram_sizes))
    doc_ngrams = texts.select("doc", F.explode(ngrams).alias("anchor"))
    doc_anchors = (
        lookup_join(doc_ngrams, anchors, ["anchor"], "inner")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("anchor", "lengths")).alias("anchors"))
    )
    candidates = _count_anchored_substrings(
        texts.select("doc", "text").join(doc_anchors, "doc")
    )
    matches = lookup_join(candidates, phrases.select("phrase"), ["phrase"], "left_semi")
    return matches.select(candidates.columns)


def _count_anchored_substrings(texts: DataFrame) -> DataFrame:
    """Count non-overlapping occurrences of each candidate substring at a text's ``anchors``."""

    def count_substrings(
        text: str, anchors: list[dict]
    ) -> Iterator[tuple[str, int, int]]:
        automaton = ahocorasick.Automaton()
        for entry in anchors:
            automaton.add_word(
                entry["anchor"], (len(entry["anchor"]), list(entry["lengths"]))
            )
        automaton.make_automaton()
        stats: dict[str, tuple[int, int, int]] = {}
        for end_index, (anchor_length, lengths) in automaton.iter(text):
            start = end_index + 1 - anchor_length
            for substring in (
                text[start : start + n] for n in lengths if start + n <= len(text)
            ):
                count, first_at, previous_end = stats.get(substring, (0, start + 1, 0))
                if start >= previous_end:
                    stats[substring] = count + 1, first_at, start + len(substring)
        return (
            (substring, count, first_at)
            for substring, (count, first_at, _) in stats.items()
        )

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.itertuples(index=False)
            if records := [
                (doc, *match)
                for doc, *args in rows
                for match in count_substrings(*args)
            ]:
                yield pd.DataFrame(
                    records, columns=["doc", "phrase", "n_mentions", "first_at"]
                )

    return texts.mapInPandas(
        process_batches, "doc bigint, phrase string, n_mentions int, first_at int"
    )
