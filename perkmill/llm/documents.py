"""Shared helpers for corpus operators: word splitting, document keys and joins.

Operators compute decisions on narrow rows and shuffle the full text only once, to apply them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import ColumnOrName, as_column
from perkmill.operators.joins import lookup_join

WORD = r"[^\x20\x09-\x0D]+"

# Chinese and Japanese are written without spaces, so each character counts as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
WORD_OR_IDEOGRAPH = rf"[{_UNSPACED}]|[^\x20\x09-\x0D\u3000{_UNSPACED}]+"


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def split_words(text: ColumnOrName, word_pattern: str = WORD) -> Column:
    """Return all matches of ``word_pattern``, or an empty array for null text.

    The default pattern splits on ASCII whitespace.
    """
    return F.regexp_extract_all(or_empty(text), F.lit(word_pattern), 0)


def document_key(*extra_columns: str) -> Column:
    """Build a non-null join key that distinguishes rows even if ids are null or duplicated.

    It combines ``doc_id``, a hash of ``text`` and any ``extra_columns`` a decision depends on.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"), *extra_columns)


def wrap_documents(docs: DataFrame, key: Column) -> DataFrame:
    """Nest each document in a ``doc`` struct next to ``key`` to avoid column name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("doc"))


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Wrap the documents and join them to ``decisions``, which must have one row per ``key``."""
    return lookup_join(wrap_documents(docs, key), decisions, ["key"], how)
