"""Shared helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nested_lit(value: Any, data_type: str) -> Column:
    """Build a nested literal, such as an array of structs, from lists and dicts."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions across ``when`` branches or inside lambdas.
    """
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings (case-sensitive). False for null."""
    text = as_column(text)
    has_match = reduce(
        operator.or_, (text.contains(substr) for substr in substrings), F.lit(False)
    )
    return F.coalesce(has_match, F.lit(False))


def array_size_or_zero(array: ColumnOrName) -> Column:
    """Return the size of an array, or 0 for null."""
    return F.coalesce(F.array_size(array), F.lit(0))
