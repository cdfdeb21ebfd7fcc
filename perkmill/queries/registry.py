"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from perkmill.queries import (
    articles,
    catalog,
    crawl,
    deals,
    labelling,
    pages,
    places,
    ranking,
    steps,
)

_MODULES = (crawl, pages, ranking, articles, places, deals, labelling, catalog, steps)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and inspect.getmodule(value) is module
        and name[0] != "_"
    }
