"""Main text extraction for web pages, using per-host consensus.

Pages on the same host share a layout. Each page votes for the generalised tag-and-class path of its
highest-scoring container, Spark counts the votes per host, and a second pass extracts the text at
the host's consensus paths. This handles pages where a sidebar outscores a short article.

Votes are pre-aggregated before the shuffle, and pages are never grouped by host into a single task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.columns import ColumnOrName
from perkmill.llm.documents import or_empty, join_decisions
from perkmill.llm.page_tree import Page
from perkmill.operators.joins import lookup_join
from perkmill.sources.scratch import materialize

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase host without ``www.`` or port, or an empty string if there is none."""
    return F.regexp_extract(F.lower(or_empty(url)), _HOST, 1)


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return consensus paths as ``host, rank, path`` (hash), ``readable_path`` and ``n_votes``.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, so each host has
    only a few. Ties are broken by ascending ``readable_path``. Pages with no host or text are ignored.
    """

    @F.arrow_udf("path bigint, readable_path string")
    def find_best_path(htmls: pa.Array) -> pa.Array:
        best_containers = (Page(html.as_py()).best() for html in htmls)
        votes = [
            (c.path, c.readable_path()) if c.score else (None, None)
            for c in best_containers
        ]
        return pa.array(
            votes, pa.struct({"path": pa.int64(), "readable_path": pa.string()})
        )

    vote = find_best_path(or_empty(F.make_valid_utf8("html")))
    page_votes = pages.select(extract_host("url").alias("host"), vote.alias("vote"))
    page_votes = page_votes.select("host", "vote.*")
    counts = page_votes.groupBy(page_votes.columns).agg(
        F.count("path").alias("n_votes")
    )
    counts = materialize(counts.filter("host != '' and n_votes > 0"))
    threshold = F.greatest(min_share * F.sum("n_votes"), F.lit(min_votes)).alias(
        "needed"
    )
    with_threshold = lookup_join(
        counts, counts.groupBy("host").agg(threshold), ["host"], "inner"
    )
    rank_window = Window.partitionBy("host").orderBy(F.desc("n_votes"), "readable_path")
    consensus_paths = with_threshold.filter("n_votes >= needed").drop("needed")
    return consensus_paths.withColumn("rank", F.row_number().over(rank_window))


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the article from each page's full ``html``, adding ``text`` and ``by_consensus``.

    Use the host's highest-ranked path from ``find_consensus_paths`` that exists in the page, falling
    back to the page's best container. Pass ``paths`` to reuse those of an earlier crawl. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are excluded.
    HTML entities are decoded, whitespace is collapsed within blocks, and blocks are joined by ``\\n``.

    Text comes from all containers on the path in document order, or from their enclosing ``article``.
    Paths of only anonymous layout tags also match sidebars, so they use just the best container.

    Null or empty HTML gives empty text, and malformed or truncated HTML is parsed as far as possible.
    A page with a null ``url`` is processed without consensus. Every input row, including duplicates,
    produces one output row and one vote. Empty input gives empty output. Other columns pass through,
    but existing ``text`` and ``by_consensus`` columns are overwritten.
    """

    @F.arrow_udf("text string, by_consensus boolean")
    def extract_text(htmls: pa.Array, host_paths: pa.Array) -> pa.Array:
        results = []
        for html, consensus_paths in zip(htmls, host_paths.to_pylist()):
            page = Page(html.as_py())
            matched = next(filter(None, map(page.best, consensus_paths or ())), None)
            results.append(
                (page.text(matched or page.best()).encode(), matched is not None)
            )
        return pa.array(
            results, pa.struct({"text": pa.string(), "by_consensus": pa.bool_()})
        )

    ranked_paths = F.sort_array(F.collect_list(F.struct("rank", "path")))["path"].alias(
        "paths"
    )
    paths = find_consensus_paths(pages) if paths is None else paths
    paths_by_host = materialize(
        paths.groupBy(F.col("host").alias("key")).agg(ranked_paths)
    )
    joined = join_decisions(pages, extract_host("url"), paths_by_host, "left")
    extracted = extract_text(or_empty(F.make_valid_utf8("doc.html")), "paths")
    page = F.col("doc").withField("text", F.col("found.text"))
    page = page.withField("by_consensus", F.col("found.by_consensus"))
    return (
        joined.withColumn("found", extracted)
        .select(page.alias("page"))
        .select("page.*")
    )
