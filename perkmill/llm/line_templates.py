"""Line deduplication by templates, such as ``Posted by <*> on <*>``.

As in the Drain log parser (He et al., 2017), each line is routed through a fixed-depth tree, by
token count and then by leading tokens, and is compared only with lines in the same leaf. Drain
compares them sequentially. This module uses token support instead, so the result does not depend
on row order, and no task has to hold more than one tile (a hash bucket of a leaf):

1. Mask tokens that contain a digit.
2. Generate candidate leaves by treating each leading token in turn as a wildcard, and assign the
   line to the candidate with the most lines.
3. Treat a line that shares too few tokens with the rest of its leaf as its own template.
4. For the remaining lines, compute each token's support: how many texts have it at that position.
   Lines with the same best-supported tokens form a template, with wildcards wherever they differ.
5. Drop lines whose template recurs in enough documents.

Until the last step, lines are represented as hashes, one field per token regardless of line length.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import evaluate_once
from perkmill.llm.documents import document_key, join_decisions, split_words
from perkmill.operators.joins import lookup_join
from perkmill.operators.rows import with_computed
from perkmill.sources.scratch import materialize

WILDCARD = "<*>"

# Approximate number of lines and tokens per tile. These values do not affect the results.
TILE_LINES, TILE_TOKENS = 256, 65_536


@dataclass(frozen=True)
class TemplateRules:
    """Settings for detecting templates and dropping their lines.

    ``min_documents``: minimum number of documents a template must occur in. Documents with
    identical text count once, because document deduplication handles exact duplicates.
    ``long_tokens`` and ``min_long_documents``: lines longer than ``long_tokens`` do not recur by
    chance, so they only need ``min_long_documents``. Below ``min_documents`` they are treated as
    copied passages rather than boilerplate, and the first occurrence is kept as with ``keep_first``.
    ``leading_tokens``: depth of the tree below the token count level.
    ``similarity`` and ``min_constant``: minimum fraction and number of a line's tokens that must be
    constant. This prevents short sentences with a common prefix from forming a template.
    ``keep_first``: keep each template's first line in the document with the smallest id, and in
    exact duplicates of that document, so that document deduplication still matches them.
    """

    min_documents: int = 5
    leading_tokens: int = 3
    similarity: float = 0.6
    min_constant: int = 4
    keep_first: bool = False
    long_tokens: int = 50
    min_long_documents: int = 2

    def __post_init__(self):
        if (
            min(self.min_documents, self.min_long_documents) < 2
            or self.leading_tokens < 1
        ):
            raise ValueError(
                "Need min_documents, min_long_documents >= 2 and leading_tokens >= 1"
            )


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove lines that match a recurring template from ``text``, keeping all rows and columns.

    Lines are split on ``\\n`` and may be of any length. Remaining lines keep their order and
    whitespace, and lines with no words are always kept. Null text stays null, and a text with every
    line removed becomes empty. Identical texts get identical results, null ids are valid, and empty
    input gives empty output. Other columns pass through, but ``n_chars`` is updated if text changes.
    """
    lines_to_drop = (
        find_template_lines(docs, rules)
        .groupBy("key")
        .agg(F.collect_set("line_no").alias("gone"))
    )
    joined = join_decisions(docs, document_key(), materialize(lines_to_drop), "left")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "gone"
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    cleaned = F.when(
        F.col("gone").isNotNull(),
        evaluate_once(F.split("doc.text", "\n"), join_remaining_lines),
    )
    doc = F.col("doc").withField("text", F.coalesce("cleaned", "doc.text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField("n_chars", F.coalesce(n_chars, "doc.n_chars"))
    return (
        joined.withColumn("cleaned", cleaned).select(doc.alias("doc")).select("doc.*")
    )


def find_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the lines to drop: ``doc_id, line_no`` (0-based), ``template`` (hash), ``n_documents``."""
    lines = materialize(_parse_lines(docs, rules))
    leaf_lines = lines.select("key", "line_no", "shape", "min_texts")
    leaf_lines = materialize(
        lookup_join(leaf_lines, _assign_leaves(lines, rules), ["shape"], "inner")
    )
    candidates = materialize(
        _filter_candidate_shapes(
            materialize(_distinct_shapes(lines, leaf_lines, rules))
        )
    )
    matched = lookup_join(leaf_lines, _infer_templates(candidates, rules), ["shape"])
    matched = matched.selectExpr(
        "key", "line_no", "min_texts", "nvl(template, shape) as template"
    )
    matched = materialize(matched)

    per_text = matched.groupBy("template", "min_texts", "key.text_hash").agg(
        F.min("key.doc_id").alias("doc_id"), F.min("line_no").alias("line_no")
    )
    recurring = per_text.groupBy("template", "min_texts").agg(
        F.count("*").alias("n_documents"),
        F.min(F.struct("doc_id", "text_hash", "line_no"))
        .dropFields("doc_id")
        .alias("first"),
    )
    recurring = recurring.filter("n_documents >= min_texts").drop("min_texts")
    to_drop = lookup_join(matched, recurring, ["template"], "inner")
    keep_first = F.lit(rules.keep_first) | (F.col("n_documents") < rules.min_documents)
    to_drop = to_drop.filter(
        ~keep_first | (F.struct("key.text_hash", "line_no") != F.col("first"))
    )
    return to_drop.select("key.doc_id", "key", "line_no", "template", "n_documents")


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return human-readable templates with ``n_documents``, to preview what would be dropped."""
    lines = find_template_lines(docs, replace(rules, keep_first=False))
    matches = F.collect_list(F.struct("line_no", "template", "n_documents")).alias(
        "found"
    )
    joined = join_decisions(
        docs, document_key(), lines.groupBy("key").agg(matches), "inner"
    )
    joined = with_computed(joined, "lines", F.split("doc.text", "\n"))
    joined = joined.selectExpr(
        "inline(transform(found, one -> (one, lines[one.line_no] as line)))"
    )
    tokens = F.posexplode(_mask_tokens(F.col("line"))).alias("place", "token")
    display_token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    by_position = joined.select("one.*", tokens).groupBy(
        "template", "n_documents", "place"
    )
    templates = by_position.agg(display_token.alias("shown")).groupBy(
        "template", "n_documents"
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("place", "shown")))["shown"]
    templates = templates.agg(F.array_join(ordered_tokens, " ").alias("written"))
    return templates.selectExpr("written as template", "n_documents").distinct()


def _parse_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return token count, token hashes (``fields``) and line hash (``shape``) per line with words.

    ``min_texts`` is how many distinct texts a line of that length needs to count as recurring.
    """
    lines = docs.select(
        document_key().alias("key"), F.split("text", "\n").alias("lines")
    )
    lines = lines.select("key", F.posexplode_outer("lines").alias("line_no", "line"))
    lines = with_computed(lines, "tokens", _mask_tokens(F.col("line")))

    n_tokens = F.size("tokens").cast("bigint")
    long_line_min_texts = F.when(n_tokens > rules.long_tokens, rules.min_long_documents)
    return lines.filter(n_tokens > 0).select(
        "key",
        "line_no",
        n_tokens.alias("n_tokens"),
        F.least(long_line_min_texts, F.lit(rules.min_documents)).alias("min_texts"),
        F.xxhash64("tokens").alias("shape"),
        F.transform("tokens", lambda token: F.hash(token)).alias("fields"),
    )


def _mask_tokens(line: Column) -> Column:
    """Tokenize a line and replace tokens that contain a digit with wildcards.

    Skip masking if under a third of the tokens are plain words, as in a table row, because the
    numbers are then the content.
    """

    def mask_numeric_tokens(tokens: Column) -> Column:
        plain_words = F.filter(
            tokens, lambda token: ~token.rlike(r"\d") & token.rlike(r"\p{L}")
        )
        masked = F.transform(
            tokens, lambda t: F.when(t.rlike(r"\d"), WILDCARD).otherwise(t)
        )
        return F.when(3 * F.size(plain_words) >= F.size(tokens), masked).otherwise(
            tokens
        )

    return F.when(
        line.rlike(r"\d"), evaluate_once(split_words(line), mask_numeric_tokens)
    ).otherwise(split_words(line))


def _assign_leaves(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each ``shape``'s largest ``leaf`` and its ``n_lines``, excluding undersized leaves."""
    positions = range(rules.leading_tokens)
    paths = [
        F.xxhash64(
            "n_tokens",
            F.lit(wildcard_pos),
            *(F.get("fields", i) for i in positions if i != wildcard_pos),
        )
        for wildcard_pos in positions
    ]
    candidates = lines.select(
        "shape", "min_texts", F.explode(F.array(*paths)).alias("leaf")
    )
    frequent_leaves = (
        candidates.groupBy("leaf", "min_texts")
        .count()
        .filter("count >= min_texts")
        .drop("min_texts")
    )
    eligible = lookup_join(candidates, frequent_leaves, ["leaf"], "inner")
    largest_leaf = F.max(F.struct(F.col("count").alias("n_lines"), "leaf")).alias(
        "busiest"
    )
    return eligible.groupBy("shape").agg(largest_leaf).select("shape", "busiest.*")


def _distinct_shapes(
    lines: DataFrame, leaf_lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return one row per assigned ``shape``, with its ``tile`` and required constant token count."""
    shape_counts = leaf_lines.groupBy("shape", "leaf", "n_lines", "min_texts").agg(
        F.count_distinct("key.text_hash").alias("n_texts")
    )
    shapes = (
        lines.groupBy("shape")
        .agg(F.first("fields").alias("fields"))
        .join(shape_counts, "shape")
    )
    n_lines = F.col("n_lines")
    n_tokens = F.size("fields")
    n_tiles = F.ceil(F.greatest(n_lines / TILE_LINES, n_lines * n_tokens / TILE_TOKENS))
    n_required = F.greatest(
        F.ceil(n_tokens * rules.similarity), F.lit(rules.min_constant)
    )
    return shapes.filter(n_tokens > n_required).select(
        "shape",
        "leaf",
        "fields",
        "n_texts",
        "min_texts",
        n_required.cast("int").alias("needed"),
        F.xxhash64("leaf", F.pmod("shape", n_tiles)).alias("tile"),
        n_tiles.alias("n_tiles"),
    )


def _positional_token_hashes(leaf: Column, fields: Column) -> Column:
    """Hash each token of a line together with its position and leaf."""
    return F.transform(
        fields, lambda token_hash, position: F.xxhash64(leaf, position, token_hash)
    )


def _filter_candidate_shapes(shapes: DataFrame) -> DataFrame:
    """Keep shapes that share at least ``needed`` positional token hashes with other shapes.

    Only these can share a template with another shape, which filters out most prose. Duplicates
    within a tile are found by sorting, so only multi-tile leaves shuffle their token hashes.
    """
    token_hash = F.explode(
        _positional_token_hashes(F.col("leaf"), F.col("fields"))
    ).alias("cell")
    multi_tile_hashes = shapes.filter("n_tiles > 1").select("tile", token_hash)
    duplicate_hashes = (
        multi_tile_hashes.groupBy("cell").count().filter("count > 1").select("cell")
    )
    leaf_duplicates = lookup_join(
        multi_tile_hashes, duplicate_hashes, ["cell"], "inner"
    )

    line = F.struct("shape", "leaf", "fields", "n_texts", "min_texts", "needed").alias(
        "line"
    )
    tiles = shapes.select("tile", line).unionByName(
        leaf_duplicates, allowMissingColumns=True
    )
    tiles = tiles.groupBy("tile").agg(
        F.collect_list("line").alias("lines"), F.collect_set("cell").alias("across")
    )

    def hash_tokens(line: Column) -> Column:
        return _positional_token_hashes(line["leaf"], line["fields"])

    def find_duplicates(sorted_hashes: Column) -> Column:
        return F.filter(sorted_hashes, lambda x, i: x == F.get(sorted_hashes, i + 1))

    def has_enough_shared_tokens(line: Column) -> Column:
        return F.size(F.array_intersect("shared", hash_tokens(line))) >= line["needed"]

    tile_duplicates = evaluate_once(
        F.sort_array(F.flatten(F.transform("lines", hash_tokens))), find_duplicates
    )
    tiles = with_computed(tiles, "shared", F.array_union(tile_duplicates, "across"))
    return tiles.select(F.inline(F.filter("lines", has_enough_shared_tokens)))


def _infer_templates(candidates: DataFrame, rules: TemplateRules) -> DataFrame:
    """Derive each qualifying ``shape``'s ``template`` from its top ``needed`` tokens by support.

    Using more tokens would split lines that match on enough tokens but differ in another one.
    """
    exploded = F.posexplode(
        _positional_token_hashes(F.col("leaf"), F.col("fields"))
    ).alias("field", "cell")
    token_hashes = candidates.select(
        "shape", "n_texts", "min_texts", "needed", exploded
    )
    support = token_hashes.groupBy("cell", "min_texts").agg(
        F.sum("n_texts").alias("support")
    )
    support = support.filter("support >= min_texts").drop("min_texts")
    tokens_by_support = F.sort_array(
        F.collect_list(F.struct("support", "field", "cell")), asc=False
    )
    ranked = lookup_join(token_hashes, support, ["cell"], "inner").groupBy(
        "shape", "needed"
    )
    ranked = ranked.agg(tokens_by_support.alias("votes")).filter(
        "size(votes) >= needed"
    )
    template = F.xxhash64(F.slice("votes.cell", 1, F.col("needed")))
    return ranked.select("shape", template.alias("template"))
