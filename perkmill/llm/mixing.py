"""Weighted source mixing that maintains the target weights throughout the training order.

Each source's documents are randomly ordered, concatenated, repeated if needed, and split into blocks
of a fixed word count. The mix is a sequence of slots, one per block. A slot's van der Corput point,
mapped through the sources' cumulative weights, selects its source, and a source's n-th slot gets its
n-th block. Among the first s slots, every source is then within O(log s) blocks of its share.

Only ids and sizes are shuffled. Ranks and offsets are running totals over range partitions, so a
source of any size is distributed across many tasks. No Python runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.llm.documents import WORD, document_key, join_decisions, split_words
from perkmill.operators.joins import lookup_join
from perkmill.operators.ordered import OrderedFrame
from perkmill.operators.rows import keep_first, with_computed
from perkmill.sources.scratch import materialize, materialize_and_measure

# Approximate number of bins for the points. Binning turns the range join into an equi-join.
_CELLS = 4096


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``schedule`` has one row per part of a document in a block: ``slot, source, block, position``
    (within the block), ``doc_id, epoch, first_word, n_words``. Sort by slot and position to get the
    training order. Slot numbers may have gaps, and a source's last block may be partial.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken`` (in words) and ``source`` per document."""
        words_used = self.schedule.groupBy("key").agg(F.sum("n_words").alias("taken"))
        joined = lookup_join(
            self.sizes.join(words_used, "key", "left"), self.targets, ["group"]
        )
        return joined.selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) as taken",
            "key.source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix as full rows of ``docs``, one copy for each time a document is sampled.

        The document truncated by a source's quota counts if at least half of it is sampled.
        """
        words_used = self.schedule.groupBy("key").agg(F.sum("n_words").alias("taken"))
        repeat_counts = words_used.join(self.sizes, "key").selectExpr(
            "key", "int((2 * taken + size) div (2 * size)) as times"
        )
        joined = join_decisions(
            docs, document_key("source"), repeat_counts.filter("times > 0"), "inner"
        )
        return joined.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select(
            "doc.*"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mix as text blocks: ``slot, source`` and ``parts`` (``doc_id, text`` structs).

        Parts are split at word boundaries and preserve whitespace. Training reads them in slot order.
        """
        span = F.struct("slot", "position", "first_word", "n_words")
        doc_spans = self.schedule.groupBy("key").agg(
            F.collect_list(span).alias("wanted")
        )
        key = document_key("source").cast(doc_spans.schema["key"].dataType)
        texts = docs.select(key.alias("key"), "text")
        joined = keep_first(texts, ["key"], ["text"]).join(doc_spans, "key")
        words_with_whitespace = F.regexp_extract_all(
            "text", F.lit(rf"\s*+{WORD}(?:\s++\z)?"), 0
        )

        def add_text(part: Column) -> Column:
            # Duplicate rows are treated as concatenated, so word indices wrap around.
            indices = F.sequence(
                part["first_word"], part["first_word"] + part["n_words"] - 1
            )
            part_words = F.transform(
                indices, lambda i: F.col("words")[i % F.size("words")]
            )
            return part.withField("text", F.array_join(part_words, ""))

        joined = with_computed(joined, "words", words_with_whitespace)
        parts = joined.select(
            "key.source", "key.doc_id", F.inline(F.transform("wanted", add_text))
        )
        block_parts = F.collect_list(
            F.struct("position", F.struct("doc_id", "text").alias("part"))
        )
        return parts.groupBy("slot", "source").agg(
            F.sort_array(block_parts)["part"].alias("parts")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixResult:
    """Schedule ``share`` times the word count of ``docs``, split by the ``source, weight`` table.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the other
    sources by weight. Each source meets its target to the nearest word, and the result is
    deterministic for the same rows and ``seed``.

    Null is a valid source, and sources without a positive weight are excluded. Null and empty texts
    have no words and are never sampled. A long text spans multiple blocks. Rows with the same id,
    text and source count as one document of their combined size. Empty input gives an empty mix.
    Other columns are ignored, and ``MixResult.documents`` passes them through.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words be positive"
        )
    word_counts = docs.select(
        document_key("source").alias("key"), F.size(split_words("text")).alias("n")
    )
    sizes = materialize(word_counts.groupBy("key").agg(F.sum("n").alias("size")))
    sizes = sizes.withColumn("group", F.struct("key.source"))

    targets = _compute_targets(sizes, weights, share, max_epochs)
    targets = targets.selectExpr(
        "*", f"(quota + {block_words - 1}) div {block_words} as n_blocks"
    )
    targets = targets.selectExpr(
        "*", "sum(n_blocks) over (order by group) as end_point"
    )
    targets, n_slots = materialize_and_measure(targets, F.sum("n_blocks"))

    parts = _split_into_blocks(sizes, targets, block_words, seed)
    schedule = (
        _assign_slots(targets, n_slots).join(parts, ["group", "block"]).drop("group")
    )
    return MixResult(sizes, targets, schedule.select("key.source", "key.doc_id", "*"))


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1, 2, ... ``period``, 1, ... to the sources in code point order, nulls last."""
    row_number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", (row_number - 1) % period + 1)
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count and its rounded value, ``quota``.

    Uses water-filling: sources saturate in order of capacity per unit weight. Assuming all earlier
    sources are saturated gives each source a lower bound on the level (words per unit weight), and
    the largest bound is the true level.
    """
    source_weights = weights.groupBy(F.struct("source").alias("group")).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(source_weights, "group", "left").withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "capacity": max_epochs * F.col("source_size"),
        }
    )
    saturation_level = F.try_divide("capacity", "weight")
    global_window = Window.partitionBy()
    prefix_window = Window.orderBy(saturation_level.asc_nulls_last(), "group")
    suffix_window = Window.orderBy(saturation_level.desc_nulls_first(), F.desc("group"))
    word_budget = share * F.sum("source_size").over(global_window)
    preceding_capacity = F.sum("capacity").over(prefix_window) - F.col("capacity")
    level = F.try_divide(
        word_budget - preceding_capacity, F.sum("weight").over(suffix_window)
    )
    uncapped_target = F.col("weight") * F.zeroifnull(F.max("level").over(global_window))
    return (
        sources.withColumn("level", level)
        .select(
            "group", "source_size", F.least("capacity", uncapped_target).alias("target")
        )
        .withColumn("quota", F.round("target").cast("bigint"))
    )


def _van_der_corput(index: Column, n_bits: int) -> Column:
    """Reverse the bits of ``index``, giving its van der Corput point scaled by ``2 ** n_bits``."""
    reversed_bits = (
        F.shiftleft(F.shiftright(index, i) % 2, n_bits - 1 - i) for i in range(n_bits)
    )
    return sum(reversed_bits, F.lit(0).cast("bigint"))


def _assign_slots(targets: DataFrame, n_slots: int) -> DataFrame:
    """Assign each slot to a source, with its rank among that source's slots as ``block``.

    Each source gets a range with one point per block, and the remaining points up to the next power
    of two are unassigned. The sequence visits each point once, so every block gets exactly one slot.
    """
    n_bits = max(n_slots - 1, 0).bit_length()
    bin_size = n_slots // _CELLS + 1
    points = targets.sparkSession.range(1 << n_bits).select(
        F.col("id").alias("slot"), _van_der_corput(F.col("id"), n_bits).alias("point")
    )
    source_ranges = targets.filter("n_blocks > 0").selectExpr(
        "group",
        "n_blocks",
        "end_point",
        f"explode(sequence((end_point - n_blocks) div {bin_size}, (end_point - 1) div {bin_size})) cell",
    )
    slots = (
        points.withColumn("cell", F.expr(f"point div {bin_size}"))
        .join(source_ranges, "cell")
        .filter("point between end_point - n_blocks and end_point - 1")
        .select("group", "slot")
    )
    ranked = (
        OrderedFrame.by(slots, ["group"], ["slot"])
        .with_running_total("rank", F.lit(1))
        .rows
    )
    return ranked.selectExpr("group", "slot", "rank - 1 as block")


def _split_into_blocks(
    sizes: DataFrame, targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Randomly reorder each source per epoch, and split its words into blocks up to its quota."""
    quotas = targets.filter("quota > 0").select("group", "quota", "source_size")
    doc_epochs = (
        lookup_join(sizes.filter("size > 0"), quotas, ["group"], "inner")
        .withColumn(
            "epoch", F.explode(F.expr("sequence(0, int((quota - 1) div source_size))"))
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "key"))
    )
    offsets = OrderedFrame.by(
        doc_epochs, ["group"], ["epoch", "lot", "key"]
    ).with_running_total("end", "size")
    spans = offsets.rows.selectExpr(
        "*", "end - size as start", "least(end, quota) as stop"
    )
    blocks = F.expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")
    return (
        spans.filter("start < stop")
        .withColumn("block", F.explode(blocks))
        .withColumn("begin", F.greatest("start", F.col("block") * block_words))
        .selectExpr(
            "group",
            "block",
            "key",
            "epoch",
            f"begin % {block_words} as position",
            "begin - start as first_word",
            f"least(stop, (block + 1) * {block_words}) - begin as n_words",
        )
    )
