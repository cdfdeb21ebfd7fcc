from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from perkmill.llm.mixing import cyclic_weights, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import get_executed_plan, values

SOURCES = ["hot"] * 200 + ["a"] * 60 + ["b"] * 3 + ["c"] * 90 + [None] * 20
ROWS = [(i, "w " * (i * 7 % 90), "en", source) for i, source in enumerate(SOURCES)]
ROWS.append((999, None, "en", "blank"))


def compute_redistributed_targets(rows: list[tuple]) -> dict:
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (word_counts.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * word_counts[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * word_counts[source]
            del weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = documents(spark, ROWS)
    return mix_sources(docs_df, cyclic_weights(docs_df), block_words=16)


def assert_meets_targets(usage_rows: list, input_rows: list[tuple]) -> None:
    targets = compute_redistributed_targets(input_rows)
    sampled_words = Counter()
    for row in usage_rows:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_every_source_meets_its_capped_target(mix):
    usage_rows = mix.usage().collect()
    expected_sizes = [(doc_id, len(words(text))) for doc_id, text, *_ in ROWS]
    assert sorted((row.doc_id, row.size) for row in usage_rows) == expected_sizes
    assert_meets_targets(usage_rows, ROWS)


def test_schedule_interleaves_fixed_size_blocks_proportionally(mix):
    slots = defaultdict(list)
    for part in mix.schedule.orderBy("slot", "position").collect():
        assert part.position == sum(previous.n_words for previous in slots[part.slot])
        slots[part.slot].append(part)
    total_blocks = Counter(parts[0].source for parts in slots.values())
    seen_blocks = Counter()
    for slot_no, parts in enumerate(slots.values(), 1):
        ((source, block),) = {(part.source, part.block) for part in parts}
        assert block == seen_blocks[source]
        seen_blocks[source] += 1
        assert (
            sum(part.n_words for part in parts) == 16
            or seen_blocks[source] == total_blocks[source]
        )
        assert all(
            abs(seen_blocks[s] - slot_no * n / len(slots)) < 4
            for s, n in total_blocks.items()
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, as_on_a_cluster):
    docs_df = documents(spark, ROWS[::-1]).repartition(5)
    same_seed_mix, other_seed_mix = (
        mix_sources(docs_df, cyclic_weights(docs_df), block_words=16, seed=s)
        for s in (0, 1)
    )
    assert (
        values(same_seed_mix.schedule)
        == values(mix.schedule)
        != values(other_seed_mix.schedule)
    )


def test_document_repeat_counts_match_rounded_usage(spark, mix):
    mixed_df = mix.documents(with_clashing_columns(documents(spark, ROWS)))
    expected_counts = {
        r.doc_id: int(r.taken / r.size + 0.5) for r in mix.usage().collect() if r.size
    }
    assert Counter(values(mixed_df, "doc_id")) == +Counter(expected_counts)
    assert_columns_preserved(mixed_df)


def test_blocks_in_slot_order_reconstruct_texts(spark):
    text = " one two\nthree  four five\n"
    docs_df = documents(spark, [(1, text), (1, text), (2, None)])
    blocks_df = mix_sources(
        docs_df, cyclic_weights(docs_df), share=1.5, block_words=4
    ).blocks(docs_df)
    block_texts = [
        "".join(part.text for part in row.parts)
        for row in blocks_df.orderBy("slot").collect()
    ]
    assert "".join(block_texts) == 3 * text
    assert [len(words(block_text)) for block_text in block_texts] == [4, 4, 4, 3]


def test_mixes_edge_case_rows_without_python_udfs(spark, written_plans):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    usage_df = mix_sources(docs_df, cyclic_weights(docs_df)).usage()
    assert_meets_targets(usage_df.collect(), EDGE_CASE_ROWS)
    assert values(usage_df.filter("doc_id = 907"), "size") == [40, 80]
    plans = [*written_plans, get_executed_plan(usage_df)]
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_source_without_weight_is_not_sampled(spark):
    docs_df = documents(
        spark, [(1, "a b", "en", "x"), (2, "c d e f g h i j", "en", "y")]
    )
    usage_df = mix_sources(
        docs_df, spark.sql("select 'x' as source, 0.5 as weight")
    ).usage()
    assert values(usage_df, "doc_id", "target", "taken") == [(1, 6.0, 6), (2, 0.0, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_returns_empty_mix(spark, rows):
    docs_df = documents(spark, rows)
    empty_mix = mix_sources(docs_df, cyclic_weights(docs_df))
    assert values(empty_mix.usage(), "target", "taken") == [(0.0, 0)] * len(rows)
    assert empty_mix.documents(docs_df).collect() == []
