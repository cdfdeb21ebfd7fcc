from __future__ import annotations

import random
from collections import Counter

import pytest

from perkmill.llm.documents import WORD_OR_IDEOGRAPH, split_words
from perkmill.llm.quality import evaluate_quality, filter_by_quality
from perkmill.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import get_executed_plan, values

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_without_python_udfs(spark, written_plans):
    rng, ngram = random.Random(0), generate_text(8, 8)
    fragments = ["a ", "a ", "b ", "b\n", "\n", " \n", "#😀<", "a\r\n"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 8)], k=n)) for n in range(150)
    ]
    texts += [
        generate_text(0, 19),
        generate_text(0, 20),
        "a " * 8,
        "a " * 9,
        f"{ngram} {generate_text(9, 38)} {ngram}",
    ]
    texts += [f"{'a ' * 9}{generate_text(9, n)}" for n in (20, 21)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    quality_df = evaluate_quality(with_clashing_columns(documents(spark, rows)))
    expected = [(row[0], *reference_counts(row[1])) for row in rows]
    assert Counter(values(quality_df, "doc_id", *COUNT_COLUMNS)) == Counter(expected)
    assert quality_df.filter("kept is null or kept and base_failed").isEmpty()
    assert not any(
        "Python" in plan for plan in [*written_plans, get_executed_plan(quality_df)]
    )


def test_thresholds_adapt_to_language_and_source(spark, as_on_a_cluster):
    def make_table_text(i: int) -> str:
        return generate_text(i, 60).replace(" ", " | ")

    def make_long_word_text(i: int) -> str:
        return " ".join(word * 3 for word in generate_text(i, 60).split())

    rows = [(i, generate_text(i, 60), "en", "news") for i in range(100)]
    rows += [(i, make_table_text(i), "en", "tables") for i in range(100, 150)]
    rows += [(i, make_long_word_text(i), None, "news") for i in range(200, 300)]
    expected_failures = {
        (1000, make_table_text(0), "en", "news"): ["symbols"],
        (1001, make_long_word_text(0), "en", "news"): ["word_length"],
        (1002, generate_text(0, 60), None, "news"): ["word_length"],
        (1003, generate_text(0, 60).upper(), "en", "too small to judge by itself"): [
            "capitals"
        ],
        (
            1004,
            " ".join(f"{w} {w}" for w in generate_text(0, 30).split()),
            "en",
            None,
        ): ["doubled_words"],
    }
    rejected_df = evaluate_quality(
        documents(spark, [*rows, *expected_failures])
    ).filter("not kept")
    assert values(rejected_df, "doc_id", "failed_signals") == [
        (row[0], signals) for row, signals in expected_failures.items()
    ]


def test_ideographs_can_count_as_words(spark):
    docs_df = documents(spark, [(1, "壽星 free　cake，5折 𠮷の"), (2, None)])
    tokenized_df = docs_df.withColumn("words", split_words("text", WORD_OR_IDEOGRAPH))
    assert values(tokenized_df, "doc_id", "words") == [
        (1, "壽 星 free cake，5 折 𠮷 の".split()),
        (2, []),
    ]


def test_filter_preserves_columns_and_distinguishes_rows_with_duplicate_ids(spark):
    rows = [
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
        (1, "short"),
        (None, generate_text(2, 40)),
        (None, None),
    ]
    filtered_df = filter_by_quality(with_clashing_columns(documents(spark, rows)))
    assert values(filtered_df, "doc_id", "text") == [rows[3], rows[0], rows[1]]
    assert_columns_preserved(filtered_df)


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_merged_sketches_match_sketch_of_all_values(spark):
    df = spark.range(1000).selectExpr(
        "0 as whole", "id % 7 as part", "double(id * id) as x"
    )
    merged_df = merge_sketches(build_sketches(df, ["whole", "part"], "x"), ["whole"])
    assert values(merged_df) == values(build_sketches(df, ["whole"], "x"))
    quantiles = estimate_quantiles(
        merged_df, ["whole"], {"least": 0, "median": 0.5, "most": 1}
    ).first()
    assert tuple(quantiles) == pytest.approx(
        (0, 1000, 0, 499**2, 999**2), rel=RELATIVE_ERROR
    )
