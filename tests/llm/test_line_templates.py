from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from perkmill.llm import line_templates
from perkmill.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import values


def clean_texts(spark, texts: list[str], **rules) -> list[str]:
    result_df = drop_template_lines(
        documents(spark, list(enumerate(texts))), TemplateRules(**rules)
    )
    return [text for _, text in values(result_df, "doc_id", "text")]


def replace_words(line: str, positions: range, replacement: str) -> str:
    return " ".join(
        replacement if i in positions else word for i, word in enumerate(line.split())
    )


def test_removes_template_lines_regardless_of_field_values(spark, as_on_a_cluster):
    def make_boilerplate(i: int) -> list[str]:
        name, topic = generate_text(1000 + i, 2).split()
        return [
            "All  rights reserved." if i % 2 else " All rights reserved.\r",
            f"Page {i} of 40",
            f"Posted by {name} in {topic} on 2025-03-{i:02d} with no comments",
            f"User {name} logged in from 10.0.0.{i}",
            f"{name} and others liked this post",
            f"Filed under {'abcde'[i % 5]} by {'vwxyz'[i // 8]} for our readers",
            f"{generate_text(77, 30)} {name} {generate_text(78, 30)}",
        ]

    bodies = [
        f"{generate_text(i, 25)}\n\n  {generate_text(100 + i, 9)}" for i in range(40)
    ]
    texts = [
        "\n".join([*make_boilerplate(i)[:3], body, *make_boilerplate(i)[3:]])
        for i, body in enumerate(bodies)
    ]
    assert clean_texts(spark, texts) == bodies


def test_reports_recurring_templates_with_wildcards_and_counts(spark):
    def make_text(i: int) -> str:
        name = generate_text(i, 3).replace(" ", "")
        return f"Page {i}\nUser {name} logged in today\na b c d e f g h i j k l {name}"

    docs_df = with_clashing_columns(
        documents(spark, [(i, make_text(i)) for i in [0, *range(6)]])
    )
    assert values(find_recurring_templates(docs_df)) == [
        ("Page <*>", 6),
        ("User <*> logged in today", 6),
        ("a b c d e f g h i j k l <*>", 6),
    ]


def test_detects_templates_of_any_length_with_interleaved_variables(spark):
    def make_lines(token: str) -> list[str]:
        return [
            replace_words(generate_text(n, n), range(4, n, 3), token)
            for n in (20, 208, 5000)
        ]

    texts = ["\n".join([*make_lines(token), token]) for token in "VWXYZ"]
    assert clean_texts(spark, texts) == list("VWXYZ")
    templates_df = find_recurring_templates(documents(spark, list(enumerate(texts))))
    assert set(values(templates_df)) == {(line, 5) for line in make_lines("<*>")}


@pytest.mark.parametrize("tile_lines", [1, 256])
def test_token_similarity_threshold_is_independent_of_tile_size(
    spark, monkeypatch, tile_lines
):
    monkeypatch.setattr(line_templates, "TILE_LINES", tile_lines)
    at_threshold = [
        replace_words(generate_text(1, 100), range(20, 100, 2), token)
        for token in "VWXYZ"
    ]
    below_threshold = [
        replace_words(generate_text(2, 100), range(18, 100, 2), token)
        for token in "VWXYZ"
    ]
    unrelated = f"{generate_text(1, 3)} {generate_text(3, 97)}"
    assert clean_texts(spark, [*at_threshold, *below_threshold, unrelated]) == [
        *[""] * 5,
        *below_threshold,
        unrelated,
    ]


def test_keeps_superficially_similar_lines(spark):
    texts = [
        f"It was the {generate_text(i, 7)}\n{i} {i * i} 7\nOf the {generate_text(50 + i, 3).replace(' ', '')}"
        for i in range(30)
    ]
    assert clean_texts(spark, texts) == texts


def test_template_frequency_counts_distinct_texts(spark):
    below_threshold = [f"four times\n{generate_text(i, 5)}" for i in range(4)]
    bodies = [generate_text(10 + i, 5) for i in range(5)]
    repeated_texts = ["within\n" * 9, *["a copied text"] * 9]
    texts = [
        *below_threshold,
        *(f"{text}\nfive times" for text in bodies),
        *repeated_texts,
    ]
    assert clean_texts(spark, texts) == [*below_threshold, *bodies, *repeated_texts]


def test_deduplicates_long_lines_across_two_texts_keeping_first_occurrence(spark):
    long_line = generate_text(1, 51)
    short_line = generate_text(2, 50)
    unshared_line = generate_text(3, 60)
    template = generate_text(4, 80)
    first_text = (
        f"{long_line}\n{short_line}\n{unshared_line}\n{unshared_line}\n{template}"
    )
    texts = [
        first_text,
        f"{short_line}\n{long_line}",
        first_text,
        f"Other\n{replace_words(template, range(4, 80, 5), 'X')}",
    ]
    assert clean_texts(spark, texts) == [first_text, short_line, first_text, "Other"]


def test_keep_first_preserves_first_template_line_in_duplicate_texts(spark):
    texts = [f"Viewed {i} times\nViewed 99 times" for i in [*range(6), 0]]
    assert clean_texts(spark, texts, keep_first=True) == [
        "Viewed 0 times",
        *[""] * 5,
        "Viewed 0 times",
    ]


def test_preserves_columns_for_edge_case_rows(spark):
    rows_with_footer = [
        (i, text and f"{text}\nSubscribe now", *rest)
        for i, text, *rest in EDGE_CASE_ROWS
    ]
    docs_df, expected_df = (
        with_clashing_columns(documents(spark, rows)).withColumn(
            "n_chars", F.length("text")
        )
        for rows in (rows_with_footer, EDGE_CASE_ROWS)
    )
    result_df = drop_template_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert values(result_df) == values(expected_df)
    assert_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert clean_texts(spark, []) == []
