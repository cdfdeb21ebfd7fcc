from __future__ import annotations

from collections import Counter

import corpus_pipeline
from perkmill.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_executed_plan, values


def test_each_stage_produces_expected_output(spark):
    bodies = {i: generate_text(100 + i, 400) for i in range(60)}
    rows = [
        (i, f"{body}\nViewed {i} times", "en", "abc"[i % 3])
        for i, body in bodies.items()
    ]
    rows += [
        (70, rows[0][1], "en", "b"),
        (71, generate_text(71, 50).replace(" ", "### "), "en", "a"),
    ]
    docs_df = input_df = with_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(docs_df := materialize(stage(spark, docs_df, "")))
    filtered_df, line_deduped_df, deduped_df, mixed_df, encoded_df = stage_outputs

    assert values(filtered_df, "doc_id") == [
        None,
        -(2**40),
        *range(60),
        70,
        905,
        907,
        907,
        907,
    ]
    assert (
        values(line_deduped_df.filter("doc_id between 1 and 59"), "doc_id", "text")
        == [*bodies.items()][1:]
    )
    assert values(deduped_df.filter("doc_id > 900"), "doc_id") == [905, 907, 907]
    assert values(deduped_df.filter("doc_id between 0 and 70"), "doc_id") == list(
        range(60)
    )
    source_counts = Counter(values(mixed_df, "source"))
    # Source "Z" from the edge-case rows sorts first, so a, b and c get weights 2, 3 and 1.
    assert source_counts["c"] < source_counts["a"] < source_counts["b"]
    assert max(Counter(values(mixed_df, "text")).values()) <= 3
    assert values(encoded_df, "doc_id") == values(mixed_df, "doc_id")
    assert encoded_df.filter("length(ids) != 4 * n_tokens").isEmpty()
    assert_columns_preserved(encoded_df)


def test_detects_duplicate_documents_after_line_deduplication(spark):
    texts = [
        f"{generate_text(i, 25)}\n{generate_text(99, 25)}"
        for i in (0, 0, 1, 1, 2, 3, 4)
    ]
    line_deduped_df = corpus_pipeline.dedup_lines(
        spark, documents(spark, list(enumerate(texts))), ""
    )
    deduped_df = corpus_pipeline.dedup_documents(
        spark, materialize(line_deduped_df), ""
    )
    assert values(deduped_df, "doc_id") == [0, 2, 4, 5, 6]


def test_near_deduplication_broadcasts_neither_signatures_nor_keys(
    spark, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    docs_df = documents(spark, [(i, generate_text(i % 3, 25)) for i in range(6)])
    deduped_df = corpus_pipeline.dedup_documents(spark, docs_df, "")
    signatures_plan, midpoints_plan = (
        plan for plan in written_plans if "Generate explode" in plan
    )
    for plan in (signatures_plan, midpoints_plan, get_executed_plan(deduped_df)):
        assert "Broadcast" not in plan
    assert values(deduped_df, "doc_id") == [0, 1, 2]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
