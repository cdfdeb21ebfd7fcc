from __future__ import annotations

from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from perkmill.llm import pieces, segments
from perkmill.llm.queries import PIECE_MODEL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import get_executed_plan, values

MODEL_PATH = segments.tokenizer_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


@cache
def encoder() -> pieces.PieceEncoder:
    return pieces.PieceEncoder(Path(MODEL_PATH).read_bytes())


def test_merges_lowest_cost_pair_first_with_leftmost_tiebreak():
    assert pieces.merge_symbols("abc", {"ab": 2, "bc": 1}.get) == ["a", "bc"]
    assert pieces.merge_symbols("aaa", {"aa": 1}.get) == ["aa", "a"]
    assert pieces.merge_symbols("abcd", {"ab": 1, "cd": 3, "abc": 2}.get) == [
        "abc",
        "d",
    ]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text(" ▁\t\n\rthe.=-é😀<s>", max_size=80)))
def test_token_ids_match_sentencepiece_for_arbitrary_text(text):
    (packed_ids,) = encoder().encode([text])
    assert np.frombuffer(
        packed_ids, pieces.ID_TYPE
    ).tolist() == REFERENCE_TOKENIZER.encode(text)


def test_full_cache_does_not_change_results(monkeypatch):
    expected = encoder().encode(["one two three", "two"])
    monkeypatch.setattr(segments, "CACHED_SEGMENTS", 1)
    assert encoder().encode(["one two three", "two"]) == expected


def test_sentencepiece_validation_detects_incorrect_merge(monkeypatch):
    monkeypatch.setattr(pieces, "merge_symbols", lambda segment, cost_of: list(segment))
    with pytest.raises(ValueError, match="differ from the sentencepiece"):
        pieces.PieceEncoder(Path(MODEL_PATH).read_bytes()).encode(["the"])


def test_check_texts_also_validates_cached_segments():
    warm_encoder = pieces.PieceEncoder(Path(MODEL_PATH).read_bytes())
    assert warm_encoder.encode(["one two"]) == warm_encoder.encode(
        ["one two"], check_texts=True
    )
    warm_encoder._cache._known["▁two".encode()] = b""
    with pytest.raises(ValueError, match="differ from the sentencepiece"):
        warm_encoder.encode(["one two"], check_texts=True)


@pytest.mark.parametrize("check_texts", [False, True])
def test_encode_and_decode_match_sentencepiece_for_edge_case_rows(spark, check_texts):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).selectExpr(
        "*", "1 ids", "2 decoded"
    )
    encoded_df = pieces.encode_documents(
        docs_df, MODEL_PATH, decode=True, check_texts=check_texts
    )
    rows = encoded_df.withColumn(
        "again", pieces.decode_ids("ids", MODEL_PATH)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        expected_ids = REFERENCE_TOKENIZER.encode(
            row.text or "", add_bos=True, add_eos=True
        )
        assert (row.ids, row.n_tokens) == (expected_ids, len(expected_ids))
        assert row.decoded == row.again == REFERENCE_TOKENIZER.decode(expected_ids)
    assert_columns_preserved(encoded_df)


def test_null_ids_decode_to_empty_string(spark):
    ids_df = spark.sql("select explode(array(null, array(), array(272, null))) as ids")
    assert values(ids_df.select(pieces.decode_ids("ids", MODEL_PATH))) == [
        ("",),
        ("",),
        ("the",),
    ]


def test_computes_all_outputs_in_one_pass_without_shuffle(spark):
    plan = get_executed_plan(
        pieces.encode_documents(documents(spark, [(1, "a")]), MODEL_PATH, decode=True)
    )
    assert plan.count("encode_pieces") == 1
    assert "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    assert pieces.encode_documents(documents(spark, []), MODEL_PATH).collect() == []
