from __future__ import annotations

import pytest

from perkmill.llm import cli
from perkmill.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from perkmill.llm.segments import tokenizer_path
from perkmill.llm.token_store import TokenStore
from tests.llm.corpus import documents, generate_text
from tests.support import data_folder, values

DATA_DIR = data_folder("sf0.001")
DOCUMENTS_PATH = f"{DATA_DIR}/documents.parquet"


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, input_path: str, *options: str) -> str:
        cli.main([command, input_path, str(tmp_path / command), *options], spark)
        return str(tmp_path / command)

    return run_command


def test_commands_chain_from_documents_to_token_files(spark, run, tmp_path):
    weights_path = str(tmp_path / "weights")
    spark.read.parquet(DOCUMENTS_PATH).selectExpr(
        "source", "1 as weight"
    ).write.parquet(weights_path)
    deduped_path = run(
        "dedup", run("dedup-lines", run("quality", DOCUMENTS_PATH), "--keep-first")
    )
    shards_path = run(
        "shard",
        run("mix", deduped_path, "--weights", weights_path, "--share=0.5"),
        "--shards=3",
    )
    encoded_path = run("encode", shards_path, "--model", tokenizer_path(PIECE_MODEL))
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    store_path = run(
        "store-tokens", shards_path, "--tokenizer", tokenizer_file, "--end-id=2"
    )
    counts = [
        spark.read.parquet(path).count()
        for path in (encoded_path, deduped_path, DOCUMENTS_PATH)
    ]
    assert (
        0
        < TokenStore(spark, store_path).read().count()
        == counts[0]
        < counts[1]
        < counts[2]
    )


def test_quality_filter_keeps_chinese_prose_with_ideographs_flag(spark, run, tmp_path):
    post = "上週末和朋友去巷口的火鍋店慶生，湯頭清爽，店員還送了壽星一盤肉。"
    input_path = str(tmp_path / "in")
    rows = [
        (1, post, "zh"),
        (2, "快來點我領紅包" * 9, "zh"),
        (3, "好吃", "zh"),
        (4, generate_text(0, 30), "en"),
    ]
    documents(spark, [(*row, "blog") for row in rows]).write.parquet(input_path)
    assert values(
        spark.read.parquet(run("quality", input_path, "--ideographs")), "doc_id"
    ) == [1, 4]


def test_main_text_and_search_commands(spark, run):
    pages_df = spark.read.parquet(run("main-text", f"{DATA_DIR}/pages.parquet"))
    assert pages_df.filter("text != ''").count() == pages_df.count() > 0
    embeddings_path = f"{DATA_DIR}/embeddings.parquet"
    neighbors_path = run(
        "search", embeddings_path, "--queries", embeddings_path, "--k", "1"
    )
    assert (
        spark.read.parquet(neighbors_path).count()
        == spark.read.parquet(embeddings_path).count()
    )


def test_scanner_trained_on_labelled_candidates_redacts_another_corpus(
    spark, run, tmp_path
):
    train_path = f"{data_folder('sf0.1')}/documents.parquet"
    labelled_path = str(tmp_path / "marked")
    candidates_df = spark.read.parquet(run("secret-candidates", train_path))
    candidates_df.selectExpr(
        "*", "before ilike '%token = _' as is_secret"
    ).write.parquet(labelled_path)
    scanner_path = run("train-scanner", labelled_path, "--corpus", DOCUMENTS_PATH)
    eval_path = f"{data_folder('sf0.01')}/documents.parquet"
    paths = eval_path, run("redact", eval_path, "--scanner", scanner_path)
    before_df, after_df = (
        spark.read.parquet(path).filter("text rlike '[0-9a-f]{40}'") for path in paths
    )
    assert before_df.count() > after_df.count() == 0
