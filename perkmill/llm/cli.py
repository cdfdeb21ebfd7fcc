"""The corpus operators on the command line: Parquet in, and a new folder out."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from perkmill.llm.documents import WORD, WORD_OR_IDEOGRAPH
from perkmill.llm.line_templates import TemplateRules, drop_template_lines
from perkmill.llm.main_text import extract_main_text
from perkmill.llm.mixing import mix_sources
from perkmill.llm.pieces import encode_documents
from perkmill.llm.quality import QualityRules, filter_by_quality
from perkmill.llm.secret_scan import (
    SecretScanner,
    find_candidates,
    frequent_words,
    redact,
)
from perkmill.llm.sharding import assign_shards, write_shards
from perkmill.llm.simhash import drop_near_duplicates
from perkmill.llm.token_store import Encoding, TokenStore
from perkmill.llm.vector_search import top_k_inner_products
from perkmill.session import build_session
from perkmill.sources.scratch import scratch_scope


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="perkmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, summary: str, **options: dict) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="new folder to write to")
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)

    def required(help_text: str, **settings) -> dict:
        return dict(required=True, help=help_text, **settings)

    add_command("main-text", "Add the article text to pages with url and html.")
    add_command(
        "quality",
        "Keep the documents that pass the quality rules.",
        ideographs=dict(
            action="store_true", help="count Chinese and Japanese characters as words"
        ),
    )
    add_command(
        "dedup-lines", "Remove recurring lines.", keep_first=dict(action="store_true")
    )
    add_command(
        "dedup",
        "Keep one of each group of near duplicates.",
        bits=dict(type=int, default=2),
    )
    add_command(
        "mix",
        "Repeat and drop documents until the sources have their weights.",
        weights=required("Parquet table of source and weight"),
        share=dict(
            type=float, default=1.0, help="size of the mix, as a share of all words"
        ),
    )
    add_command("encode", "Add SentencePiece ids.", model=required("BPE model file"))
    add_command(
        "store-tokens",
        "Write token ids as compressed binary shards.",
        tokenizer=required("tokenizers JSON file"),
        end_id=required("id that ends each document", type=int),
        by_word=dict(
            action="store_true", help="faster, if the tokenizer drops white space"
        ),
    )
    add_command(
        "shard", "Write the documents in shards.", shards=required("how many", type=int)
    )
    add_command(
        "search",
        "Find the embeddings with the highest inner products.",
        queries=required("Parquet table of vec_id and embedding"),
        k=dict(type=int, default=5),
    )
    add_command(
        "secret-candidates", "List what might be a secret, to be marked with is_secret."
    )
    add_command(
        "train-scanner",
        "Learn from marked candidates.",
        corpus=required("plain documents"),
    )
    add_command(
        "redact",
        "Replace the secrets in the texts.",
        scanner=required("from train-scanner"),
    )
    return parser


def _run(df: DataFrame, options: argparse.Namespace) -> DataFrame | None:
    """Run the command and return the DataFrame to write, or None if it writes its own output."""
    spark = df.sparkSession
    match options.command:
        case "main-text":
            return extract_main_text(df)
        case "quality":
            word_pattern = WORD_OR_IDEOGRAPH if options.ideographs else WORD
            return filter_by_quality(df, QualityRules(word=word_pattern))
        case "dedup-lines":
            return drop_template_lines(df, TemplateRules(keep_first=options.keep_first))
        case "dedup":
            return drop_near_duplicates(df, max_distance=options.bits)
        case "mix":
            weights = spark.read.parquet(options.weights)
            return mix_sources(df, weights, options.share).documents(df)
        case "encode":
            return encode_documents(df, options.model)
        case "search":
            return top_k_inner_products(
                spark.read.parquet(options.queries), df, options.k
            )
        case "secret-candidates":
            return find_candidates(df)
        case "redact":
            return redact(df, SecretScanner.load(spark, options.scanner).scan(df))
        case "store-tokens":
            encoding = Encoding.from_file(
                options.tokenizer, options.end_id, options.by_word
            )
            TokenStore(spark, options.output).write(df, encoding)
        case "shard":
            write_shards(assign_shards(df, range(options.shards)), options.output)
        case "train-scanner":
            words = frequent_words(spark.read.parquet(options.corpus))
            SecretScanner.train(df, words).save(spark, options.output)
    return None


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is given."""
    options = build_parser().parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        result = _run(spark.read.parquet(options.input), options)
        if result is not None:
            result.write.parquet(options.output)
