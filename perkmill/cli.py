"""Command-line interface: one subcommand per job, plus ``query`` to run named queries."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from perkmill.jobs import catalog, enrich, label, load, rank
from perkmill.jobs.deals import load_and_enrich
from perkmill.plans.enrichment import get_current_places
from perkmill.plans.pages import page_texts
from perkmill.queries.registry import discover_queries
from perkmill.session import build_session
from perkmill.settings import DEFAULT_RULES, RankingRules, RetryPolicy
from perkmill.sources.dataset import Dataset
from perkmill.sources.ndjson import read_numbered_lines, write_ndjson
from perkmill.sources.scratch import materialize, scratch_scope
from perkmill.sources.warehouse import Warehouse
from perkmill.streaming import articles, deals, labels, search
from perkmill.streaming.runtime import stream_log, stream_with_all_columns


@dataclass
class RunContext:
    """The Spark session, parsed options and derived resources for one CLI invocation."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def data(self) -> Dataset:
        return Dataset(self.spark, self.options.data)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def restaurants(self) -> DataFrame:
        return catalog.restaurant_list(self.data, self.warehouse)

    @property
    def places(self) -> DataFrame:
        return get_current_places(self.data.place_responses)

    @property
    def rules(self) -> RankingRules:
        trusted_domains = (self.options.domain, *self.options.trusted_domains)
        return replace(
            DEFAULT_RULES,
            domain=self.options.domain,
            title_token=self.options.title_token,
            trusted_domains=tuple(dict.fromkeys(trusted_domains)),
        )

    @property
    def call_options(self) -> dict:
        retry_policy = RetryPolicy(
            jitter_seconds=1, max_attempts=self.options.max_attempts
        )
        option_names = ("pass_no", "concurrency", "commits")
        overrides = {name: getattr(self.options, name) for name in option_names}
        return {
            "retries": retry_policy,
            **{k: v for k, v in overrides.items() if v is not None},
        }

    def arriving(self, log_name: str) -> DataFrame:
        return stream_log(self.spark, log_name, f"{self.options.inbox}/{log_name}")


OPTIONS = {
    "data": dict(required=True, help="folder of the input tables"),
    "warehouse": dict(required=True, help="folder of the output tables"),
    "output": dict(required=True, help="new folder to write to"),
    "compression": dict(
        default=rank.COMPRESSION, choices=("gzip", "none"), help="of ranked files"
    ),
    "files": dict(required=True, help="folder of NDJSON article files"),
    "inbox": dict(
        required=True, help="folder with a subfolder of arriving Parquet files per log"
    ),
    "table": dict(required=True, help="name of the table"),
    "name": dict(
        required=True, choices=discover_queries(), metavar="NAME", help="see 'queries'"
    ),
    "domain": dict(
        default=DEFAULT_RULES.domain, help="what a candidate's URL must contain"
    ),
    "title-token": dict(
        default=DEFAULT_RULES.title_token, help="what its title must contain"
    ),
    "trusted-domains": dict(
        nargs="*", default=DEFAULT_RULES.trusted_domains, metavar="DOMAIN"
    ),
    "commits": dict(type=int, help="number of parts in which the work is committed"),
    "start-over": dict(
        action="store_true", help="empty the tables and label everything again"
    ),
    "model": dict(
        required=True, type=pkgutil.resolve_name, help="module:function that opens it"
    ),
    "pass-no": dict(
        type=int, default=1, help="a new number asks about every restaurant again"
    ),
    "concurrency": dict(type=int, help="most calls in flight; by default one per core"),
    "max-attempts": dict(
        type=int, help="give up on a row after this many passing errors"
    ),
    "interval": dict(
        help="such as '1 minute'; without it the stream ends when it has caught up"
    ),
}
RULE_OPTIONS = "domain title-token trusted-domains"
MODEL_OPTIONS = "model pass-no concurrency commits max-attempts"
STREAM_OPTIONS = "inbox warehouse interval"

Command = Callable[[RunContext], StreamingQuery | None]
COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def command(name: str, option_names: str) -> Callable[[Command], Command]:
    """Register a subcommand with the named ``OPTIONS``, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, option_names.split()
        return handler

    return register


@command("rank", f"data output compression {RULE_OPTIONS}")
def _rank(run: RunContext) -> None:
    """Rank each run's articles per city and write them as NDJSON."""
    output = run.options.output
    compression = run.options.compression
    rank.write_rankings(run.data, output, run.rules, compression=compression)


@command("rank-and-load", f"data output compression warehouse {RULE_OPTIONS}")
def _rank_and_load(run: RunContext) -> None:
    """Rank unprocessed crawls, write the results as NDJSON and load them into the article table."""
    output = run.options.output
    compression = run.options.compression
    rank.rank_and_load(
        run.data, output, run.warehouse, run.rules, compression=compression
    )


@command("load", "files warehouse")
def _load(run: RunContext) -> None:
    """Incrementally load new NDJSON files into the article table."""
    print(f"Loaded {load.load_new_files(run.options.files, run.warehouse)} files")


@command("load-and-enrich", "files data warehouse")
def _load_and_enrich(run: RunContext) -> None:
    """Load new NDJSON files, convert their offers to deals and enrich them with place data."""
    load_and_enrich(run.options.files, run.places, run.warehouse)


@command("load-all", "files warehouse")
def _load_all(run: RunContext) -> None:
    """Append all NDJSON files to the article table without tracking them as loaded."""
    load.load_folder(run.options.files, run.warehouse)


@command("merge-articles", "files warehouse")
def _merge_articles(run: RunContext) -> None:
    """Upsert articles from NDJSON files, keeping the latest version of each."""
    load.merge_articles(
        read_numbered_lines(run.spark, run.options.files), run.warehouse
    )


@command("enrich", "data warehouse commits")
def _enrich(run: RunContext) -> None:
    """Enrich deals above the id high-water mark with place data."""
    source = run.data.scan_table("deals")
    target = run.warehouse.enriched_deals
    commits = enrich.enrich_new_deals(
        source, run.places, target, run.options.commits or 1
    )
    print(f"Made {len(commits)} commits")


@command("backfill", "data warehouse")
def _backfill(run: RunContext) -> None:
    """Enrich deals that were skipped by the id high-water mark."""
    enrich.backfill_deals(
        run.data.scan_table("deals"), run.places, run.warehouse.enriched_deals
    )


@command("refresh", "data warehouse")
def _refresh(run: RunContext) -> None:
    """Update enriched deals from newer place responses."""
    changes = enrich.refresh_places(run.places, run.warehouse.enriched_deals)
    changes.groupBy("change_kind").count().show()


@command("merge-places", "data warehouse")
def _merge_places(run: RunContext) -> None:
    """Merge the place responses into the place directory."""
    enrich.merge_places(run.data.place_responses, run.warehouse.place_directory)


@command("list-restaurants", "data warehouse")
def _list_restaurants(run: RunContext) -> None:
    """Add new brands found in the deals to the stored restaurant list."""
    catalog.extend_restaurant_list(
        run.data.deals, run.data.restaurants, run.warehouse.restaurants
    )


@command("label", "data warehouse start-over")
def _label(run: RunContext) -> None:
    """Validate the stored model replies and append their labels."""
    inputs = run.restaurants, run.data.model_replies, run.data.vocabulary
    label.label_from_replies(*inputs, run.warehouse, run.options.start_over)


@command("label-by-terms", "data warehouse start-over")
def _label_by_terms(run: RunContext) -> None:
    """Label restaurants by matching vocabulary terms."""
    inputs = run.restaurants, run.data.vocabulary
    label.label_from_terms(*inputs, run.warehouse, run.options.start_over)


@command("label-with-model", f"data warehouse {MODEL_OPTIONS}")
def _label_with_model(run: RunContext) -> None:
    """Label restaurants with a generative model."""
    inputs = run.restaurants, run.options.model, run.data.vocabulary
    label.label_with_model(*inputs, run.warehouse, **run.call_options)


@command("rewrite", f"data warehouse {MODEL_OPTIONS}")
def _rewrite(run: RunContext) -> None:
    """Rewrite restaurant descriptions with a generative model."""
    inputs = run.restaurants, run.options.model, run.warehouse
    run.warehouse.descriptions.replace(
        label.rewrite_descriptions(*inputs, **run.call_options)
    )


@command("merge-labels", "warehouse")
def _merge_labels(run: RunContext) -> None:
    """Upsert each restaurant's current labels from the label table."""
    label.merge_labels(run.warehouse.labels.read(), run.warehouse.current_labels)


@command("catalog", "data warehouse")
def _catalog(run: RunContext) -> None:
    """Run enrichment and labelling, then publish the catalog of geocoded, labelled deals."""
    catalog.publish_catalog(run.data, run.warehouse)


@command("offers", "data warehouse")
def _offers(run: RunContext) -> None:
    """Publish offers deduplicated per shop and city, with their latest stated conditions."""
    catalog.publish_offers(run.data.deals, run.warehouse.offers)


@command("stream-articles", "files warehouse interval")
def _stream_articles(run: RunContext) -> StreamingQuery:
    """Load NDJSON article files as they arrive."""
    return articles.load_articles(
        run.options.files, run.warehouse, run.options.interval
    )


@command("stream-enrich", f"data {STREAM_OPTIONS}")
def _stream_enrich(run: RunContext) -> StreamingQuery:
    """Enrich the deal stream with stored place responses, preserving all input columns."""
    deal_stream = stream_with_all_columns(
        run.spark, "deals", f"{run.options.inbox}/deals"
    )
    inputs = deal_stream, materialize(run.places)
    return deals.enrich_deals(*inputs, run.warehouse.live_deals, run.options.interval)


@command("stream-fresh-places", STREAM_OPTIONS)
def _stream_fresh_places(run: RunContext) -> StreamingQuery:
    """Enrich the deal stream with fresh responses from the place response stream."""
    inputs = run.arriving("deals"), run.arriving("place_responses")
    return deals.fresh_places(
        *inputs, run.warehouse.fresh_places, interval=run.options.interval
    )


@command("stream-labels", f"data {STREAM_OPTIONS}")
def _stream_labels(run: RunContext) -> StreamingQuery:
    """Update the current labels from the model reply stream."""
    inputs = run.arriving("model_replies"), run.restaurants, run.data.vocabulary
    return labels.current_labels(
        *inputs, run.warehouse.live_labels, run.options.interval
    )


@command("stream-rankings", f"data {STREAM_OPTIONS} {RULE_OPTIONS}")
def _stream_rankings(run: RunContext) -> StreamingQuery:
    """Update each run's rankings from the search response stream."""
    pages = materialize(page_texts(run.data.page_fetches).drop("text"))
    inputs = (
        run.arriving("search_responses"),
        run.data.crawl_runs,
        pages,
        run.data.cities,
    )
    target = run.warehouse.live_rankings
    return search.rank_articles(*inputs, target, run.rules, run.options.interval)


@command("stream-urls", f"{STREAM_OPTIONS} {RULE_OPTIONS}")
def _stream_urls(run: RunContext) -> StreamingQuery:
    """Queue each blog URL for download when a search first returns it."""
    responses = run.arriving("search_responses")
    queue = run.warehouse.url_queue
    return search.queue_new_urls(responses, queue, run.rules, run.options.interval)


@command("stream-errors", STREAM_OPTIONS)
def _stream_errors(run: RunContext) -> StreamingQuery:
    """Count search service errors in sliding windows."""
    responses = run.arriving("search_responses")
    target = run.warehouse.error_windows
    return search.error_windows(responses, target, run.options.interval)


@command("stream-throttling", STREAM_OPTIONS)
def _stream_throttling(run: RunContext) -> StreamingQuery:
    """Detect periods in which a crawl is repeatedly rate limited."""
    responses = run.arriving("search_responses")
    target = run.warehouse.throttle_episodes
    return search.throttle_episodes(responses, target, run.options.interval)


@command("query", "name data output")
def _query(run: RunContext) -> None:
    """Run a named query and write its result as Parquet."""
    discover_queries()[run.options.name](run.spark, run.options.data).write.parquet(
        run.options.output
    )


@command("export-deals", "data output")
def _export_deals(run: RunContext) -> None:
    """Write the deals as NDJSON, with ISO-8601 dates and times."""
    write_ndjson(run.data.scan_table("deals"), run.options.output)


@command("export", "warehouse table output")
def _export(run: RunContext) -> None:
    """Write an output table as NDJSON, with ISO-8601 dates and times."""
    write_ndjson(run.warehouse.named(run.options.table).read(), run.options.output)


@command("compact", "warehouse table")
def _compact(run: RunContext) -> None:
    """Compact an output table into a single commit and print its unreferenced directories."""
    table = run.warehouse.named(run.options.table)
    table.compact()
    print(*table.unused_paths(), sep="\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="perkmill")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in option_names:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    options = build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    handler, _ = COMMANDS[options.command]
    spark = spark or build_session()
    with scratch_scope(spark):
        streaming_query = handler(RunContext(spark, options))
        if streaming_query is not None:
            streaming_query.awaitTermination()
