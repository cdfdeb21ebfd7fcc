"""A folder of input tables, each stored as ``<name>.parquet`` (a file or a folder of files)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from perkmill.schemas import INPUT_SCHEMAS
from perkmill.settings import (
    DEFAULT_CITIES,
    DEFAULT_VOCABULARY,
    LABEL_MEANINGS,
    City,
    Label,
    SearchTemplate,
    Vocabulary,
    build_default_templates,
)
from perkmill.sources import files

MAX_SETTING_ROWS = 10_000


def collect_setting_rows(df: DataFrame) -> list[Row]:
    """Collect a hand-maintained settings table, which must be small enough to inline in a plan."""
    rows = df.limit(MAX_SETTING_ROWS + 1).collect()
    if len(rows) > MAX_SETTING_ROWS:
        raise ValueError(
            f"Settings table {df.columns} has over {MAX_SETTING_ROWS} rows"
        )
    return rows


class Dataset:
    """Reader for the input tables in a folder.

    Log tables are read as DataFrames with explicit schemas. The three settings tables are
    collected into Python objects, falling back to the built-in defaults if a table is missing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def scan_table(self, name: str) -> DataFrame:
        """Read all stored columns of a table, inferring the schema from its Parquet files."""
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def crawl_runs(self) -> DataFrame:
        return self.read("crawl_runs")

    @cached_property
    def search_responses(self) -> DataFrame:
        return self.read("search_responses")

    @cached_property
    def page_fetches(self) -> DataFrame:
        return self.read("page_fetches")

    @cached_property
    def offer_fetches(self) -> DataFrame:
        return self.read("offer_fetches")

    @cached_property
    def article_lines(self) -> DataFrame:
        return self.read("article_lines")

    @cached_property
    def deals(self) -> DataFrame:
        return self.read("deals")

    @cached_property
    def place_responses(self) -> DataFrame:
        return self.read("place_responses")

    @cached_property
    def restaurants(self) -> DataFrame:
        return self.read("restaurants")

    @cached_property
    def model_replies(self) -> DataFrame:
        return self.read("model_replies")

    @cached_property
    def taxonomy_files(self) -> DataFrame:
        """The ``taxonomy_files`` table, falling back to the JSON documents in ``taxonomy/``."""
        if files.exists(self.spark, self.path("taxonomy_files")):
            return self.read("taxonomy_files")
        documents = self.spark.read.text(f"{self.folder}/taxonomy", wholetext=True)
        return documents.selectExpr("_metadata.file_name", "value as body")

    @cached_property
    def cities(self) -> tuple[City, ...]:
        rows = self._settings("cities", "city_ord")
        if rows is None:
            return DEFAULT_CITIES
        return tuple(City(row.city_key, row.city_name, row.quota) for row in rows)

    @cached_property
    def templates(self) -> tuple[SearchTemplate, ...]:
        rows = self._settings("search_templates", "query_ord")
        if rows is None:
            return build_default_templates()
        return tuple(
            SearchTemplate(row.query_ord, row.is_fallback, row.template) for row in rows
        )

    @cached_property
    def vocabulary(self) -> Vocabulary:
        rows = self._settings("label_vocabulary", "label_ord")
        if rows is None:
            return DEFAULT_VOCABULARY
        return Vocabulary(
            tuple(
                Label(
                    row.label,
                    row.dimension,
                    tuple(row.terms),
                    LABEL_MEANINGS.get(row.label, ""),
                )
                for row in rows
            )
        )

    def _settings(self, name: str, sort_col: str) -> list[Row] | None:
        if not files.exists(self.spark, self.path(name)):
            return None
        return sorted(
            collect_setting_rows(self.read(name)), key=lambda row: row[sort_col]
        )
