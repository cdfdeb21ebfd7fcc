"""Parquet output tables with atomic commits.

A plain Parquet append that fails midway leaves partial output, and a job that resumes from it
loses the remaining rows. Here every write goes to its own numbered folder and becomes visible once
it is recorded in ``_log``. The latest log entry holds the full table state, so no listing is needed
to load it and write cost does not grow with table age. Written files are never modified or deleted.
Concurrent writers are not supported.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perkmill.operators.joins import lookup_join
from perkmill.schemas import BOOLEAN, LONG, build_schema
from perkmill.sources import files

APPEND = "append"
UPDATE = "update"
REPLACE = "replace"

# Updates are merged on read with a join, so a partition is compacted at this many live commits.
MAX_OPEN_UPDATES = 32

_COMMIT = "table_commit"
_PART = "table_part"
_WITHDRAWN = "_withdrawn"


class Commit(NamedTuple):
    """Metadata for one table write, including its data folder and the partitions it wrote to."""

    number: int
    kind: str
    tag: str
    parts: list[int]
    path: str


class Table:
    """A table stored under ``path``, created on first write.

    Rows are conformed to ``schema`` on write. Setting ``is_open`` enables schema evolution
    instead: the schema comes from the written data, and new columns are added as they appear.
    Updates match rows on ``key``.

    ``part`` is an integer SQL partition expression, such as a week or hash bucket, that must be
    constant for a given key. Partitions are read and compacted independently. Without it, all rows
    are in partition 0.

    A ``tag`` of the form ``<writer>.<step>`` makes a write idempotent: it is skipped if that
    writer's last commit has the same tag. ``compression`` overrides the session's Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        is_open: bool = False,
        part: str | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.is_open = is_open
        self.part = part
        self.compression = compression
        self._log = files.MetadataLog(spark, f"{self.path}/_log")

    def commits(self, after: int = 0) -> list[Commit]:
        """Return the commits with a number greater than ``after``, oldest first."""
        log_entries = map(self._log.read, range(len(self._log), 0, -1))
        commits = (
            self._as_commit(json.loads(entry)["commit"]) for entry in log_entries
        )
        return list(itertools.takewhile(lambda commit: commit.number > after, commits))[
            ::-1
        ]

    def exists(self) -> bool:
        return self.last() is not None

    def last(self, writer_id: str | None = None) -> Commit | None:
        """Return the latest commit, optionally restricted to one writer."""
        state = self._state()
        fields = (
            state["commit"] if writer_id is None else state["writers"].get(writer_id)
        )
        return fields and self._as_commit(fields)

    def find(self, tag: str) -> Commit | None:
        """Return the commit with this tag, provided it is its writer's latest."""
        commit = self.last(_parse_writer_id(tag)) if tag else None
        return commit if commit and commit.tag == tag else None

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes are not visible."""
        state = self._state()
        live = _get_live_commits(state, partitions)
        schema = self._schema(state)
        df = self._scan([(n, part) for part in live for n, _ in live[part]], schema)
        updates = [
            (n, part) for part in live for n, kind in live[part][1:] if kind == UPDATE
        ]
        if updates:
            key = self._required_key()
            latest_updates = (
                self._scan(updates, schema)
                .groupBy(key)
                .agg(F.max(_COMMIT).alias("_newest"))
            )
            df = lookup_join(df, latest_updates, key).filter(
                f"{_COMMIT} >= zeroifnull(_newest)"
            )
        return df.filter(F.isnull(_WITHDRAWN)).to(schema)

    def read_commit(self, *commits: Commit) -> DataFrame:
        """Read the rows added by the given commits."""
        schema = self._schema(self._state())
        df = self._scan([(c.number, part) for c in commits for part in c.parts], schema)
        return df.filter(F.isnull(_WITHDRAWN)).to(schema)

    def append(self, df: DataFrame, tag: str = "") -> Commit:
        """Append rows. In an unpartitioned table this never compacts, so old files stay live."""
        return self._commit(APPEND, df, tag)

    def replace(self, df: DataFrame, tag: str = "") -> Commit:
        """Overwrite the table with the given rows."""
        return self._commit(REPLACE, df, tag)

    def update(
        self, df: DataFrame, tag: str = "", withdraw: DataFrame | None = None
    ) -> Commit:
        """Upsert rows, replacing all existing rows with the same key. Keys must not be null.

        Existing rows for the keys in ``withdraw`` are deleted, whether or not they are replaced.
        Only the changes are written; the rest of the table is not rewritten.
        """
        self._required_key()
        return self._commit(UPDATE, df, tag, withdraw)

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> Commit:
        """Upsert rows, using ``combine`` to reduce each key's existing and new rows to one.

        ``df`` is evaluated twice, so materialize it first if it is expensive to compute.
        """
        if self.exists():
            keys = df.select(self._required_key()).distinct()
            df = lookup_join(self.read(), keys, self.key, "left_semi").unionByName(df)
        return self.update(combine(df))

    def compact(self, partitions: Sequence[int] | None = None) -> Commit:
        """Rewrite the table or the given partitions as a single commit to speed up reads."""
        return self._commit(REPLACE, self.read(partitions), "", replaced=partitions)

    def unused_paths(self) -> list[str]:
        """List the folders of superseded and uncommitted writes, for a retention job to delete.

        Each writer's last tagged commit is excluded because the writer needs it on restart.
        """
        state = self._state()
        retained = {
            number
            for commits in _get_live_commits(state).values()
            for number, _ in commits
        }
        retained.update(number for number, *_ in state["writers"].values())
        latest_number = state["commit"][0] if state["commit"] else 0
        names = (
            name.partition("=") for name in files.child_names(self.spark, self.path)
        )
        numbers = (int(number) for prefix, _, number in names if prefix == _COMMIT)
        return [
            self._folder(n) for n in numbers if n < latest_number and n not in retained
        ]

    def write_files(self, df: DataFrame, folder: str) -> None:
        """Write one commit's files, sorting any partitions by key to enable data skipping."""
        if self.part:
            df = df.withColumn(_PART, F.zeroifnull(F.expr(self.part))).hint(
                "rebalance", _PART
            )
            writer = df.sortWithinPartitions(_PART, *self.key).write.partitionBy(_PART)
        else:
            writer = df.write
        writer.parquet(folder, compression=self.compression)

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        tag: str,
        withdraw: DataFrame | None = None,
        replaced: Sequence[int] | None = None,
    ) -> Commit:
        if existing_commit := self.find(tag):
            return existing_commit
        log_version, state = len(self._log), self._state()
        if not self.is_open:
            df = df.to(self.schema)
        else:
            if state["commit"] and kind != REPLACE:
                df = self._empty(self._schema(state)).unionByName(
                    df, allowMissingColumns=True
                )
            state["schema"] = df.schema.toNullable().jsonValue()
        if withdraw is not None:
            tombstones = withdraw.select(*self.key, F.lit(True).alias(_WITHDRAWN))
            df = df.unionByName(tombstones, allowMissingColumns=True)

        # Skip commit numbers whose folders were left behind by failed writes.
        numbers = itertools.count(state["commit"][0] + 1 if state["commit"] else 1)
        number = next(
            n for n in numbers if not files.exists(self.spark, self._folder(n))
        )
        self.write_files(df, self._folder(number))
        commit = self._as_commit([number, kind, tag, self._written_parts(number)])
        _apply_commit(state, commit, replaced)
        self._log.add(log_version + 1, json.dumps(state))

        if self.part or kind == UPDATE:
            live = _get_live_commits(state, commit.parts)
            if to_compact := [
                part for part in live if len(live[part]) >= MAX_OPEN_UPDATES
            ]:
                self.compact(to_compact)
        return commit

    def _state(self) -> dict:
        if not (log_version := len(self._log)):
            return {"commit": None, "writers": {}, "live": {}, "part": self.part}
        state = json.loads(self._log.read(log_version))
        if state["part"] != self.part:
            raise ValueError(
                f"The table at {self.path} is cut into parts by {state['part']}"
            )
        return state

    def _schema(self, state: dict) -> StructType:
        return (
            StructType.fromJson(state["schema"]) if "schema" in state else self.schema
        )

    def _as_commit(self, fields: list) -> Commit:
        return Commit(*fields, self._folder(fields[0]))

    def _folder(self, number: int) -> str:
        return f"{self.path}/{_COMMIT}={number:010d}"

    def _written_parts(self, number: int) -> list[int]:
        if not self.part:
            return [0]
        names = files.child_names(self.spark, self._folder(number))
        return sorted(
            int(name.partition("=")[2]) for name in names if name.startswith(_PART)
        )

    def _scan(
        self, commit_partitions: list[tuple[int, int]], schema: StructType
    ) -> DataFrame:
        schema = build_schema(schema, **{_WITHDRAWN: BOOLEAN, _COMMIT: LONG})
        paths = [
            self._folder(n) + (f"/{_PART}={part}" if self.part else "")
            for n, part in commit_partitions
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths) if paths else self._empty(schema)

    def _empty(self, schema: StructType) -> DataFrame:
        return self.spark.range(0).limit(0).select().to(schema)

    def _required_key(self) -> list[str]:
        if not self.key:
            raise ValueError(
                f"The table at {self.path} takes updates and must be given its key"
            )
        return self.key


def _parse_writer_id(tag: str) -> str:
    return tag.rpartition(".")[0]


def _apply_commit(state: dict, commit: Commit, replaced: Sequence[int] | None) -> None:
    """Apply a commit to the table state in place.

    Each partition's live commits are stored as ``[first, last, kind]`` ranges.
    """
    state["commit"] = commit[:-1]
    if commit.tag:
        state["writers"][_parse_writer_id(commit.tag)] = commit[:-1]
    if commit.kind == REPLACE:
        for part in _get_live_commits(state, replaced):
            del state["live"][str(part)]
    for part in commit.parts:
        ranges = state["live"].setdefault(str(part), [])
        if ranges and ranges[-1][1:] == [commit.number - 1, commit.kind]:
            ranges[-1][1] = commit.number
        else:
            ranges.append([commit.number, commit.number, commit.kind])


def _get_live_commits(
    state: dict, partitions: Iterable[int] | None = None
) -> dict[int, list[tuple[int, str]]]:
    """Return the ``(number, kind)`` of each partition's live commits, oldest first."""
    selected = (
        state["live"]
        if partitions is None
        else state["live"].keys() & set(map(str, partitions))
    )
    return {
        int(part): [
            (n, kind)
            for first, last, kind in state["live"][part]
            for n in range(first, last + 1)
        ]
        for part in selected
    }
