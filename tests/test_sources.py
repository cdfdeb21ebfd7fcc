"""Tests for transactional tables, NDJSON files, datasets and scratch space."""

from __future__ import annotations

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from perkmill.operators.rows import keep_last
from perkmill.plans.taxonomy import load_taxonomy
from perkmill.schemas import LONG, STRING, build_schema
from perkmill.sources import dataset, files, ndjson
from perkmill.sources import table as table_module
from perkmill.sources.dataset import Dataset
from perkmill.sources.scratch import materialize, allocate_scratch_folder, scratch_scope
from perkmill.sources.table import Table
from tests.support import (
    SimulatedCrash,
    timestamp_at,
    data_folder,
    get_executed_plan,
    crash_after_commits,
    values,
)

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda **options: Table(
        spark, str(tmp_path / "pairs"), KEY_VALUE_SCHEMA, ["key"], **options
    )


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, KEY_VALUE_SCHEMA).coalesce(1)


def test_new_table_is_empty_and_enforces_declared_schema(spark, reopen):
    assert not reopen().exists()
    assert reopen().read().schema == KEY_VALUE_SCHEMA and reopen().read().isEmpty()
    reopen().append(spark.sql("select 1 as value, 'x' as extra"))
    assert reopen().read().schema == KEY_VALUE_SCHEMA
    assert values(reopen().read()) == [(None, 1)]


def test_schema_evolution_adds_new_columns(spark, reopen):
    reopen(is_open=True).append(spark.sql("select 1 as a"))
    reopen(is_open=True).append(spark.sql("select 2 as b"))
    assert values(reopen(is_open=True).read(), "a", "b") == [(None, 2), (1, None)]


def test_incomplete_commit_is_not_visible_to_readers(reopen, pairs):
    table = crash_after_commits(reopen(), commits=1)
    table.append(pairs(("a", 1)))
    with pytest.raises(SimulatedCrash):
        table.append(pairs(("b", 2)), "writer.1")
    assert values(reopen().read()) == [("a", 1)]

    for _ in range(2):
        reopen().append(pairs(("b", 2)), "writer.1")
    assert values(reopen().read()) == [("a", 1), ("b", 2)]
    assert len(reopen().unused_paths()) == 1


def test_update_replaces_all_rows_per_key_and_writes_only_changes(reopen, pairs):
    reopen().append(pairs(("a", 1), ("a", 1), ("b", 2), ("b", 3), ("c", 4)))
    commit = reopen().update(
        pairs(("b", 5), ("d", 6)), withdraw=pairs(("b", 0), ("c", 0))
    )
    reopen().append(pairs(("b", 7)))
    assert values(reopen().read_commit(commit)) == [("b", 5), ("d", 6)]
    assert values(reopen().read()) == [("a", 1), ("a", 1), ("b", 5), ("b", 7), ("d", 6)]


def test_merge_compacts_at_update_threshold(reopen, pairs, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_OPEN_UPDATES", 3)
    for batch in [("a", 5)], [("a", 1), ("b", 1)], [("b", 2)]:
        reopen().merge(pairs(*batch), lambda df: keep_last(df, ["key"], ["value"]))
    assert reopen().commits()[-1].kind == "replace"
    assert values(reopen().read()) == [("a", 5), ("b", 2)]


def test_replace_deletes_no_files_and_retains_latest_tag_per_writer(reopen, pairs):
    first_commit, second_commit = (
        reopen().append(pairs(("a", n)), f"writer.{n}") for n in (1, 2)
    )
    snapshot_df = reopen().read()
    reopen().replace(pairs(("z", 9)))
    assert values(reopen().read()) == [("z", 9)]
    assert snapshot_df.count() == 2
    assert reopen().unused_paths() == [first_commit.path]
    assert reopen().find("writer.2") == second_commit


def test_ndjson_preserves_nulls_and_chinese_text(spark, tmp_path):
    df = spark.createDataFrame(
        [('壽星 "🎂"\n', None, timestamp_at())], "text string, gap int, at timestamp"
    )
    ndjson.write_ndjson(df, str(tmp_path / "out"))
    output = "".join(
        part.read_text("utf-8") for part in (tmp_path / "out").glob("part-*")
    )
    assert "壽星" in output and "🎂" in output
    assert json.loads(output) == {
        "text": '壽星 "🎂"\n',
        "gap": None,
        "at": timestamp_at().isoformat(),
    }
    with pytest.raises(Exception, match="already exists"):
        ndjson.write_ndjson(df, str(tmp_path / "out"))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    folder = tmp_path / "in box+100%"
    (folder / "sub").mkdir(parents=True)
    contents = {
        "a [1]+台.ndjson": [f"line {n}" * (n % 3) for n in range(200)],
        "sub/b": ["x"],
    }
    for name, lines in contents.items():
        (folder / name).write_text("\n".join(lines) + "\n", "utf-8")

    assert values(ndjson.read_numbered_lines(spark, str(folder))) == [
        (name, line_no, line)
        for name in contents
        for line_no, line in enumerate(contents[name], 1)
    ]
    assert values(ndjson.list_files(spark, str(folder)), "file_name") == list(contents)
    assert (
        ndjson.read_ndjson(spark, str(folder), only=["a [1]+台.ndjson"]).count() == 200
    )


def test_line_numbering_avoids_shuffling_lines_and_materializing_gzip_files(
    spark, tmp_path, configure, as_on_a_cluster
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    names = [
        f"{n:04d}.json.gz" for n in range(3 * spark.sparkContext.defaultParallelism)
    ]
    names, lines = [*names, "c.json"], [f"壽星 {n}" * (n % 3) for n in range(50)]
    content = "".join(f"{line}\n" for line in lines).encode()
    for name in names:
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    # Test files larger than the split size first, then multiple files per task.
    configure({"spark.sql.files.openCostInBytes": "0"})
    for split_size in ("100", "1m"):
        configure({"spark.sql.files.maxPartitionBytes": split_size})
        numbered_df = ndjson.read_numbered_lines(spark, str(tmp_path))
        assert values(numbered_df) == [
            (name, *line) for name in names for line in enumerate(lines, 1)
        ]
    assert "SortMergeJoin" not in get_executed_plan(numbered_df)
    materialized_paths = [
        path for path in numbered_df.inputFiles() if path.endswith(".parquet")
    ]
    assert set(values(spark.read.parquet(*materialized_paths), "file_name")) == {
        "c.json"
    }


def test_default_settings_match_supplied_tables(spark, tmp_path):
    supplied = Dataset(spark, data_folder("sf0.001"))
    defaults = Dataset(spark, str(tmp_path))
    assert defaults.cities == supplied.cities
    assert defaults.templates == supplied.templates
    assert defaults.vocabulary.names() == supplied.vocabulary.names()


def test_taxonomy_loads_from_json_files(spark, tmp_path):
    (tmp_path / "taxonomy").mkdir()
    document = {"offer_categories": [{"key": "treat", "examples": ["招待"]}]}
    (tmp_path / "taxonomy" / "offers.json").write_text(json.dumps(document, indent=2))
    entries_df = load_taxonomy(Dataset(spark, str(tmp_path)).taxonomy_files)
    assert values(entries_df, "file_name", "group_key", "entry") == [
        ("offers.json", "treat", "招待")
    ]


def test_oversized_settings_table_is_rejected(spark):
    with pytest.raises(ValueError, match="rows"):
        dataset.collect_setting_rows(spark.range(dataset.MAX_SETTING_ROWS + 1))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///c/"}
    )
    assert allocate_scratch_folder(configured_session).startswith(
        "hdfs:///c/perkmill-app/"
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = materialize(spark.range(3)).inputFiles()[0]
    assert not files.exists(spark, scoped_path)
    assert outer_df.count() == 3


def test_append_only_table_is_readable_as_plain_parquet(spark, reopen, pairs):
    table = reopen()
    table.append(pairs(("a", 1)))
    table.append(pairs(("b", 2)))
    assert values(spark.read.parquet(table.path), "key") == ["a", "b"]


def test_append_with_long_commit_history_accesses_few_log_files(
    reopen, pairs, monkeypatch
):
    table, num_commits = reopen(), 10_000
    table.append(pairs(("a", 1)), "writer.1")
    log_entry = json.loads(Path(table.path, "_log/1").read_text())
    for version in range(2, num_commits + 1):
        log_entry |= {
            "commit": [version, "append", "", [0]],
            "live": {"0": [[1, version, "append"]]},
        }
        Path(table.path, f"_log/{version}").write_text(json.dumps(log_entry))

    path_calls = []
    original_path = files.MetadataLog._path
    monkeypatch.setattr(
        files.MetadataLog,
        "_path",
        lambda *args: path_calls.append(args) or original_path(*args),
    )
    monkeypatch.delattr(files, "child_names")
    assert reopen().append(pairs(("b", 2))).number == num_commits + 1
    assert len(path_calls) < 40
    assert Path(table.path, f"_log/{num_commits + 1}").stat().st_size < 200
    assert reopen().find("writer.1").number == 1


def test_concurrent_write_is_detected(reopen, pairs):
    table = reopen()
    original_write_files = reopen().write_files

    def write_with_concurrent_commit(df, folder: str) -> None:
        original_write_files(df, folder)
        reopen().append(pairs(("b", 2)))

    table.write_files = write_with_concurrent_commit
    with pytest.raises(OSError, match="another job"):
        table.append(pairs(("a", 1)))
    assert values(reopen().read()) == [("b", 2)]


def test_partitions_are_read_and_compacted_independently(reopen, pairs):
    table = reopen(part="length(key) - 2")
    table.append(pairs(("a", 1), ("bb", 2), ("ccc", 3)))
    table.update(pairs(("bb", 4)), withdraw=pairs(("a", 0)))
    assert table.compact([-1, 0]).parts == [0]
    assert values(table.read([0, 7])) == [("bb", 4)]
    assert values(table.read()) == [("bb", 4), ("ccc", 3)]
    with pytest.raises(ValueError, match="cut into parts"):
        reopen().read()
