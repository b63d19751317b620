"""Test failed, retried and concurrent writes to stored tables, and scratch space management."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from parcelproof.session import session_conf
from parcelproof.sources import tables
from parcelproof.sources.folders import (
    materialize,
    materialized,
    create_scratch_folder,
    scratch_scope,
)
from parcelproof.sources.tables import Layout, Step, StoredTable
from tests.support.work import work_done

KEYED_LAYOUT = Layout(key=["id"], partition_by=["state"], bloom_filters=["id"])


@pytest.fixture
def rows(spark):
    return lambda start, end, state="old": spark.range(start, end, 1, 2).selectExpr(
        f"'{state}' AS state", "id"
    )


def read_sorted_rows(table, version=None) -> list:
    return sorted((row.id, row.state) for row in table.read(version).collect())


def test_replace_keeps_previous_versions_readable(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, KEYED_LAYOUT)
    table.replace(rows(0, 2))
    (original_folder,) = table.folders()
    table.replace(rows(0, 0))
    assert read_sorted_rows(table) == [] and table.read().columns == ["state", "id"]
    assert read_sorted_rows(table, 1) == [(0, "old"), (1, "old")]
    assert (
        table.superseded_folders() == [original_folder]
        and Path(original_folder).exists()
    )


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    failing_df = rows(0, 9, "new").filter("IF(id = 8, raise_error('lost'), true)")
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(0, 1))
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert read_sorted_rows(table) == [(0, "old")]


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    concurrent_writer = StoredTable(spark, tmp_path)
    with pytest.raises(FileExistsError):
        table.replace(
            rows(0, 1),
            validate=lambda _: concurrent_writer.replace(rows(0, 1, "rival")),
        )
    assert read_sorted_rows(table) == [(0, "rival")]


def test_append_is_idempotent_per_step(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    for batch_id in (0, 0, 1, 1, 0):
        table.append(rows(batch_id, batch_id + 1), Step("feed", batch_id))
    assert read_sorted_rows(table) == [(0, "old"), (1, "old")]


def test_merge_upserts_deletes_and_triggers_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SUBFOLDERS", 2)
    table = StoredTable(spark, tmp_path, KEYED_LAYOUT)
    table.merge(rows(0, 3))
    table.merge(rows(2, 4, "new"), covering=spark.range(1, 4))
    assert read_sorted_rows(StoredTable(spark, tmp_path)) == [
        (0, "old"),
        (2, "new"),
        (3, "new"),
    ]
    table.merge(rows(1, 2, "back"), covering=spark.range(3, 4))
    assert read_sorted_rows(table) == [(0, "old"), (1, "back"), (2, "new")]
    with pytest.raises(ValueError, match="compact"):
        table.folders()
    table.merge(rows(0, 1, "last"))
    assert read_sorted_rows(table) == [(0, "last"), (1, "back"), (2, "new")]
    assert len(table.folders()) == 1


@pytest.mark.parametrize("layout", [Layout(key=["id"]), Layout(partition_by=["state"])])
def test_small_writes_are_compacted_without_rewriting_large_table(
    spark, tmp_path, rows, monkeypatch, layout
):
    monkeypatch.setattr(tables, "MAX_SUBFOLDERS", 2)
    table = StoredTable(spark, tmp_path, layout)
    table.replace(rows(0, 50_000))
    (base_folder,) = table.version().rows
    for i in range(1, 5):
        if layout.key:
            table.merge(rows(-i, 1 - i, "new"), covering=spark.range(i, i + 1))
        else:
            table.append(rows(-i, 1 - i, "new"))
    version = table.version()
    assert version.rows[0] == base_folder and len(version.rows + version.merges) <= 3
    counts = dict(table.read().groupBy("state").count().collect())
    assert counts == {"old": 49_996 if layout.key else 50_000, "new": 4}


def test_keyed_table_rejects_schema_mismatch_and_append(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, KEYED_LAYOUT)
    table.replace(rows(0, 1))
    with pytest.raises(ValueError, match="columns differ"):
        table.merge(spark.range(1))
    with pytest.raises(ValueError, match="by key"):
        table.append(rows(0, 1))


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path, rows):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path)}
    with session_conf(spark, allow_core_confs), session_conf(spark, checkpoint_conf):
        files = materialize(rows(0, 3)).inputFiles()
        with materialized(rows(0, 3)) as temp_df:
            assert temp_df.count() == 3 and len(list(tmp_path.iterdir())) == 2
    (remaining_dir,) = tmp_path.iterdir()
    assert files and all(str(remaining_dir) in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_scratch_scope_cleans_up_only_its_own_files_even_on_failure(spark, rows):
    def write_scratch_file() -> Path:
        return Path(materialize(rows(0, 3)).inputFiles()[0].removeprefix("file:"))

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        outer_file = write_scratch_file()
        with pytest.raises(TimeoutError), scratch_scope(spark):
            inner_file = write_scratch_file()
            raise TimeoutError
        second_outer_file = write_scratch_file()
        assert (
            outer_file.exists()
            and second_outer_file.exists()
            and not inner_file.exists()
        )
    assert not outer_file.exists() and not second_outer_file.exists()
    assert (
        unscoped_file.exists()
        and write_scratch_file().parents[2] == unscoped_file.parents[2]
    )


def test_read_after_merge_does_not_shuffle_unchanged_rows(
    spark, tmp_path, rows, as_if_large
):
    table = StoredTable(spark, tmp_path / "table", KEYED_LAYOUT)
    table.replace(rows(0, 5000))
    table.merge(rows(0, 1, "new"), covering=spark.range(2))
    with work_done(spark, tmp_path) as metrics:
        assert read_sorted_rows(table) == [
            (0, "new"),
            *((i, "old") for i in range(2, 5000)),
        ]
    assert metrics.rows_shuffled < 100
