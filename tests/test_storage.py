"""Tests for metadata, workspaces, output directories and log storage. Partial writes are simulated."""

from types import SimpleNamespace

import pytest

from snapledger import ChangeLog
from snapledger.errors import LedgerError, MissingDataError, UnsafeOutputError
from snapledger.jobs.maintenance import import_log
from snapledger.session import override_settings
from snapledger.sources.datasets import write_dataset, write_partitioned
from snapledger.sources.files import Location, MetadataFile
from snapledger.sources.swap_table import DoubleBufferedTable
from snapledger.sources.workspace import (
    Workspace,
    checkpoint_to_scratch,
    create_scratch_workspace,
    shared_folder,
)
from tests.support import row_multiset, jan, make_change_log, table


def test_truncated_metadata_falls_back_to_previous_version(spark, tmp_path):
    metadata = MetadataFile(Location(spark, tmp_path))
    metadata.update(a=1, b=1)
    metadata.update(b=2)
    (tmp_path / "_note-1.json").write_text('{"serial": 3, "b"')
    assert metadata.read() == {"serial": 2, "a": 1, "b": 2}
    metadata.update(a=3)
    assert metadata.read() == {"serial": 3, "a": 3, "b": 2}


def test_scratch_workspace_is_inside_shared_directory(spark):
    assert Location(spark, shared_folder(spark)).holds(
        create_scratch_workspace(spark, "test").folder
    )


def test_size_estimates_stay_bounded_across_checkpointed_joins(spark):
    df = spark.range(100)
    for _ in range(4):
        df = checkpoint_to_scratch(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(LedgerError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_workspace_refuses_to_remove_external_paths(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    workspace = Workspace(Location(spark, tmp_path), "work")
    for external_path in (
        str(tmp_path),
        workspace.path("../precious"),
        f"{workspace.folder}-sibling",
    ):
        with pytest.raises(UnsafeOutputError):
            workspace.remove(external_path)
    workspace.remove()
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_write_dataset_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    with pytest.raises(UnsafeOutputError):
        write_dataset(table(spark, ("a", "1")), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_write_partitioned_overwrites_all_partitions_and_keeps_leading_zeros(
    spark, tmp_path
):
    write_partitioned(table(spark, ("99", "earlier")), str(tmp_path), "k")
    rows = [("01", "a"), ("1", "b"), (None, "c")]
    with override_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert row_multiset(
            write_partitioned(table(spark, *rows), str(tmp_path), "k")
        ) == row_multiset(rows)


@pytest.mark.parametrize("bucket_keys", [(), ("k",)])
def test_double_buffered_table_reads_previous_version_until_publish(
    spark, tmp_path, bucket_keys
):
    table_dir = tmp_path / "it's 100% mine"
    buffered_table = DoubleBufferedTable(spark, str(table_dir), bucket_keys)
    for version in "123":
        buffered_table.replace(table(spark, ("a", version)), version)
    staged = buffered_table.stage(
        table(spark, ("a", "4")), "4", keep=buffered_table.find()
    )
    assert row_multiset(buffered_table.read()) == row_multiset([("a", "3")])
    buffered_table.publish(staged)
    assert row_multiset(buffered_table.read()) == row_multiset([("a", "4")])
    assert sorted(path.name for path in table_dir.iterdir() if path.is_dir()) == [
        "a",
        "b",
    ]
    assert spark.catalog.listTables() == []


def test_log_read_prunes_partitions_outside_date_range(spark, tmp_path):
    changes_df = make_change_log(
        spark, *((day, "INSERT", str(day), "1") for day in range(1, 6))
    )
    log = import_log(changes_df, str(tmp_path))
    partitions = {file.split("/")[-2] for file in log.read(jan(2), jan(3)).inputFiles()}
    assert partitions == {"day=2025-01-02", "day=2025-01-03"}
    assert dict(log.read(jan(8), jan(9)).dtypes) == dict(changes_df.dtypes)


def test_log_write_overwrites_requested_partitions_even_without_new_rows(
    spark, tmp_path
):
    initial_df = make_change_log(
        spark, *((day, "INSERT", "old", "1") for day in (1, 2, 3))
    )
    log = import_log(initial_df, str(tmp_path))
    log.write(
        make_change_log(spark, (3, "INSERT", "new", "1")), [jan(2), jan(3), jan(4)]
    )
    assert log.days() == [jan(1), jan(2), jan(3), jan(4)]
    assert row_multiset(log.read().select("day", "k")) == row_multiset(
        [(jan(1), "old"), (jan(3), "new")]
    )


def test_reading_missing_log_or_importing_over_existing_log_raises(spark, tmp_path):
    with pytest.raises(MissingDataError):
        ChangeLog(spark, str(tmp_path)).read()
    changes_df = make_change_log(spark, (1, "INSERT", "a", "1"))
    import_log(changes_df, str(tmp_path))
    with pytest.raises(UnsafeOutputError):
        import_log(changes_df, str(tmp_path))
