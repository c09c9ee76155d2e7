"""Test table storage: atomic commits, compaction, upserts and file cleanup."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom import files
from orderloom.plans.etl.housekeeping import list_unused_folders
from orderloom.plans.etl.serving import backfill_order_data
from orderloom.sinks import tables as table_module
from orderloom.sinks import upsert
from orderloom.sinks.tables import TableSet, Writes
from tests.compare import assert_rows


@pytest.fixture
def tables(spark, tmp_path) -> TableSet:
    return TableSet(spark, str(tmp_path / "set"))


def make_numbers_df(spark, *values):
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias("n")
    )


def test_failed_commit_leaves_all_tables_unchanged(spark, tables):
    tables.commit(
        Writes(replace={"a": make_numbers_df(spark, 1), "b": make_numbers_df(spark, 1)})
    )
    failing_df = make_numbers_df(spark, 0).select((1 / F.col("n")).alias("n"))
    with pytest.raises(PySparkException):
        tables.commit(Writes(replace={"a": make_numbers_df(spark, 2), "b": failing_df}))
    assert_rows(tables.read("a"), [(1,)])
    assert_rows(tables.read("b"), [(1,)])


def test_reader_snapshot_is_isolated_from_overwrite(spark, tables):
    before_df = tables.store("a", make_numbers_df(spark, 1))
    after_df = tables.store("a", before_df.union(make_numbers_df(spark, 2)))
    assert_rows(before_df, [(1,)])
    assert_rows(after_df, [(1,), (2,)])


def test_concurrent_commit_on_stale_snapshot_fails(spark, tables):
    base_snapshot = tables.snapshot()
    tables.commit(Writes(append={"a": make_numbers_df(spark, 1)}), on=base_snapshot)
    with pytest.raises(FileExistsError):
        tables.commit(Writes(append={"a": make_numbers_df(spark, 2)}), on=base_snapshot)
    assert_rows(tables.read("a"), [(1,)])


def test_append_rejects_schema_mismatch(spark, tables):
    tables.store("a", make_numbers_df(spark, 1))
    with pytest.raises(ValueError, match="do not fit"):
        tables.commit(Writes(append={"a": make_numbers_df(spark, "one")}))


def test_many_small_appends_are_compacted(spark, tables, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_SMALL_FOLDERS", 3)
    for number in range(8):
        snapshot = tables.commit(Writes(append={"a": make_numbers_df(spark, number)}))
        assert len(snapshot.folders("a")) <= 3
    assert_rows(tables.read("a"), [(number,) for number in range(8)])


def test_cleanup_deletes_only_superseded_folders_from_current_run(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(table_module, "GRACE_SECONDS", 0)
    previous_folders = tables.commit(
        Writes(replace={"a": make_numbers_df(spark, 1)})
    ).folders("a")
    current_run = TableSet(spark, tables.root)
    current_run.store("a", make_numbers_df(spark, 2))
    current_run.store("a", make_numbers_df(spark, 3))
    remaining_folders = {folder.name for folder in Path(tables.root, "a").iterdir()}
    assert remaining_folders == {
        *previous_folders,
        *current_run.snapshot().folders("a"),
    }


def test_superseded_load_is_listed_as_unused_but_not_deleted(spark, deploy):
    config = deploy(shop_orders=[("a",)])
    backfill_order_data(spark, config)
    assert list_unused_folders(spark, config).count() == 0
    root = Path(config.warehouse, "serving")
    first_load_folders = {*root.glob("order_data/*"), *root.glob("repeated_lines/*")}
    backfill_order_data(spark, config)
    unused = list_unused_folders(spark, config).collect()
    assert (
        len(unused) == 2
        and {Path(folder.path) for folder in unused} == first_load_folders
    )
    assert all(folder.bytes > 0 and Path(folder.path).exists() for folder in unused)


@pytest.mark.parametrize("bucket_bytes", [300, 1 << 20])
def test_upsert_keeps_latest_version_regardless_of_bucket_count(
    spark, tables, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(upsert, "BUCKET_BYTES", bucket_bytes)
    keyed_table = upsert.KeyedTable("t", keys=["key"], version=["version"])
    seed_rows = [("a", None), ("b", 5), (None, 1)]
    for rows in (seed_rows, [("a", 1), ("b", 4)], [(None, 2)], [], [("c", 0)] * 2):
        changes_df = spark.createDataFrame(rows, "key string, version int")
        tables.commit(keyed_table.upsert(tables.snapshot(), changes_df))
    assert_rows(tables.read("t"), [("a", 1), ("b", 5), ("c", 0), (None, 2)])


def test_small_upsert_rewrites_few_buckets_of_large_table(spark, tables, monkeypatch):
    monkeypatch.setattr(upsert, "BUCKET_BYTES", 8000)
    keyed_table = upsert.KeyedTable("t", keys=["key"], version=["version"])
    key = F.nullif("id", F.lit(0)).alias("key")
    seed_df = tables.store(
        "t", spark.range(20_000).select(key, F.lit(1).alias("version"))
    )
    before = tables.commit(keyed_table.upsert(tables.snapshot(), seed_df))
    changes_df = spark.createDataFrame(
        [(None, 3), (1, 0), (2, 2), (-1, 4)], "key long, version int"
    )
    after = tables.commit(keyed_table.upsert(before, changes_df))
    assert after.read("t").count() == 20_001
    assert_rows(after.read("t").filter("version != 1"), [(None, 3), (2, 2), (-1, 4)])
    assert len(after.folders("t").keys() & before.folders("t").keys()) >= 12


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert files.create_scratch_folder(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.create_scratch_folder(spark)
