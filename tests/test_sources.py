"""Folders of files, stored tables and the shared folder. The files are made up for the tests."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from billfold.operators.ingest import build_file_manifest
from billfold.session import (
    new_work_folder,
    overridden,
    get_shared_folder,
    use_default_settings,
)
from billfold.sources.folders import scan_folder
from billfold.sources.notices import NOTICE_SCHEMA, fetch_files
from billfold.sources.versioned import TableSet, VersionedTable
from billfold.streaming.manifest import FolderManifest
from tests.helpers import make_timestamp, collect_by_key, write_files, sha256_hex

INGESTED_FILES = {
    "top": b"1",
    "a/b/c/d e+f%20.txt": b"2",
    "a/[x]{y}*.pdf": b"2",
    "k=v/é#?.bin": b"\x00",
    "x:y/at 10:30": b"3",
}
SKIPPED_FILES = {
    "empty": b"",
    "_a": b"1",
    "a/.b": b"1",
    "_k=v/x": b"1",
    ".git/x": b"1",
    "_metadata": b"1",
}


def test_scan_reads_visible_files_and_preserves_paths(spark, tmp_path):
    folder = tmp_path / "_odd [name]"
    write_files(folder, INGESTED_FILES | SKIPPED_FILES)
    for path in INGESTED_FILES:
        os.utime(folder / path, (0, make_timestamp(milliseconds=900).timestamp()))
    expected = {
        path: (make_timestamp(), 1, sha256_hex(content))
        for path, content in INGESTED_FILES.items()
    }
    assert (
        collect_by_key(build_file_manifest(scan_folder(spark, f"{folder}/")), "path")
        == expected
    )
    assert set(collect_by_key(scan_folder(spark, str(folder), "a/b"), "path")) == {
        "a/b/c/d e+f%20.txt"
    }
    with pytest.raises(ValueError, match="inside"):
        scan_folder(spark, str(folder), "a/../..")


def test_scan_partition_count_does_not_grow_with_small_files(spark, tmp_path):
    def count_scan_partitions(num_files):
        write_files(tmp_path, {f"{i % 7}/{i}": b"1" for i in range(num_files)})
        scanned_df = scan_folder(spark, str(tmp_path))
        assert scanned_df.count() == num_files
        return scanned_df.rdd.getNumPartitions()

    with overridden(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        assert count_scan_partitions(300) == count_scan_partitions(3000)


def test_manifest_ingests_each_path_once_regardless_of_file_age(spark, tmp_path):
    folder = tmp_path / "in [1]"
    manifest = FolderManifest(spark, f"{tmp_path}/manifest")
    write_files(folder, INGESTED_FILES | SKIPPED_FILES)
    manifest.update(str(folder), 1)
    write_files(folder, {"top": b"overwritten", "empty": b"filled", "restored": b"old"})
    os.utime(folder / "restored", (0, 0))
    for run_no in (2, 3):
        manifest.update(str(folder), run_no)
    expected = {
        path: (1, sha256_hex(content)) for path, content in INGESTED_FILES.items()
    }
    expected |= {
        "empty": (2, sha256_hex(b"filled")),
        "restored": (2, sha256_hex(b"old")),
    }
    assert (
        collect_by_key(manifest.read().select("path", "run_no", "content_hash"), "path")
        == expected
    )


def test_fetch_files_matches_folder_scan(spark, tmp_path):
    folder = tmp_path / "in [1]"
    write_files(
        folder,
        INGESTED_FILES
        | SKIPPED_FILES
        | {"../outside": b"1", "a/rows.gz": b"not unpacked"},
    )
    notice_paths = [
        *INGESTED_FILES,
        *INGESTED_FILES,
        *SKIPPED_FILES,
        "../outside",
        "a/rows.gz",
        "a/gone",
    ]
    notices_df = spark.createDataFrame(
        [(path, make_timestamp(), 9 * (path != "empty")) for path in notice_paths],
        NOTICE_SCHEMA,
    )
    scanned_files = collect_by_key(
        scan_folder(spark, str(folder)).drop("modification_time"), "path"
    )
    assert (
        collect_by_key(
            fetch_files(notices_df, str(folder)).drop("modification_time"), "path"
        )
        == scanned_files
    )
    assert set(
        collect_by_key(fetch_files(notices_df, str(folder), "/a/b/"), "path")
    ) == {"a/b/c/d e+f%20.txt"}


def test_fetch_files_raises_on_unreadable_path(spark, tmp_path):
    (tmp_path / "not a file").mkdir()
    notices_df = spark.createDataFrame(
        [("not a file", make_timestamp(), 1)], NOTICE_SCHEMA
    )
    with pytest.raises(PySparkException, match="not a file"):
        fetch_files(notices_df, str(tmp_path)).collect()


def test_upserts_replace_by_key_and_compact(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t [1]", ["id"], compact_after=4)
    assert not table.exists()
    expected = {}
    for step in range(6):
        table.upsert(
            spark.range(step, step + 3).select(lit(step).alias("step"), "id"),
            note={"step": step},
        )
        expected |= dict.fromkeys(range(step, step + 3), (step,))
        assert collect_by_key(table.read(), "id") == expected
        assert table.read().columns == ["step", "id"] and table.note() == {"step": step}
    assert len(table.obsolete_folders()) == 5


def test_upserts_avoid_table_rewrite_and_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(100_000).withColumn("step", lit(0)))
    with monkeypatch.context() as patch:
        patch.delattr("billfold.sources.storage.Location.children")
        for step in range(1, 6):
            table.upsert(spark.range(step, step + 2).withColumn("step", lit(step)))
    assert not table.obsolete_folders()
    assert collect_by_key(table.read().filter("step > 0"), "id") == {
        1: (1,),
        2: (2,),
        3: (3,),
        4: (4,),
        5: (5,),
        6: (5,),
    }
    assert table.read().count() == 100_000


def test_triage_handles_empty_outputs_and_null_condition(spark, tmp_path):
    tables = TableSet(spark, f"{tmp_path}/t [1]")
    for num_rows, is_valid, expected_counts in (
        (3, True, (3, 0)),
        (3, None, (0, 3)),
        (0, True, (0, 0)),
    ):
        tables.triage(spark.range(num_rows), lit(is_valid).cast("boolean"))
        assert (
            tables.read("accepted").count(),
            tables.read("quarantine").count(),
        ) == expected_counts


def test_table_set_replace_is_atomic(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path)).replace(
        first=spark.range(1), second=spark.range(2)
    )
    with pytest.raises(PySparkException):
        tables.replace(
            first=spark.range(9),
            second=spark.range(1).select(raise_error("lost").cast("long")),
        )
    assert (tables.read("first").count(), tables.read("second").count()) == (1, 2)


def test_failed_write_does_not_affect_table_or_existing_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path)).replace(spark.range(3))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(50).select(
                when(col("id") == 49, raise_error("lost")).otherwise(1).alias("id")
            )
        )
    assert table.read().count() == 3
    assert table.replace(table.read().filter("id > 5")).read().count() == 0
    assert snapshot_df.count() == 3


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    folders = {new_work_folder(spark, "job") for _ in range(2)}
    assert len(folders) == 2 and all(
        folder.startswith(spark.conf.get("spark.checkpoint.dir")) for folder in folders
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.noDataMicroBatches.enabled"
    with use_default_settings(spark, {configured_key: "3", unset_key: "false"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "false",
        )
    assert spark.conf.get(unset_key) == "true"
