"""Tests for distributed folder listing and the streams that consume it, using synthetic files."""

import os
import time

import pyarrow as pa
import pytest
from pyarrow import fs

from billfold.plans.settings import FlowSettings, run_from_folder
from billfold.sources import files
from billfold.sources.folders import list_folder
from billfold.streaming.listing import FolderListing
from billfold.streaming.manifest import FolderManifest
from tests.helpers import collect_by_key, write_files


@pytest.fixture
def settings(tmp_path):
    return FlowSettings(
        root=f"{tmp_path}/in",
        catalog="c",
        schema="s",
        output=f"{tmp_path}/out",
        extractor="labels",
    )


def get_totals_by_path(flow):
    return collect_by_key(
        flow.table("info_parse").read().select("path", "total"), "path"
    )


def count_cached_source_paths(folder):
    """Count the paths in the file source's checkpoint log, all of which Spark keeps in memory."""
    logs = [log for log in folder.glob("_checkpoint/sources/*/*") if log.name.isdigit()]
    return sum(log.read_text().count('"path"') for log in logs)


def test_flow_keeps_input_paths_out_of_file_source_log(spark, settings, tmp_path):
    write_files(
        settings.volume_folder,
        {f"{number % 3}/{number}": b"Total: %d" % number for number in range(60)},
    )
    assert get_totals_by_path(run_from_folder(spark, settings)) == {
        f"{number % 3}/{number}": (number,) for number in range(60)
    }
    assert count_cached_source_paths(tmp_path / "out/file_ingest") == 1


def test_running_flow_ingests_new_files(spark, settings):
    write_files(settings.volume_folder, {"first": b"Total: 1"})
    existing_query_ids = {query.id for query in spark.streams.active}
    try:
        ingest_table = run_from_folder(spark, settings, every="1 second").table(
            "file_ingest"
        )
        write_files(settings.volume_folder, {"a/.later": b"Total: 2"})
        os.rename(
            f"{settings.volume_folder}/a/.later", f"{settings.volume_folder}/a/later"
        )
        deadline = time.monotonic() + 180
        while ingest_table.read().count() < 2 and time.monotonic() < deadline:
            time.sleep(0.5)
        assert set(collect_by_key(ingest_table.read().select("path"), "path")) == {
            "first",
            "a/later",
        }
    finally:
        for query in spark.streams.active:
            if query.id not in existing_query_ids:
                query.stop()


def test_flow_started_on_file_source_does_not_reprocess_paths(spark, settings):
    write_files(settings.volume_folder, {"first": b"Total: 1"})
    settings.flow(spark).run(settings.watch(spark), through="file_ingest")
    write_files(settings.volume_folder, {"first": b"Total: 2", "second": b"Total: 3"})
    assert get_totals_by_path(run_from_folder(spark, settings)) == {
        "first": (1,),
        "second": (3,),
    }


def test_manifest_keeps_input_paths_out_of_file_source_log(spark, tmp_path):
    manifest = FolderManifest(spark, f"{tmp_path}/out")
    expected = {}
    for run_no in (1, 2):
        new_files = {f"{run_no}/{number}": b"1" for number in range(30)}
        write_files(tmp_path / "in", new_files)
        manifest.update(f"{tmp_path}/in", run_no)
        expected |= dict.fromkeys(new_files, (run_no,))
    assert collect_by_key(manifest.read().select("path", "run_no"), "path") == expected
    assert count_cached_source_paths(tmp_path / "out/files") == 2


def test_manifest_retries_listed_file_that_was_empty_at_read_time(spark, tmp_path):
    folder = f"{tmp_path}/in"
    manifest = FolderManifest(spark, f"{tmp_path}/out")
    write_files(folder, {"rewritten": b"1"})
    FolderListing(spark, f"{tmp_path}/out/listing").update(folder)
    for run_no, content in ((1, b""), (2, b"12")):
        write_files(folder, {"rewritten": content})
        manifest.update(folder, run_no)
    assert collect_by_key(
        manifest.read().select("path", "run_no", "length"), "path"
    ) == {"rewritten": (2, 2)}


def test_large_folder_is_fully_listed_across_partitions(spark, tmp_path):
    visible_files = {f"crowd/{number}": b"1" for number in range(2500)} | {
        "crowd/a/b/c/deep": b"12",
        "other/é": b"123",
    }
    write_files(
        tmp_path,
        visible_files
        | {"crowd/empty": b"", "crowd/_a/b": b"1", "other/big._COPYING_": b"1"},
    )
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")
    listing_df = list_folder(spark, str(tmp_path))
    assert collect_by_key(listing_df.select("path", "length"), "path") == {
        path: (len(data),) for path, data in visible_files.items()
    }
    assert max(listing_df.rdd.glom().map(len).collect()) < 0.6 * len(visible_files)
    with pytest.raises(FileNotFoundError):
        list_folder(spark, str(tmp_path), "missing")


def test_relisting_unchanged_folder_writes_nothing(spark, tmp_path):
    write_files(tmp_path / "in", {"a/b": b"1", "outside": b"1"})
    listing = FolderListing(spark, f"{tmp_path}/listing")
    listing.update(f"{tmp_path}/in", "a")
    part_files = set(os.listdir(listing.folder))
    listing.update(f"{tmp_path}/in", "a")
    assert set(os.listdir(listing.folder)) == part_files
    assert set(collect_by_key(spark.read.parquet(listing.folder), "path")) == {"a/b"}


def test_object_store_listing_matches_local_listing(tmp_path):
    write_files(tmp_path, {"top": b"1", "a/b/c d": b"12", "a/_b/c": b"1", ".d": b"1"})
    local_entries = sorted(
        files._traverse_paths(
            lambda path: files._list_local_entries(str(tmp_path), path), [""]
        )
    )
    store_entries = sorted(
        files._traverse_paths(
            lambda path: files._list_object_store_entries(
                fs.LocalFileSystem(), str(tmp_path), path
            ),
            [""],
        )
    )
    assert store_entries == local_entries and [
        (path, length) for path, _, length in store_entries
    ] == [("a/b/c d", 2), ("top", 1)]


def test_large_files_are_split_into_separate_batches():
    entries = pa.record_batch({"length": [1 << 30, 1 << 30, *[1] * 70]})
    assert [batch.num_rows for batch in files._split_by_memory_limit(entries)] == [
        1,
        1,
        64,
        6,
    ]
