"""A manifest of the files ingested from a folder, with one row per path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from billfold.operators.ingest import build_file_manifest
from billfold.session import working_tables
from billfold.sources.folders import list_folder, watch_folder
from billfold.sources.notices import fetch_files
from billfold.streaming.inbox import Inbox
from billfold.streaming.listing import FolderListing
from billfold.streaming.sinks import AppendTable


class FolderManifest:
    """Records each file's path, modification time, size and hash when first read, and the ``run_no`` that read it."""

    _ENTRY = (
        "path string, modification_time timestamp, length bigint, content_hash string"
    )

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.table = AppendTable(spark, f"{output}/files")
        self._listing = FolderListing(spark, f"{output}/listing")
        self._filled_later = Inbox(spark, f"{output}/filled_later", self._ENTRY, "path")

    def update(self, folder: str, run_no: int, subfolder: str = "") -> None:
        """Append the files that no earlier run has read, regardless of their modification times.

        The executors list the folder, and the stream reads the paths that are new to the saved listing. It never
        retries a path, even if the file was missing or empty when processed. Skipped files are found by an
        anti-join against the manifest, fetched by the executors, and backfilled into the stream through an ``Inbox``.
        """
        files = watch_folder(self.spark, folder, subfolder, self._listing.folder)
        manifest_df = (
            build_file_manifest(files)
            .union(self._filled_later.stream())
            .withColumn("run_no", lit(run_no))
        )
        with working_tables(self.spark, "manifest") as materialize:
            unread_entries = materialize(
                self._unread(list_folder(self.spark, folder, subfolder, materialize))
            )
            self._listing.add(unread_entries)
            self.table.append(manifest_df)
            skipped_entries = materialize(self._unread(unread_entries))
            if not skipped_entries.isEmpty():
                self._filled_later.deliver(
                    build_file_manifest(fetch_files(skipped_entries, folder))
                )
                self.table.append(manifest_df)

    def read(self) -> DataFrame:
        """Return the manifest entries from all completed runs."""
        return self.table.read()

    def _unread(self, entries: DataFrame) -> DataFrame:
        return (
            entries.join(self.read().select("path"), "path", "left_anti")
            if self.table.exists()
            else entries
        )
