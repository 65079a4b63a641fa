"""Track the paths discovered in a watched folder in a table instead of in driver memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from billfold.session import new_work_folder, working_tables
from billfold.sources.files import ENTRY_SCHEMA
from billfold.sources.folders import ENTRIES_PER_PARTITION, list_folder
from billfold.sources.storage import Location, escape_glob
from billfold.streaming.sinks import for_each_batch


class FolderListing:
    """A Parquet table with one entry per discovered path, used by ``watch_folder`` as its streaming source."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def exists(self) -> bool:
        """Return whether the listing table has been created."""
        return Location(self.spark, self.folder).exists()

    def add(self, entries: DataFrame) -> None:
        """Append entries with new paths. If there are none, skip the write to avoid triggering a micro-batch."""
        Location(self.spark, self.folder).create_folder()
        existing_entries = self.spark.read.schema(ENTRY_SCHEMA).parquet(
            escape_glob(self.folder)
        )
        with working_tables(self.spark, "new-paths") as materialize:
            new_entries = materialize(
                entries.join(existing_entries.select("path"), "path", "left_anti")
            )
            if not new_entries.isEmpty():
                new_entries.hint("rebalance").write.option(
                    "maxRecordsPerFile", ENTRIES_PER_PARTITION
                ).parquet(self.folder, mode="append")

    def update(self, source_folder: str, subfolder: str = "") -> None:
        """List a folder and append newly discovered files, regardless of their modification times."""
        with working_tables(self.spark, "listing") as materialize:
            self.add(list_folder(self.spark, source_folder, subfolder, materialize))

    def keep_updated(
        self, source_folder: str, subfolder: str, interval: str
    ) -> StreamingQuery:
        """Refresh at an interval such as '1 minute', as a streaming query that is awaited or stopped like any other."""
        rate_df = self.spark.readStream.format("rate").load()
        checkpoint = new_work_folder(self.spark, "clock")
        return for_each_batch(
            rate_df,
            lambda _df, _id: self.update(source_folder, subfolder),
            checkpoint,
            interval,
        )
