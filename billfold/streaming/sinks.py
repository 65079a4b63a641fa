"""Helpers for starting streaming queries, and the tables they write to."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from billfold.session import (
    overridden,
    small_file_settings,
    get_state_partition_count,
    use_default_settings,
)
from billfold.sources.names import CatalogName
from billfold.sources.storage import Location, escape_glob
from billfold.sources.versioned import VersionedTable

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"

# State such as the content deduplication keys outgrows the heap, so it is stored in RocksDB, and each micro-batch
# uploads only its changelog. Tracking the state row count would add a read to every write.
_STATE_SETTINGS = {
    _STATE_STORE_SETTING: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a mounted disk, the default checkpoint file manager spawns several shell processes per rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}

# A streaming query copies the session config on startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None = None,
    emits_on_timeout: bool = False,
) -> StreamingQuery:
    """Process all available input and block until done, or run at the trigger interval ``every``, e.g. '1 minute'.

    Set ``emits_on_timeout`` for queries that emit rows when the watermark advances, and therefore need
    no-data micro-batches. Other queries evict expired state when their next input arrives.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    required_settings = {_NO_DATA_BATCHES_SETTING: "true"} if emits_on_timeout else {}
    with use_default_settings(spark, small_file_settings(spark)):
        with _QUERY_START_LOCK, use_default_settings(
            spark, _preferred_settings(spark, checkpoint_dir)
        ), overridden(spark, required_settings):
            query = triggered_writer.option(
                "checkpointLocation", checkpoint_dir
            ).start()
        if not every:
            try:
                query.awaitTermination()
            finally:
                query.stop()
    return query


def for_each_batch(
    updates_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    every: str | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Call an idempotent ``batch_handler`` with the new or updated rows of each micro-batch and its batch ID."""
    writer = updates_df.writeStream.outputMode(mode).foreachBatch(batch_handler)
    return run_stream(updates_df.sparkSession, writer, checkpoint_dir, every)


def upsert_stream(
    updates_df: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table. Replaying a micro-batch rewrites the same totals."""
    return for_each_batch(
        updates_df,
        lambda batch_df, _: table.upsert(batch_df),
        f"{table.folder}/_checkpoint",
        every,
    )


class AppendTable:
    """An append-only Parquet table with one exactly-once streaming writer, also usable as a streaming source."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._properties = dict(properties or {})
        self._description = Location(spark, f"{folder}/_table.json")

    def append(
        self, df: DataFrame, every: str | None = None, emits_on_timeout: bool = False
    ) -> StreamingQuery:
        """Append a stream to the table, resuming from its checkpoint; see ``run_stream``."""
        if not self.exists():
            schema = StructType(
                [StructField(field.name, field.dataType) for field in df.schema]
            )
            self._description.create_json(
                {"schema": schema.jsonValue(), "properties": self._properties}
            )
        writer = df.writeStream.format("parquet").option("path", self.folder)
        return run_stream(
            self.spark, writer, f"{self.folder}/_checkpoint", every, emits_on_timeout
        )

    def exists(self) -> bool:
        """Return whether a streaming write to the table has ever been started."""
        return self._description.exists()

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return self.spark.read.schema(self._schema()).parquet(escape_glob(self.folder))

    def stream(self, **options: int) -> DataFrame:
        """Read the table as a stream. A micro-batch reads all new files, or the oldest if ``options`` set a limit."""
        return (
            self.spark.readStream.schema(self._schema())
            .options(**options)
            .parquet(escape_glob(self.folder))
        )

    def properties(self) -> dict[str, str]:
        """Return the table properties, such as the quality tier. They are immutable after the first write starts."""
        return (
            self._description.read_json()["properties"]
            if self.exists()
            else self._properties
        )

    def register(self, name: str) -> None:
        """Register the table and its properties in the session catalog."""
        CatalogName(self.spark, name, self.folder).define_table(
            self._schema(), self.properties()
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(self._description.read_json()["schema"])


def _preferred_settings(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    settings = {
        "spark.sql.shuffle.partitions": str(get_state_partition_count(spark)),
        _NO_DATA_BATCHES_SETTING: "false",
    }
    if spark.conf.get(_STATE_STORE_SETTING, None) in (
        None,
        _STATE_SETTINGS[_STATE_STORE_SETTING],
    ):
        settings |= _STATE_SETTINGS
    if Location(spark, checkpoint_dir).qualified().startswith("file:"):
        settings |= _MOUNTED_DISK_SETTINGS
    return settings
