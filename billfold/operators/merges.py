"""Tables maintained incrementally by upserting batches.

Every merge writes only the affected rows and is idempotent, so retries and accidental reruns are safe. The target
table is first filtered to the keys in the batch, so a small batch scans it but does not shuffle it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from billfold.functions.binding import struct_of
from billfold.operators.groups import first_per_key, join_salted_lookup, last_per_key
from billfold.operators.ingest import (
    get_earliest_files,
    readable_files,
    with_content_hash,
)
from billfold.operators.invoices import key_fields, typed_replies
from billfold.operators.labels import (
    LABEL_TYPE,
    corrected_fields,
    pivot_labels_by_document,
)
from billfold.operators.replies import as_attempts, is_usable
from billfold.session import cut_lineage
from billfold.sources.versioned import VersionedTable

NOTICE_ORDER = ("noticed_at", "notice_id")


class ContentCatalog:
    """Catalog with one row per content hash, holding its first-seen location and its number of distinct paths."""

    _PLACE = ("content_hash", "path", "modification_time")

    def __init__(self, spark: SparkSession, base_path: str):
        self.contents = VersionedTable(spark, f"{base_path}/contents", ["content_hash"])
        self.places = VersionedTable(
            spark, f"{base_path}/places", ["content_hash", "path"]
        )

    def load(self, files: DataFrame) -> None:
        """Initialize the catalog from a file listing, keeping the earliest file per content hash."""
        self.places.replace(readable_files(files).select(*self._PLACE))
        earliest_df = get_earliest_files(
            self.places.read(), count("*").alias("path_count")
        )
        self.contents.replace(
            earliest_df.select(
                *self._PLACE, lit("listing").alias("origin"), "path_count"
            )
        )

    def merge(self, arrivals: DataFrame) -> None:
        """Insert new content hashes from their first notification; update only ``path_count`` for existing ones."""
        notifications_df = readable_files(arrivals).select(*self._PLACE, *NOTICE_ORDER)
        locations_df = cut_lineage(
            first_per_key(notifications_df, self.places.keys, NOTICE_ORDER)
        )
        self.places.upsert(locations_df.select(*self._PLACE))

        batch_keys_df = locations_df.select("content_hash").distinct()
        existing_df = self.contents.rows_for(batch_keys_df).select(
            "content_hash",
            struct("path", "modification_time", "origin").alias("known"),
            col("path_count").alias("known_count"),
        )
        path_counts_df = _count_rows_per_content(
            self.places, batch_keys_df, "path_count"
        )
        arrival_location = struct(
            "path", "modification_time", lit("arrival").alias("origin")
        )
        changed_df = (
            first_per_key(locations_df, ["content_hash"], NOTICE_ORDER)
            .join(path_counts_df, "content_hash")
            .join(existing_df, "content_hash", "left")
            .filter(~col("path_count").eqNullSafe(col("known_count")))
            .withColumn("first_seen", coalesce("known", arrival_location))
        )
        self.contents.upsert(
            changed_df.select("content_hash", "first_seen.*", "path_count")
        )

    def read(self) -> DataFrame:
        """Return the current catalog."""
        return self.contents.read()


class CurrentFiles:
    """Latest file state per path, used to detect overwrites that a pipeline reading each path only once would miss."""

    _FILE = ("path", "modification_time", "length", "content_hash")

    def __init__(self, spark: SparkSession, table_path: str):
        self.table = VersionedTable(spark, table_path, ["path"])

    def load(self, files: DataFrame) -> None:
        """Initialize the table from a file listing."""
        self.table.replace(
            with_content_hash(files).select(
                *self._FILE,
                col("content_hash").alias("listed_hash"),
                lit("same").alias("status"),
                lit(None)
                .cast("struct<noticed_at: timestamp, notice_id: bigint>")
                .alias("notice"),
            )
        )

    def merge(self, arrivals: DataFrame) -> None:
        """Upsert the latest notification per path, unless the same or a newer one has already been applied."""
        notifications_df = with_content_hash(arrivals).select(
            *self._FILE, struct(*NOTICE_ORDER).alias("notice")
        )
        existing_df = self.table.rows_for(arrivals).select(
            "path", "listed_hash", "status", col("notice").alias("applied")
        )
        status = (
            when(coalesce("status", lit("new")) == "new", "new")
            .when(col("content_hash").eqNullSafe(col("listed_hash")), "same")
            .otherwise("changed")
        )
        self.table.upsert(
            last_per_key(notifications_df, ["path"], ["notice"])
            .join(existing_df, "path", "left")
            .filter(col("applied").isNull() | (col("notice") > col("applied")))
            .select(*self._FILE, "listed_hash", status.alias("status"), "notice")
        )

    def read(self) -> DataFrame:
        """Return the current files, with a ``status`` of 'new', 'changed' or 'same' relative to the initial listing."""
        return self.table.read().drop("notice")


class BestReplies:
    """Best extraction reply per content hash, ranked by usability and then by recency."""

    _RANK = ("usable", "replied_at", "request_id")

    def __init__(self, spark: SparkSession, base_path: str):
        self.best = VersionedTable(spark, f"{base_path}/best", ["content_hash"])
        self.calls = VersionedTable(
            spark, f"{base_path}/calls", ["content_hash", "call"]
        )

    def load(self, first_replies: DataFrame) -> None:
        """Initialize the tables from the first reply for each content hash."""
        self.calls.replace(
            first_replies.select("content_hash", lit("first").alias("call"))
        )
        self.best.replace(
            self._candidates(as_attempts(first_replies)).withColumn(
                "attempts", lit(1).cast("bigint")
            )
        )

    def merge(self, retries: DataFrame) -> None:
        """Merge replies from retries. A usable reply is never replaced by an unusable one."""
        calls_df = retries.select(
            "content_hash", col("request_id").cast("string").alias("call")
        )
        self.calls.upsert(calls_df.distinct())
        batch_keys_df = retries.select("content_hash").distinct()
        existing_df = self.best.rows_for(batch_keys_df).drop("attempts")
        best_df = last_per_key(
            existing_df.unionByName(self._candidates(retries)),
            ["content_hash"],
            self._RANK,
        )
        self.best.upsert(
            best_df.join(
                _count_rows_per_content(self.calls, batch_keys_df, "attempts"),
                "content_hash",
            )
        )

    def read(self) -> DataFrame:
        """Return the best reply and the number of ``attempts`` for each content hash."""
        return self.best.read()

    @staticmethod
    def _candidates(replies: DataFrame) -> DataFrame:
        usable = is_usable().alias("usable")
        return replies.select(
            "content_hash", "request_id", "endpoint", "replied_at", usable, "info.*"
        )


class CorrectedInvoices:
    """Key invoice fields for every reply, each overridden by its latest manual label."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.table = VersionedTable(spark, table_path, ["content_hash"])

    def load(self, replies: DataFrame) -> None:
        """Initialize the table from the extracted values. Unusable replies have null fields."""
        extracted_df = typed_replies(replies).select(
            "content_hash",
            struct_of(**key_fields()).alias("extracted"),
            struct_of(**dict.fromkeys(key_fields(), lit(None).cast(LABEL_TYPE))).alias(
                "labels"
            ),
        )
        self.table.replace(self._corrected(extracted_df))

    def merge(self, labels: DataFrame) -> None:
        """Apply labels to existing rows. A label with a null value clears its field; stale labels are ignored."""
        latest_labels_df = pivot_labels_by_document(labels).withColumnRenamed(
            "labels", "new"
        )
        merged_labels = struct_of(
            **{name: greatest(f"new.{name}", f"labels.{name}") for name in key_fields()}
        )
        labeled_df = (
            self.table.read()
            .select("content_hash", "extracted", "labels")
            .join(latest_labels_df, "content_hash")
        )
        self.table.upsert(
            self._corrected(labeled_df.withColumn("labels", merged_labels))
        )

    def read(self) -> DataFrame:
        """Return the corrected fields, with per-row counts of reviewed and corrected fields."""
        return self.table.read().drop("extracted", "labels")

    @staticmethod
    def _corrected(df: DataFrame) -> DataFrame:
        extracted = col("extracted")
        labels = col("labels")
        return df.select(
            "content_hash", *corrected_fields(extracted, labels), extracted, labels
        )


def _count_rows_per_content(
    table: VersionedTable, keys_df: DataFrame, count_column: str
) -> DataFrame:
    """Count rows per content hash in ``keys_df``, for a table keyed by ``content_hash`` and a second column."""
    matched_df = join_salted_lookup(
        table.read(), keys_df, ["content_hash"], spread_by=table.keys[-1]
    )
    return matched_df.groupBy("content_hash").agg(count("*").alias(count_column))
