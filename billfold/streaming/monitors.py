"""Streaming pipeline monitors for ingestion volume, failure rates and stalled documents."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from billfold.functions.files import has_bytes, top_folder
from billfold.operators.replies import is_usable
from billfold.sources.versioned import VersionedTable
from billfold.streaming.events import (
    fixed_duration,
    follows_within,
    format_interval,
    deduplicate_events,
)
from billfold.streaming.sinks import AppendTable

# A file modified more than this long before its notice was restored or copied rather than newly created.
BACKDATED_THRESHOLD = datetime.timedelta(hours=24)


def compute_hourly_intake(
    notices: DataFrame, lateness: datetime.timedelta
) -> DataFrame:
    """Count notices, bytes, empty files and backdated files per UTC hour and top-level folder."""
    events = notices.select(
        "notice_id",
        "noticed_at",
        "length",
        top_folder(col("path")).alias("folder"),
        (~has_bytes(col("content"))).alias("is_empty"),
        (
            col("modification_time") + fixed_duration(BACKDATED_THRESHOLD)
            < col("noticed_at")
        ).alias("is_backdated"),
    )
    counts = (
        deduplicate_events(events, "notice_id", "noticed_at", lateness)
        .groupBy(window("noticed_at", "1 hour"), "folder")
        .agg(
            count("*").alias("notices"),
            F.sum("length").alias("bytes"),
            count_if("is_empty").alias("without_content"),
            count_if("is_backdated").alias("backdated"),
        )
    )
    return _with_window_start(counts)


def compute_failure_rates(
    first_replies: DataFrame,
    retries: DataFrame,
    lateness: datetime.timedelta,
    width: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Compute the fraction of unusable replies per endpoint over sliding windows."""
    columns = [
        "endpoint",
        "replied_at",
        (~is_usable()).alias("failed"),
        col("info.error_message").isNotNull().alias("has_error"),
    ]
    first_attempts = first_replies.select(*columns).withWatermark(
        "replied_at", format_interval(lateness)
    )
    retry_attempts = deduplicate_events(
        retries.select("request_id", *columns), "request_id", "replied_at", lateness
    )
    counts = (
        first_attempts.union(retry_attempts.drop("request_id"))
        .groupBy("endpoint", window("replied_at", width, slide))
        .agg(
            count("*").alias("replies"),
            count_if("failed").alias("failures"),
            count_if(col("failed") & col("has_error")).alias("service_errors"),
        )
    )
    return _with_window_start(counts).withColumn(
        "failure_rate", col("failures") / col("replies")
    )


class StallMonitor:
    """Appends one alert for each parsed document that gets no extraction reply within ``max_wait``.

    An alert fires only once both streams have advanced ``lateness`` past the deadline, so neither a late reply nor
    one stream running ahead causes a false positive. The document is then evicted from state. Spark checkpoints
    only the slower stream's watermark, so after a restart alerts resume once both streams have received new data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: datetime.timedelta,
        lateness: datetime.timedelta,
    ):
        self.patience = max_wait
        self.lateness = lateness
        self.alerts = AppendTable(spark, f"{folder}/alerts")
        self._open_alerts = VersionedTable(spark, f"{folder}/open_alerts")

    def watch(
        self, layouts: DataFrame, extractions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Run the alerting query over the layout and extraction reply streams."""
        return self.alerts.append(
            self._unanswered(layouts, extractions), every, emits_on_timeout=True
        )

    def settle(self, layouts: DataFrame, extractions: DataFrame) -> DataFrame:
        """Return emitted alerts plus those still waiting on the watermark, treating both input tables as complete.

        Pending alerts are stored separately and recomputed on each call. The watermark is not advanced, so rows
        that arrive later are still processed, as they would be in a fresh run.
        """
        emitted_alerts = self.alerts.read()
        latest_micros = emitted_alerts.agg(F.max(unix_micros("parsed_at"))).first()[0]
        is_pending = (
            lit(True)
            if latest_micros is None
            else col("replied_at") > timestamp_micros(lit(latest_micros))
        )
        pending_alerts = self._unanswered(
            layouts.filter(is_pending), extractions.filter(is_pending)
        )
        return emitted_alerts.union(self._open_alerts.replace(pending_alerts).read())

    def _unanswered(self, layouts: DataFrame, extractions: DataFrame) -> DataFrame:
        parsed = self._feed(layouts, "content_hash", "parsed_at")
        extracted = self._feed(extractions, "answered_hash", "answered_at")
        deadline = col("parsed_at") + fixed_duration(self.patience)
        same_content = col("content_hash") == col("answered_hash")
        within_deadline = follows_within(
            col("answered_at"), col("parsed_at"), self.patience
        )
        stalled = parsed.join(extracted, same_content & within_deadline, "left").filter(
            col("answered_hash").isNull()
        )
        return stalled.select("content_hash", "parsed_at", deadline.alias("deadline"))

    def _feed(self, replies: DataFrame, key_col: str, event_time_col: str) -> DataFrame:
        events = replies.select("content_hash", "replied_at").toDF(
            key_col, event_time_col
        )
        return events.withWatermark(event_time_col, format_interval(self.lateness))


def _with_window_start(counts: DataFrame) -> DataFrame:
    return counts.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )
