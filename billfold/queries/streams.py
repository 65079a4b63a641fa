"""Long-running streaming jobs that run alongside the main pipeline.

The input tables hold unordered historical data, so ``lateness`` defaults to a watermark delay that drops no rows.
On a live feed, set it to the maximum expected delay to bound the size of each job's state.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, length

from billfold.operators.groups import first_per_key
from billfold.operators.replies import as_attempts, filter_usable_replies
from billfold.session import new_work_folder, get_state_partition_count
from billfold.sources.tables import read_tables, stream_table, stream_tables
from billfold.sources.versioned import VersionedTable
from billfold.streaming.arrivals import deduplicate_within_horizon, join_replies_within
from billfold.streaming.events import UNBOUNDED_LATENESS
from billfold.streaming.evolution import EvolvingTable
from billfold.streaming.monitors import (
    StallMonitor,
    compute_failure_rates,
    compute_hourly_intake,
)
from billfold.streaming.register import InvoiceRegister
from billfold.streaming.sinks import AppendTable, upsert_stream


def dedupe_bounded(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: timedelta = timedelta(days=30),
) -> DataFrame:
    """Deduplicate an unbounded file stream by content, retaining state only for ``horizon``."""
    table = AppendTable(spark, output or new_work_folder(spark, "recent-contents"))
    table.append(
        deduplicate_within_horizon(
            stream_table(spark, data_dir, "volume_arrivals"), horizon
        )
    )
    content_bytes = length("content").cast("bigint").alias("content_bytes")
    emitted = table.read().select("content_hash", "notice_id", "path", content_bytes)
    first_arrivals = first_per_key(
        emitted, ["content_hash"], ["notice_id"], count("*").alias("times_passed")
    )
    return first_arrivals.select(
        "content_hash", "times_passed", "notice_id", "path", "content_bytes"
    )


def stream_bounded_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patience: timedelta = timedelta(hours=24),
    lateness: timedelta = UNBOUNDED_LATENESS,
) -> DataFrame:
    """Join file arrivals with their layout replies within a time limit, to keep join state bounded."""
    arrivals, layouts = stream_tables(
        spark, data_dir, "volume_arrivals", "parser_replies"
    )
    # More salts reduce skew from hot content hashes but replicate every reply; the square root balances the two.
    num_salts = math.isqrt(2 * get_state_partition_count(spark))
    table = AppendTable(
        spark, output or new_work_folder(spark, "matches"), {"salts": str(num_salts)}
    )
    table.append(
        join_replies_within(
            arrivals, layouts, patience, lateness, int(table.properties()["salts"])
        )
    )
    return table.read()


def stream_stalled_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patience: timedelta = timedelta(hours=1),
    lateness: timedelta = UNBOUNDED_LATENESS,
) -> DataFrame:
    """Emit an alert for each parsed document whose extraction reply times out, treating the inputs as complete."""
    monitor = StallMonitor(
        spark, output or new_work_folder(spark, "stalled"), patience, lateness
    )
    monitor.watch(
        *stream_tables(spark, data_dir, "parser_replies", "extractor_replies")
    )
    return monitor.settle(
        *read_tables(spark, data_dir, "parser_replies", "extractor_replies")
    )


def stream_intake_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta = UNBOUNDED_LATENESS,
) -> DataFrame:
    """Aggregate the stream of file arrivals by hour and folder, and upsert the results into a table."""
    table = VersionedTable(
        spark, output or new_work_folder(spark, "intake"), ["window_start", "folder"]
    )
    upsert_stream(
        compute_hourly_intake(
            stream_table(spark, data_dir, "volume_arrivals"), lateness
        ),
        table,
    )
    return table.read()


def stream_error_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta = UNBOUNDED_LATENESS,
) -> DataFrame:
    """Upsert each endpoint's failure rate over a one-day window sliding every six hours, to detect outages."""
    replies = stream_tables(spark, data_dir, "extractor_replies", "extractor_retries")
    table = VersionedTable(
        spark,
        output or new_work_folder(spark, "failures"),
        ["endpoint", "window_start"],
    )
    upsert_stream(compute_failure_rates(*replies, lateness), table)
    return table.read()


def stream_invoice_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain one current record per seller and invoice number as rescans and corrections arrive."""
    register = InvoiceRegister(spark, output or new_work_folder(spark, "register"))
    register.consume(stream_table(spark, data_dir, "extractor_replies"))
    return register.current.read()


def stream_schema_evolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream initial replies and then retries into one table with schema evolution, and return its fields."""
    first_replies, retries = stream_tables(
        spark, data_dir, "extractor_replies", "extractor_retries"
    )
    feeds = {
        "first_replies": as_attempts(first_replies),
        "retries": retries.dropDuplicates(["request_id"]),
    }
    table = EvolvingTable(
        spark,
        output or new_work_folder(spark, "evolving-replies"),
        ["content_hash", "request_id"],
    )
    for feed, replies in feeds.items():
        table.append(filter_usable_replies(replies), feed=feed)
    return table.filled_fields()
