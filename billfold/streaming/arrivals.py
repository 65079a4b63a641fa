"""Streaming operators for incoming files: deduplication by path or content, and joins with model replies."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, pmod, unix_micros

from billfold.operators.documents import extract_layout_texts
from billfold.operators.groups import last_per_key, deduplicate_within_batches
from billfold.operators.ingest import deduplicate_by_content, readable_files
from billfold.operators.merges import NOTICE_ORDER
from billfold.operators.parse import LINEAGE_COLUMNS
from billfold.streaming.events import (
    follows_within,
    format_interval,
    deduplicate_events,
)
from billfold.streaming.matching import join_one_to_one


def find_unread_files(notices: DataFrame, listed_files: DataFrame) -> DataFrame:
    """Return the latest notice for each path not in ``listed_files``, since each path is read only once."""
    return last_per_key(notices, ["path"], NOTICE_ORDER).join(
        listed_files.select("path"), "path", "left_anti"
    )


def deduplicate_within_horizon(
    notices: DataFrame, horizon: datetime.timedelta
) -> DataFrame:
    """Deduplicate by content hash within the horizon, then evict the hash to keep state bounded."""
    deduped = deduplicate_within_batches(
        readable_files(notices), "content_hash", unix_micros("noticed_at")
    )
    return deduped.withWatermark(
        "noticed_at", format_interval(horizon)
    ).dropDuplicatesWithinWatermark(["content_hash"])


def join_texts_with_lineage(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each layout reply's text to the lineage of its deduplicated file, regardless of arrival order or delay.

    Text stays in state only until its file arrives. File bytes and layout trees are never stored in state.
    """
    return join_one_to_one(
        deduplicate_by_content(readable_files(files).select(*LINEAGE_COLUMNS)),
        extract_layout_texts(layouts),
    )


def join_replies_with_path(files: DataFrame, replies: DataFrame) -> DataFrame:
    """Join each extraction reply's ``info`` to the path of its deduplicated file, hashing each file only once."""
    paths = deduplicate_by_content(
        readable_files(files).select(*LINEAGE_COLUMNS)
    ).select("content_hash", "path")
    return join_one_to_one(paths, replies.select("content_hash", "info"))


def join_replies_within(
    notices: DataFrame,
    layouts: DataFrame,
    max_wait: datetime.timedelta,
    lateness: datetime.timedelta,
    num_salts: int = 8,
) -> DataFrame:
    """Return each notice whose content gets a layout reply within ``max_wait``, with the wait time in seconds.

    Rows are evicted from state once the watermark rules out a match. To reduce skew, notices are salted across
    ``num_salts`` join keys and each reply is replicated to all of them. The count is fixed for a given checkpoint.
    """
    arrivals = readable_files(notices).select(
        "notice_id", "path", "content_hash", "noticed_at"
    )
    salted_notices = deduplicate_events(
        arrivals, "notice_id", "noticed_at", lateness
    ).withColumn("salt", pmod(F.hash("notice_id"), lit(num_salts)))
    salted_replies = layouts.select(
        "content_hash", "replied_at", explode(lit(list(range(num_salts)))).alias("salt")
    ).withWatermark("replied_at", format_interval(lateness))
    noticed_at = col("noticed_at")
    replied_at = col("replied_at")
    wait_seconds = floor(
        (unix_micros(replied_at) - unix_micros(noticed_at)) / 1_000_000
    )
    return (
        salted_notices.join(salted_replies, ["content_hash", "salt"])
        .filter(follows_within(replied_at, noticed_at, max_wait))
        .select(*arrivals.columns, wait_seconds.alias("wait_seconds"))
    )
