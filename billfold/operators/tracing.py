"""Trace files through the pipeline stages to show what inner joins and deduplication would silently drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from billfold.functions.files import top_folder
from billfold.functions.text import has_text
from billfold.functions.values import format_utc_month
from billfold.operators.documents import extract_layout_texts
from billfold.operators.groups import join_salted_summary, with_salt, collect_salts
from billfold.operators.ingest import (
    DEDUP_ORDER,
    get_earliest_files,
    readable_files,
    with_content_hash,
)
from billfold.operators.invoices import typed_replies
from billfold.operators.replies import is_usable
from billfold.session import cut_lineage


def folder_and_month() -> list[Column]:
    """Return columns for a file's top-level ``folder`` and UTC modification ``month``."""
    return [
        top_folder(col("path")).alias("folder"),
        format_utc_month(col("modification_time")).alias("month"),
    ]


def compute_stage_funnel(
    files: DataFrame, layouts: DataFrame, extractions: DataFrame
) -> DataFrame:
    """Count the files that passed each stage, per folder and month. Each stage counts a subset of the previous one."""
    deduplicated = get_earliest_files(
        readable_files(files).select("content_hash", *DEDUP_ORDER)
    )
    parsed = extract_layout_texts(layouts).select(
        "content_hash", has_text(col("text")).alias("has_text")
    )
    replied = extractions.select("content_hash", is_usable().alias("usable"))
    text_present = col("has_text")
    usable = col("usable")
    stage_conditions = {
        "kept": lit(True),
        "parsed": text_present.isNotNull(),
        "with_text": text_present,
        "replied": text_present & usable.isNotNull(),
        "typed": text_present & usable,
    }
    stage_counts = (
        deduplicated.join(parsed, "content_hash", "left")
        .join(replied, "content_hash", "left")
        .groupBy(*folder_and_month())
        .agg(
            *(
                count_if(condition).alias(stage)
                for stage, condition in stage_conditions.items()
            )
        )
    )
    file_totals = files.groupBy(*folder_and_month()).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )
    return file_totals.join(stage_counts, ["folder", "month"], "left").fillna(
        0, list(stage_conditions)
    )


def find_stage_gaps(
    files: DataFrame, layouts: DataFrame, extractions: DataFrame
) -> DataFrame:
    """Return content hashes that appear in some but not all of the files, layout replies and extraction replies."""

    def to_stage_events(
        df: DataFrame, stage: str, time_col: str, path: Column
    ) -> DataFrame:
        return df.select(
            "content_hash",
            lit(stage).alias("stage"),
            col(time_col).alias("at"),
            path.alias("path"),
        )

    events = (
        to_stage_events(readable_files(files), "file", "modification_time", col("path"))
        .union(to_stage_events(layouts, "parse", "replied_at", lit(None)))
        .union(to_stage_events(extractions, "extract", "replied_at", lit(None)))
    )
    stage = col("stage")
    return (
        events.groupBy("content_hash")
        .agg(
            *(
                bool_or(stage == name).alias(f"has_{name}")
                for name in ("file", "parse", "extract")
            ),
            min_by("path", when(stage == "file", struct("at", "path"))).alias("path"),
            F.max("at").alias("last_activity"),
        )
        .filter(~(col("has_file") & col("has_parse") & col("has_extract")))
    )


def trace_file_lineage(files: DataFrame, extractions: DataFrame) -> DataFrame:
    """Map each file to the copy retained by deduplication and the invoice extracted from that copy."""
    salted_files = with_salt(
        cut_lineage(with_content_hash(files).select("content_hash", *DEDUP_ORDER)),
        "path",
    )
    invoices = typed_replies(extractions).select(
        "content_hash",
        "endpoint",
        col("invoice.invoiceNumber").alias("invoice_number"),
        col("seller.name").alias("seller_name"),
        "totals.total",
    )
    content_summary = (
        salted_files.groupBy("content_hash")
        .agg(F.min(struct(*DEDUP_ORDER))["path"].alias("kept_path"), collect_salts())
        .join(invoices, "content_hash", "left")
    )
    is_copy = coalesce(col("path") != col("kept_path"), lit(False))
    return join_salted_summary(
        salted_files, content_summary, ["content_hash"], "left"
    ).select(
        "path",
        "content_hash",
        "kept_path",
        is_copy.alias("is_copy"),
        *invoices.columns[1:],
    )


def compute_stage_latencies(
    files: DataFrame, layouts: DataFrame, extractions: DataFrame
) -> DataFrame:
    """Compute parse and extract latency in ``seconds`` for each content hash, dropping negative values."""

    def compute_latency(
        stage: str, start_times: DataFrame, replies: DataFrame
    ) -> DataFrame:
        joined = start_times.join(
            replies.select("content_hash", "replied_at"), "content_hash"
        )
        return joined.filter(col("replied_at") >= col("since")).select(
            lit(stage).alias("stage"),
            format_utc_month(col("replied_at")).alias("month"),
            ((unix_micros("replied_at") - unix_micros("since")) / 1e6).alias("seconds"),
        )

    arrival_times = (
        readable_files(files)
        .groupBy("content_hash")
        .agg(F.min("modification_time").alias("since"))
    )
    parse_times = layouts.select("content_hash", col("replied_at").alias("since"))
    return compute_latency("parse", arrival_times, layouts).union(
        compute_latency("extract", parse_times, extractions)
    )
