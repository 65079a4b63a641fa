"""End-to-end pipeline jobs, from raw files to typed invoice fields."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from billfold.functions.variants import quoted
from billfold.operators.convert import SVG_TEXT
from billfold.operators.extract import HEADER_RULES, Extractor, LabelExtractor
from billfold.operators.invoices import INVOICE_SCHEMA
from billfold.operators.replays import replay_extractions, replay_layouts
from billfold.plans.flow import InvoiceFlow
from billfold.plans.settings import ModelSettings, resolve_model_settings
from billfold.session import new_work_folder
from billfold.sources.names import short_hash
from billfold.sources.tables import SCHEMAS, read_table, read_tables, stream_table
from billfold.streaming.arrivals import find_unread_files
from billfold.streaming.inbox import Inbox

# The document tree format version that downstream stages expect.
TREE_FORMAT = {"version": "2.0"}

_OUTPUT_FIELDS = (*HEADER_RULES, "error_message")


def invoice_flow_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill typed invoice fields from a file archive in one idempotent batch, without external services."""
    invoices = _build_flow(spark, data_dir, output).backfill(
        read_table(spark, data_dir, "volume_files")
    )
    return invoices.select(
        "content_hash", "path", "modification_time", "mime_type", *_OUTPUT_FIELDS
    )


def invoice_flow_fused(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream files into typed invoice fields in a single query, without writing intermediate stage tables."""
    flow = _build_flow(spark, data_dir, output)
    flow.run_fused(stream_table(spark, data_dir, "volume_files"))
    return flow.fused_table().read().select("content_hash", "path", *_OUTPUT_FIELDS)


def invoice_flow_pdf_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream files through all six stages without a layout model, extracting text directly from PDF bytes."""
    flow = _build_flow(
        spark, data_dir, output, ModelSettings(parser="pdf", extractor="labels")
    )
    flow.run(stream_table(spark, data_dir, "volume_files"))
    return (
        flow.table("info_parse").read().select("content_hash", "path", *_OUTPUT_FIELDS)
    )


def invoice_flow_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream files through all six stages into nested invoices, replaying stored responses for both models."""
    flow = _build_replay_flow(spark, data_dir, output)
    flow.run(stream_table(spark, data_dir, "volume_files"))
    return (
        flow.table("info_parse")
        .read()
        .select("content_hash", "path", *INVOICE_SCHEMA.names, "error_message")
    )


def invoice_flow_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the listed files, stop, then resume with new arrivals; ``run_no`` records which run read each file."""
    flow = replace(_build_replay_flow(spark, data_dir, output), carried=["run_no"])
    inbox = Inbox(spark, f"{flow.output}/inbox", SCHEMAS["volume_files"], "path")
    files = stream_table(spark, data_dir, "volume_files").union(inbox.stream())
    flow.run(files.withColumn("run_no", lit(1)))
    inbox.deliver(
        find_unread_files(
            *read_tables(spark, data_dir, "volume_arrivals", "volume_files")
        )
    )
    flow.run(files.withColumn("run_no", lit(2)))

    invoices = flow.table("info_parse").read()
    return invoices.select(
        "content_hash",
        "path",
        "run_no",
        col("invoice.invoiceNumber").alias("invoice_number"),
        col("seller.name").alias("seller_name"),
        "totals.total",
    )


def invoice_flow_inferred(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parser: str | None = None,
    extractor: str | None = None,
    prompt: str | None = None,
    parser_options: Mapping[str, str] = TREE_FORMAT,
    table_name: str | None = None,
) -> DataFrame:
    """Stream files through both models into a named table with an inferred schema, and return a summary of each row.

    The models come from the arguments or the session config. Stored responses are replayed for any model that is not
    configured.
    """
    overrides = {
        "parser": parser,
        "parser_options": parser_options,
        "extractor": extractor,
        "prompt": prompt,
    }
    flow = _build_replay_flow(
        spark,
        data_dir,
        output,
        resolve_model_settings(spark, **overrides, infer_columns=True),
    )
    flow.run(stream_table(spark, data_dir, "volume_files"))
    name = table_name or f"info_parse_{short_hash(flow.output)}"
    flow.table("info_parse").register(name)

    invoices = spark.table(name)
    inferred_columns = sorted(invoices.columns[2:], key=str.encode)
    non_null_columns = array(
        *(when(col(quoted(column)).isNotNull(), column) for column in inferred_columns)
    )
    records = invoices.select(
        "content_hash",
        "path",
        array_compact(non_null_columns).cast("array<string>").alias("filled_columns"),
        to_json(struct(*map(quoted, inferred_columns))).alias("record_json"),
    )
    parsed = from_json(
        "record_json",
        "confidence double, payment struct<method: string>, seller struct<name: string>",
    )
    return records.select(
        "*",
        parsed["confidence"].alias("confidence"),
        parsed["payment"]["method"].alias("payment_method"),
        parsed["seller"]["name"].alias("seller_name"),
    )


def stage_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_stage: str = "info_extract",
    extractor: Extractor = LabelExtractor(),
) -> DataFrame:
    """Run on stored responses, then swap the extractor and rebuild from ``first_stage`` without rereading files."""
    flow = _build_replay_flow(spark, data_dir, output)
    updated_flow = replace(flow, extractor=extractor)
    (updated_flow if flow.has_been_refreshed() else flow).run(
        stream_table(spark, data_dir, "volume_files")
    )
    updated_flow.refresh(first_stage)
    return updated_flow.table("info_parse").read().drop("modification_time", "length")


def _build_replay_flow(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    models: ModelSettings = ModelSettings(parser=""),
) -> InvoiceFlow:
    """Build a pipeline that replays stored responses for any model not configured in ``models``."""
    if not models.extractor:
        models = replace(
            models,
            extractor=replay_extractions(
                read_table(spark, data_dir, "extractor_replies")
            ),
        )
    if models.parser:
        return _build_flow(spark, data_dir, output, models)
    layout_replay = replay_layouts(read_table(spark, data_dir, "parser_replies"))
    flow = _build_flow(
        spark, data_dir, output, replace(models, parser=layout_replay, scans_only=False)
    )
    return replace(flow, converters=[SVG_TEXT])


def _build_flow(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    models: ModelSettings = ModelSettings(extractor="labels"),
) -> InvoiceFlow:
    output = output or new_work_folder(spark, "flow")
    extensions = read_table(spark, data_dir, "mime_extensions")
    return InvoiceFlow(
        spark, output, extensions, models.chosen_parser(), models.chosen_extractor()
    )
