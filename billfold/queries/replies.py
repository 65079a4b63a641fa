"""Queries that parse, repair and retry the extraction model's replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DoubleType

from billfold.operators.documents import extract_layout_texts
from billfold.operators.inference import compute_field_history, infer_field_types
from billfold.operators.invoices import (
    INVOICE_SCHEMA,
    typed_invoices,
    typed_replies,
    with_invoice_sections,
)
from billfold.operators.merges import BestReplies
from billfold.operators.quality import find_changed_fields
from billfold.operators.replies import (
    RESULT_COLUMN,
    union_attempts,
    find_texts_to_retry,
    repair_wrapped_replies,
    with_failure_reason,
    with_result,
)
from billfold.operators.schemas import JsonSchema
from billfold.session import new_work_folder
from billfold.sources.tables import read_table, read_tables
from billfold.sources.versioned import TableSet, VersionedTable


def info_parse_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every reply with the declared invoice schema; missing and incompatible values become null."""
    return typed_replies(read_table(spark, data_dir, "extractor_replies")).select(
        "content_hash", "usable", *INVOICE_SCHEMA.names
    )


def infer_json_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer a common schema for all usable replies and save it as a table that ``JsonSchema.of`` can load."""
    schema_table = VersionedTable(
        spark, output or new_work_folder(spark, "reply-schema")
    )
    schema_table.replace(
        infer_field_types(read_table(spark, data_dir, "extractor_replies"))
    )
    return schema_table.read().replace("null", "string", "data_type")


def json_parse(
    spark: SparkSession, data_dir: str, fractions: DataType = DoubleType()
) -> DataFrame:
    """Parse all replies in batch with their inferred schema, producing one column per top-level key."""
    replies = read_table(spark, data_dir, "extractor_replies")
    schema = JsonSchema.of(infer_field_types(replies), ["content_hash"], fractions)
    return schema.apply(with_result(replies), col(RESULT_COLUMN))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each endpoint added a field, dropped it or changed its JSON type."""
    replies = read_tables(spark, data_dir, "extractor_replies", "extractor_retries")
    return compute_field_history(
        union_attempts(*replies, "endpoint", "replied_at", "info"), INVOICE_SCHEMA
    )


def kie_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split replies into accepted and quarantine tables, and return the quarantined rows with their failure reason."""
    tables = TableSet(spark, output or new_work_folder(spark, "reply-triage"))
    classified = with_failure_reason(read_table(spark, data_dir, "extractor_replies"))
    return tables.triage(classified, accept=col("reason").isNull()).read("quarantine")


def reply_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover invoices wrapped in code fences, prose or an array, to avoid another model call."""
    return with_invoice_sections(
        repair_wrapped_replies(read_table(spark, data_dir, "extractor_replies"))
    ).select(
        "content_hash",
        "repaired",
        "result",
        col("invoice.invoiceNumber").alias("invoice_number"),
        "totals.total",
    )


def retry_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the initial replies, then upsert the retries without overwriting a successful result with a failure."""
    best_replies = BestReplies(spark, output or new_work_folder(spark, "best-replies"))
    best_replies.load(read_table(spark, data_dir, "extractor_replies"))
    best_replies.merge(read_table(spark, data_dir, "extractor_retries"))
    return best_replies.read()


def retry_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the retry queue with the parsed documents that still lack a usable extraction."""
    layouts, *replies = read_tables(
        spark, data_dir, "parser_replies", "extractor_replies", "extractor_retries"
    )
    queue = VersionedTable(spark, output or new_work_folder(spark, "retry-queue"))
    return queue.replace(
        find_texts_to_retry(extract_layout_texts(layouts), *replies)
    ).read()


def reextraction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that changed on re-extraction, to evaluate a new endpoint."""
    return find_changed_fields(
        *map(
            typed_invoices,
            read_tables(spark, data_dir, "extractor_replies", "extractor_retries"),
        )
    )
