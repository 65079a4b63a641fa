"""Jobs that build tables, run checks and produce reports from the extracted invoices."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode

from billfold.functions.text import upper_key
from billfold.operators.audits import (
    find_price_outliers,
    find_duplicate_invoices,
    find_reused_serials,
    cluster_sales,
    resolve_seller_identities,
)
from billfold.operators.documents import extract_layout_texts
from billfold.operators.extract import Extractor, InvoiceRuleExtractor
from billfold.operators.invoices import (
    flatten_line_items,
    normalize_invoice_values,
    reconcile_invoices,
    typed_invoices,
    with_rule_violations,
    explode_line_items,
)
from billfold.operators.payables import (
    compute_payables_aging,
    compute_monthly_spend,
    find_open_order_lines,
)
from billfold.operators.records import build_best_records
from billfold.operators.replies import as_attempts
from billfold.operators.sketches import estimate_frequent_items
from billfold.plans.publishing import publish_invoices, read_published_headers
from billfold.session import new_work_folder
from billfold.sources.tables import read_table, read_tables
from billfold.sources.versioned import TableSet


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten invoices into one row per line item, keeping invoices that have none."""
    return flatten_line_items(_load_invoices(spark, data_dir), keep_empty=True)


def invoice_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the invoices whose line items, totals, amount due or serial numbers do not reconcile."""
    return reconcile_invoices(_load_invoices(spark, data_dir))


def invoice_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store valid invoices, quarantine the rest, and return one row per rule violation."""
    tables = TableSet(spark, output or new_work_folder(spark, "validated"))
    validated = with_rule_violations(_load_invoices(spark, data_dir).drop("info"))
    tables.triage(validated, accept=array_size("broken_rules") == 0)
    return tables.read("quarantine").select(
        "content_hash", explode("broken_rules").alias("rule")
    )


def invoice_value_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the dates, totals and currencies that the model returned in locale-specific or nonstandard formats."""
    return normalize_invoice_values(read_table(spark, data_dir, "extractor_replies"))


def invoice_tables_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish invoices as header, line and serial number tables, replacing previous versions; return the headers."""
    tables = TableSet(spark, output or new_work_folder(spark, "published"))
    publish_invoices(_load_invoices(spark, data_dir), tables)
    return read_published_headers(tables)


def invoice_best_record(
    spark: SparkSession, data_dir: str, fallback: Extractor = InvoiceRuleExtractor()
) -> DataFrame:
    """Build each document's golden record from the best response, with rules as fallback and manual overrides."""
    layouts, initial_responses, retries, labels = read_tables(
        spark,
        data_dir,
        "parser_replies",
        "extractor_replies",
        "extractor_retries",
        "field_labels",
    )
    return build_best_records(
        as_attempts(initial_responses).unionByName(retries),
        extract_layout_texts(layouts),
        labels,
        fallback,
    )


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoices that arrived as different files, which content hashing cannot detect."""
    return find_duplicate_invoices(_load_invoices(spark, data_dir))


def duplicate_invoice_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the rescans, corrections and re-billings of the same sale."""
    return cluster_sales(_load_invoices(spark, data_dir))


def seller_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each seller's spelling variants and former names to a single entity."""
    return resolve_seller_identities(_load_invoices(spark, data_dir))


def serial_number_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the serial numbers that were billed under more than one invoice number."""
    return find_reused_serials(_load_invoices(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items priced over twice or under half their part's median, a sign of billing or extraction errors."""
    return find_price_outliers(_load_invoices(spark, data_dir))


def seller_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend and tax per seller, currency and month, counting each invoice once."""
    return compute_monthly_spend(_load_invoices(spark, data_dir))


def payables_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = datetime.date(2025, 12, 31),
) -> DataFrame:
    """Sum the amounts due per buyer, currency and days overdue as of a closing date."""
    return compute_payables_aging(_load_invoices(spark, data_dir), as_of)


def purchase_order_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parts on purchase orders whose shipped quantity differs from the ordered quantity."""
    return find_open_order_lines(_load_invoices(spark, data_dir))


def approx_frequent_parts(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Estimate the most frequent parts on invoice lines. By default, no part on at least 0.5% of lines is missed."""
    line_items = explode_line_items(_load_invoices(spark, data_dir))
    parts = line_items.select(
        upper_key(col("line.manufacturerPartNumber")).alias("part_number")
    )
    return estimate_frequent_items(parts, "part_number", min_share).toDF(
        "part_number", "line_count", "all_lines"
    )


def _load_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_invoices(read_table(spark, data_dir, "extractor_replies"))
