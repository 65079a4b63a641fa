"""Data quality queries for pipeline completeness, latency and extraction accuracy."""

from pyspark.sql import DataFrame, SparkSession

from billfold.operators.documents import extract_layout_texts
from billfold.operators.invoices import typed_invoices
from billfold.operators.merges import CorrectedInvoices
from billfold.operators.quality import (
    compute_accuracy_by_endpoint,
    compute_fill_rates,
    check_grounding,
    compute_rule_agreement,
    sample_for_review,
)
from billfold.operators.sketches import estimate_latency_quantiles
from billfold.operators.tracing import (
    compute_stage_funnel,
    find_stage_gaps,
    trace_file_lineage,
    compute_stage_latencies,
)
from billfold.session import new_work_folder
from billfold.sources.tables import read_table, read_tables

_STAGE_TABLES = ("volume_files", "parser_replies", "extractor_replies")


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files that complete each stage, by folder and month."""
    return compute_stage_funnel(*read_tables(spark, data_dir, *_STAGE_TABLES))


def stage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find content hashes missing from any stage, which inner joins would silently drop."""
    return find_stage_gaps(*read_tables(spark, data_dir, *_STAGE_TABLES))


def approx_stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and tail latency of layout and extraction replies."""
    return estimate_latency_quantiles(
        compute_stage_latencies(*read_tables(spark, data_dir, *_STAGE_TABLES))
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every landed file, including dropped duplicates, to the retained file and its invoice."""
    return trace_file_lineage(
        *read_tables(spark, data_dir, "volume_files", "extractor_replies")
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each invoice field, by endpoint and month."""
    return compute_fill_rates(
        typed_invoices(read_table(spark, data_dir, "extractor_replies"))
    )


def extraction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's per-field accuracy against manually entered labels."""
    replies, labels = read_tables(spark, data_dir, "extractor_replies", "field_labels")
    return compute_accuracy_by_endpoint(typed_invoices(replies), labels)


def extraction_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that extracted values appear in the document text, to detect hallucinations."""
    replies, layouts = read_tables(
        spark, data_dir, "extractor_replies", "parser_replies"
    )
    return check_grounding(typed_invoices(replies), extract_layout_texts(layouts))


def rules_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between label rules and the model per seller, to show where the model could be skipped."""
    replies, layouts = read_tables(
        spark, data_dir, "extractor_replies", "parser_replies"
    )
    return compute_rule_agreement(
        typed_invoices(replies), extract_layout_texts(layouts)
    )


def review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 3
) -> DataFrame:
    """Draw a deterministic sample of unlabeled invoices for manual review, stratified by seller and endpoint."""
    replies, labels = read_tables(spark, data_dir, "extractor_replies", "field_labels")
    return sample_for_review(typed_invoices(replies), labels, per_stratum)


def review_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the key fields of every reply, then override them with manual corrections."""
    corrected = CorrectedInvoices(spark, output or new_work_folder(spark, "corrected"))
    corrected.load(read_table(spark, data_dir, "extractor_replies"))
    corrected.merge(read_table(spark, data_dir, "field_labels"))
    return corrected.read()
