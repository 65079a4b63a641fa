"""Tests that merges are idempotent and independent of ordering and batch boundaries."""

import pytest
from pyspark.sql.functions import col

from billfold.operators.merges import (
    BestReplies,
    ContentCatalog,
    CorrectedInvoices,
    CurrentFiles,
)
from billfold.queries.documents import parse_variant
from billfold.queries.invoices import invoice_tables_publish, invoice_validate
from billfold.queries.replies import kie_errors, retry_queue
from billfold.queries.sql import get_statement
from billfold.sources.tables import read_tables
from billfold.sources.versioned import TableSet
from tests import brute_force
from tests.helpers import assert_table_equal, collect_by_key, load, run_sql


@pytest.mark.parametrize(
    ("table_type", "query", "base", "changes", "identifier"),
    [
        (ContentCatalog, "file_ingest_merge", "volume_files", "volume_arrivals", None),
        (
            CurrentFiles,
            "current_files_upsert",
            "volume_files",
            "volume_arrivals",
            "notice_id",
        ),
        (
            BestReplies,
            "retry_merge",
            "extractor_replies",
            "extractor_retries",
            "request_id",
        ),
        (
            CorrectedInvoices,
            "review_corrections",
            "extractor_replies",
            "field_labels",
            "label_id",
        ),
    ],
)
def test_merge_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path, table_type, query, base, changes, identifier
):
    base_df, changes_df = read_tables(spark, awkward_dir, base, changes)
    table_type(spark, str(tmp_path)).load(base_df)
    in_first_batch = (
        col(identifier) % 2 == 0 if identifier else col("notice_id").isin(3, 10)
    )
    for batch_df in (
        changes_df.filter(in_first_batch),
        changes_df.filter(~in_first_batch),
        changes_df.limit(0),
        changes_df.filter(in_first_batch),
    ):
        table_type(spark, str(tmp_path)).merge(batch_df)
    assert_table_equal(
        table_type(spark, str(tmp_path)).read(),
        run_sql(awkward_dir, get_statement(query)),
    )


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (parse_variant, "parser_replies"),
        (kie_errors, "extractor_replies"),
        (invoice_validate, None),
    ],
)
def test_every_row_is_either_accepted_or_quarantined(
    spark, awkward_dir, tmp_path, query, source
):
    for _ in range(2):
        query(spark, awkward_dir, str(tmp_path))
    tables = TableSet(spark, str(tmp_path))
    accepted, quarantined = (
        list(collect_by_key(tables.read(name).select("content_hash")))
        for name in ("accepted", "quarantine")
    )
    input_rows = (
        load(awkward_dir, source)
        if source
        else brute_force.run_sql_part(awkward_dir, "invoices")
    )
    assert (
        accepted
        and quarantined
        and sorted(accepted + quarantined)
        == sorted(row["content_hash"] for row in input_rows)
    )


def test_published_tables_are_consistent_after_rerun(spark, awkward_dir, tmp_path):
    for _ in range(2):
        headers_df = invoice_tables_publish(spark, awkward_dir, str(tmp_path))
    for table, count_column in (
        ("lines", "line_count"),
        ("serial_numbers", "serial_count"),
    ):
        counts_df = (
            TableSet(spark, str(tmp_path)).read(table).groupBy("content_hash").count()
        )
        assert collect_by_key(counts_df) == collect_by_key(
            headers_df.filter(col(count_column) > 0).select(
                "content_hash", count_column
            )
        )


def test_retry_queue_overwrites_previous_output(
    spark, sample_dir, awkward_dir, tmp_path
):
    retry_queue(spark, sample_dir, str(tmp_path))
    assert_table_equal(
        retry_queue(spark, awkward_dir, str(tmp_path)),
        run_sql(awkward_dir, get_statement("retry_queue")),
    )
