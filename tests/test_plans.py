"""Tests for the physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest

from billfold.operators.ingest import ingest_files
from billfold.plans.flow import InvoiceFlow
from billfold.queries.catalog import all_queries
from billfold.sources.tables import read_table, read_tables, stream_table


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query, mode="simple"):
        (
            all_queries()[query](spark, awkward_dir)
            if isinstance(query, str)
            else query
        ).explain(mode)
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(formatted_plan):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)
    assert inputs
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_read_table_does_not_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(read_table(spark, sample_dir, "volume_files"))


def test_file_name_type_reads_only_path_column(plan_of):
    assert "ReadSchema: struct<path:string>" in plan_of("file_name_type")


@pytest.mark.parametrize(
    "query",
    [
        "invoice_lines",
        "invoice_reconcile",
        "invoice_value_normalize",
        "document_elements",
        "table_cells",
    ],
)
def test_row_wise_jobs_parse_json_once_without_shuffles_or_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert (
        plan.count("parseJson") == 1 and "Exchange" not in plan and "Python" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        "seller_monthly_spend",
        "payables_aging",
        "purchase_order_fulfillment",
        "serial_number_reuse",
    ],
)
def test_reports_parse_json_once_and_use_partial_aggregation(plan_of, query):
    plan = plan_of(query)
    assert plan.count("parseJson") == 1 and "partial_" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "query",
    [
        "dedupe_content",
        "convert_registry",
        "html_to_text",
        "kie_contacts",
        "parse_routing",
        "stage_funnel",
    ],
)
def test_file_content_is_not_shuffled(plan_of, query):
    assert "content" not in get_shuffled_columns(plan_of(query, "formatted"))


def test_streaming_ingest_hashes_each_file_once(spark, awkward_dir, plan_of):
    files_df = stream_table(spark, awkward_dir, "volume_files")
    assert (
        plan_of(
            ingest_files(files_df, read_table(spark, awkward_dir, "mime_extensions"))
        ).count("sha2(")
        == 1
    )


def test_review_sample_applies_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("review_sample"))


def test_fused_flow_has_one_shuffle_and_one_stateful_operator(
    spark, awkward_dir, tmp_path, plan_of
):
    files_df, extensions_df = read_tables(
        spark, awkward_dir, "volume_files", "mime_extensions"
    )
    flow = InvoiceFlow(spark, str(tmp_path), extensions_df)
    plan = plan_of(flow.invoices(flow.texts(files_df)))
    assert plan.count("Exchange hashpartitioning") == plan.count("ArrowEvalPython") == 1
    progress = flow.run_fused(
        stream_table(spark, awkward_dir, "volume_files")
    ).lastProgress
    assert [operator["operatorName"] for operator in progress["stateOperators"]] == [
        "dedupe"
    ]
