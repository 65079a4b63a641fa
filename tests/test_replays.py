"""Flows on stored replies: how often they read them, and odd replies. Files and replies are made up for the tests."""

from collections import Counter

from billfold.operators.convert import SVG_TEXT
from billfold.operators.extract import LanguageModelExtractor
from billfold.operators.parse import LayoutModelParser
from billfold.operators.replays import replay_extractions, replay_layouts
from billfold.plans.flow import STAGES, InvoiceFlow
from billfold.plans.settings import load_default_extensions
from billfold.session import overridden
from billfold.sources.endpoints import Endpoint
from billfold.sources.tables import read_table, stream_table
from tests import awkward
from tests.helpers import (
    append_rows,
    make_timestamp,
    make_file_row,
    collect_by_key,
    make_reply_row,
    sha256_hex,
)

LAYOUT_RESULT = awkward.tree({"content": "an invoice"})


def run_replay_flow(spark, data_dir, contents, layouts, totals):
    """Run a flow on the given file contents and stored replies, and return it with its streaming queries by stage."""
    append_rows(
        data_dir,
        "volume_files",
        [make_file_row(path, content) for path, content in contents.items()],
    )
    append_rows(
        data_dir,
        "parser_replies",
        [
            (sha256_hex(content), make_timestamp(), layout)
            for content, layout in layouts
        ],
    )
    append_rows(
        data_dir,
        "extractor_replies",
        [
            make_reply_row(sha256_hex(content), {"totals": {"total": total}})
            for content, total in totals
        ],
    )
    parser = LayoutModelParser(
        replay_layouts(read_table(spark, data_dir, "parser_replies")), scans_only=False
    )
    extractor = LanguageModelExtractor(
        replay_extractions(read_table(spark, data_dir, "extractor_replies"))
    )
    flow = InvoiceFlow(
        spark,
        f"{data_dir}/out",
        load_default_extensions(spark),
        parser,
        extractor,
        [SVG_TEXT],
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return flow, dict(
            zip(STAGES, flow.run(stream_table(spark, data_dir, "volume_files")))
        )


def get_last_plan(query, capsys):
    query.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_replay_uses_single_batch_and_does_not_sort_replies_again(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("billfold.session.MODEL_BATCH_BYTES_PER_TASK", 1)
    totals = {b"invoice %d" % total: total for total in range(40)}
    contents = {str(total): content for content, total in totals.items()}
    flow, queries = run_replay_flow(
        spark,
        tmp_path,
        contents,
        [(content, LAYOUT_RESULT) for content in totals],
        totals.items(),
    )
    invoices_df = flow.table("info_parse").read().select("path", "totals.total")
    assert collect_by_key(invoices_df, "path") == {
        str(total): (total,) for total in totals.values()
    }
    assert {query.lastProgress["batchId"] for query in queries.values()} == {0}
    plan = get_last_plan(queries["info_extract"], capsys)
    assert "SortMergeJoin" in plan and plan.count("Sort [") == 1


def test_remote_endpoints_count_as_model_calls():
    endpoint = Endpoint("https://model.example")
    assert (
        LayoutModelParser(endpoint).calls_model
        and LanguageModelExtractor(endpoint).calls_model
    )


def test_replay_handles_null_duplicate_and_missing_replies(spark, tmp_path):
    contents = {
        "unread": None,
        "empty": b"",
        "twice": b"a",
        "unanswered": b"b",
        "null layout": b"c",
        "no layout": b"d",
    }
    layouts = [
        (None, LAYOUT_RESULT),
        (b"", LAYOUT_RESULT),
        (b"a", LAYOUT_RESULT),
        (b"b", LAYOUT_RESULT),
        (b"c", None),
    ]
    totals = [(b"a", 1), (None, 2), (b"", 3), (b"a", 4), (b"c", 5), (b"no file", 6)]
    flow, _ = run_replay_flow(spark, tmp_path, contents, layouts, totals)
    invoices_df = (
        flow.table("info_parse").read().select("path", "totals.total", "error_message")
    )
    assert Counter(map(tuple, invoices_df.collect())) == Counter(
        [
            ("empty", 3, None),
            ("twice", 1, None),
            ("twice", 4, None),
            ("unanswered", None, "no reply"),
            ("null layout", None, "empty text"),
            ("no layout", None, "empty text"),
        ]
    )
