"""Streams across restarts, late rows and replays. The notices and replies are made up for the tests."""

import shutil
from contextlib import contextmanager
from datetime import timedelta

import pytest

from billfold.queries import stages, streams
from billfold.queries.sql import get_statement
from billfold.session import overridden
from billfold.sources.tables import read_tables, stream_tables
from billfold.streaming.arrivals import join_replies_within
from billfold.streaming.matching import join_one_to_one
from billfold.streaming.monitors import StallMonitor
from billfold.streaming.register import InvoiceRegister
from billfold.streaming.sinks import AppendTable
from tests import awkward, brute_force
from tests.helpers import (
    append_rows,
    assert_table_equal,
    make_timestamp,
    make_file_row,
    collect_by_key,
    load,
    make_reply_row,
    run_sql,
    sha256_hex,
)

TRIGGER_INTERVAL = "100 milliseconds"


def make_arrival_row(notice_id, content, **offset):
    return (
        notice_id,
        make_timestamp(**offset),
        *make_file_row(f"in/{notice_id}", content),
    )


def count_state_rows(query):
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


@contextmanager
def running(query):
    try:
        query.processAllAvailable()
        yield query
    finally:
        query.stop()


def copy_without_commit_log(source, target):
    """Copy a directory without its commit log to simulate a crash between the table write and the checkpoint commit."""
    shutil.copytree(source, target, ignore=shutil.ignore_patterns("commits"))


@pytest.mark.parametrize(
    "name",
    [
        "stream_bounded_join",
        "stream_stalled_documents",
        "stream_intake_windows",
        "stream_error_rate",
        "stream_invoice_register",
        "stream_schema_evolution",
    ],
)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    for run_index in range(3):
        for table_index, (table_name, rows) in enumerate(awkward.TABLES.items()):
            append_rows(tmp_path, table_name, rows[(table_index - run_index) % 3 :: 3])
        result_df = getattr(streams, name)(spark, tmp_path, f"{tmp_path}/out")
    assert_table_equal(result_df, run_sql(awkward_dir, get_statement(name)))


def test_invoice_register_is_idempotent_on_micro_batch_replay(
    spark, awkward_dir, tmp_path
):
    streams.stream_invoice_register(spark, awkward_dir, f"{tmp_path}/first")
    copy_without_commit_log(tmp_path / "first", tmp_path / "crashed")
    result_df = streams.stream_invoice_register(
        spark, awkward_dir, f"{tmp_path}/crashed"
    )
    assert_table_equal(
        result_df, run_sql(awkward_dir, get_statement("stream_invoice_register"))
    )
    assert len(list((tmp_path / "crashed/current").iterdir())) == 2
    assert set(
        collect_by_key(InvoiceRegister(spark, f"{tmp_path}/crashed").unkeyed.read())
    ) == {
        row["content_hash"]
        for row in brute_force.run_sql_part(awkward_dir, "invoices")
        if not (row["seller_key"] and row["number_key"])
    }


def test_deduplicates_content_within_watermark(spark, data_dir):
    notices = [
        row for row in load(data_dir, "volume_arrivals") if row["content"] is not None
    ]
    candidate_rows = {
        (
            sha256_hex(row["content"]),
            1,
            row["notice_id"],
            row["path"],
            len(row["content"]),
        )
        for row in notices
    }
    deduplicated = collect_by_key(streams.dedupe_bounded(spark, data_dir))
    assert deduplicated.keys() == {row[0] for row in candidate_rows}
    assert all((key, *row) in candidate_rows for key, row in deduplicated.items())


def test_deduplication_state_expires_after_watermark(spark, tmp_path):
    def run_and_count_emitted(*notices):
        append_rows(tmp_path, "volume_arrivals", notices)
        return collect_by_key(
            streams.dedupe_bounded(spark, tmp_path, f"{tmp_path}/out")
        )[sha256_hex(b"a")][0]

    assert run_and_count_emitted(make_arrival_row(1, b"a")) == 1
    assert (
        run_and_count_emitted(
            make_arrival_row(2, b"a", days=29), make_arrival_row(3, b"b", days=70)
        )
        == 1
    )
    assert run_and_count_emitted(make_arrival_row(4, b"c", days=71)) == 1
    assert (
        run_and_count_emitted(
            make_arrival_row(5, b"a", days=1), make_arrival_row(6, b"a", days=72)
        )
        == 2
    )


def test_unmatched_files_and_layouts_are_retained_across_restarts(spark, tmp_path):
    for file_content, reply_content in ((b"a", b"b"), (b"b", b"a")):
        append_rows(
            tmp_path,
            "volume_files",
            [
                make_file_row(file_content.decode(), file_content),
                make_file_row(f"copy of {file_content}", b"a", days=1),
            ],
        )
        append_rows(
            tmp_path,
            "parser_replies",
            [
                (
                    sha256_hex(reply_content),
                    make_timestamp(),
                    awkward.tree({"content": reply_content.decode()}),
                )
            ],
        )
        texts_df = stages.text_extract(spark, tmp_path, f"{tmp_path}/out")
    assert collect_by_key(texts_df.select("path", "text"), "path") == {
        "a": ("a",),
        "b": ("b",),
    }


def append_stage_rows(data_dir, left_days, right_days):
    append_rows(
        data_dir,
        "parser_replies",
        [
            (str(day), make_timestamp(days=day, microseconds=1), None)
            for day in left_days
        ],
    )
    append_rows(
        data_dir,
        "extractor_replies",
        [make_reply_row(str(day), None, days=day) for day in right_days],
    )


def join_stage_streams(spark, data_dir):
    left_df, right_df = stream_tables(
        spark, data_dir, "parser_replies", "extractor_replies"
    )
    return join_one_to_one(left_df, right_df.select("content_hash", "endpoint"))


def test_stage_join_buffers_unmatched_rows_and_evicts_on_match(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/out")
    append_stage_rows(tmp_path, [0, 100, 200], [0])
    with running(
        table.append(join_stage_streams(spark, tmp_path), every=TRIGGER_INTERVAL)
    ) as query:
        for left_days, right_days, expected_state_rows in (
            ([300], [], 3),
            ([], [100, 200, 300], 0),
            ([400], [], 1),
            ([], [400], 0),
        ):
            append_stage_rows(tmp_path, left_days, right_days)
            query.processAllAvailable()
            assert count_state_rows(query) == expected_state_rows
    days = range(0, 401, 100)
    assert collect_by_key(table.read()) == {
        str(day): (make_timestamp(days=day, microseconds=1), None, "model-a")
        for day in days
    }


def test_stage_join_matches_out_of_order_rows_across_restarts(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/out")
    for left_days, right_days in (
        ([500, 100, 200], [500]),
        ([300], [0]),
        ([], [100, 200, 300]),
        ([400], [400]),
        ([0], []),
    ):
        append_stage_rows(tmp_path, left_days, right_days)
        query = table.append(join_stage_streams(spark, tmp_path))
    assert count_state_rows(query) == 0
    assert set(collect_by_key(table.read())) == {"0", "100", "200", "300", "400", "500"}


def test_replies_join_late_files_without_rereading_input(spark, tmp_path):
    for file_content, reply_content in ((b"a", b"b"), (b"b", b"c"), (b"c", b"a")):
        for processed_file in tmp_path.glob("volume_files.parquet/*"):
            processed_file.write_bytes(b"no longer Parquet")
        append_rows(
            tmp_path,
            "volume_files",
            [make_file_row(file_content.decode(), file_content)],
        )
        append_rows(
            tmp_path,
            "extractor_replies",
            [
                make_reply_row(
                    sha256_hex(reply_content), {"for": reply_content.decode()}
                )
            ],
        )
        cells_df = stages.info_parse(spark, tmp_path, f"{tmp_path}/out")
    assert collect_by_key(cells_df.select("path", "value_json"), "path") == {
        name: (f'"{name}"',) for name in "abc"
    }


def test_late_page_triggers_document_reextraction(spark, tmp_path):
    for pages in (
        [("a", 2, "Total: 4"), ("b", 1, "Total: 1")],
        [("a", 1, "Total: 5")],
        [("a", 1, "Total: 5")],
    ):
        append_rows(tmp_path, "page_texts", pages)
        fields_df = stages.info_extract(spark, tmp_path, f"{tmp_path}/out")
    assert collect_by_key(fields_df.select("content_hash", "total")) == {
        "a": (5,),
        "b": (1,),
    }
    assert spark.read.parquet(f"{tmp_path}/out/info_extract").count() == 3


def test_bounded_join_evicts_expired_state(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/out")
    state_sizes = []
    for week in range(4):
        content = b"%d" % week
        append_rows(
            tmp_path,
            "volume_arrivals",
            [make_arrival_row(10 * week + i, content, weeks=week) for i in range(5)],
        )
        append_rows(
            tmp_path,
            "parser_replies",
            [(sha256_hex(content), make_timestamp(weeks=week, hours=24), None)],
        )
        input_streams = stream_tables(
            spark, tmp_path, "volume_arrivals", "parser_replies"
        )
        query = table.append(
            join_replies_within(*input_streams, timedelta(hours=24), timedelta(hours=1))
        )
        state_sizes.append(count_state_rows(query))
    assert table.read().count() == 20
    assert state_sizes[1] == state_sizes[2] == state_sizes[3]


def append_replies(data_dir, parser_hours, extractor_hours):
    append_rows(
        data_dir,
        "parser_replies",
        [(key, make_timestamp(hours=hour), None) for key, hour in parser_hours.items()],
    )
    append_rows(
        data_dir,
        "extractor_replies",
        [
            make_reply_row(key, None, hours=hour)
            for key, hour in extractor_hours.items()
        ],
    )


def test_alert_fires_only_after_both_watermarks_pass_deadline(spark, tmp_path):
    monitor = StallMonitor(
        spark, f"{tmp_path}/out", timedelta(hours=1), timedelta(minutes=10)
    )
    append_replies(tmp_path, {"answered": 0, "stalled": 0, "newest": 50}, {})
    input_streams = stream_tables(
        spark, tmp_path, "parser_replies", "extractor_replies"
    )
    with running(monitor.watch(*input_streams, every=TRIGGER_INTERVAL)) as query:
        assert (
            set(collect_by_key(monitor.alerts.read())),
            count_state_rows(query),
        ) == (set(), 3)
        append_replies(tmp_path, {}, {"answered": 1, "stalled": 5})
        query.processAllAvailable()
        assert (
            set(collect_by_key(monitor.alerts.read())),
            count_state_rows(query),
        ) == ({"stalled"}, 2)
    final_alerts_df = monitor.settle(
        *read_tables(spark, tmp_path, "parser_replies", "extractor_replies")
    )
    assert set(collect_by_key(final_alerts_df)) == {"stalled", "newest"}


def test_finalized_alerts_reflect_late_documents_and_replies(spark, tmp_path):
    def run_and_collect_alerts(parser_hours, extractor_hours):
        append_replies(tmp_path, parser_hours, extractor_hours)
        return set(
            collect_by_key(
                streams.stream_stalled_documents(spark, tmp_path, f"{tmp_path}/out")
            )
        )

    assert run_and_collect_alerts({"ten": 10, "answered": 10}, {}) == {
        "ten",
        "answered",
    }
    assert run_and_collect_alerts(
        {"nine": 9, "half": 10.5, "eight": 20}, {"answered": 10.5}
    ) == {"ten", "nine", "half", "eight"}


def test_alerts_resume_after_restart_once_both_streams_receive_data(spark, tmp_path):
    monitor = StallMonitor(
        spark, f"{tmp_path}/out", timedelta(hours=1), timedelta(minutes=10)
    )

    def run_and_collect_alerts(parser_hours, extractor_hours):
        append_replies(tmp_path, parser_hours, extractor_hours)
        monitor.watch(
            *stream_tables(spark, tmp_path, "parser_replies", "extractor_replies")
        )
        return set(collect_by_key(monitor.alerts.read()))

    assert (
        run_and_collect_alerts({"answered": 0, "stalled": 0, "newest": 50}, {}) == set()
    )
    assert run_and_collect_alerts({}, {"answered": 1}) == set()
    assert run_and_collect_alerts({"later": 51}, {"stalled": 5}) == {"stalled"}


@pytest.mark.parametrize(
    "name", ["stream_stalled_documents", "stream_bounded_join", "stream_error_rate"]
)
def test_backlog_split_into_micro_batches_yields_same_rows(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("billfold.session.BATCH_BYTES_PER_TASK", 1)
    assert_table_equal(
        getattr(streams, name)(spark, awkward_dir),
        run_sql(awkward_dir, get_statement(name)),
    )


def test_alerts_are_independent_of_session_streaming_config(spark, awkward_dir):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    overrides = {
        "spark.sql.streaming.stateStore.providerClass": hdfs_provider,
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    with overridden(spark, overrides):
        alerts_df = streams.stream_stalled_documents(spark, awkward_dir)
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert_table_equal(
        alerts_df, run_sql(awkward_dir, get_statement("stream_stalled_documents"))
    )


def test_schema_evolution_is_idempotent_on_micro_batch_replay(
    spark, awkward_dir, tmp_path
):
    streams.stream_schema_evolution(spark, awkward_dir, f"{tmp_path}/first")
    copy_without_commit_log(tmp_path / "first", tmp_path / "crashed")
    result_df = streams.stream_schema_evolution(
        spark, awkward_dir, f"{tmp_path}/crashed"
    )
    assert_table_equal(
        result_df, run_sql(awkward_dir, get_statement("stream_schema_evolution"))
    )
