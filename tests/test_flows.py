"""End-to-end tests for the invoice flow. The invoices written by these tests are synthetic."""

import json
import os
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif

from billfold import cli
from billfold.operators.extract import Extractor, LabelRule, LabelExtractor
from billfold.plans.flow import STAGES, InvoiceFlow
from billfold.plans.settings import (
    FlowSettings,
    load_default_extensions,
    run_from_folder,
)
from billfold.queries import flows
from billfold.session import overridden
from billfold.sources.tables import read_table, stream_table
from billfold.sources.versioned import VersionedTable
from tests import awkward, brute_force
from tests.helpers import (
    append_rows,
    make_timestamp,
    make_file_row,
    collect_by_key,
    write_files,
    load,
    collect_rows,
    sha256_hex,
)


def expected_fields_by_hash(data_dir):
    return {
        key: brute_force.parse_header_fields(
            brute_force.extract_local_text(file["mime_type"], file["content"])[1]
        )
        for key, file in brute_force.contents(data_dir).items()
    }


def make_flow_settings(base_dir, **overrides):
    defaults = {
        "root": f"{base_dir}/root",
        "catalog": "c",
        "schema": "s",
        "output": f"{base_dir}/out",
        "extractor": "labels",
    }
    return FlowSettings(**defaults | overrides)


def test_backfill_is_correct_and_idempotent(spark, data_dir, tmp_path):
    fields = expected_fields_by_hash(data_dir)
    expected = {
        key: (file["path"], file["modification_time"], file["mime_type"], *fields[key])
        for key, file in brute_force.contents(data_dir).items()
    }
    for _ in range(2):
        assert (
            collect_by_key(flows.invoice_flow_backfill(spark, data_dir, str(tmp_path)))
            == expected
        )
    assert VersionedTable(spark, f"{tmp_path}/backfill/texts").read().count() == len(
        expected
    )


def test_fused_stream_extracts_expected_fields(spark, data_dir):
    assert collect_by_key(
        flows.invoice_flow_fused(spark, data_dir).drop("path")
    ) == expected_fields_by_hash(data_dir)


def test_staged_flow_extracts_expected_fields_with_one_file_per_micro_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("billfold.session.BATCH_BYTES_PER_TASK", 1)
    flow = InvoiceFlow(
        spark, str(tmp_path), read_table(spark, awkward_dir, "mime_extensions")
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        queries = flow.run(stream_table(spark, awkward_dir, "volume_files"))
    assert all(query.lastProgress["batchId"] > 0 for query in queries)
    invoices_df = flow.table("info_parse").read()
    assert collect_by_key(
        invoices_df.drop("modification_time", "length", "path")
    ) == expected_fields_by_hash(awkward_dir)


def test_pdf_fallback_flow(spark, data_dir):
    assert collect_by_key(
        flows.invoice_flow_pdf_fallback(spark, data_dir).drop("path")
    ) == {
        key: brute_force.parse_header_fields(brute_force.pdf_text(file["content"]))
        for key, file in brute_force.contents(data_dir).items()
    }


def expected_replayed_fields(data_dir):
    hashes_with_text = brute_force.get_hashes_with_text(data_dir)
    invoices = brute_force.run_sql_part(data_dir, "invoices")
    fields = {
        row["content_hash"]: (row["number"], row["seller"], row["total"])
        for row in invoices
    }
    return {key: fields[key] for key in fields.keys() & hashes_with_text}


def test_stream_replays_recorded_replies(spark, awkward_dir):
    invoices_df = flows.invoice_flow_stream(spark, awkward_dir)
    fields = expected_replayed_fields(awkward_dir)
    columns = [
        "content_hash",
        "invoice.invoiceNumber",
        "seller.name",
        "totals.total",
        "error_message",
    ]
    actual = collect_by_key(invoices_df.select(columns))
    assert {key: row[:3] for key, row in actual.items()} == {
        key: fields.get(key, (None,) * 3) for key in brute_force.contents(awkward_dir)
    }
    assert all(row[3] for key, row in actual.items() if key not in fields)


def test_restart_processes_each_document_exactly_once(spark, data_dir, tmp_path):
    notices = sorted(
        load(data_dir, "volume_arrivals"),
        key=lambda notice: (notice["noticed_at"], notice["notice_id"]),
    )
    ingested = {
        notice["path"]: (2, sha256_hex(notice["content"])) for notice in notices
    }
    ingested |= {
        file["path"]: (1, sha256_hex(file["content"]))
        for file in load(data_dir, "volume_files")
    }
    first_run_by_hash = {
        key: run
        for run, key in sorted(
            (entry for entry in ingested.values() if entry[1]), reverse=True
        )
    }
    fields = expected_replayed_fields(data_dir)

    actual = collect_by_key(flows.invoice_flow_restart(spark, data_dir, str(tmp_path)))
    assert {key: row[1:] for key, row in actual.items()} == {
        key: (run, *fields.get(key, (None,) * 3))
        for key, run in first_run_by_hash.items()
    }
    assert all(ingested[path] == (run, key) for key, (path, run, *_) in actual.items())
    assert (
        collect_by_key(flows.invoice_flow_restart(spark, data_dir, str(tmp_path)))
        == actual
    )
    for stage in STAGES:
        assert spark.read.parquet(f"{tmp_path}/{stage}").dropna(
            subset="content_hash"
        ).count() == len(actual)


def test_restart_reads_run_numbers_from_final_table_without_shuffle(
    spark, tmp_path, capsys
):
    old_svg, new_svg = (
        b"<svg><text>%s</text></svg>" % label for label in (b"old", b"new")
    )
    initial_files = {"a": b"a", "copy": b"a", "unread": None, "old.svg": old_svg}
    late_files = {
        "a": b"overwritten",
        "late copy": b"a",
        "late unread": None,
        "empty": b"",
        "new.svg": new_svg,
    }
    notices = [
        (notice_id, make_timestamp(), *make_file_row(*file))
        for notice_id, file in enumerate(late_files.items())
    ]
    append_rows(
        tmp_path,
        "volume_files",
        [make_file_row(*file) for file in initial_files.items()],
    )
    append_rows(tmp_path, "volume_arrivals", notices * 2)
    for table in ("mime_extensions", "parser_replies", "extractor_replies"):
        append_rows(tmp_path, table, [])

    invoices_df = flows.invoice_flow_restart(spark, tmp_path)
    assert collect_by_key(invoices_df.select("content_hash", "run_no")) == {
        sha256_hex(content): (run,)
        for content, run in ((b"a", 1), (old_svg, 1), (b"", 2), (new_svg, 2))
    }
    invoices_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_backfill_preserves_passthrough_columns(spark, tmp_path):
    append_rows(
        tmp_path,
        "volume_files",
        [make_file_row("a", b"Total: 1"), make_file_row("b", b"Total: 2")],
    )
    files_df = read_table(spark, tmp_path, "volume_files").withColumn(
        "tag", nullif("path", lit("b"))
    )
    invoices_df = InvoiceFlow(
        spark, f"{tmp_path}/out", load_default_extensions(spark), carried=["tag"]
    ).backfill(files_df)
    assert collect_by_key(invoices_df.select("path", "tag", "total"), "path") == {
        "a": ("a", 1),
        "b": (None, 2),
    }


def test_run_from_folder_extracts_same_fields_as_backfill(spark, awkward_dir, tmp_path):
    settings = make_flow_settings(tmp_path)
    write_files(settings.volume_folder, awkward.CONTENTS)
    invoices_table = run_from_folder(spark, settings).table("info_parse")
    fields = expected_fields_by_hash(awkward_dir)
    expected = {
        sha256_hex(content): (len(content), path, *fields[sha256_hex(content)])
        for path, content in awkward.CONTENTS.items()
        if content and path[0] not in "._"
    }
    assert collect_by_key(invoices_table.read().drop("modification_time")) == expected

    write_files(
        settings.volume_folder,
        {"late/copy.txt": awkward.INVOICE_TEXT.encode(), "late/old 1:00": b"Total: 8"},
    )
    os.utime(f"{settings.volume_folder}/late/old 1:00", (86_400, 86_400))
    run_from_folder(spark, settings)
    assert collect_by_key(
        invoices_table.read().filter("path like 'late/%'").select("path", "total"),
        "path",
    ) == {"late/old 1:00": (8,)}
    assert invoices_table.read().count() == len(expected) + 1


def test_notification_mode_ingests_only_notified_paths_once(spark, tmp_path):
    settings = make_flow_settings(tmp_path, notices=f"{tmp_path}/volume_files.parquet")
    write_files(settings.volume_folder, {"unnoticed": b"Total: 9"})
    for files in (
        {"first": b"Total: 1", "placeholder": b""},
        {"first": b"Total: 2", "placeholder": b"Total: 3"},
    ):
        write_files(settings.volume_folder, files)
        append_rows(
            tmp_path,
            "volume_files",
            [
                (path, make_timestamp(), len(content), None)
                for path, content in files.items()
            ]
            * 2,
        )
        invoices_df = run_from_folder(spark, settings).table("info_parse").read()
    assert collect_by_key(invoices_df.select("path", "total"), "path") == {
        "first": (1,),
        "placeholder": (3,),
    }
    backfill_df = settings.flow(spark).backfill(settings.scan(spark))
    assert collect_by_key(backfill_df.select("path", "total"), "path") == {
        "first": (2,),
        "placeholder": (3,),
    }


def test_notification_before_file_exists_does_not_mark_path_as_processed(
    spark, tmp_path
):
    settings = make_flow_settings(tmp_path, notices=f"{tmp_path}/volume_files.parquet")
    for files in ({}, {"slow": b"Total: 1"}):
        write_files(settings.volume_folder, files)
        append_rows(tmp_path, "volume_files", [("slow", make_timestamp(), 8, None)])
        invoices_df = run_from_folder(spark, settings).table("info_parse").read()
    assert collect_by_key(invoices_df.select("path", "total"), "path") == {"slow": (1,)}


def test_inferred_schema_includes_all_reply_keys(spark, data_dir):
    hashes_with_text = brute_force.get_hashes_with_text(data_dir)
    replies = {
        row["content_hash"]: (row["info"] or {}).get("result")
        for row in load(data_dir, "extractor_replies")
    }
    actual = collect_by_key(flows.invoice_flow_inferred(spark, data_dir))
    assert actual.keys() == brute_force.contents(data_dir).keys()
    for key, (
        _,
        non_null_columns,
        record,
        confidence,
        method,
        seller,
    ) in actual.items():
        result = (
            key in hashes_with_text
            and brute_force.parse_json_object(replies.get(key))
            or {}
        )
        non_null_keys = [name for name, value in result.items() if value is not None]
        expected_columns = [
            f"info_{name}" if name in ("path", "content_hash") else name
            for name in non_null_keys
        ]
        assert (
            non_null_columns == sorted(expected_columns) == sorted(json.loads(record))
        )
        if data_dir.endswith("sf0.01"):
            assert confidence == result.get("confidence")
            assert method == (result.get("payment") or {}).get("method")
            assert seller == (result.get("seller") or {}).get("name")


def test_refresh_recomputes_fields_with_new_extractor(spark, data_dir, tmp_path):
    texts = {
        row["content_hash"]: row["text"]
        for row in brute_force.run_sql_part(data_dir, "layouts")
    }
    expected = {
        key: brute_force.parse_header_fields(texts.get(key))
        for key in brute_force.contents(data_dir)
    }
    for _ in range(2):
        assert (
            collect_by_key(
                flows.stage_refresh(spark, data_dir, str(tmp_path)).drop("path")
            )
            == expected
        )


def test_refreshed_flow_preserves_upstream_tables_and_table_names_and_resumes(
    spark, tmp_path
):
    def get_upstream_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for stage in STAGES[:4]
            for file in (tmp_path / "out" / stage).rglob("*")
        }

    spark.sql("CREATE DATABASE refreshed")
    append_rows(tmp_path, "volume_files", [make_file_row("a", b"Total: 1\nSumme: 2")])
    flow = InvoiceFlow(spark, f"{tmp_path}/out", load_default_extensions(spark))
    flow.run(stream_table(spark, tmp_path, "volume_files"))
    flow.register("refreshed")
    mtimes_before = get_upstream_mtimes()
    flow = replace(
        flow, extractor=LabelExtractor({"sum": LabelRule(["Summe"], "amount")})
    )
    flow.refresh("info_extract")
    assert get_upstream_mtimes() == mtimes_before

    append_rows(tmp_path, "volume_files", [make_file_row("b", b"Summe: 3")])
    flow.run(stream_table(spark, tmp_path, "volume_files"))
    flow.register("refreshed")
    assert collect_by_key(
        spark.table("refreshed.info_parse").select("path", "sum"), "path"
    ) == {"a": (2,), "b": (3,)}
    with pytest.raises(ValueError, match="refresh the flow from file_convert"):
        replace(flow, converters=[]).run(stream_table(spark, tmp_path, "volume_files"))


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"catalog": ""}, "catalog"),
        ({"extractor": None}, "extractor"),
        ({"extractor": "https://model.example/chat"}, "URL#model"),
        ({"parser": "guess"}, "parser"),
        ({"infer_columns": True}, "language model"),
        ({"root": "/data", "output": "/data/c/s/files/tables"}, "outside the volume"),
    ],
)
def test_invalid_settings_raise_before_writing_output(tmp_path, change, complaint):
    with pytest.raises(ValueError, match=complaint):
        make_flow_settings(tmp_path, **change)
    assert not list(tmp_path.iterdir())


def test_stages_run_on_processing_time_trigger_with_custom_labels(spark, tmp_path):
    append_rows(tmp_path, "volume_files", [make_file_row("a", b"Summe (EUR): 1")])
    extractor = LabelExtractor(
        {"sum": LabelRule(["Summe (EUR)"], "amount"), "path": LabelRule(["Ablage"])}
    )
    flow = InvoiceFlow(
        spark, f"{tmp_path}/out", load_default_extensions(spark), extractor=extractor
    )
    queries = flow.run(
        stream_table(spark, tmp_path, "volume_files"), every="200 milliseconds"
    )
    try:
        queries[0].processAllAvailable()
        new_rows = [
            make_file_row("b", b"Summe (EUR): 2\nAblage: x"),
            make_file_row("c", b"Summe (EUR): 1"),
        ]
        append_rows(tmp_path, "volume_files", new_rows)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    invoices_df = flow.table("info_parse").read()
    assert collect_by_key(invoices_df.select("path", "sum", "info_path"), "path") == {
        "a": (1, None),
        "b": (2, "x"),
    }


def test_infers_columns_when_extractor_has_no_schema(spark, tmp_path):
    class PassthroughExtractor(Extractor):
        def extract(self, texts):
            return texts.withColumn(
                "info",
                expr("named_struct('result', text, 'error_message', string(null))"),
            )

    append_rows(
        tmp_path,
        "volume_files",
        [make_file_row("a", b'{"n": 1}'), make_file_row("b", b'{"n": 2.5, "s": "x"}')],
    )
    flow = InvoiceFlow(
        spark,
        f"{tmp_path}/out",
        load_default_extensions(spark),
        extractor=PassthroughExtractor(),
    )
    flow.run(stream_table(spark, tmp_path, "volume_files"))
    invoices_df = flow.table("info_parse").read()
    assert collect_by_key(invoices_df.select("path", "n", "s"), "path") == {
        "a": (1.0, None),
        "b": (2.5, "x"),
    }


def test_parses_only_original_bytes_without_converters(spark, awkward_dir, tmp_path):
    svg_df = read_table(spark, awkward_dir, "volume_files").filter(
        "path = 'art/total.svg'"
    )
    for converters, expected_total in ((None, Decimal(7)), ([], None)):
        flow = InvoiceFlow(
            spark, str(tmp_path), load_default_extensions(spark), converters=converters
        )
        assert [
            row["total"] for row in collect_rows(flow.invoices(flow.texts(svg_df)))
        ] == [expected_total]


def test_command_line(spark, awkward_dir, tmp_path, capsys):
    write_files(
        f"{tmp_path}/root/c/s/files",
        {"in/a.txt": b"Total: 1", "elsewhere/b.txt": b"Total: 2"},
    )
    common_args = [
        "--root",
        f"{tmp_path}/root",
        "--catalog",
        "c",
        "--schema",
        "s",
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(SystemExit):
        cli.main(["flow", *common_args])
    assert "missing settings: extractor" in capsys.readouterr().err

    spark.sql("CREATE DATABASE invoices")
    cli.main(
        [
            "flow",
            *common_args,
            "--extractor",
            "labels",
            "--subfolder",
            "in",
            "--database",
            "invoices",
        ]
    )
    assert collect_by_key(
        spark.table("invoices.info_parse").select("path", "total"), "path"
    ) == {"in/a.txt": (1,)}

    cli.main(
        [
            "refresh",
            "info_extract",
            *common_args,
            "--extractor",
            "invoice",
            "--database",
            "invoices",
        ]
    )
    assert collect_by_key(
        spark.table("invoices.info_parse").select("path", "totals.total"), "path"
    ) == {"in/a.txt": (1,)}

    cli.main(["backfill", *common_args, "--extractor", "invoice"])
    assert (
        VersionedTable(spark, f"{tmp_path}/out/backfill/invoices")
        .read()
        .agg(F.sum("totals.total"))
        .first()[0]
        == 3
    )

    cli.main(["query", "content_hash", awkward_dir, "--save", f"{tmp_path}/hashes"])
    assert spark.read.parquet(f"{tmp_path}/hashes").count() == len(awkward.FILES)
    timeout_args = ["--set", "patience=2 days"]
    cli.main(
        [
            "query",
            "stream_stalled_documents",
            awkward_dir,
            *timeout_args,
            "--save",
            f"{tmp_path}/late",
        ]
    )
    timeouts_df = spark.read.parquet(f"{tmp_path}/late").selectExpr(
        "unix_seconds(deadline) - unix_seconds(parsed_at)"
    )
    assert set(timeouts_df.collect()) == {(2 * 86_400,)}
    with pytest.raises(SystemExit):
        cli.main(["query", "content_hash", awkward_dir, *timeout_args])
    cli.main(["list"])
    assert "payables_aging" in capsys.readouterr().out
