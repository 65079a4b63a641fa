"""Calls to models, through stand-in transports. The URLs, token, texts and answers are made up for the tests."""

import io
import json
import time
import uuid
from collections import defaultdict
from dataclasses import replace
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from billfold.operators.extract import LanguageModelExtractor
from billfold.operators.parse import LayoutModelParser
from billfold.plans.flow import InvoiceFlow
from billfold.plans.settings import (
    FlowSettings,
    ModelSettings,
    load_default_extensions,
    run_from_folder,
)
from billfold.queries.documents import scan_layout_parse
from billfold.queries.extraction import extraction_resend, kie_invoice, model_extract
from billfold.queries.sql import get_statement
from billfold.sources.endpoints import ChatProtocol, Endpoint, ServiceUnavailableError
from billfold.sources.tables import read_table, stream_table
from tests import awkward, brute_force
from tests.helpers import (
    append_rows,
    assert_table_equal,
    make_timestamp,
    make_file_row,
    collect_by_key,
    write_files,
    load,
    make_reply_row,
    collect_rows,
    run_sql,
    sha256_hex,
)

ENDPOINT_URL = "https://model.example/v1"


def test_retries_only_transient_errors_with_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)

    def make_endpoint(*failures):
        remaining = list(failures)

        def transport(*_):
            if remaining:
                raise remaining.pop(0)
            return b"fine"

        return Endpoint(ENDPOINT_URL, transport=transport)

    rate_limited, bad_request = (
        HTTPError(ENDPOINT_URL, status, "no", None, None) for status in (429, 400)
    )
    assert (
        make_endpoint(rate_limited, TimeoutError(), ConnectionResetError()).post(
            b"x", "text/plain"
        )
        == "fine"
    )
    assert len(delays) == 3 and delays[0] < delays[2]
    for failures, expected_error in (
        ([bad_request], HTTPError),
        ([rate_limited] * 4, ServiceUnavailableError),
    ):
        with pytest.raises(expected_error):
            make_endpoint(*failures).post(b"x", "text/plain")
    assert len(delays) == 6


@pytest.mark.parametrize(
    ("header", "pause"), [("7", 7), ("86400", 86_400), ("tomorrow", 0)]
)
def test_honors_retry_after_header(monkeypatch, header, pause):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)

    def transport(*_):
        raise HTTPError(ENDPOINT_URL, 429, "busy", {"Retry-After": header}, None)

    with pytest.raises(ServiceUnavailableError):
        Endpoint(ENDPOINT_URL, attempts=2, backoff_seconds=0, transport=transport).post(
            b"x", "text/plain"
        )
    assert delays == [pause]


def test_settings_configure_bearer_token_and_limit_concurrency(spark, tmp_path):
    def transport(url, body, headers, timeout):
        response = (
            f"{headers['Authorization']} from task {TaskContext.get().partitionId()}"
        )
        return json.dumps({"choices": [{"message": {"content": response}}]}).encode()

    (tmp_path / "token").write_text("made-up\n")
    locations = {"root": "/in", "catalog": "c", "schema": "s", "output": "/out"}
    settings = FlowSettings(
        **locations,
        extractor=f"{ENDPOINT_URL}#small",
        token_file=f"{tmp_path}/token",
        max_tasks=2,
    )
    model = settings.flow(spark).extractor
    model = replace(model, service=replace(model.service, transport=transport))
    texts_df = spark.range(0, 100, 1, 8).selectExpr(
        "string(id) AS content_hash", "string(id) AS text"
    )
    responses = {
        row["result"]
        for row in collect_rows(model.extract(texts_df).select("info.result"))
    }
    assert responses == {"Bearer made-up from task 0", "Bearer made-up from task 1"}


def test_chat_protocol_sends_expected_http_request(monkeypatch):
    sent_requests = []

    def urlopen(request, timeout):
        sent_requests.append(
            (
                request.get_method(),
                request.full_url,
                request.headers,
                json.loads(request.data),
                timeout,
            )
        )
        return io.BytesIO(b'{"choices": [{"message": {"content": "{}"}}]}')

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    endpoint = Endpoint(
        ENDPOINT_URL, headers=lambda: {"Authorization": "Bearer made-up"}
    )
    assert ChatProtocol("m", "rules").send(endpoint, "it's text").result == "{}"
    [(method, url, headers, body, timeout)] = sent_requests
    assert (method, url, timeout, body["model"], body["messages"][1]["content"]) == (
        "POST",
        ENDPOINT_URL,
        120,
        "m",
        "it's text",
    )
    assert headers == {
        "Content-type": "application/json",
        "Authorization": "Bearer made-up",
    }


def test_settings_resolve_urls_to_models():
    assert ModelSettings(parser=ENDPOINT_URL).chosen_parser() == LayoutModelParser(
        Endpoint(ENDPOINT_URL)
    )
    assert ModelSettings(
        extractor=f"{ENDPOINT_URL}#small"
    ).chosen_extractor() == LanguageModelExtractor(Endpoint(ENDPOINT_URL), "small")


def test_sends_each_text_once_and_records_errors_per_row(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def transport(url, body, headers, timeout):
        text = json.loads(body)["messages"][1]["content"]
        (calls_dir / uuid.uuid4().hex).write_text(text)
        if text == "too long":
            raise HTTPError(url, 413, "Too Large", None, None)
        return json.dumps(
            {"choices": [{"message": {"content": json.dumps({"echo": text})}}]}
        ).encode()

    model = LanguageModelExtractor(Endpoint(ENDPOINT_URL, transport=transport), "small")
    append_rows(
        tmp_path,
        "page_texts",
        [("a", 2, "two"), ("a", 1, "one"), ("b", 1, "too long"), ("c", 1, " ")],
    )
    model_extract(spark, tmp_path, f"{tmp_path}/out", model)
    append_rows(tmp_path, "page_texts", [("d", 1, "later")])
    assert collect_by_key(
        model_extract(spark, tmp_path, f"{tmp_path}/out", model).drop("origin")
    ) == {
        "a": ('{"echo": "one\\ntwo"}', None),
        "b": (None, "HTTPError: HTTP Error 413: Too Large"),
        "c": (None, "empty text"),
        "d": ('{"echo": "later"}', None),
    }
    assert sorted(call.read_text() for call in calls_dir.iterdir()) == [
        "later",
        "one\ntwo",
        "too long",
    ]


def test_sends_each_scan_once_and_rasterizes_svgs_to_png(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def transport(url, body, headers, timeout):
        (calls_dir / uuid.uuid4().hex).write_bytes(body)
        if body.endswith(b"locked"):
            raise HTTPError(url, 422, "Locked", None, None)
        element = {"type": "title", "content": body[1:4].decode(), "page_id": 0}
        return (
            b"<html>"
            if body.endswith(b"garbled")
            else json.dumps({"document": {"elements": [element]}}).encode()
        )

    model = LayoutModelParser(Endpoint(ENDPOINT_URL, transport=transport))
    contents = [
        b"%PDF",
        b"%PDF",
        b"%PDF locked",
        b"II*\x00 garbled",
        b"plain",
        awkward.SVG.encode(),
    ]
    append_rows(
        tmp_path,
        "volume_files",
        [make_file_row(str(index), content) for index, content in enumerate(contents)],
    )
    append_rows(tmp_path, "mime_extensions", [])
    assert collect_by_key(
        scan_layout_parse(spark, tmp_path, model=model).drop("parser")
    ) == {
        sha256_hex(contents[0]): (1, "title", 0, "PDF", None),
        sha256_hex(contents[2]): (
            None,
            None,
            None,
            None,
            "HTTPError: HTTP Error 422: Locked",
        ),
        sha256_hex(contents[3]): (
            None,
            None,
            None,
            None,
            "the answer is not JSON that Spark can read",
        ),
    }
    assert len(list(calls_dir.iterdir())) == 3

    flow = InvoiceFlow(spark, f"{tmp_path}/out", load_default_extensions(spark), model)
    texts = collect_by_key(
        flow.texts(read_table(spark, tmp_path, "volume_files")).select("path", "text"),
        "path",
    )
    assert {path: text for path, (text,) in texts.items() if text} == {
        "0": "PDF",
        "5": "PNG",
    }
    assert len(list(calls_dir.iterdir())) == 3 + 4


def test_staged_flow_calls_each_model_once_per_content_hash(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def transport(url, body, headers, timeout):
        (calls_dir / uuid.uuid4().hex).write_text(url)
        if url.endswith("layout"):
            return json.dumps(
                {"document": {"elements": [{"content": body[1:4].decode()}]}}
            ).encode()
        invoice = {
            "invoice": {"invoiceNumber": json.loads(body)["messages"][1]["content"]}
        }
        return json.dumps(
            {"choices": [{"message": {"content": json.dumps(invoice)}}]}
        ).encode()

    layout, chat = (
        Endpoint(f"{ENDPOINT_URL}/{name}", transport=transport)
        for name in ("layout", "chat")
    )
    output_dir = f"{tmp_path}/out"
    extensions = load_default_extensions(spark)
    flow = InvoiceFlow(
        spark,
        output_dir,
        extensions,
        LayoutModelParser(layout),
        LanguageModelExtractor(chat, "small"),
    )
    contents = {"scan": b"%PDF", "drawing": awkward.SVG.encode(), "note": b"plain"}
    for prefix in ("", "later "):
        append_rows(
            tmp_path,
            "volume_files",
            [
                make_file_row(prefix + path, content)
                for path, content in contents.items()
            ],
        )
        flow.run(stream_table(spark, tmp_path, "volume_files"))
    invoices_df = (
        flow.table("info_parse")
        .read()
        .select("path", "invoice.invoiceNumber", "error_message")
    )
    assert collect_by_key(invoices_df, "path") == {
        "scan": ("PDF", None),
        "drawing": ("PNG", None),
        "note": (None, "empty text"),
    }
    assert (
        sorted(call.read_text() for call in calls_dir.iterdir())
        == [chat.url] * 2 + [layout.url] * 2
    )


def test_text_layer_parser_preserves_pdf_text_and_reports_errors_for_scans(
    spark, data_dir
):
    elements = defaultdict(list)
    for row in collect_rows(
        scan_layout_parse(spark, data_dir, model="text-layer").orderBy("position")
    ):
        elements[row["content_hash"]].append(row)
    for key, file in brute_force.contents(data_dir).items():
        if text := brute_force.pdf_text(file["content"]):
            assert "\n".join(row["content"] for row in elements[key]) == text
            assert all(
                row["element_type"] and not row["error_message"]
                for row in elements[key]
            )
        elif file["content"].startswith(
            (b"%PDF", b"\x89PNG", b"\xff\xd8\xff", b"II*\x00")
        ):
            assert [bool(row["error_message"]) for row in elements[key]] == [True]
        else:
            assert key not in elements


def test_layout_parse_prefers_recorded_replies_over_text_layer(spark, sample_dir):
    actual_df = scan_layout_parse(spark, sample_dir).filter("position is not null")
    contents = brute_force.contents(sample_dir)
    recorded_hashes = {
        row["content_hash"] for row in load(sample_dir, "parser_replies")
    } & contents.keys()
    elements = run_sql(sample_dir, get_statement("document_elements"))
    expected = elements.filter(
        [key in recorded_hashes for key in elements["content_hash"].to_pylist()]
    )
    assert_table_equal(
        actual_df.filter("parser = 'recorded'").drop("parser", "error_message"),
        expected,
    )
    assert {
        row["content_hash"]
        for row in collect_rows(actual_df.filter("parser = 'text_layer'"))
    } == {
        key for key, file in contents.items() if brute_force.pdf_text(file["content"])
    } - recorded_hashes


@pytest.mark.parametrize("status", [401, 503])
def test_outage_fails_query_and_rerun_processes_all_documents(spark, tmp_path, status):
    def transport(url, body, headers, timeout):
        if not (tmp_path / "mended").exists():
            raise HTTPError(url, status, "no", None, None)
        return b'{"choices": [{"message": {"content": "{}"}}]}'

    model = LanguageModelExtractor(
        Endpoint(ENDPOINT_URL, backoff_seconds=0, transport=transport)
    )
    append_rows(tmp_path, "page_texts", [("a", 1, "one"), ("b", 1, "two")])
    with pytest.raises(StreamingQueryException, match=f"HTTP Error {status}"):
        model_extract(spark, tmp_path, f"{tmp_path}/out", model)
    (tmp_path / "mended").touch()
    assert collect_by_key(
        model_extract(spark, tmp_path, f"{tmp_path}/out", model)
    ) == dict.fromkeys("ab", ("model", "{}", None))


def test_settings_configure_parser_options_prompt_and_schema_inference(spark, tmp_path):
    def transport(url, body, headers, timeout):
        if body.startswith(b"%PDF"):
            return json.dumps({"document": {"elements": [{"content": url}]}}).encode()
        content_by_role = {
            message["role"]: message["content"]
            for message in json.loads(body)["messages"]
        }
        return json.dumps(
            {"choices": [{"message": {"content": json.dumps(content_by_role)}}]}
        ).encode()

    endpoint = Endpoint(ENDPOINT_URL, transport=transport)
    model_options = {
        "parser": endpoint,
        "parser_options": {"version": "2.0"},
        "extractor": endpoint,
        "prompt": "Be brief.",
    }
    locations = {
        "root": f"{tmp_path}/root",
        "catalog": "c",
        "schema": "s",
        "output": f"{tmp_path}/out",
    }
    settings = FlowSettings(**locations, **model_options, infer_columns=True)
    write_files(settings.volume_folder, {"scan": b"%PDF"})
    spark.sql("CREATE DATABASE inferred")
    run_from_folder(spark, settings).register("inferred")
    actual_df = spark.sql("SELECT path, system, `user` FROM inferred.info_parse")
    assert collect_by_key(actual_df, "path") == {
        "scan": ("Be brief.", f"{ENDPOINT_URL}?version=2.0")
    }


def test_resend_replays_recorded_retries_and_is_idempotent(spark, data_dir, tmp_path):
    def is_usable(reply):
        return (
            brute_force.parse_json_object((reply["info"] or {}).get("result"))
            is not None
        )

    hashes_with_text = brute_force.get_hashes_with_text(data_dir)
    extracted_hashes = {
        reply["content_hash"]
        for reply in load(data_dir, "extractor_replies")
        if is_usable(reply)
    }
    expected = dict.fromkeys(
        hashes_with_text - extracted_hashes, ("waiting", 0, None, None, None)
    )
    retries = {
        (retry["replied_at"], retry["request_id"]): retry
        for retry in load(data_dir, "extractor_retries")
    }
    for (_, request_id), retry in sorted(retries.items()):
        status, reply_count, *stored_reply = expected.get(
            retry["content_hash"], ("recovered", 0)
        )
        result, error = retry["info"].values() if retry["info"] else (None, None)
        if status != "recovered":
            if is_usable(retry) or not (error or "").startswith(
                ("RATE_LIMITED:", "UNAVAILABLE:")
            ):
                status, *stored_reply = (
                    "recovered" if is_usable(retry) else "failed",
                    request_id,
                    result,
                    error,
                )
            expected[retry["content_hash"]] = status, reply_count + 1, *stored_reply
    for _ in range(2):
        assert (
            collect_by_key(extraction_resend(spark, data_dir, str(tmp_path)))
            == expected
        )


def test_resend_tolerates_outage_and_skips_already_extracted_documents(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def transport(url, body, headers, timeout):
        if not (tmp_path / "mended").exists():
            raise HTTPError(url, 503, "no", None, None)
        text = json.loads(body)["messages"][-1]["content"]
        (calls_dir / uuid.uuid4().hex).write_text(text)
        return json.dumps(
            {
                "choices": [
                    {"message": {"content": "{}" if text == "easy" else "no idea"}}
                ]
            }
        ).encode()

    def run_resend():
        model = LanguageModelExtractor(
            Endpoint(ENDPOINT_URL, backoff_seconds=0, transport=transport)
        )
        return collect_by_key(
            extraction_resend(spark, tmp_path, f"{tmp_path}/out", model, calls=2).drop(
                "request_id"
            )
        )

    names = ["done", "easy", "hard"]
    append_rows(
        tmp_path,
        "parser_replies",
        [(name, make_timestamp(), awkward.tree({"content": name})) for name in names],
    )
    append_rows(
        tmp_path,
        "extractor_replies",
        [make_reply_row("done", "{}"), make_reply_row("hard", None, "failed")],
    )
    assert run_resend() == dict.fromkeys(["easy", "hard"], ("waiting", 2, None, None))
    (tmp_path / "mended").touch()
    for reply_count in (4, 6):
        assert run_resend() == {
            "easy": ("recovered", 3, "{}", None),
            "hard": ("failed", reply_count, "no idea", None),
        }
    assert (
        sorted(call.read_text() for call in calls_dir.iterdir())
        == ["easy"] + ["hard"] * 4
    )


def test_model_extract_falls_back_to_rules_and_returns_full_invoices(spark, sample_dir):
    replies = collect_by_key(model_extract(spark, sample_dir))
    assert replies.keys() == {
        row["content_hash"]
        for row in brute_force.run_sql_part(sample_dir, "archived_texts")
    }
    for origin, result, error in replies.values():
        assert origin == "rules" and (result is None) != (error is None)
    for item in run_sql(sample_dir, get_statement("kie_line_items")).to_pylist():
        line = json.loads(replies[item["content_hash"]][1])["lineItems"][
            item["position"] - 1
        ]
        assert (line["lineNumber"], line["serialNumbers"]) == (
            item["line_number"],
            item["serial_numbers"],
        )


def test_rule_based_extraction_mostly_agrees_with_model(spark, sample_dir):
    published = run_sql(sample_dir, get_statement("invoice_tables_publish")).to_pylist()
    model_rows = {row["content_hash"]: row for row in published}
    rule_rows = collect_rows(kie_invoice(spark, sample_dir))
    pairs = [
        (row, model_rows[row["content_hash"]])
        for row in rule_rows
        if row["content_hash"] in model_rows
    ]
    assert len(pairs) > 0.8 * len(model_rows)
    for field in (
        "invoice_number",
        "invoice_date",
        "buyer_name",
        "total",
        "line_count",
        "serial_count",
    ):
        assert sum(
            rule_row[field] == model_row[field] for rule_row, model_row in pairs
        ) > 0.7 * len(pairs), field
