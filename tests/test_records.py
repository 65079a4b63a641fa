"""Whole invoices by rules, and each document's final record. The invoices and replies are made up for the tests."""

import json

from pyspark.sql.functions import avg, col

from billfold.operators.extract import InvoiceRuleExtractor
from billfold.operators.invoices import reconcile_invoices
from billfold.plans.flow import InvoiceFlow
from billfold.queries.invoices import invoice_best_record
from billfold.queries.sql import get_statement
from billfold.sources.tables import read_tables
from tests import awkward, brute_force
from tests.helpers import (
    append_rows,
    make_timestamp,
    collect_by_key,
    make_reply_row,
    run_sql,
)

HEADER_TEXT = (
    "Beleg-Nr.: R-7\nDatum: 28.02.2025\nPay by: 03/30/2025\nLieferant: Ämber <Süd>\n1 Weg\nOrt 12345\n"
    "BILL TO: Birch\nDetails\n"
)
PLAIN_TEXT_ITEMS = "010 | P-1 | Bolt <5 kg | 3 | 2 | 1,000.00 | 2,000.00\nS/N: a, b\n020 | | Nut | 1 | x | 0.50 | 0.50"
HTML_TABLE_ITEMS = (
    "<TABLE><tr><th>Line</th><th>Part</th></tr><tr><td>010</td> <td>P-1</td><td>Bolt &lt;5 kg</td><td>3</td><td>2</td>"
    '<td>1,000.00</td><td><b>2,000.00</b></td></tr><tr><td colspan="7">S/N: a, b</td></tr>'
    "<tr><td>020</td><td></td><td>Nut</td><td>1</td><td>x</td><td>0.50</td><td>0.50</td></tr></TABLE>"
)
TOTALS_TEXT = "\nNetto: 2,000.50\nGrand total: 2000.5\nWährung: EUR"


def test_plain_text_and_html_tables_yield_same_invoice(spark):
    texts = {
        "printed": HEADER_TEXT + PLAIN_TEXT_ITEMS + TOTALS_TEXT,
        "table": HEADER_TEXT + HTML_TABLE_ITEMS + TOTALS_TEXT,
        "letter": "Seller: nobody",
        "blank": "\N{IDEOGRAPHIC SPACE}\n",
        "null": None,
    }
    extracted_df = InvoiceRuleExtractor().extract(
        spark.createDataFrame(texts.items(), "content_hash string, text string")
    )
    actual = collect_by_key(extracted_df.select("content_hash", "info.*"))
    assert [actual[name] for name in ("letter", "blank", "null")] == [
        (None, "no fields")
    ] + [(None, "empty text")] * 2
    assert actual["table"] == actual["printed"]
    assert json.loads(actual["table"][0]) == {
        "invoice": {
            "invoiceNumber": "R-7",
            "invoiceDate": "2025-02-28",
            "dueDate": "2025-03-30",
            "amountDue": {"currency": "EUR"},
        },
        "seller": {"name": "Ämber <Süd>", "address": ["1 Weg", "Ort 12345"]},
        "buyer": {"name": "Birch", "address": []},
        "shipTo": {"address": []},
        "lineItems": [
            {
                "lineNumber": "010",
                "manufacturerPartNumber": "P-1",
                "description": "Bolt <5 kg",
                "quantityOrdered": 3,
                "quantityShipped": 2,
                "unitPrice": 1000,
                "extendedPrice": 2000,
                "serialNumbers": ["a", "b"],
            },
            {
                "lineNumber": "020",
                "description": "Nut",
                "quantityOrdered": 1,
                "unitPrice": 0.5,
                "extendedPrice": 0.5,
                "serialNumbers": [],
            },
        ],
        "totals": {"subtotal": 2000.5, "total": 2000.5, "currency": "EUR"},
    }


def test_rule_extracted_line_items_reconcile_for_each_mime_type(
    spark, sample_dir, tmp_path
):
    files_df, extensions_df = read_tables(
        spark, sample_dir, "volume_files", "mime_extensions"
    )
    invoices_df = InvoiceFlow(
        spark, str(tmp_path), extensions_df, extractor=InvoiceRuleExtractor()
    ).backfill(files_df)
    reconciled_df = (
        reconcile_invoices(invoices_df)
        .dropna(subset="lines_ok")
        .join(invoices_df, "content_hash")
    )
    pass_rates = collect_by_key(
        reconciled_df.groupBy("mime_type").agg(avg(col("lines_ok").cast("int"))),
        "mime_type",
    )
    assert pass_rates.keys() >= {
        "application/pdf",
        "image/svg+xml",
        "text/html",
        "text/plain",
    }
    assert all(rate > 0.8 for (rate,) in pass_rates.values()), pass_rates


def test_best_record_uses_highest_priority_source(spark, tmp_path):
    def make_invoice_json(invoice_number):
        return json.dumps(
            {"invoice": {"invoiceNumber": invoice_number}, "totals": {"total": 5}}
        )

    layout = awkward.tree({"content": "Invoice No: by rules\nTotal: 7"})
    append_rows(
        tmp_path,
        "parser_replies",
        [(key, make_timestamp(), layout) for key in "abcd"]
        + [("e", make_timestamp(), "{")],
    )
    initial_replies = {
        "a": make_invoice_json("old"),
        "b": f"Here: {make_invoice_json('wrapped')}",
        "c": make_invoice_json("cut")[:-1],
        "f": make_invoice_json("F"),
    }
    append_rows(
        tmp_path,
        "extractor_replies",
        [make_reply_row(*reply) for reply in initial_replies.items()],
    )
    retries = [
        (1, *make_reply_row("a", make_invoice_json("new"))),
        (2, *make_reply_row("a", f"[{make_invoice_json('newest')}]", days=1)),
    ]
    append_rows(
        tmp_path,
        "extractor_retries",
        retries * 2 + [(3, *make_reply_row("g", None, "TIMEOUT: no answer"))],
    )
    labels = [
        ("d", "total", "1.00"),
        ("d", "total", None),
        ("f", "total", "5.00"),
        ("unknown", "total", "2.00"),
    ]
    append_rows(
        tmp_path,
        "field_labels",
        [(label_id, *label, make_timestamp()) for label_id, label in enumerate(labels)],
    )
    records_df = invoice_best_record(spark, tmp_path)
    assert collect_by_key(
        records_df.select(
            "content_hash", "source", "invoice_number", "total", "corrected_fields"
        )
    ) == {
        "a": ("model", "new", "5.00", 0),
        "b": ("repaired", "wrapped", "5.00", 0),
        "c": ("fallback", "by rules", "7.00", 0),
        "d": ("fallback", "by rules", None, 1),
        "e": ("none", None, None, 0),
        "f": ("model", "F", "5.00", 0),
        "g": ("none", None, None, 0),
    }


def test_best_records_match_merged_replies_and_labels(spark, data_dir):
    actual = collect_by_key(
        invoice_best_record(spark, data_dir).select("content_hash", "source", "total")
    )
    merged_replies = run_sql(data_dir, get_statement("retry_merge")).to_pylist()
    assert actual.keys() == {
        row["content_hash"]
        for row in merged_replies + brute_force.run_sql_part(data_dir, "layouts")
    }
    parsed_replies = brute_force.run_sql_part(data_dir, "typed_replies")
    totals = {
        (row["content_hash"], row["request_id"]): row["total"] for row in parsed_replies
    }
    labels = brute_force.run_sql_part(data_dir, "current_labels")
    labeled_totals = {
        row["content_hash"]: row["field_value"]
        for row in labels
        if row["field_name"] == "total"
    }
    for reply in merged_replies:
        key = reply["content_hash"]
        total = totals[reply["content_hash"], reply["request_id"]]
        assert (actual[key][0] == "model") == reply["usable"]
        if reply["usable"]:
            assert actual[key][1] == labeled_totals.get(
                key, None if total is None else str(total)
            )
