"""Small input tables in which nearly every row is an edge case.

All files, replies, names and addresses are synthetic test data, and many are intentionally malformed.
"""

import gzip
import io
import json
import zipfile

from tests.helpers import (
    append_rows,
    make_timestamp,
    make_file_row,
    make_pdf,
    make_reply_row,
    sha256_hex,
)

INVOICE_TEXT = (
    "Seller: Ämber & Co\r\n\r\n\u00a0INVOICE NO:  A-1 \u2028Invoice Date: 2025-02-28\nDue Date: 2025-02-30\n"
    "PO Number:\nPO Number: second\nSubtotal: 5\nTotal: 1,234.5\nCurrency: EUR"
)
SVG = '<svg width="90" height="40"><text y="9"/><text x="2" y="20"><tspan>Total: </tspan>7 </text><text> </text></svg>'
HTML = (
    "\ufeff \n<!DocType HTML><title>Bill</title><!-- <p>Total: 0</p> --><SCRIPT>a='<p>Total: 1</p>'</SCRIPT>"
    "<pre>Seller: A &amp;lt; B&nbsp;&copy;<BR/>Total: 2</pre></P><tr><td>x</td><TH>y</TH></tr> 1 < 2"
)


def _build_zip(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


SCANS = [b"\x89PNG\r\n\x1a\n" + bytes([index]) for index in range(40)]
HASHES = [sha256_hex(scan) for scan in SCANS]

CONTENTS = {
    "mail/a b+c.TXT": INVOICE_TEXT.encode(),
    "mail/bom.txt": b"\xef\xbb\xbf" + INVOICE_TEXT.encode(),
    "mail/only-bom.txt": b"\xef\xbb\xbf",
    "mail/legacy.txt": "Seller: Ämber".encode("cp1252"),
    "mail/wide.txt": INVOICE_TEXT.encode("utf-16"),
    "mail/blank.csv": b" \r\n\t",
    "mail/contacts.eml": b"a.b@x.example,A@y.example@z.example 1.2.3.4.5 v1.2.3.4 999.0.0.1 10.0.0.1_ a.b@x.example",
    "web/page.pdf": HTML.encode(),
    "web/late.html": b" " * 600 + b"<html><p>Total: 3</p>",
    "web/broken.htm": b"<html>\xff<p>x\xe2\x82</p>",
    "web/empty.html": b"<html></html>",
    "art/total.svg": SVG.encode(),
    "art/shape": b'<?xml version="1.0"?><svg width="8" height="8"><circle cx="4" cy="4" r="3" fill="#0a0"/></svg>',
    "art/cut.svg": b"<svg><text>Seller: &lt;\xff&gt;</text><text>never closed",
    "data/feed.xml": b"\xef\xbb\xbf\t<?XML version='1.0'?><a/>",
    "data/ok.txt": b' [1, {"a": null}] ',
    "data/twice.json": b'{"a": {"b": 1, "b": 2}}',
    "data/trailing.json": b'{"a": 1} and more',
    "data/scalar.json": b'"text"',
    "docs/two pages.PDF": make_pdf(
        rb"(Total: 9) Tj ( Seller: \304 \(x\) ) Tj", b"(Total: 1) Tj", compress=True
    ),
    "docs/picture.pdf": make_pdf(b"q /Im1 Do Q"),
    "docs/cut.pdf": make_pdf(b"(Total: 4) Tj")[:-9],
    "docs/sheet.XLSX": _build_zip(first=b"one", second=b"two"),
    "docs/docx": _build_zip(only=b""),
    "docs/cut.zip": _build_zip(first=b"one")[:30],
    "docs/rows.csv.gz": gzip.compress(b"a,b\n", mtime=0),
    "docs/cut.gz": gzip.compress(b"a,b\n" * 50, mtime=0)[:20],
    "top.": b"GIF89a",
    ".pdf": b"PAR1",
    "..a.png": b"\x00\x01",
    "_hidden/x.jpg": b"\xff\xd8\xff",
    "void/nothing.pdf": b"",
    "void/unreadable.PNG": None,
    "void/unreadable": None,
}

FILES = [
    *(
        make_file_row(path, content, days=index)
        for index, (path, content) in enumerate(CONTENTS.items())
    ),
    *(
        make_file_row(
            f"scans/{index}.png", SCANS[index], days=23, hours=12, minutes=index - 5
        )
        for index in range(30)
    ),
    *(
        make_file_row(f"copies/{name}.txt", INVOICE_TEXT.encode())
        for name in ("Z", "a", "é")
    ),
    make_file_row("copies/older.png", SCANS[1], days=-90),
]

ARRIVALS = [
    (1, make_timestamp(), *make_file_row("new/x.png", SCANS[30], days=-200)),
    (1, make_timestamp(), *make_file_row("new/x.png", SCANS[30], days=-200)),
    (2, make_timestamp(), *make_file_row("new/x.png", SCANS[31], hours=-24)),
    (3, make_timestamp(microseconds=-1), *make_file_row("new/y.png", SCANS[30])),
    (
        4,
        make_timestamp(hours=30),
        *make_file_row("mail/bom.txt", SCANS[32], hours=6, minutes=30),
    ),
    (5, make_timestamp(hours=1), *make_file_row("mail/legacy.txt", None)),
    (
        6,
        make_timestamp(hours=1, microseconds=-1),
        *make_file_row("void/unreadable", None),
    ),
    (7, make_timestamp(days=2), *make_file_row("void/nothing.pdf", SCANS[33])),
    (8, make_timestamp(days=3), *make_file_row("again", SCANS[1], days=-300)),
    (9, make_timestamp(days=3), *make_file_row("new/empty", b"")),
    (10, make_timestamp(days=-1), *make_file_row("new/z.png", SCANS[31])),
]


def tree(*elements, **extra_fields):
    return json.dumps(
        {
            "document": {"pages": [{"id": 0}, None], "elements": list(elements)},
            **extra_fields,
        }
    )


HTML_TABLE = (
    "<table><TR><th>Part</th><td>plain</td><th> A &amp; B </th></TR><thead></thead>"
    "<tr class='x'><td colspan=\"2\">S/N: <b>1</b></td><td></td><TD>&amp;lt;</TD><td>extra</td></tr><tr></tr>"
    "<tr><td>last</td><td>open</tr><tr><td>never closed</td>"
)
LAYOUTS = [
    tree(
        {"type": "text", "content": INVOICE_TEXT + "\ns1 S2", "page_id": 0},
        metadata={"version": "2.0"},
    ),
    tree(
        {"content": "a"},
        {},
        {"content": None},
        None,
        "stray",
        [1],
        {"content": 3},
        {"content": {"k": 1}},
    ),
    tree(
        {"type": 7, "content": "", "page_id": 1.0},
        {"Type": "x", "content": True, "page_id": "2"},
    ),
    tree(
        {"type": "table", "content": HTML_TABLE, "page_id": 2**63},
        {"type": "table"},
        {"type": "Table", "content": HTML_TABLE},
    ),
    tree(metadata={"version": 2}, error_status={"code": 1}),
    tree({"content": " \t\n"}),
    tree({"content": "\u3000"}),
    None,
    "",
    '"bare"',
    "null",
    '{"document": {"elements": null}, "error_status": "locked"}',
    '{"document": {"elements": {"content": "x"}, "pages": 3}}',
    '{"document": {"elements": "[1]"}}',
    '{"Document": {"elements": []}}',
    '{"document": {"elements": [{"content": "a", "content": "b"}]}}',
    tree({"content": "cut"})[:-2],
    tree({"content": "trailing"}) + "] x",
    *(
        tree({"type": "text", "content": f"Invoice No: B-{index}\nTotal: 10.00"})
        for index in range(8)
    ),
]


def invoice(
    number="A-1",
    seller="Ämber & Co",
    lines=(),
    total=1234.5,
    address=("1 Way",),
    **header,
):
    dates = {"invoiceDate": "2025-02-28", "dueDate": "2025-12-01"}
    amount_due = {"currency": " eur", "value": total}
    return {
        "invoice": {
            "invoiceNumber": number,
            "purchaseOrderNumber": "p1 ",
            "amountDue": amount_due,
            **dates,
            **header,
        },
        "seller": {"name": seller, "address": address},
        "lineItems": lines,
        "totals": {
            "subtotal": 20,
            "tax": 1214.5,
            "shipping": 0,
            "total": total,
            "currency": "EUR",
        },
    }


def line(price=10, shipped=2, serials=(), part=" ab-1"):
    amounts = {
        "quantityOrdered": 3,
        "quantityShipped": shipped,
        "unitPrice": price,
        "extendedPrice": 20,
    }
    return {
        "lineNumber": "010",
        "manufacturerPartNumber": part,
        "serialNumbers": serials,
        **amounts,
    }


RESULTS = [
    invoice(lines=[line(serials=["s1", " S1", "n/a", None, "", "gone"])]),
    invoice(
        " a-1 ",
        "ÄMBER & CO ",
        [line(20.005, 1.5), None, "text", line("4.99", True)],
        "1234.50",
        [" 1 WAY", "", None],
    ),
    invoice(
        1006,
        "Amber",
        [line(20.01, serials=["S1"]), line(5), line(-3)],
        "$1,250.005 net",
        invoiceDate="02/30/2025",
    ),
    invoice(
        "", None, None, "1.250,00", invoiceDate=" 31.12.2024 ", dueDate="12/31/2025"
    )
    | {"buyer": {"name": " B "}},
    invoice(
        "C",
        "Other",
        {"not": "a list"},
        1e17,
        "one line",
        invoiceDate="2025-2-28",
        dueDate="2025-12-31\n",
    ),
    invoice("D", "Other", [line(serials="S9", part=None)], -5, [], dueDate="2025-01-01")
    | {"path": "x", "note": 1},
    invoice("E", "Third", total=True, dueDate="2025-10-02")
    | {"note": {"deep": [[1, 2.5], []]}, "odd key.`": [None]},
    invoice("F", "Third", total=0.005, dueDate="2025-10-01")
    | {"big": 2**63, "empty": {}, "none": None, "list": []},
    {
        "invoice": "text",
        "seller": [1],
        "totals": {"currency": "usd\n"},
        "shipTo": {"address": [None]},
        "content_hash": 5,
    },
    {},
    '{"invoice": {"invoiceNumber": "1", "invoiceNumber": "2"}}',
    f"```json\n{json.dumps(invoice('G'))}\n```",
    f"{json.dumps(invoice('H'))}\nPlease check.",
    [invoice("I")],
    [{"a": 1}, {"b": 2}],
    json.dumps(invoice("J"))[:-1],
    "{'single': 1}",
    "null",
    " \n",
    None,
]
REPLIES = [
    *(
        make_reply_row(HASHES[index], result, days=23, hours=12, minutes=60 - index % 2)
        for index, result in enumerate(RESULTS)
    ),
    make_reply_row(
        HASHES[20], None, "RATE_LIMITED: slow down", days=23, hours=13, microseconds=1
    ),
    make_reply_row(
        HASHES[21], "{", "Timeout: no code", days=23, hours=12, microseconds=-1
    ),
    make_reply_row(
        HASHES[22],
        invoice("B-4", total=10),
        "PARTIAL: page skipped",
        "model-b",
        days=23,
        hours=12,
    ),
    (HASHES[23], make_timestamp(), "model-b", None),
    make_reply_row(HASHES[31], invoice("K", "Late"), days=2),
    make_reply_row(HASHES[39], invoice(total=None), days=-400),
]
RETRIES = [
    (1, *make_reply_row(HASHES[0], None, "TIMEOUT: later failure", days=30)),
    (
        2,
        *make_reply_row(
            HASHES[0],
            invoice("A-2") | {"none": [{"now": 1}], "list": 1},
            None,
            "model-c",
            days=23,
            hours=13,
        ),
    ),
    (
        2,
        *make_reply_row(
            HASHES[0],
            invoice("A-2") | {"none": [{"now": 1}], "list": 1},
            None,
            "model-c",
            days=23,
            hours=13,
        ),
    ),
    (
        3,
        *make_reply_row(
            HASHES[1], invoice(lines=None) | {"empty": {"x": False}}, days=-1
        ),
    ),
    (4, *make_reply_row(HASHES[20], None, "first", days=40)),
    (5, *make_reply_row(HASHES[20], "[]", None, days=40)),
    (6, *make_reply_row(HASHES[21], {"fixed": True}, days=1)),
    (7, HASHES[24], make_timestamp(), "model-c", None),
]

PAGES = [
    (
        "a",
        3,
        "S/N: c ,, c\n S/N:d\ns/n: no\nS/N: orphan\n02|||x|-1|1,000.5|1.005\n1|2|3|4|5|6|7|8\nx1|2|3|4|5|6|7",
    ),
    ("a", 1, INVOICE_TEXT + "\n010 | P-1 | Bolt \t| 2 | 2 | 1.50 | 3.00\nS/N: a, b"),
    ("a", 1, INVOICE_TEXT + "\n010 | P-1 | Bolt \t| 2 | 2 | 1.50 | 3.00\nS/N: a, b"),
    ("a", 2, " \x0c "),
    ("a", 7, None),
    ("b", 1, ""),
    ("b", 2, None),
    ("c", 0, "S/N: first\x1c\u200b kept \ufeff\x85\x1f\u2003inner  space\u205f"),
    ("c", 10, "Total: 12345678901234567"),
    ("c", 11, "Total: 12345678901234567"),
]

WEB_PAGES = [
    HTML,
    None,
    "",
    "<P class=a>one\n\t<b>two</b><p>three<li></li><LI>&amp;amp;&nbsp; x</h1>after<pre>no</pre><link><h1>end",
    "<style>p{}</style><p>same</p><p>same</p><!--<p>hidden-->",
    "<h1>heading</h1 <p>after a damaged closing tag<p>kept",
]

LABELS = [
    (1, HASHES[0], "total", "1234.50", make_timestamp()),
    (2, HASHES[0], "invoice_number", "wrong", make_timestamp()),
    (3, HASHES[0], "invoice_number", " A-1", make_timestamp()),
    (4, HASHES[0], "invoice_number", "outdated", make_timestamp(days=-1)),
    (5, HASHES[0], "purchase_order", None, make_timestamp()),
    (6, HASHES[3], "invoice_number", None, make_timestamp()),
    (7, HASHES[3], "total", "1250.00", make_timestamp()),
    (8, HASHES[4], "colour", "red", make_timestamp()),
    (9, HASHES[19], "invoice_date", "2025-01-01", make_timestamp()),
    (10, "unknown", "total", "1.00", make_timestamp()),
]

MIME_TYPES_BY_EXTENSION = {
    "csv": "text/csv",
    "docx": "application/x-words",
    "htm": "text/html",
    "html": "text/html",
    "json": "application/json",
    "pdf": "application/pdf",
    "png": "image/png",
    "svg": "image/svg+xml",
    "txt": "text/plain",
    "xlsx": "application/x-cells",
}

TABLES = {
    "volume_files": FILES,
    "volume_arrivals": ARRIVALS,
    "mime_extensions": list(MIME_TYPES_BY_EXTENSION.items()),
    "page_texts": PAGES,
    "pages": [(index, None, html) for index, html in enumerate(WEB_PAGES)],
    "parser_replies": [
        *(
            (HASHES[index], make_timestamp(days=23, hours=12), parsed)
            for index, parsed in enumerate(LAYOUTS)
        ),
        (HASHES[30], make_timestamp(hours=24), LAYOUTS[0]),
        (HASHES[31], make_timestamp(), LAYOUTS[0]),
        (sha256_hex(CONTENTS["docs/picture.pdf"]), make_timestamp(), LAYOUTS[0]),
        (sha256_hex(INVOICE_TEXT.encode()), make_timestamp(), LAYOUTS[1]),
    ],
    "extractor_replies": REPLIES,
    "extractor_retries": RETRIES,
    "field_labels": LABELS,
    "type_labels": [
        ("scans/2.png", "image/png"),
        ("void/unreadable", "text/plain"),
        ("gone", "text/csv"),
    ],
}


def write_tables(data_dir):
    for table_name, rows in TABLES.items():
        append_rows(data_dir, table_name, rows[::2])
        append_rows(data_dir, table_name, rows[1::2])
    return str(data_dir)
