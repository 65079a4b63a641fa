"""Column functions on corner cases. Damaged text and JSON here are made up for the tests."""

import datetime
import json
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, concat, length, lit, to_json
from pyspark.sql.types import BinaryType

from billfold.functions.files import content_hash, file_name, name_extension
from billfold.functions.markup import html_text, svg_text, table_rows
from billfold.functions.python import try_call
from billfold.functions.text import LINE_BREAKS, LINE_PADDING, clean_lines, decode_utf8
from billfold.functions.trees import (
    parts_element_count,
    parts_of_lines,
    parts_of_text,
    parts_text,
    tree_text,
)
from billfold.functions.values import (
    decorated_amount,
    local_amount,
    parse_date,
    printed_amount,
    format_utc_month,
)
from billfold.functions.variants import parse_json, typed_at
from billfold.operators.extract import (
    InvoiceRuleExtractor,
    LabelExtractor,
    RegexExtractor,
)
from billfold.operators.invoices import INVOICE_SCHEMA
from tests import brute_force
from tests.helpers import evaluate_column_function, sha256_hex

HYPOTHESIS_SETTINGS = settings(max_examples=15, deadline=None, database=None)
LABEL_FRAGMENTS = [
    "Total:",
    "SELLER:",
    "Invoice No",
    ":",
    "1,5",
    "x",
    " ",
    "\t",
    "\xa0",
    "\n",
    "\r",
    "\x1c",
    "\x85",
]


def assert_column_results(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases, evaluate_column_function(spark, function, list(cases), data_type)
            )
        )
        == cases
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text(LINE_BREAKS + LINE_PADDING + "ab\u200b\ufeff\U0001f9fe"),
        min_size=50,
        max_size=100,
    )
)
def test_clean_lines_matches_reference_and_is_idempotent(spark, texts):
    actual = evaluate_column_function(
        spark,
        lambda text: array(clean_lines(text), clean_lines(clean_lines(text))),
        texts,
    )
    assert actual == [[brute_force.normalize_whitespace(text)] * 2 for text in texts]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.binary(max_size=12), min_size=50, max_size=100))
def test_decode_utf8_matches_reference(spark, contents):
    contents += [
        b"\xef\xbb\xbf" * 2,
        bytes.fromhex("61ff62e28263f09f"),
        bytes.fromhex("eda080"),
    ]
    assert evaluate_column_function(spark, decode_utf8, contents, "binary") == list(
        map(brute_force.decoded, contents)
    )


def test_clean_lines_handles_long_whitespace_runs_in_linear_time(spark):
    text = "a" + " " * 2_000_000 + "b"
    assert evaluate_column_function(
        spark, lambda value: length(clean_lines(value)), [f" {text} \n"]
    ) == [len(text)]


@pytest.mark.parametrize(
    ("function", "piece", "expected"),
    [
        (lambda html: length(html_text(html)), "<", 300_000),
        (lambda html: length(html_text(html)), "<!--", 1_200_000),
        (html_text, "<script>", ""),
        (html_text, "<style><script>hidden</script>", ""),
        (lambda html: length(html_text(html)), "<style/", 2_100_000),
        (svg_text, "<text>", ""),
        (table_rows, "<tr><td>", []),
        (
            lambda cells: table_rows(concat(lit("<tr>"), cells, lit("</tr>"))),
            "<td>",
            [[]],
        ),
        (RegexExtractor().fields, "word", None),
    ],
)
def test_unterminated_input_is_parsed_in_linear_time(spark, function, piece, expected):
    assert evaluate_column_function(spark, function, [piece * 300_000]) == [expected]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "bc", ".de", "@x", "1", "-", "_", " "])).map(
            "".join
        ),
        min_size=100,
    )
)
def test_optimized_email_regex_matches_naive_regex(spark, texts):
    actual = evaluate_column_function(
        spark, lambda text: RegexExtractor().fields(text)["emails"], texts
    )
    naive_pattern = re.compile("[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}")
    assert [emails or [] for emails in actual] == list(
        map(naive_pattern.findall, texts)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(LABEL_FRAGMENTS), max_size=12).map("".join),
        min_size=100,
    )
)
def test_label_extractor_matches_reference(spark, texts):
    actual = evaluate_column_function(spark, LabelExtractor().fields, texts)
    assert [tuple(fields.values()) for fields in actual] == [
        brute_force.parse_header_fields(text)[:-1] for text in texts
    ]


def test_parse_json_requires_exactly_one_valid_value(spark):
    invalid = [
        '{"a":1} x',
        '{"a":1},{"b":2}',
        '{"a":1}]',
        '{"a":1},0]',
        '{"a":1,"a":2}',
        "{'a':1}",
        "NaN",
        "",
        None,
    ]
    valid = {
        ' {"a": [1]}\n': '{"a":[1]}',
        "null": "null",
        '"x"': '"x"',
        '{"a":1,"A":2}': '{"A":2,"a":1}',
    }
    assert_column_results(
        spark, lambda text: to_json(parse_json(text)), dict.fromkeys(invalid) | valid
    )


def test_typed_at_nulls_only_values_that_fail_to_cast(spark):
    entry = {
        "lineNumber": 7,
        "quantityOrdered": 1.5,
        "quantityShipped": 2,
        "unitPrice": True,
        "extendedPrice": "1.005",
    }
    line_items_type = INVOICE_SCHEMA["lineItems"].dataType
    payload = json.dumps(["x", entry])
    [[invalid_line, line]] = evaluate_column_function(
        spark, lambda text: typed_at(parse_json(text), "$", line_items_type), [payload]
    )
    assert invalid_line is None
    assert {name: value for name, value in line.items() if value is not None} == {
        "lineNumber": "7",
        "quantityShipped": 2,
        "extendedPrice": Decimal("1.01"),
    }


def test_tree_text(spark):
    entries = [
        {"content": "a"},
        {},
        {"content": None},
        "x",
        {"content": ""},
        {"content": 3},
        {"content": {"k": 1}},
    ]
    cases = {
        json.dumps({"document": {"elements": entries}}): 'a\n\n3\n{"k":1}',
        '{"document": {"elements": []}}': "",
        '{"document": {"elements": {"a": 1}}}': None,
        '{"document": {}}': None,
        "bad": None,
    }
    assert_column_results(spark, lambda text: tree_text(parse_json(text)), cases)


@pytest.mark.parametrize("build", [parts_of_lines, parts_of_text])
def test_text_round_trips_through_document_tree(spark, build):
    assert_column_results(
        spark,
        lambda text: parts_text(build(text)),
        {' a "\\\n\n\x00é ': 'a "\\\n\x00é', " ": "", None: None},
    )


@pytest.mark.parametrize(
    ("build", "elements"), [(parts_of_lines, 5), (parts_of_text, 1)]
)
def test_tree_content_is_independent_of_chunk_boundaries(
    spark, monkeypatch, build, elements
):
    monkeypatch.setattr("billfold.functions.trees.PART_CHARACTERS", 3)
    texts = ["x" * shift + "a\nb c  d\n😀\ne\nlast line" for shift in range(4)]
    assert (
        evaluate_column_function(spark, lambda text: parts_text(build(text)), texts)
        == texts
    )
    assert (
        evaluate_column_function(
            spark, lambda text: parts_element_count(build(text)), texts
        )
        == [elements] * 4
    )


def test_parses_amounts(spark):
    assert_column_results(
        spark,
        printed_amount,
        {
            "1,2,3.5": Decimal("123.5"),
            "1.005": None,
            "5\n": None,
            "1e3": None,
            "9" * 17: None,
        },
    )
    cases = {
        "$1,250.00": Decimal(1250),
        "USD -0.005": Decimal("-0.01"),
        "1.250,00": None,
        "12,34": None,
        "$": None,
    }
    assert_column_results(spark, decorated_amount, cases)


def test_parses_amounts_with_decimal_comma_or_currency(spark):
    cases = {
        "123,45": "123.45",
        "1.234,50": "1234.5",
        "1,234.50": "1234.5",
        "$1,250.00": "1250",
        "-7,50 €": "-7.5",
    }
    cases = {raw_amount: Decimal(value) for raw_amount, value in cases.items()}
    unparseable = dict.fromkeys(
        ["1.234", "1,234", "1,23,4.50", "1.234.50", "1,234,50", "EUR", "9" * 17]
    )
    assert_column_results(
        spark,
        local_amount,
        cases | unparseable | {"1.234.567": 1_234_567, "USD 12": 12},
    )

    templates = [
        "Gesamt: {0}\n1 | P-1 | Kabel | 1 | 1 | {0} | {0}",
        "Total: {0}\n1 P-1 Kabel, lang 1 1 {0} {0}",
    ]
    for template in templates:
        invoices = evaluate_column_function(
            spark, InvoiceRuleExtractor().fields, list(map(template.format, cases))
        )
        for invoice, value in zip(invoices, cases.values()):
            [line] = invoice["lineItems"]
            assert (
                invoice["totals"]["total"]
                == line["unitPrice"]
                == line["extendedPrice"]
                == value
            )


def test_typed_at_keeps_nested_values_as_json_in_string_fields(spark):
    seller_type = INVOICE_SCHEMA["seller"].dataType
    cases = {
        '{"name": {"first": "A"}, "address": [[]]}': {
            "name": '{"first":"A"}',
            "address": ["[]"],
        }
    }
    assert_column_results(
        spark, lambda text: typed_at(parse_json(text), "$", seller_type), cases
    )


def test_parses_dates(spark):
    leap_day = datetime.date(2024, 2, 29)
    cases = dict.fromkeys(["2024-02-29", "02/29/2024", "29.02.2024"], leap_day)
    cases |= dict.fromkeys(
        [
            "2025-02-29",
            "29/02/2024",
            "2024-2-29",
            "2024-02-29T00",
            "0000-01-01",
            " 2024-02-29",
        ]
    )
    assert_column_results(
        spark, lambda text: parse_date(text, "MM/dd/yyyy", "dd.MM.yyyy"), cases
    )


def test_format_utc_month_ignores_session_time_zone(spark):
    cases = {"2025-04-01 00:00:00Z": "2025-04", "1969-12-31 23:59:59.9Z": "1969-12"}
    assert_column_results(
        spark, lambda text: format_utc_month(text.cast("timestamp")), cases
    )


def test_file_name_extension_and_content_hash(spark):
    assert_column_results(
        spark,
        name_extension,
        {"README": "README", "a.": "", "d.x/x.tar.PDF": "PDF", "a/": None, None: None},
    )
    assert_column_results(spark, file_name, {"a/b c": "b c", "top": "top", "a/": None})
    assert_column_results(
        spark,
        content_hash,
        {b"": sha256_hex(b""), b"\x00": sha256_hex(b"\x00"), None: None},
        "binary",
    )


@pytest.mark.parametrize("threads", [1, 3])
def test_try_call_isolates_errors_per_row(spark, threads):
    def convert(text):
        return {"good": b"done", "nothing": None, "wrong type": 5}[text]

    results = evaluate_column_function(
        spark,
        lambda text: try_call(convert, text, BinaryType(), threads=threads),
        ["good", "bad", None, "nothing", "wrong type"] * 20,
    )
    expected = [
        (b"done", None),
        (None, "KeyError: 'bad'"),
        None,
        (None, None),
        (None, "unfit result: ArrowTypeError"),
    ]
    assert [result and tuple(result.values()) for result in results] == expected * 20
