"""The PDF text reader. The files are made up for the tests, and some are damaged on purpose."""

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billfold.functions.pdf import join_page_texts, extract_pdf_pages, read_pages
from tests.helpers import evaluate_column_function, make_pdf


def pdf_text(content, reader=read_pages):
    return join_page_texts(extract_pdf_pages(content, reader))


@settings(database=None)
@given(st.lists(st.lists(st.binary(), max_size=4), max_size=4), st.booleans())
def test_arbitrary_strings_round_trip_in_page_tree_order(pages, compress):
    def encode_text_line(text):
        return b"(%s) Tj T*" % b"".join(
            b"\\%03o" % byte if byte in b"()\\\r" else bytes([byte]) for byte in text
        )

    pdf = make_pdf(
        *(b"\n".join(map(encode_text_line, page)) for page in pages), compress=compress
    )
    assert read_pages(pdf) == [
        b"\n".join(page).decode("cp1252", "replace") for page in pages
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (rb"(a (nested (twice)) b)Tj", "a (nested (twice)) b"),
        (b"(\\(\\\\\\t\\200\\0611\\q long\\\nline) Tj", "(\\\t€11q longline"),
        (
            b"(endstream endobj 1 0 obj /Root 9 0 R) Tj",
            "endstream endobj 1 0 obj /Root 9 0 R",
        ),
        (b"% (comment) Tj\n(100% shown) Tj", "100% shown"),
        (
            b"/Span << /Alt (not shown) >> BDC [(ker) -20 (ned)] TJ (next) '",
            "kerned\nnext",
        ),
    ],
)
def test_string_syntax(page, text):
    assert read_pages(make_pdf(page)) == [text]


def test_reads_nested_page_trees_and_incremental_updates():
    revision = b"2 0 obj\n<< /Kids [9 0 R 3 0 R] >>\nendobj\n9 0 obj\n<< /Kids [5 0 R] >>\nendobj\n%%EOF"
    assert read_pages(make_pdf(b"(one) Tj", b"(two) Tj") + revision) == ["two", "one"]


@pytest.mark.parametrize(
    "revision",
    [
        b"2 0 obj\n<< /Kids 9 0 R >>\nendobj\n9 0 obj\n[3 0 R 5 0 R]\nendobj\n",
        b"5 0 obj\n<< /Contents 9 0 R >>\nendobj\n9 0 obj [6 0 R] endobj\n",
    ],
)
def test_resolves_arrays_stored_as_indirect_objects(revision):
    assert read_pages(make_pdf(b"(one) Tj", b"(two) Tj") + revision + b"%%EOF") == [
        "one",
        "two",
    ]


def test_reads_page_tree_from_object_stream():
    tree = b"<< /Kids [9 0 R 3 0 R] >> "
    page = b"<< /Contents 6 0 R >>"
    index = b"2 0 9 %d " % len(tree)
    stream_template = b"8 0 obj\n<< /Type /ObjStm /N 2 /First %d /Filter /FlateDecode >>\nstream\n%s\nendstream\nendobj\n"
    revision = stream_template % (len(index), zlib.compress(index + tree + page))
    assert read_pages(make_pdf(b"(one) Tj", b"(two) Tj") + revision + b"%%EOF") == [
        "two",
        "one",
    ]


def test_decompressed_page_size_is_not_limited():
    assert read_pages(make_pdf(b"%" * 270_000_000 + b"\n(end) Tj", compress=True)) == [
        "end"
    ]


def test_corrupt_files_return_null_without_failing_the_job(spark):
    valid_pdf = make_pdf(b"(fine) Tj", compress=True)
    corrupt_pdfs = [
        valid_pdf[:-4],
        valid_pdf.replace(
            zlib.compress(b"(fine) Tj"), b"x" * len(zlib.compress(b"(fine) Tj"))
        ),
        valid_pdf.replace(b"[3 0 R]", b"[2 0 R]"),
        valid_pdf.replace(b"[3 0 R]", b"[8 0 R]"),
        make_pdf(b"(never closed Tj"),
        b"%PDF%%EOF",
        b"plain",
        b"",
        None,
    ]
    assert evaluate_column_function(
        spark, pdf_text, [valid_pdf, *corrupt_pdfs], "binary"
    ) == ["fine"] + [None] * len(corrupt_pdfs)


def test_supports_custom_page_reader(spark):
    assert evaluate_column_function(
        spark,
        lambda pdf: pdf_text(pdf, lambda _: ["a", "b"]),
        [b"%PDF", b"x"],
        "binary",
    ) == ["a\nb", None]
