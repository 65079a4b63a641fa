import gzip
import io
import struct
import unicodedata
import zipfile
import zlib

import numpy as np
import pytest

from billfold.functions.drawings import render_svg
from billfold.operators.convert import Converter, with_conversion
from billfold.queries import conversion
from tests import brute_force
from tests.helpers import evaluate_column_function, collect_by_key, sha256_hex


def test_html_to_text(spark, data_dir):
    expected = {}
    for content_hash, file in brute_force.contents(data_dir).items():
        if (
            file["content"]
            .removeprefix(b"\xef\xbb\xbf")
            .lstrip()
            .lower()
            .startswith((b"<!doctype html", b"<html"))
        ):
            text = brute_force.html_text(file["content"])
            expected[content_hash] = text, len(text.splitlines())
    assert collect_by_key(conversion.html_to_text(spark, data_dir)) == expected


def test_registry_uses_first_converter_that_changes_content(spark, data_dir):
    registry = [
        (
            "image/svg",
            "svg_text",
            lambda content: brute_force.svg_text(content).encode(),
        ),
        (
            "text/html",
            "html_text",
            lambda content: brute_force.html_text(content).encode(),
        ),
        ("text/", "utf8_repair", lambda content: brute_force.decoded(content).encode()),
        ("text/", "line_ends", lambda content: content.replace(b"\r\n", b"\n")),
    ]

    def expected_result(mime_type, content):
        matching = [
            (name, convert)
            for prefix, name, convert in registry
            if content and mime_type.startswith(prefix)
        ]
        outputs = [(name, convert(content)) for name, convert in matching]
        return bool(outputs), *next(
            ((name, out.decode()) for name, out in outputs if out != content),
            (None, None),
        )

    files = brute_force.contents(data_dir)
    expected = {
        key: expected_result(file["mime_type"], file["content"])
        for key, file in files.items()
    }
    assert collect_by_key(conversion.convert_registry(spark, data_dir)) == expected


def test_mime_prefixes_match_literally_and_failures_fall_back_to_next_converter(spark):
    files_df = spark.createDataFrame(
        [
            (1, "a_b/c", b"7"),
            (2, "a_b/c", b"x"),
            (3, "aXb/c", b"7"),
            (4, "A_B/c", b"7"),
            (5, None, b"7"),
            (6, "a_b", b""),
        ],
        "id int, mime_type string, content binary",
    )
    registry = [
        Converter.of_function("a_b", "unchanged", lambda content: content),
        Converter.of_function(
            "a_b", "double", lambda content: b"%d" % (int(content) * 2)
        ),
        Converter.of_function("a_b", "upper", bytes.upper),
    ]
    converted = collect_by_key(
        with_conversion(files_df, registry).select("id", "converter", "converted"), "id"
    )
    assert converted == {1: ("double", b"14"), 2: ("upper", b"X")} | dict.fromkeys(
        [3, 4, 5, 6], (None, None)
    )
    assert with_conversion(files_df, []).filter("converted is null").count() == 6


def test_decompresses_archives_and_isolates_corrupt_files(spark, data_dir):
    def expected_result(content):
        try:
            if content.startswith(b"\x1f\x8b"):
                decompressed = gzip.decompress(content)
            elif content.startswith(b"PK\x03\x04"):
                archive = zipfile.ZipFile(io.BytesIO(content))
                decompressed = archive.read(archive.namelist()[0])
            else:
                return "skipped", None, None, False
        except (EOFError, zipfile.BadZipFile):
            return "failed", None, None, True
        return "converted", len(decompressed), sha256_hex(decompressed), False

    actual = collect_by_key(conversion.convert_user_function(spark, data_dir))
    assert {key: (*row[:3], bool(row[3])) for key, row in actual.items()} == {
        key: expected_result(file["content"])
        for key, file in brute_force.contents(data_dir).items()
    }


def test_conversion_log_records_each_attempt_once_with_failure_reason(
    spark, data_dir, tmp_path
):
    registry = [
        (
            "image/svg",
            "svg_strict",
            lambda content: brute_force.svg_text(content.decode().encode()).encode(),
        ),
        (
            "image/svg",
            "svg_text",
            lambda content: brute_force.svg_text(content).encode(),
        ),
        ("application/gzip", "gunzip", gzip.decompress),
        ("text/", "utf8_repair", lambda content: brute_force.decoded(content).encode()),
    ]

    def expected_attempts(mime_type, content):
        matching = [
            (name, convert)
            for prefix, name, convert in registry
            if content and mime_type.startswith(prefix)
        ]
        if not matching:
            yield 0, mime_type, None, "no_converter", False
        for attempt, (name, convert) in enumerate(matching, 1):
            try:
                outcome = "unchanged" if convert(content) == content else "converted"
            except (ValueError, EOFError, OSError, zlib.error):
                outcome = "failed"
            yield attempt, mime_type, name, outcome, outcome == "failed"
            if outcome == "converted":
                return

    files = brute_force.contents(data_dir).items()
    expected = sorted(
        (key, *row)
        for key, file in files
        for row in expected_attempts(file["mime_type"], file["content"])
    )
    assert {row[4] for row in expected} == {
        "no_converter",
        "unchanged",
        "converted",
        "failed",
    }
    for _ in range(2):
        log_rows = (
            conversion.conversion_log(spark, data_dir, str(tmp_path))
            .drop("path")
            .collect()
        )
        assert sorted((*row[:-1], bool(row.reason)) for row in log_rows) == expected


def decode_png_pixels(png):
    chunks, offset = {}, 8
    while offset < len(png):
        (size,) = struct.unpack_from(">I", png, offset)
        chunk = png[offset + 4 : offset + 8 + size]
        assert struct.unpack_from(">I", png, offset + 8 + size) == (zlib.crc32(chunk),)
        chunks[chunk[:4]], offset = chunk[4:], offset + size + 12
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    return scanlines[:, 1:].reshape(height, width, -1)


def test_complete_svgs_with_latin_text_rasterize_to_non_blank_pngs(spark, data_dir):
    files = brute_force.contents(data_dir)
    svgs = {
        key: file["content"]
        for key, file in files.items()
        if file["mime_type"] == "image/svg+xml"
    }
    actual = collect_by_key(conversion.svg_rasterize(spark, data_dir))
    assert actual.keys() == {key for key, content in svgs.items() if content}
    for key, (width, height, png, error) in actual.items():
        chars = unicodedata.normalize(
            "NFKD", "".join(brute_force.svg_text(svgs[key]).split())
        )
        if not svgs[key].endswith(b"</svg>"):
            assert png is None and "cut short" in error
        elif all(char.isascii() or unicodedata.combining(char) for char in chars):
            assert (
                error is None
                and decode_png_pixels(png).shape[:2] == (height, width)
                and decode_png_pixels(png).min() < 255
            )
        else:
            assert png is None and "font lacks" in error


def test_svg_rasterize_accepts_custom_renderer(spark, awkward_dir):
    renderer = Converter.of_function(
        "image/svg", "own", lambda _: bytes(16) + struct.pack(">II", 3, 2)
    )
    assert {
        row[:2]
        for row in collect_by_key(
            conversion.svg_rasterize(spark, awkward_dir, renderer)
        ).values()
    } == {(3, 2)}


def test_render_svg_draws_shapes_at_expected_coordinates(spark):
    svg = (
        "<svg width='40px' height='20'><rect x='-5' width='10' height='2' fill='red'/><!-- <path/> -->"
        '<circle cx="30" cy="10" r="3" fill="#010203"/><line x1="0" x2="40" y1="19" y2="19" stroke="#00f"/>'
        '<text x="10" y="12">L</text></svg>'
    )
    pixels = decode_png_pixels(
        evaluate_column_function(spark, render_svg, [svg])[0]["result"]
    )
    assert (pixels[:2, :5] == (255, 0, 0)).all() and (pixels[2, :5] == 255).all()
    assert (pixels[8:12, 28:32] == (1, 2, 3)).all() and (pixels[7, 27] == 255).all()
    assert (pixels[19] == (0, 0, 255)).all()
    glyph = [
        "".join(".#"[int(pixel == 0)] for pixel in row)
        for row in pixels[5:12, 10:15, 0]
    ]
    assert glyph == ["#...."] * 6 + ["#####"]


@pytest.mark.parametrize(
    "svg",
    [
        '<svg><path d="M0 0"/></svg>',
        '<svg><g transform="scale(2)"></g></svg>',
        '<svg width="1e6" height="1e6"></svg>',
        '<svg><rect width="9" height="9" style="fill:white"/></svg>',
        '<svg><g fill="white"><rect width="9" height="9"/></g></svg>',
        '<svg><rect width="9" height="9" fill="none" stroke="black"/></svg>',
        '<svg><style>rect {fill: white}</style><rect width="9" height="9"/></svg>',
        '<svg width="800" height="400" viewBox="0 0 80 40"></svg>',
        '<svg><text y="20">5 €</text></svg>',
    ],
)
def test_render_svg_returns_error_for_unsupported_input(spark, svg):
    [outcome] = evaluate_column_function(spark, render_svg, [svg])
    assert outcome["result"] is None and outcome["error_message"]
