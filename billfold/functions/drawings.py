"""Rasterize simple SVGs to PNGs that are legible enough for image-only parsers.

Spark extracts the shapes and their attributes, and a Python UDF renders them. It supports lines, filled rectangles,
circles and ellipses, and text in a single ASCII font with accents stripped. Any other shape, attribute or
character causes a row-level error and requires a full renderer registered with ``Converter.of_function``.
"""

import json
import re
import struct
import unicodedata
import zlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring,
    substring_index,
    to_json,
    transform,
)
from pyspark.sql.types import BinaryType

from billfold.functions.files import PNG_SIGNATURE
from billfold.functions.markup import inner_text, strip_comments
from billfold.functions.python import MAX_VALUE_BYTES, try_call

# Supported SVG elements, mapped to their supported attributes.
_SVG_ATTRIBUTES = {
    "svg": {"width", "height", "xmlns", "version"},
    "/svg": set(),
    "g": set(),
    "text": {"x", "y", "fill", "font-size"},
    "line": {"x1", "y1", "x2", "y2", "stroke"},
    "rect": {"x", "y", "width", "height", "fill"},
    "circle": {"cx", "cy", "r", "fill"},
    "ellipse": {"cx", "cy", "rx", "ry", "fill"},
}

_COLOURS = {
    "black": "#000",
    "white": "#fff",
    "gray": "#808080",
    "red": "#f00",
    "green": "#008000",
    "blue": "#00f",
}

# A 5 x 7 bitmap font for ASCII space through tilde: five columns per glyph, least significant bit at the top.
_FONT = """
0000000000 00005f0000 0007000700 147f147f14 242a7f2a12 2313086462 3649552250 0005030000 001c224100 0041221c00
14083e0814 08083e0808 0050300000 0808080808 0060600000 2010080402 3e5149453e 00427f4000 4261514946 2141454b31
1814127f10 2745454539 3c4a494930 0171090503 3649494936 064949291e 0036360000 0056360000 0814224100 1414141414
0041221408 0201510906 324979413e 7e1111117e 7f49494936 3e41414122 7f4141221c 7f49494941 7f09090901 3e4149497a
7f0808087f 00417f4100 2040413f01 7f08142241 7f40404040 7f020c027f 7f0408107f 3e4141413e 7f09090906 3e4151215e
7f09192946 4649494931 01017f0101 3f4040403f 1f2040201f 3f4038403f 6314081463 0708700807 6151494543 007f414100
0204081020 0041417f00 0402010204 4040404040 0001020400 2054545478 7f48444438 3844444420 384444487f 3854545418
087e090102 0c5252523e 7f08040478 00447d4000 2040443d00 7f10284400 00417f4000 7c04180478 7c08040478 3844444438
7c14141408 081414187c 7c08040408 4854545420 043f444020 3c4040207c 1c2040201c 3c4030403c 4428102844 0c5050503c
4464544c44 0008364100 00007f0000 0041360800 0804081008
"""
_GLYPHS = {
    chr(code): bytes.fromhex(columns + "00")
    for code, columns in enumerate(_FONT.split(), start=32)
}


def render_svg(svg: Column) -> Column:
    """Render an SVG, returning a struct of PNG bytes (``result``) and ``error_message``."""

    def parse_element(markup: Column) -> Column:
        opening_tag = substring_index(markup, ">", 1)
        attribute_pattern = lit(r"""\s([\w:-]++)\s*=\s*(["'])(.*?)\2""")
        return F.struct(
            regexp_extract(opening_tag, r"\A<(/?\w+)", 1).alias("tag"),
            regexp_extract_all(opening_tag, attribute_pattern, 1).alias("names"),
            regexp_extract_all(opening_tag, attribute_pattern, 3).alias("values"),
            inner_text(markup).alias("text"),
        )

    pattern = r"(?s)<text\b[^>]*+(?<!/)>.*?(?:</text\s*>|\z)|<(?:/svg|\w++)\b[^>]*+>"
    elements = regexp_extract_all(strip_comments(svg), lit(pattern), 0)
    return try_call(
        _render_shapes, to_json(transform(elements, parse_element)), BinaryType()
    )


def png_size(png: Column) -> tuple[Column, Column]:
    """Read the width and height from a PNG header."""
    width, height = (
        conv(F.hex(substring(png, start, 4)), 16, 10).try_cast("int")
        for start in (17, 21)
    )
    return width.alias("width"), height.alias("height")


def _render_shapes(shapes: str) -> bytes:
    root, *elements = [
        dict(zip(shape["names"], shape["values"])) | shape
        for shape in json.loads(shapes)
    ]
    if root["tag"] != "svg" or not elements or elements[-1]["tag"] != "/svg":
        raise ValueError("the drawing is cut short")
    for element in (root, *elements):
        if element["tag"] not in _SVG_ATTRIBUTES or set(
            element["names"]
        ) - _SVG_ATTRIBUTES[element["tag"]] - {"id"}:
            raise ValueError(
                f"cannot paint {element['tag']} with the attributes {element['names']}"
            )
    width = int(_get_numeric_attribute(root, "width", 300))
    height = int(_get_numeric_attribute(root, "height", 150))
    if min(width, height) < 1 or 3 * width * height > MAX_VALUE_BYTES:
        raise ValueError(f"Spark cannot hold a picture of {width} x {height} pixels")
    has_colour = any("fill" in element or "stroke" in element for element in elements)
    canvas = np.full((height, width, 3 if has_colour else 1), 255, np.uint8)
    for element in elements:
        colour = (
            element.get("stroke", "none")
            if element["tag"] == "line"
            else element.get("fill", "black")
        )
        if element["tag"] not in ("g", "/svg") and colour != "none":
            rows, columns = _rasterize_element(element, height, width)
            in_bounds = (
                (rows >= 0) & (rows < height) & (columns >= 0) & (columns < width)
            )
            canvas[rows[in_bounds], columns[in_bounds]] = _parse_rgb(colour)[
                : canvas.shape[2]
            ]
    return _encode_png(canvas)


def _rasterize_element(
    element: dict, height: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the pixels covered by an element."""
    tag = element["tag"]
    left = _get_numeric_attribute(element, "x")
    top = _get_numeric_attribute(element, "y")
    if tag == "text":
        normalized_text = unicodedata.normalize(
            "NFKD", " ".join(element["text"].split())
        )
        chars = [char for char in normalized_text if not unicodedata.combining(char)]
        if missing := set(chars) - _GLYPHS.keys():
            raise ValueError(f"the font lacks {''.join(sorted(missing))}")
        columns = b"".join(map(_GLYPHS.get, chars))
        scale = max(1, int(_get_numeric_attribute(element, "font-size", 16)) // 12)
        if scale > height:
            raise ValueError("a dot of the text is larger than the picture")
        bitmap = np.unpackbits(
            np.frombuffer(columns, np.uint8)[None], axis=0, bitorder="little"
        )
        row_offsets, column_offsets = bitmap.repeat(scale, 0).repeat(scale, 1).nonzero()
        return row_offsets + int(top) - 7 * scale, column_offsets + int(left)
    if tag == "line":
        endpoints = [
            [_get_numeric_attribute(element, f"{axis}{end}") for end in "12"]
            for axis in "yx"
        ]
        return tuple(
            np.rint(np.linspace(*span, width + height)).astype(int)
            for span in endpoints
        )
    y = np.arange(height)[:, None] + 0.5
    x = np.arange(width) + 0.5
    if tag == "rect":
        right = left + _get_numeric_attribute(element, "width")
        bottom = top + _get_numeric_attribute(element, "height")
        return ((x >= left) & (x < right) & (y >= top) & (y < bottom)).nonzero()
    rx, ry = (
        _get_numeric_attribute(element, "r" if tag == "circle" else name)
        for name in ("rx", "ry")
    )
    x = x - _get_numeric_attribute(element, "cx")
    y = y - _get_numeric_attribute(element, "cy")
    return ((x * ry) ** 2 + (y * rx) ** 2 < (rx * ry) ** 2).nonzero()


def _get_numeric_attribute(element: dict, name: str, default: float = 0) -> float:
    return float(element[name].removesuffix("px")) if name in element else default


def _parse_rgb(colour: str) -> tuple[int, ...]:
    hex_colour = re.sub(
        r"\A#(.)(.)(.)\Z", r"#\1\1\2\2\3\3", _COLOURS.get(colour, colour)
    )
    if not re.fullmatch("#[0-9a-fA-F]{6}", hex_colour):
        raise ValueError(f"the colour {colour} is not supported")
    return tuple(bytes.fromhex(hex_colour[1:]))


def _encode_png(canvas: np.ndarray) -> bytes:
    height, width, channels = canvas.shape
    chunks = (
        b"IHDR" + struct.pack(">IIBBxxx", width, height, 8, 2 if channels == 3 else 0),
        b"IDAT"
        + zlib.compress(
            np.pad(canvas.reshape(height, -1), ((0, 0), (1, 0))).tobytes(), 3
        ),
        b"IEND",
    )
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return PNG_SIGNATURE + b"".join(framed)
