"""Extract the text layer of simple PDFs: Windows-1252 literal strings in uncompressed or Flate streams.

This covers machine-generated invoices. Files with embedded font encodings need a full PDF library, which
can be passed to any parser in place of ``read_pages``.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import array_join, when
from pyspark.sql.types import ArrayType, StringType

from billfold.functions.files import PDF_SIGNATURE, starts_with
from billfold.functions.python import try_call

PageReader = Callable[[bytes], list[str]]

_OBJECT = re.compile(rb"(?<!\d)(\d++)\s++\d++\s++obj\b")
_OBJECT_END = re.compile(rb"endobj|(stream)\r?\n|\Z")
_OBJECT_REFERENCE = rb"(\d+)\s+\d+\s+R"
# Matches a complete "(string) Tj" without nested parentheses (nearly every line), or else a single token: the
# start of a string, a text-showing operator, a comment or any other operator.
_TOKEN = re.compile(
    rb"\(([^()\\]*+)\)\s*+Tj\b(?:\s*+T\*)?\s*+|(\()|(\bT[jJ]\b|['\"])|%[^\r\n]*|[A-Za-z]+"
)
_PARENTHESIS = re.compile(rb"\\.|[()]", re.S)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.S)
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}


def read_pages(content: bytes) -> list[str]:
    """Return each page's text in page-tree order, one line per text-showing operator. Raises on a corrupt file."""
    if not content.rstrip(b"\x00\t\n\x0b\x0c\r ").endswith(b"%%EOF"):
        raise ValueError("the file is cut short")
    entries, streams = _parse_objects(content)
    resolve = partial(_resolve_references, entries)
    stack = resolve(
        entries[resolve(content[content.rindex(b"/Root") :], b"Root")[0]], b"Pages"
    )
    if not stack:
        raise ValueError("the file has no page tree")
    pages, visited_branches = [], set()
    while stack:
        obj_num = stack.pop()
        if obj_num in visited_branches:
            raise ValueError("the page tree has a loop")
        if b"/Kids" in entries[obj_num]:
            visited_branches.add(obj_num)
            stack += reversed(resolve(entries[obj_num], b"Kids"))
        else:
            parts = (
                _decompress_stream(entries[ref], streams[ref])
                for ref in resolve(entries[obj_num], b"Contents")
            )
            pages.append(
                b"\n".join(_extract_text_strings(b"\n".join(parts))).decode(
                    "cp1252", "replace"
                )
            )
    return pages


def extract_pdf_pages(content: Column, reader: PageReader = read_pages) -> Column:
    """Return a struct of page texts (``result``) and ``error_message``, or null for non-PDF files."""
    return try_call(
        reader,
        when(starts_with(content, PDF_SIGNATURE), content),
        ArrayType(StringType()),
    )


def join_page_texts(pdf: Column) -> Column:
    """Join the pages from ``extract_pdf_pages`` with newlines. Returns null for non-PDF or corrupt files."""
    return array_join(pdf["result"], "\n")


def _parse_objects(content: bytes) -> tuple[dict[int, bytes], dict[int, bytes]]:
    """Index dictionaries and streams by object number. Raw stream data is skipped when scanning for objects."""
    entries = {}
    streams = {}
    position = 0
    search_end = content.rfind(b"obj") + len(b"obj")
    while match := _OBJECT.search(content, position, search_end):
        obj_num = int(match[1])
        end_match = _OBJECT_END.search(content, match.end())
        entries[obj_num], position = (
            content[match.end() : end_match.start()],
            end_match.end(),
        )
        if end_match[1]:
            length_match = re.search(rb"/Length\s+(\d+)\s*[/>]", entries[obj_num])
            position = content.index(
                b"endstream", position + (int(length_match[1]) if length_match else 0)
            )
            streams[obj_num] = content[end_match.end() : position]
            if re.search(rb"/Type\s*/ObjStm\b", entries[obj_num]):
                entries |= _parse_object_stream(entries[obj_num], streams[obj_num])
    return entries, streams


def _parse_object_stream(entry: bytes, stream: bytes) -> dict[int, bytes]:
    """Split an object stream into objects using its leading index of object numbers and offsets."""
    data = _decompress_stream(entry, stream)
    first_offset = int(re.search(rb"/First\s+(\d+)", entry)[1])
    index = list(map(int, data[:first_offset].split()))
    starts = [first_offset + offset for offset in index[1::2]]
    return {
        obj_num: data[start:stop]
        for obj_num, start, stop in zip(index[::2], starts, [*starts[1:], len(data)])
    }


def _resolve_references(
    entries: dict[int, bytes], entry: bytes, key: bytes
) -> list[int]:
    """Return the object numbers a key refers to, via a single reference, an inline array or an indirect array."""
    match = re.search(rb"/%s\b\s*(\[[^\]]*\]|%s)" % (key, _OBJECT_REFERENCE), entry)
    if not match:
        return []
    target = entries.get(int(match[2]), b"").lstrip() if match[2] else b""
    return [
        int(obj_num)
        for obj_num in re.findall(
            _OBJECT_REFERENCE, target if target.startswith(b"[") else match[1]
        )
    ]


def _decompress_stream(entry: bytes, stream: bytes) -> bytes:
    filters = re.findall(rb"/\w+Decode\b", entry)
    if not filters:
        return stream
    if filters != [b"/FlateDecode"]:
        raise ValueError("a page uses a filter other than Flate")
    return zlib.decompress(stream)


def _extract_text_strings(page: bytes) -> Iterator[bytes]:
    operands, position = [], 0
    while token := _TOKEN.search(page, position):
        position = token.end()
        if token[1] is not None:
            yield token[1]
        elif token[2]:
            position = _find_string_end(page, position)
            operands.append(
                _ESCAPE.sub(_decode_escape, page[token.end() : position - 1])
            )
        elif not token[0].startswith(b"%"):
            if token[3] and operands:
                yield b"".join(operands)
            operands = []


def _find_string_end(page: bytes, position: int) -> int:
    depth = 1
    for match in _PARENTHESIS.finditer(page, position):
        depth += {b"(": 1, b")": -1}.get(match[0], 0)
        if not depth:
            return match.end()
    raise ValueError("a string is never closed")


def _decode_escape(escape: re.Match) -> bytes:
    return (
        bytes([int(escape[1], 8) & 0xFF])
        if escape[1]
        else _ESCAPE_SEQUENCES.get(escape[2], escape[2])
    )
