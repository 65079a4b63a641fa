"""Plain Python reference implementations of the pipeline rules, applied per file to verify the Spark jobs."""

import datetime
import json
import re
import zlib
from decimal import Decimal

from billfold.queries.sql import get_statement
from tests.helpers import load, run_sql, sha256_hex

HEADER_LABELS = (
    ("invoice number:", "invoice no:"),
    "invoice date:",
    "due date:",
    "po number:",
    "seller:",
    "bill to:",
    "currency:",
    "total:",
)


def normalize_whitespace(text):
    return "\n".join(filter(None, map(str.strip, text.splitlines())))


def decoded(content):
    return content.decode("utf-8-sig", "replace")


def unescape_entities(text, **extra_entities):
    entities = {"lt": "<", "gt": ">", "quot": '"', "amp": "&", **extra_entities}
    return re.sub(r"&(\w+);", lambda match: entities.get(match[1], match[0]), text)


def html_text(content):
    substitutions = [
        ("<!--.*?-->", ""),
        (r"<(script|style)([\s/][^>]*)?>.*?</\1\s*>", ""),
        (r"<(br|/title|/h1|/p|/li|/div|/tr)([\s/][^>]*)?>", "\n"),
        (r"<(/td|/th)([\s/][^>]*)?>", " "),
        ("<[^>]*>", ""),
    ]
    text = decoded(content)
    for pattern, replacement in substitutions:
        text = re.sub(
            pattern, replacement, text, flags=re.ASCII | re.IGNORECASE | re.DOTALL
        )
    return normalize_whitespace(unescape_entities(text, nbsp=" "))


def svg_text(content):
    elements = [
        fragment[fragment.rindex("<text") :]
        for fragment in decoded(content).split("</text>")[:-1]
    ]
    return "\n".join(
        filter(
            None,
            (
                unescape_entities(re.sub("<[^>]*>", "", element)).strip(" ")
                for element in elements
            ),
        )
    )


def pdf_text(content):
    if not (content.startswith(b"%PDF") and content.rstrip().endswith(b"%%EOF")):
        return None

    def get_object_body(object_id):
        return content.split(b"\n%s 0 obj\n" % object_id)[1]

    lines = []
    for page_id in re.search(rb"/Kids \[(.*?)\]", content)[1].split()[::3]:
        header, _, rest = get_object_body(
            re.search(rb"/Contents (\d+)", get_object_body(page_id))[1]
        ).partition(b"stream\n")
        data = rest[: int(re.search(rb"/Length (\d+)", header)[1])]
        text_operands = re.findall(
            rb"\(((?:\\.|[^\\)])*)\) Tj",
            zlib.decompress(data) if b"Flate" in header else data,
        )
        lines += [
            re.sub(rb"\\([0-7]{3}|.)", _decode_pdf_escape, text).decode("cp1252")
            for text in text_operands
        ]
    return normalize_whitespace("\n".join(lines))


def extract_local_text(mime_type, content):
    """Return the name of the built-in reader for a file and the text it extracts."""
    readers = {
        "application/pdf": ("pdf", pdf_text),
        "image/svg+xml": ("svg", svg_text),
        "text/html": ("html", html_text),
        **dict.fromkeys(
            ["text/plain", "text/xml", "application/json"], ("text", decoded)
        ),
    }
    if not content or mime_type not in readers:
        return "none", None
    reader_name, reader = readers[mime_type]
    text = reader(content)
    return reader_name, text and normalize_whitespace(text)


def parse_header_fields(text):
    """Return the eight labeled header fields parsed from the text, followed by the parse error or None."""
    lines = normalize_whitespace(text or "").splitlines()
    values = [
        next(
            (
                line.partition(":")[2].strip(" ") or None
                for line in lines
                if line.lower().startswith(labels)
            ),
            None,
        )
        for labels in HEADER_LABELS
    ]
    values[1:3] = map(_parse_iso_date, values[1:3])
    total = (values[7] or "").replace(",", "")
    values[7] = (
        Decimal(total) if re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", total) else None
    )
    return *values, (
        "empty text" if not lines else "no fields" if values == [None] * 8 else None
    )


def parse_json_object(text):
    """Parse a JSON object, returning None for invalid JSON, duplicate keys or a non-object value."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def load_files_with_mime_type(data_dir):
    """Return the landed files, earliest first, with their content hash and detected MIME type."""
    types_by_path = {
        row["path"]: row
        for row in run_sql(data_dir, get_statement("file_type_detect")).to_pylist()
    }
    files = sorted(
        load(data_dir, "volume_files"),
        key=lambda file: (file["modification_time"], file["path"]),
    )
    return [
        file
        | types_by_path[file["path"]]
        | {"content_hash": sha256_hex(file["content"])}
        for file in files
    ]


def contents(data_dir):
    """Return the earliest file for each content hash, skipping files with null content."""
    return {
        file["content_hash"]: file
        for file in reversed(load_files_with_mime_type(data_dir))
        if file["content"] is not None
    }


def run_sql_part(data_dir, name):
    return run_sql(data_dir, get_statement(f"parts/{name}")).to_pylist()


def find_connected_components(keys_by_node):
    """Map each node to its connected component, where nodes are linked by shared keys."""
    components = []
    for node, keys in keys_by_node.items():
        nodes, keys, disjoint_components = {node}, set(keys), []
        for other_nodes, other_keys in components:
            if keys & other_keys:
                nodes |= other_nodes
                keys |= other_keys
            else:
                disjoint_components.append((other_nodes, other_keys))
        components = [*disjoint_components, (nodes, keys)]
    return {node: nodes for nodes, _ in components for node in nodes}


def _decode_pdf_escape(escape):
    escape_table = bytes.maketrans(b"nrt", b"\n\r\t")
    return (
        bytes([int(escape[1], 8)])
        if escape[1].isdigit()
        else escape[1].translate(escape_table)
    )


def _parse_iso_date(text):
    try:
        return (
            datetime.date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def get_hashes_with_text(data_dir):
    """Return the content hashes whose layout reply contains non-whitespace text."""
    return {
        row["content_hash"]
        for row in run_sql_part(data_dir, "layouts")
        if (row["text"] or "").encode().strip()
    }
