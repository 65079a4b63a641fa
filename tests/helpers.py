"""Helpers for building small test tables and comparing results."""

import datetime
import hashlib
import json
import uuid
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STRING_TYPE = pa.string()
_FILE = {
    "path": _STRING_TYPE,
    "modification_time": _TIMESTAMP_TYPE,
    "length": pa.int64(),
    "content": pa.binary(),
}
_REPLY_COLUMNS = {
    "content_hash": _STRING_TYPE,
    "replied_at": _TIMESTAMP_TYPE,
    "endpoint": _STRING_TYPE,
    "info": pa.struct({"result": _STRING_TYPE, "error_message": _STRING_TYPE}),
}
TABLE_COLUMNS = {
    "volume_files": _FILE,
    "volume_arrivals": {
        "notice_id": pa.int64(),
        "noticed_at": _TIMESTAMP_TYPE,
        **_FILE,
    },
    "mime_extensions": {"extension": _STRING_TYPE, "mime_type": _STRING_TYPE},
    "page_texts": {
        "content_hash": _STRING_TYPE,
        "page_no": pa.int32(),
        "text": _STRING_TYPE,
    },
    "pages": {"page_id": pa.int64(), "url": _STRING_TYPE, "html": _STRING_TYPE},
    "parser_replies": {
        "content_hash": _STRING_TYPE,
        "replied_at": _TIMESTAMP_TYPE,
        "parsed": _STRING_TYPE,
    },
    "extractor_replies": _REPLY_COLUMNS,
    "extractor_retries": {"request_id": pa.int64(), **_REPLY_COLUMNS},
    "field_labels": {
        "label_id": pa.int64(),
        "content_hash": _STRING_TYPE,
        "field_name": _STRING_TYPE,
        "field_value": _STRING_TYPE,
        "labeled_at": _TIMESTAMP_TYPE,
    },
    "type_labels": {"path": _STRING_TYPE, "mime_type": _STRING_TYPE},
}


def make_timestamp(**offset):
    """Return a timestamp offset from noon UTC on the day before North American DST began in 2025."""
    return datetime.datetime(2025, 3, 8, 12, tzinfo=datetime.UTC) + datetime.timedelta(
        **offset
    )


def sha256_hex(content):
    return None if content is None else hashlib.sha256(content).hexdigest()


def make_file_row(path, content, **offset):
    return path, make_timestamp(**offset), len(content or b""), content


def make_reply_row(content_hash, result, error=None, endpoint="model-a", **offset):
    result_text = (
        result if result is None or isinstance(result, str) else json.dumps(result)
    )
    return content_hash, make_timestamp(**offset), endpoint, (result_text, error)


def append_rows(data_dir, table_name, rows):
    """Append rows to a table as a single Parquet file, simulating an upstream feed."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_COLUMNS[table_name], row, strict=True)) for row in rows]
    temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_COLUMNS[table_name])), temp_path
    )
    temp_path.rename(table_dir / temp_path.name[1:])


def write_files(base_dir, contents_by_path):
    """Write files to disk, skipping entries with null content to simulate missing files."""
    for path, content in contents_by_path.items():
        if content is not None:
            target = Path(base_dir, path)
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(content)


def load(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key="content_hash"):
    """Collect a DataFrame into a dict from each key to a tuple of the other columns, asserting keys are unique."""
    rows = collect_rows(df)
    rows_by_key = {row.pop(key): tuple(row.values()) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return (
        df.select(column_fn(col("value")).alias("value")).toArrow()["value"].to_pylist()
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_table_equal(df, expected):
    """Assert that column names, types and rows match, ignoring row order."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows, expected_rows = (
        Counter(json.dumps(row, default=str) for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert not actual_rows - expected_rows and not expected_rows - actual_rows, (
        sorted(actual_rows - expected_rows)[:3],
        sorted(expected_rows - actual_rows)[:3],
    )


def make_pdf(*pages, compress=False):
    """Build a PDF with one content stream per page, storing the page objects in reverse order."""
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] >>"
        % b" ".join(b"%d 0 R" % (3 + 2 * index) for index in range(len(pages))),
    }
    for index, page in reversed(list(enumerate(pages))):
        data, stream_filter = (
            (zlib.compress(page), b" /Filter /FlateDecode") if compress else (page, b"")
        )
        objects[3 + 2 * index] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            4 + 2 * index
        )
        objects[4 + 2 * index] = b"<< /Length %d%s >>\nstream\n%s\nendstream" % (
            len(data),
            stream_filter,
            data,
        )
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % entry for entry in objects.items())
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def _get_column_types(table):
    types = [
        data_type.value_type if pa.types.is_list(data_type) else data_type
        for data_type in table.schema.types
    ]
    return list(zip(table.schema.names, types))
