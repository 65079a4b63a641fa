"""Input table schemas and readers. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from billfold.session import batch_limit_options
from billfold.sources.storage import escape_glob

_FILE = "path string, modification_time timestamp, length bigint, content binary"
_INFO_TYPE = "struct<result: string, error_message: string>"
_REPLY_SCHEMA = (
    f"content_hash string, replied_at timestamp, endpoint string, info {_INFO_TYPE}"
)

SCHEMAS = {
    "volume_files": _FILE,
    "volume_arrivals": f"notice_id bigint, noticed_at timestamp, {_FILE}",
    "mime_extensions": "extension string, mime_type string",
    "page_texts": "content_hash string, page_no int, text string",
    "pages": "page_id bigint, url string, html string",
    "parser_replies": "content_hash string, replied_at timestamp, parsed string",
    "extractor_replies": _REPLY_SCHEMA,
    "extractor_retries": f"request_id bigint, {_REPLY_SCHEMA}",
    "field_labels": "label_id bigint, content_hash string, field_name string, field_value string, labeled_at timestamp",
    "type_labels": "path string, mime_type string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables as batch DataFrames, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, from either a single file or a folder that receives new files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **batch_limit_options(spark)
    )
    # The file source treats a plain path as a directory; a single-name glob can also match a file.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")


def stream_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables as streams, in the order given."""
    return [stream_table(spark, data_dir, name) for name in names]
