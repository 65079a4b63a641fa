"""Ingest stage: hash landed files, detect their types and deduplicate them by content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    date_trunc,
    lit,
    lower,
    unix_micros,
    when,
)

from billfold.functions.files import (
    UNKNOWN_TYPE,
    ZIP_SIGNATURE,
    content_hash,
    file_name,
    file_type,
    has_bytes,
    has_extension,
    name_extension,
    sniff_type,
    starts_with,
)
from billfold.operators.columns import with_expensive_column, with_lookup_column
from billfold.operators.groups import first_per_key, deduplicate_within_batches

# Office documents share the ZIP signature, so they are distinguished by file extension.
OFFICE_EXTENSIONS = ("docx", "xlsx", "pptx")

# Deduplication keeps the first file in this sort order for each content hash.
DEDUP_ORDER = ("modification_time", "path")


def with_content_hash(files: DataFrame) -> DataFrame:
    """Add ``content_hash``, the key used by all downstream stages."""
    return with_expensive_column(files, "content_hash", content_hash(col("content")))


def readable_files(files: DataFrame) -> DataFrame:
    """Filter to files with non-null content and add ``content_hash``."""
    return with_content_hash(files.filter(col("content").isNotNull()))


def build_file_manifest(files: DataFrame) -> DataFrame:
    """Return the path, modification time, size and content hash of each file.

    Timestamps are truncated to seconds, a precision that every file system preserves.
    """
    truncated_time = date_trunc("second", "modification_time").alias(
        "modification_time"
    )
    return with_content_hash(files).select(
        "path", truncated_time, "length", "content_hash"
    )


def infer_types_from_names(files: DataFrame, extensions: DataFrame) -> DataFrame:
    """Return each path with its file name, extension and the MIME type looked up in ``extensions``."""
    path = col("path")
    return _with_extension_mime_type(files, extensions).select(
        path,
        file_name(path).alias("file_name"),
        name_extension(path).alias("extension"),
        _mime_type_from_name().alias("mime_type"),
    )


def with_file_type(files: DataFrame, extensions: DataFrame) -> DataFrame:
    """Add ``mime_type`` and ``extension``, detected from the content, or from the file name if there is no content."""
    typed_df = with_expensive_column(
        _with_extension_mime_type(files, extensions), "_type", _detect_file_type()
    )
    return typed_df.select(*files.columns, "_type.*")


def find_extension_mismatches(files: DataFrame, extensions: DataFrame) -> DataFrame:
    """Return files whose detected content type contradicts their extension."""
    candidates_df = _with_extension_mime_type(
        files.filter(has_bytes(col("content"))), extensions
    )
    typed_df = with_expensive_column(
        candidates_df, "_type", _detect_file_type()
    ).select(
        "path",
        _mime_type_from_name().alias("name_type"),
        col("_type.mime_type").alias("content_type"),
        name_extension(col("path")).alias("name_extension"),
        col("_type.extension").alias("true_extension"),
    )
    content_type = col("content_type")
    name_type = coalesce("name_type", lit(""))
    is_inconclusive = (content_type == UNKNOWN_TYPE) | (
        (content_type == "text/plain") & name_type.startswith("text/")
    )
    return typed_df.filter((content_type != name_type) & ~is_inconclusive)


def get_earliest_files(files: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the earliest file per ``content_hash``, with optional ``aggregates`` over all files with that hash."""
    return first_per_key(files, ["content_hash"], DEDUP_ORDER, *aggregates)


def summarize_duplicates(files: DataFrame) -> DataFrame:
    """Return the earliest file per content hash, with the copy count and the total size of the redundant copies."""
    earliest_df = get_earliest_files(
        with_content_hash(files).select(
            "content_hash", "path", "modification_time", "length"
        ),
        count("*").alias("copies"),
        F.sum("length").alias("redundant_bytes"),
        F.max("modification_time").alias("last_seen"),
    )
    return earliest_df.withColumn(
        "redundant_bytes", col("redundant_bytes") - col("length")
    )


def compute_per_content(files: DataFrame, *derived_columns: Column | str) -> DataFrame:
    """Return one row per distinct non-null content, with its hash and ``derived_columns``.

    The columns must depend only on the content. They are computed before deduplication to avoid shuffling raw bytes.
    """
    return (
        readable_files(files)
        .select("content_hash", *derived_columns)
        .dropDuplicates(["content_hash"])
    )


def deduplicate_by_content(files: DataFrame) -> DataFrame:
    """Deduplicate files by ``content_hash``, treating null as a regular key value.

    Batch queries keep the earliest copy. Streaming queries keep one of the first copies to arrive and retain
    its hash in state indefinitely; the content itself is never stored in state.
    """
    if not files.isStreaming:
        return get_earliest_files(files)
    return deduplicate_within_batches(
        files, "content_hash", -unix_micros("modification_time")
    ).dropDuplicates(["content_hash"])


def ingest_files(files: DataFrame, extensions: DataFrame) -> DataFrame:
    """Run the ingest stage: deduplicate by content, detect file types and add a processing timestamp."""
    deduplicated_df = deduplicate_by_content(with_content_hash(files))
    return with_file_type(deduplicated_df, extensions).withColumn(
        "event_timestamp", current_timestamp()
    )


def _with_extension_mime_type(files: DataFrame, extensions: DataFrame) -> DataFrame:
    extension = lower(name_extension(col("path")))
    return with_lookup_column(
        files, "_listed_type", extension, extensions.select("extension", "mime_type")
    )


def _mime_type_from_name() -> Column:
    return when(has_extension(col("path")), col("_listed_type"))


def _detect_file_type() -> Column:
    content = col("content")
    extension = name_extension(col("path"))
    is_office = starts_with(content, ZIP_SIGNATURE) & lower(extension).isin(
        *OFFICE_EXTENSIONS
    )
    return (
        when(~has_bytes(content), file_type(_mime_type_from_name(), extension))
        .when(is_office, file_type(col("_listed_type"), lower(extension)))
        .otherwise(coalesce(sniff_type(content), file_type(UNKNOWN_TYPE, extension)))
    )
