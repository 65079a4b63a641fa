"""Ingestion jobs for the landing folder: file type detection, deduplication and incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from billfold.operators.ingest import (
    summarize_duplicates,
    find_extension_mismatches,
    infer_types_from_names,
    readable_files,
    with_content_hash,
    with_file_type,
)
from billfold.operators.merges import ContentCatalog, CurrentFiles
from billfold.operators.sketches import ContentBloomFilter, estimate_distinct_contents
from billfold.session import new_work_folder
from billfold.sources.tables import read_table, read_tables


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHA-256 of each file's bytes, which all downstream stages use as the key."""
    files = read_table(spark, data_dir, "volume_files")
    return with_content_hash(files).select("path", "length", "content_hash")


def file_name_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's extension and MIME type from its name, without reading its bytes."""
    return infer_types_from_names(
        *read_tables(spark, data_dir, "volume_files", "mime_extensions")
    )


def file_type_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's MIME type and extension from its bytes, or from its name if it is empty or unreadable."""
    typed_files = with_file_type(
        *read_tables(spark, data_dir, "volume_files", "mime_extensions")
    )
    return typed_files.select("path", "mime_type", "extension")


def extension_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files whose extension is missing or does not match their detected type."""
    return find_extension_mismatches(
        *read_tables(spark, data_dir, "volume_files", "mime_extensions")
    )


def dedupe_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate files by content, keeping the earliest copy, and report the bytes used by duplicates."""
    return summarize_duplicates(read_table(spark, data_dir, "volume_files"))


def file_ingest_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one row per distinct content, then merge in the arrivals, inserting only new contents."""
    catalog = ContentCatalog(spark, output or new_work_folder(spark, "contents"))
    catalog.load(read_table(spark, data_dir, "volume_files"))
    catalog.merge(read_table(spark, data_dir, "volume_arrivals"))
    return catalog.read()


def current_files_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one row per listed path, then upsert the arrivals to identify new and overwritten files."""
    current_files = CurrentFiles(
        spark, output or new_work_folder(spark, "current-files")
    )
    current_files.load(read_table(spark, data_dir, "volume_files"))
    current_files.merge(read_table(spark, data_dir, "volume_arrivals"))
    return current_files.read()


def approx_distinct_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contents per folder and month, which determines the request volume for paid services."""
    return estimate_distinct_contents(read_table(spark, data_dir, "volume_files"))


def approx_seen_content(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the listed contents, and use only that filter to flag arrivals that are definitely new."""
    files, arrivals = map(
        readable_files, read_tables(spark, data_dir, "volume_files", "volume_arrivals")
    )
    bloom_filter = ContentBloomFilter(
        spark, output or new_work_folder(spark, "seen-contents")
    )
    bloom_filter.summarize(files)
    return bloom_filter.screen(
        arrivals.groupBy("content_hash").agg(
            count_distinct("notice_id").alias("notices")
        )
    )
