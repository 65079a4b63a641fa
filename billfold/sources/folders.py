"""Read a folder tree as rows of ``path``, ``modification_time``, ``length`` and ``content``.

Paths are relative to the folder. Empty files are skipped, as is any path with a component that starts with
``_`` or ``.``, the convention for tool metadata and in-progress uploads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from billfold.session import (
    Materializer,
    cut_lineage,
    small_file_settings,
    use_default_settings,
)
from billfold.sources.files import ENTRY_SCHEMA, is_arrow_accessible, read_files, walk
from billfold.sources.storage import Location, escape_glob

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

FILES_PER_BATCH = 1_000_000

# Maximum rows per Parquet file in a saved listing. Streams use it to size their micro-batches.
ENTRIES_PER_PARTITION = 25_000

# By default Spark ignores new files more than a week older than the newest one, but copied and restored
# files keep their original modification times.
_UNLIMITED_FILE_AGE = "3650000d"

# On a local mount Hadoop looks for a checksum file next to each file, which fails if the file name contains a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def list_folder(
    spark: SparkSession,
    folder: str,
    subfolder: str = "",
    materialize: Materializer = cut_lineage,
) -> DataFrame:
    """Recursively list an Arrow-accessible folder without reading ``content``. Runs eagerly on the executors."""
    return walk(spark, folder, _source_path(folder, subfolder), materialize).filter(
        is_visible()
    )


def scan_folder(spark: SparkSession, folder: str, subfolder: str = "") -> DataFrame:
    """Recursively read every file under a folder or one of its subfolders.

    The executors list and read the files, with parallelism scaled to the cluster. If Arrow cannot access the folder,
    this falls back to Spark's file source, which holds all paths on the driver and launches a task per few files.
    """
    if is_arrow_accessible(spark, _source_path(folder, subfolder)):
        return read_files(list_folder(spark, folder, subfolder), folder)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, **_NO_CHECKSUM_OPTIONS
    )
    with use_default_settings(spark, small_file_settings(spark)):
        return _relativize_paths(
            folder, reader.load(escape_glob(_source_path(folder, subfolder)))
        )


def watch_folder(
    spark: SparkSession,
    folder: str,
    subfolder: str = "",
    listing_path: str | None = None,
) -> DataFrame:
    """Stream the files in a folder, reading each path once even if it is later overwritten.

    If ``listing_path`` points to a ``FolderListing`` of these files, the stream reads the files appended to it.
    Otherwise Spark's file source discovers the files, and holds all their paths on the driver.
    """
    if listing_path:
        Location(spark, listing_path).create_folder()
        listing_reader = spark.readStream.schema(ENTRY_SCHEMA).options(
            maxFileAge=_UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=FILES_PER_BATCH // ENTRIES_PER_PARTITION,
        )
        return read_files(listing_reader.parquet(escape_glob(listing_path)), folder)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFileAge=_UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=FILES_PER_BATCH,
        )
        .options(**_NO_CHECKSUM_OPTIONS)
    )
    return _relativize_paths(
        folder, reader.load(escape_glob(_source_path(folder, subfolder)))
    )


def is_visible() -> Column:
    """Return a predicate that excludes empty and hidden files, based on ``length`` and the relative ``path``."""
    return (col("length") > 0) & ~col("path").rlike(r"(\A|/)[_.]")


def _source_path(folder: str, subfolder: str) -> str:
    subfolder = subfolder.strip("/")
    if ".." in subfolder.split("/"):
        raise ValueError(f"the subfolder must lie inside the folder: {subfolder}")
    return f"{folder.rstrip('/')}/{subfolder}" if subfolder else folder


def _relativize_paths(folder: str, files: DataFrame) -> DataFrame:
    prefix = Location(files.sparkSession, folder).qualified().rstrip("/") + "/"
    return files.select(
        substr("path", lit(len(prefix) + 1)).alias("path"),
        col("modificationTime").alias("modification_time"),
        "length",
        "content",
    ).filter(is_visible())
