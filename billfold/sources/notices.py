"""Read the files referenced by a notification or inventory table, for folders that are too large to list.

Spark's file source lists the whole folder and tracks every path on the driver. This module skips the listing, tracks
processed paths in partitioned streaming state, and distributes the file reads across the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from billfold.operators.groups import last_per_key, deduplicate_within_batches
from billfold.sources.files import ENTRY_SCHEMA, read_files
from billfold.sources.folders import is_visible

NOTICE_SCHEMA = ENTRY_SCHEMA

# A micro-batch with this many bytes of notices covers tens of millions of files.
NOTICE_BYTES_PER_BATCH = 1 << 30


def fetch_files(
    notices: DataFrame, folder: str, subfolder: str = "", reads_per_task: int = 16
) -> DataFrame:
    """Read the files for a batch or stream of notices, deduplicated by path, in the same format as ``scan_folder``.

    A missing or empty file produces no row, so a later notice can retry its path. Any other read error fails the
    task, so that a storage outage or an expired credential causes no data loss.
    """
    prefix = f"{subfolder.strip('/')}/".lstrip("/")
    modified_micros = unix_micros("modification_time")
    entries = notices.filter(is_visible() & col("path").startswith(prefix)).select(
        "path", "modification_time"
    )
    if notices.isStreaming:
        entries = deduplicate_within_batches(entries, "path", modified_micros)
    else:
        entries = last_per_key(entries, ["path"], ["modification_time"])
    files = read_files(entries, folder, reads_per_task)
    return files.dropDuplicates(["path"]) if notices.isStreaming else files
