"""Distributed file listing and reading on the executors, so no single process holds the full listing in memory."""

import errno
import itertools
import os
import posixpath
import stat
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from billfold.session import Materializer
from billfold.sources.storage import Location

ENTRY_SCHEMA = "path string, modification_time timestamp, length bigint"

# (path, modification time in milliseconds, length). The last two are None for a path that is still to be visited.
_Entry = tuple[str, int | None, int | None]
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "millis": pa.int64(), "length": pa.int64()}
)

# A task descends into the paths it discovers until it has seen this many entries, so a small tree takes one pass.
_MAX_TRAVERSED_ENTRIES = 2000

_MAX_FILES_IN_MEMORY = 64
_MAX_BYTES_IN_MEMORY = 32 << 20


def is_arrow_accessible(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow can access the folder.

    Arrow supports fewer file systems than Spark and needs its own credentials.
    """
    try:
        file_system, base = _resolve_file_system(Location(spark, folder).qualified())
        return file_system.get_file_info(base).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def walk(
    spark: SparkSession, folder: str, start_folder: str, materialize: Materializer
) -> DataFrame:
    """Recursively list the files under ``start_folder``, a folder within ``folder``, with paths relative to ``folder``.

    Each pass repartitions the pending paths, which balances tasks for both many folders and one huge folder.
    Names that start with ``_`` or ``.`` and Hadoop's in-progress copies are skipped.
    """
    root = Location(spark, folder).qualified()
    start_location = Location(spark, start_folder)
    if not start_location.exists():
        raise FileNotFoundError(f"there is no folder at {start_folder}")
    list_batches = partial(_list_path_batches, root)
    length = col("length")
    pending_paths = spark.createDataFrame(
        [(start_location.qualified().removeprefix(root).strip("/"),)], "path string"
    )
    file_dfs = []
    while not file_dfs or not pending_paths.isEmpty():
        repartitioned = pending_paths.repartition(
            2 * spark.sparkContext.defaultParallelism, "path"
        )
        entries = materialize(
            repartitioned.mapInArrow(
                list_batches, "path string, millis bigint, length bigint"
            )
        )
        file_dfs.append(entries.filter(length.isNotNull()))
        pending_paths = entries.filter(length.isNull()).select("path")
    files = reduce(lambda left, right: left.union(right), file_dfs)
    return files.select(
        "path", timestamp_millis("millis").alias("modification_time"), length
    )


def read_files(entries: DataFrame, folder: str, reads_per_task: int = 16) -> DataFrame:
    """Add each file's ``content`` to a batch or streaming DataFrame of entries, dropping missing and empty files.

    The ``length`` column is optional; when present, it limits how many large files a task holds in memory at once.
    """
    spark = entries.sparkSession
    length = col("length") if "length" in entries.columns else lit(0)
    # An entry is far smaller than its file, so partitions must not be sized by the bytes of the entries.
    repartitioned = entries.repartition(4 * spark.sparkContext.defaultParallelism)
    with_length = repartitioned.select(
        "path", "modification_time", length.cast("bigint").alias("length")
    )
    read_contents = partial(
        _read_file_contents, Location(spark, folder).qualified(), reads_per_task
    )
    with_content = with_length.mapInArrow(
        read_contents, f"{ENTRY_SCHEMA}, content binary"
    )
    return with_content.withColumn("length", F.length("content").cast("bigint")).filter(
        col("length") > 0
    )


def _list_path_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = _resolve_file_system(root)
    list_entries = (
        partial(_list_local_entries, base)
        if root.startswith("file:")
        else partial(_list_object_store_entries, file_system, base)
    )
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    for entries in itertools.batched(_traverse_paths(list_entries, paths), 10_000):
        yield pa.record_batch(
            list(map(list, zip(*entries))), schema=_ENTRY_ARROW_SCHEMA
        )


def _traverse_paths(
    list_entries: Callable[[str], Iterator[_Entry]], paths: Iterable[str]
) -> Iterator[_Entry]:
    entry_count = 0
    for path in paths:
        pending = deque([path])
        while pending:
            for entry_path, millis, length in list_entries(pending.popleft()):
                entry_count += 1
                if length is None and entry_count <= _MAX_TRAVERSED_ENTRIES:
                    pending.append(entry_path)
                else:
                    yield entry_path, millis, length
            while pending and entry_count > _MAX_TRAVERSED_ENTRIES:
                yield pending.pop(), None, None


def _list_local_entries(base: str, path: str) -> Iterator[_Entry]:
    """Yield a file's entry, or a folder's children as pending paths. Unlike Arrow, this lists a folder lazily."""
    full_path = f"{base}/{path}".encode()
    try:
        status = os.stat(full_path)
        if not stat.S_ISDIR(status.st_mode):
            yield path, status.st_mtime_ns // 1_000_000, status.st_size
            return
        prefix = posixpath.join(path, "")
        with os.scandir(full_path) as children:
            names = (child.name.decode(errors="replace") for child in children)
            yield from (
                (prefix + name, None, None) for name in names if _is_visible_name(name)
            )
    except OSError as error:
        # The path may have been deleted since it was listed, or be a broken symlink.
        if error.errno not in (errno.ENOENT, errno.ENOTDIR, errno.ELOOP):
            raise


def _list_object_store_entries(
    system: fs.FileSystem, base: str, path: str
) -> Iterator[_Entry]:
    """Yield a folder's files, with metadata from the object store listing, and its subfolders as pending paths."""
    for child in system.get_file_info(
        fs.FileSelector(posixpath.join(base, path), allow_not_found=True)
    ):
        if _is_visible_name(child.base_name):
            metadata = (
                (child.mtime_ns // 1_000_000, child.size)
                if child.is_file
                else (None, None)
            )
            yield posixpath.join(path, child.base_name), *metadata


def _is_visible_name(name: str) -> bool:
    return not name.startswith(("_", ".")) and not name.endswith("._COPYING_")


def _read_file_contents(
    root: str, threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = _resolve_file_system(root)

    def read_file(path: str) -> bytes | None:
        try:
            with file_system.open_input_file(f"{base}/{path}") as file:
                return file.read()
        except FileNotFoundError:
            return None

    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            for chunk in _split_by_memory_limit(batch):
                contents = pool.map(read_file, chunk["path"].to_pylist())
                yield chunk.append_column("content", pa.array(contents, pa.binary()))


def _split_by_memory_limit(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split entries into chunks whose files fit in memory together. An oversized file gets its own chunk."""
    start = chunk_bytes = 0
    for index, length in enumerate(entries["length"].to_pylist()):
        if index - start == _MAX_FILES_IN_MEMORY or (
            chunk_bytes and chunk_bytes + length > _MAX_BYTES_IN_MEMORY
        ):
            yield entries.slice(start, index - start)
            start, chunk_bytes = index, 0
        chunk_bytes += length
    yield entries.slice(start)


def _resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and the path within it."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
