"""Spark session setup, configuration helpers, and the shared folder for checkpoints and temporary tables."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from billfold.sources.storage import Location, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

# Micro-batch input limits. Model calls are slow and billed, so smaller batches commit their progress more often.
BATCH_BYTES_PER_TASK = 64 << 20
MODEL_BATCH_BYTES_PER_TASK = 1 << 20

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column adds seconds to building large query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JVM case mapping is sufficient, and saves each new executor the seconds it takes to build ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Any other session produces the same results."""
    builder = SparkSession.builder.appName("billfold").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_settings(spark, _filter_unset_settings(spark, small_file_settings(spark)))
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for reading large numbers of files of a few kilobytes each.

    By default Spark launches one task per path when listing, and one task per 32 files when reading.
    """
    return {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
    }


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count for a new stream, using the session's shuffle partition setting if present.

    The count is fixed once the stream starts, so adaptive query execution cannot adjust it, and Spark's default of
    200 suits neither a laptop nor a large cluster.
    """
    cores = spark.sparkContext.defaultParallelism
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(
        configured or (cores if is_single_machine(spark) else max(200, 2 * cores))
    )


def batch_limit_options(
    spark: SparkSession, calls_model: bool = False
) -> dict[str, int]:
    """Return reader options that split a backlog into micro-batches, so a failure loses at most one batch of work."""
    bytes_per_task = MODEL_BATCH_BYTES_PER_TASK if calls_model else BATCH_BYTES_PER_TASK
    return {"maxBytesPerTrigger": bytes_per_task * get_state_partition_count(spark)}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_machine(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="billfold-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path under the shared folder for one job run."""
    return f"{get_shared_folder(spark)}/billfold/{job}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def working_tables(spark: SparkSession, job: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as a temporary Parquet table in the shared folder.

    The tables are deleted on exit, so call ``cut_lineage`` on any result needed afterwards. Unlike a checkpoint,
    a table is compressed, gives the optimizer accurate size statistics, and frees its shuffle files immediately.
    """
    folder = new_work_folder(spark, job)
    table_ids = itertools.count()

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(table_ids)}"
        with use_default_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(escape_glob(path))

    try:
        yield materialize
    finally:
        Location(spark, folder).delete()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        _apply_settings(spark, settings)
        yield
    finally:
        _apply_settings(spark, previous)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the settings that are not already set on the session."""
    return overridden(spark, _filter_unset_settings(spark, settings))


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
