"""Sort-based exact deduplication. Texts are compared directly, so hash collisions cannot cause false matches.

Sampled splitters range-partition the texts into one range per task, Spark's external sort makes equal texts adjacent,
and each row is compared in full with the previous one. A hot key (a text with more copies than fit in one range)
appears as several equal splitters; its rows are spread over that many ranges, and only one row per range is merged.
"""

import itertools
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnull,
    lag,
    lit,
    lower,
    regexp_replace,
    row_number,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from billfold.llm.batches import iter_row_tuples
from billfold.llm.rows import (
    nest_columns,
    row_checksum,
    shuffle_partitions,
    text_or_empty,
    unnest_columns,
    hash_uniform,
)

Splitter = tuple[bytes, int]
"""A range boundary of bounded size: a text's byte prefix, and a checksum to separate texts with the same prefix."""

_PREFIX_BYTES = 32
_SAMPLES_PER_RANGE = 24


def fold_case_and_space(text: Column) -> Column:
    """Normalize text by lowercasing it, collapsing whitespace and trimming."""
    return lower(trim(regexp_replace(text, r"(?U)\s+", " ")))


def mark_exact_copies(
    documents: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group documents by normalized text and add ``keep_id``, ``group_size`` and ``kept`` to each row.

    Exactly one row per group is kept: the one with the smallest or largest ``doc_id``. This also holds for duplicate
    rows and ids. A null id is kept only if the group has no other id, and null text is treated as empty. Texts are
    compared in full regardless of length. Other columns pass through unless an output column has the same name, and
    empty input gives an empty result.
    """
    id_order = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]("id")
    content = normalize(text_or_empty()) if normalize else text_or_empty()
    # Carry the original text through the sort only when it differs from the normalized text.
    original = when(~content.eqNullSafe(col("text")), struct("text"))
    rows = nest_columns(
        documents,
        id=col("doc_id"),
        content=content,
        original=original,
        tie=row_checksum(documents),
    )
    splitters = _sample_splitters(rows)
    rows = _partition_by_range(
        rows.withColumn("row", col("row").withField("text", lit(""))), splitters
    )

    # Safe to broadcast: at most one row per range, and the number of ranges is set by the session config.
    merged_runs = _merge_runs(_with_runs(rows.filter("frequent"), id_order), id_order)
    return unnest_columns(
        _with_runs(rows, id_order).join(
            broadcast(merged_runs), ["range", "frequent", "run"], "left"
        ),
        text=when(isnull("original"), col("content")).otherwise(col("original.text")),
        keep_id=coalesce("merged_id", "run_id"),
        group_size=coalesce("merged_size", "run_size"),
        kept=col("opens_run") & coalesce("leads", lit(True)),
    )


def _range_key() -> tuple[Column, Column]:
    return substring(col("content").cast("binary"), 1, _PREFIX_BYTES), xxhash64(
        "content"
    )


def _sample_splitters(rows: DataFrame) -> list[Splitter]:
    """Pick evenly spaced splitters from a seeded sample, sized by the task count rather than the corpus."""
    sample_size = _SAMPLES_PER_RANGE * shuffle_partitions(rows.sparkSession)
    sample = (
        rows.filter(hash_uniform(0, "tie") * rows.count() < sample_size)
        .select(*_range_key(), "tie")
        .distinct()
    )
    return sorted(iter_row_tuples(sample.drop("tie").toArrow().to_batches()))[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _partition_by_range(rows: DataFrame, splitters: list[Splitter]) -> DataFrame:
    """Repartition rows by ``range``, and flag hot keys that span several ranges as ``frequent``."""

    def find_range(prefix: bytes, checksum: int, tiebreaker: int) -> int:
        first = bisect_left(splitters, (prefix, checksum))
        last = bisect_right(splitters, (prefix, checksum))
        return first + tiebreaker % max(1, last - first)

    @arrow_udf("int")
    def assign_ranges(
        prefixes: pa.Array, checksums: pa.Array, tiebreakers: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                find_range,
                prefixes.to_pylist(),
                checksums.to_pylist(),
                tiebreakers.to_pylist(),
            ),
            pa.int32(),
        )

    prefix, checksum = _range_key()
    hot_checksums = {
        splitter[1]
        for splitter, next_splitter in itertools.pairwise(splitters)
        if splitter == next_splitter
    }
    assigned = rows.withColumns(
        {
            "range": assign_ranges(prefix, checksum, "tie"),
            "frequent": checksum.isin(hot_checksums),
        }
    )
    return assigned.repartitionById(len(splitters) + 1, "range")


def _with_runs(rows: DataFrame, id_order: Column) -> DataFrame:
    """Sort each range and annotate every row with its run of consecutive equal texts."""
    range_window = Window.partitionBy("range", "frequent").orderBy(
        "content", id_order, "tie"
    )
    run_window = _unbounded_window(
        Window.partitionBy("range", "frequent", "content").orderBy(id_order, "tie")
    )
    flagged = rows.withColumns(
        {
            "place": row_number().over(range_window),
            "opens_run": ~lag("content").over(range_window).eqNullSafe(col("content")),
        }
    )
    return flagged.withColumns(
        {
            "run": F.first("place").over(run_window),
            "run_id": F.first("id").over(run_window),
            "run_size": count("*").over(run_window),
        }
    )


def _merge_runs(runs: DataFrame, id_order: Column) -> DataFrame:
    """Merge runs of the same text across ranges."""
    content_window = _unbounded_window(
        Window.partitionBy("content").orderBy(id_order, "range")
    )
    return runs.filter("opens_run").select(
        "range",
        "frequent",
        "run",
        F.first("id").over(content_window).alias("merged_id"),
        F.sum("run_size").over(content_window).alias("merged_size"),
        (F.first("range").over(content_window) == col("range")).alias("leads"),
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
