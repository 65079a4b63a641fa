"""Exact token counts for a corpus, as a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. Suffix sums over these rows then give
totals, quantiles and the tokens lost to truncation at any context limit, without rescanning the texts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, when

from billfold.llm.running import with_running_totals
from billfold.llm.tokens import Encoder
from billfold.session import cut_lineage

_LENGTHS_PER_BUCKET = 64


def length_histogram(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct document ``length``, measured in tokens.

    ``n_documents`` counts the documents of that length. ``documents_at_least`` and ``tokens_at_least`` cover all
    documents of that length or longer, ``quantile`` is the fraction of documents of that length or shorter, and
    ``truncated_tokens`` is the corpus's token count after truncating every document to that length.
    ``total_documents`` and ``total_tokens`` are repeated on every row.

    Null and empty texts have length 0, long texts are tokenized in full, and duplicate rows are all counted. Other
    columns are ignored. Empty input gives no rows.
    """
    length = col("length")
    counts = (
        documents.select(encoder.count(col("text")).alias("length"))
        .groupBy(length)
        .count()
    )
    bucketed = cut_lineage(counts).withColumns(
        {
            "tokens": length * col("count"),
            "group": lit(0),
            "longest_first": -length,
            "bucket": floor(-length / _LENGTHS_PER_BUCKET),
        }
    )
    longer_documents = col("count_before")
    longer_tokens = col("tokens_before")
    return with_running_totals(bucketed, ["longest_first"], "count", "tokens").select(
        length,
        col("count").alias("n_documents"),
        (longer_documents + col("count")).alias("documents_at_least"),
        (longer_tokens + col("tokens")).alias("tokens_at_least"),
        ((col("count_total") - longer_documents) / col("count_total")).alias(
            "quantile"
        ),
        (col("tokens_total") - longer_tokens + longer_documents * length).alias(
            "truncated_tokens"
        ),
        col("count_total").alias("total_documents"),
        col("tokens_total").alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count truncated documents (``documents_cut``) and retained tokens (``tokens_kept``)."""
    limit = col("context_limit")
    exceeds_limit = col("length") > limit
    longer_documents, longer_tokens = (
        F.max(when(exceeds_limit, col(name)).otherwise(0))
        for name in ("documents_at_least", "tokens_at_least")
    )
    tokens_kept = F.max("total_tokens") - longer_tokens + longer_documents * limit
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(context_limits)).cast("array<long>"))
    )
    return exploded.groupBy(limit).agg(
        longer_documents.alias("documents_cut"), tokens_kept.alias("tokens_kept")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``length`` whose cumulative document fraction reaches it."""
    exploded = histogram.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    return (
        exploded.filter(col("quantile") >= col("share"))
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )
