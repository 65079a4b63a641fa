"""Validate extraction replies, and classify, repair or select failed ones for retry.

A reply is usable if its ``info.result`` is a single JSON object with no duplicate keys at any level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from billfold.functions.text import has_text
from billfold.functions.variants import parse_json, parse_object
from billfold.operators.columns import with_expensive_column
from billfold.operators.groups import last_per_key

# Column in which ``with_result`` stores a reply's parsed JSON object.
RESULT_COLUMN = "result_object"


def is_usable() -> Column:
    """Return a non-null boolean column indicating whether a reply is usable."""
    return parse_object(col("info.result")).isNotNull()


def with_result(replies: DataFrame) -> DataFrame:
    """Add ``RESULT_COLUMN`` if missing: the reply's JSON object as a VARIANT, or null if the reply is unusable."""
    if RESULT_COLUMN in replies.columns:
        return replies
    return with_expensive_column(
        replies, RESULT_COLUMN, parse_object(col("info.result"))
    )


def filter_usable_replies(replies: DataFrame) -> DataFrame:
    """Return the usable replies with ``RESULT_COLUMN`` added."""
    return with_result(replies).filter(col(RESULT_COLUMN).isNotNull())


def as_attempts(first_replies: DataFrame) -> DataFrame:
    """Align first replies with the retry schema by adding a null ``request_id``, which sorts before any retry's."""
    return first_replies.withColumn("request_id", lit(None).cast("bigint"))


def union_attempts(
    first_replies: DataFrame, retries: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union first replies with deduplicated retries, selecting ``request_id`` and the given columns."""
    unique_retries = retries.select("request_id", *columns).dropDuplicates(
        ["request_id"]
    )
    return (
        as_attempts(first_replies).select("request_id", *columns).union(unique_retries)
    )


def with_failure_reason(replies: DataFrame) -> DataFrame:
    """Flatten ``info`` and add a failure ``reason``, which is null for usable replies."""
    result = col("info.result")
    message = col("info.error_message")
    reason = (
        when(is_usable(), None)
        .when(message.isNotNull(), "service_error")
        .when(~has_text(result), "no_result")
        .when(parse_json(result).isNull(), "invalid_json")
        .otherwise("not_object")
    )
    error_code = nullif(regexp_extract(message, r"\A([A-Z_]++):", 1), lit(""))
    return with_expensive_column(replies, "reason", reason).select(
        "content_hash",
        "endpoint",
        "replied_at",
        "reason",
        error_code.alias("error_code"),
        message,
        result,
    )


def extract_json_object_text() -> Column:
    """Extract the result text from the first opening brace to the last closing brace; empty if there is no match."""
    return regexp_extract("info.result", r"(?s)\A[^{]*+(\{.*\})", 1)


def repair_wrapped_replies(replies: DataFrame) -> DataFrame:
    """Try to repair unusable results by stripping code fences, surrounding prose or an enclosing array.

    The output of ``extract_json_object_text`` must be usable as is; truncated JSON is never completed.
    ``result`` and ``RESULT_COLUMN`` are null unless ``repaired`` is true.
    """
    unusable = with_result(replies.filter(col("info.result").isNotNull())).filter(
        col(RESULT_COLUMN).isNull()
    )
    reparsed = with_result(
        unusable.select(
            "content_hash",
            struct(extract_json_object_text().alias("result")).alias("info"),
        )
    )
    is_repaired = col(RESULT_COLUMN).isNotNull()
    return reparsed.select(
        "content_hash",
        is_repaired.alias("repaired"),
        when(is_repaired, col("info.result")).alias("result"),
        RESULT_COLUMN,
    )


def find_texts_to_retry(
    texts: DataFrame, first_replies: DataFrame, retries: DataFrame
) -> DataFrame:
    """Return non-blank texts that have no usable reply, with their attempt count and last error."""
    attempts = union_attempts(
        first_replies,
        retries,
        "content_hash",
        "replied_at",
        "info.error_message",
        is_usable().alias("usable"),
    )
    history = last_per_key(
        attempts,
        ["content_hash"],
        ["replied_at", "request_id"],
        count("*").alias("attempts"),
        bool_or("usable").alias("answered"),
    )
    documents = texts.filter(has_text(col("text"))).join(
        history, "content_hash", "left"
    )
    return documents.filter(~col("answered").eqNullSafe(True)).select(
        "content_hash",
        coalesce("attempts", lit(0)).alias("attempts"),
        col("replied_at").alias("last_attempt_at"),
        col("error_message").alias("last_error"),
        "text",
    )
