"""Build one final record per document from the most reliable source available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from billfold.functions.binding import struct_of
from billfold.functions.variants import parse_object
from billfold.operators.columns import with_expensive_column
from billfold.operators.extract import Extractor
from billfold.operators.groups import last_per_key
from billfold.operators.invoices import key_fields, typed_replies, with_invoice_sections
from billfold.operators.labels import corrected_fields, pivot_labels_by_document
from billfold.operators.replies import (
    RESULT_COLUMN,
    extract_json_object_text,
    with_result,
)


def build_best_records(
    attempts: DataFrame, texts: DataFrame, labels: DataFrame, fallback: Extractor
) -> DataFrame:
    """Return the seller, currency and key fields of each document that has text or an extraction attempt.

    ``source`` records their origin, in order of precedence: the latest usable reply ('model'), the latest repairable
    reply ('repaired'), the fallback extractor ('fallback'), which only receives texts with neither, or 'none'.
    Manual labels override all of these, and ``corrected_fields`` counts the values they changed.
    """
    has_answer = col("answer").isNotNull()
    documents = texts.join(_select_best_replies(attempts), "content_hash", "full")
    parsed = typed_replies(
        fallback.extract(documents.withColumn("text", when(~has_answer, col("text"))))
    )
    source = (
        when(has_answer, col("source"))
        .when(col("usable"), "fallback")
        .otherwise("none")
    )
    records = parsed.select(
        "content_hash",
        source.alias("source"),
        coalesce("answer", _record_struct()).alias("record"),
    )
    fields = corrected_fields(col("record"), col("labels"))
    labeled = records.join(pivot_labels_by_document(labels), "content_hash", "left")
    return labeled.select(
        "content_hash", "source", "record.seller_name", "record.currency", *fields
    )


def _select_best_replies(attempts: DataFrame) -> DataFrame:
    parsed = with_result(attempts).withColumn("intact", col(RESULT_COLUMN).isNotNull())
    repaired = with_expensive_column(
        parsed,
        RESULT_COLUMN,
        coalesce(RESULT_COLUMN, parse_object(extract_json_object_text())),
    )
    flagged = repaired.withColumn("found", col(RESULT_COLUMN).isNotNull())
    order_by = ["intact", "found", "replied_at", "request_id"]
    candidates = with_invoice_sections(flagged).select(
        "content_hash", *order_by, when(col("found"), _record_struct()).alias("answer")
    )
    best = last_per_key(candidates, ["content_hash"], order_by)
    return best.select(
        "content_hash",
        when(col("intact"), "model").otherwise("repaired").alias("source"),
        "answer",
    )


def _record_struct() -> Column:
    return struct_of(
        seller_name=col("seller.name"), currency=col("totals.currency"), **key_fields()
    )
