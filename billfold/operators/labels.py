"""Manually entered labels for key invoice fields, applied as overrides to the extracted values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from billfold.functions.binding import struct_of
from billfold.operators.groups import last_per_key
from billfold.operators.invoices import key_fields

LABEL_ORDER = ("labeled_at", "label_id")
LABEL_TYPE = "struct<labeled_at: timestamp, label_id: bigint, field_value: string>"


def current_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label for each document and key field."""
    key_field_labels_df = labels.filter(col("field_name").isin(*key_fields()))
    return last_per_key(
        key_field_labels_df, ["content_hash", "field_name"], LABEL_ORDER
    )


def pivot_labels_by_document(labels: DataFrame) -> DataFrame:
    """Return one row per labeled document, with a ``labels`` struct of the latest label (or null) per key field."""
    label = struct(*LABEL_ORDER, "field_value")
    latest_by_field = {
        name: F.max(when(col("field_name") == name, label)) for name in key_fields()
    }
    return labels.groupBy("content_hash").agg(
        struct_of(**latest_by_field).alias("labels")
    )


def corrected_fields(extracted: Column, labels: Column) -> list[Column]:
    """Return the key fields with label overrides applied, followed by counts of reviewed and corrected fields.

    Unlabeled fields keep their extracted value. A label with a null value sets its field to null.
    """
    corrected = {
        name: when(labels[name].isNull(), extracted[name]).otherwise(
            labels[name]["field_value"]
        )
        for name in key_fields()
    }
    return [
        *(value.alias(name) for name, value in corrected.items()),
        sum(labels[name].isNotNull().cast("int") for name in corrected).alias(
            "reviewed_fields"
        ),
        sum(
            (~corrected[name].eqNullSafe(extracted[name])).cast("int")
            for name in corrected
        ).alias("corrected_fields"),
    ]
