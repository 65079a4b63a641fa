"""Extraction quality metrics based on manual labels, document text, label rules and retries."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    least,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    row_number,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from billfold.functions.text import clean_lines, lower_key, trimmed
from billfold.functions.values import format_utc_month, strip_thousands_separators
from billfold.operators.columns import explode_with_position
from billfold.operators.extract import HEADER_RULES, LabelExtractor
from billfold.operators.groups import last_per_key
from billfold.operators.invoices import all_serials, key_fields, number_key, seller_key
from billfold.operators.labels import current_labels
from billfold.session import cut_lineage

TRACKED_FIELDS = (
    "invoice.invoiceNumber",
    "invoice.invoiceDate",
    "invoice.purchaseOrderNumber",
    "invoice.salesOrderNumber",
    "invoice.dueDate",
    "invoice.amountDue.value",
    "seller.name",
    "buyer.name",
    "shipTo.attention",
    "shipTo.address",
    "lineItems",
    "totals.total",
    "totals.currency",
)


def compute_fill_rates(invoices: DataFrame) -> DataFrame:
    """Compute the fill rate of each of the ``TRACKED_FIELDS`` per endpoint and reply ``month``."""
    fields = invoices.select(*TRACKED_FIELDS).schema

    def is_filled(path: str, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            return array_size(path) > 0
        return (
            trimmed(col(path)) if isinstance(data_type, StringType) else col(path)
        ).isNotNull()

    fill_counts = {
        path: count_if(is_filled(path, field.dataType))
        for path, field in zip(TRACKED_FIELDS, fields)
    }
    return (
        invoices.groupBy("endpoint", format_utc_month(col("replied_at")).alias("month"))
        .agg(count("*").alias("invoices"), _to_map_column(fill_counts).alias("counts"))
        .select("*", explode("counts").alias("field_path", "filled"))
        .select("endpoint", "month", "field_path", "invoices", "filled")
        .withColumn("fill_rate", col("filled") / col("invoices"))
    )


def compute_accuracy_by_endpoint(invoices: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute extraction accuracy against manual labels for each endpoint and key field."""
    extracted = invoices.select(
        "content_hash", "endpoint", _to_map_column(key_fields()).alias("fields")
    )
    actual = trimmed(col("fields")[col("field_name")])
    expected = trimmed(col("field_value"))
    return (
        extracted.join(current_labels(labels), "content_hash")
        .groupBy("endpoint", "field_name")
        .agg(
            count("*").alias("labeled"),
            count_if(actual.eqNullSafe(expected)).alias("correct"),
            count_if(actual != expected).alias("wrong"),
            count_if(actual.isNull() & expected.isNotNull()).alias("missed"),
            count_if(actual.isNotNull() & expected.isNull()).alias("spurious"),
        )
        .withColumn("accuracy", col("correct") / col("labeled"))
    )


def check_grounding(invoices: DataFrame, texts: DataFrame) -> DataFrame:
    """Check whether each invoice's extracted values appear in its document text. Missing values yield null."""
    extracted = invoices.select(
        "content_hash",
        number_key().alias("number"),
        lower_key(col("invoice.purchaseOrderNumber")).alias("order"),
        seller_key().alias("seller"),
        key_fields()["total"].alias("total"),
        array_distinct(transform(all_serials(), lower_key)).alias("serials"),
    )
    text = col("text")
    documents = texts.dropna(subset="text").select(
        "content_hash", lower(text).alias("text")
    )
    return extracted.join(documents, "content_hash").select(
        "content_hash",
        *(
            text.contains(col(name)).alias(f"{name}_found")
            for name in ("number", "order", "seller")
        ),
        strip_thousands_separators(text).contains(col("total")).alias("total_found"),
        array_size(F.filter("serials", lambda serial: ~text.contains(serial))).alias(
            "serials_missing"
        ),
    )


def compute_rule_agreement(invoices: DataFrame, texts: DataFrame) -> DataFrame:
    """Count, per seller, how often the label rules and the model agree on invoice number, date and total."""
    extractor = LabelExtractor(
        {
            name: HEADER_RULES[name]
            for name in ("invoice_number", "invoice_date", "total")
        }
    )
    rule_values = texts.dropna(subset="text").select(
        "content_hash", extractor.fields(col("text")).alias("rules")
    )
    model_values = invoices.select(
        "content_hash",
        coalesce(seller_key(), lit("")).alias("seller_key"),
        number_key().alias("number"),
        "invoice.invoiceDate",
        "totals.total",
    )
    number_matches = lower_key(col("rules.invoice_number")) == col("number")
    date_matches = col("rules.invoice_date").cast("string") == col("invoiceDate")
    total_matches = col("rules.total") == col("total")
    return (
        model_values.join(rule_values, "content_hash")
        .groupBy("seller_key")
        .agg(
            count("*").alias("documents"),
            count_if(number_matches).alias("number_agree"),
            count_if(date_matches).alias("date_agree"),
            count_if(total_matches).alias("total_agree"),
            count_if(number_matches & date_matches & total_matches).alias("all_agree"),
        )
    )


def find_unknown_labels(texts: DataFrame, known_labels: Iterable[str]) -> DataFrame:
    """Return each unknown ``label``, lowercased, with its ``documents`` count and an example content hash.

    A label is the text before a line's first colon, unless it contains a digit, a table cell delimiter or markup.
    """
    all_labels = regexp_extract_all(
        clean_lines(col("text")), lit(r"(?md)^([^:0-9|<\n]++):"), 1
    )
    unknown_labels = array_except(
        transform(all_labels, lower), lit([label.lower() for label in known_labels])
    )
    return (
        explode_with_position(texts, unknown_labels, "place", "label")
        .groupBy("label")
        .agg(count("*").alias("documents"), F.min("content_hash").alias("example_hash"))
    )


def find_changed_fields(
    first_invoices: DataFrame, retried_invoices: DataFrame
) -> DataFrame:
    """Return the fields that differ between each document's first reply and its latest usable retry."""
    compared_fields = _to_map_column(
        {
            **key_fields(),
            "seller_name": col("seller.name"),
            "line_count": array_size("lineItems").cast("string"),
        }
    )
    order_by = ["replied_at", "request_id"]
    old = first_invoices.select(
        "content_hash",
        col("endpoint").alias("old_endpoint"),
        compared_fields.alias("old"),
    )
    new = retried_invoices.select(
        "content_hash",
        *order_by,
        col("endpoint").alias("new_endpoint"),
        compared_fields.alias("new"),
    )
    return (
        old.join(last_per_key(new, ["content_hash"], order_by), "content_hash")
        .select("*", explode_outer("old").alias("field_name", "old_value"))
        .withColumn("new_value", col("new")[col("field_name")])
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "content_hash",
            "field_name",
            "old_value",
            "new_value",
            "old_endpoint",
            "new_endpoint",
        )
    )


def sample_for_review(
    invoices: DataFrame, labels: DataFrame, per_stratum: int
) -> DataFrame:
    """Sample unlabeled invoices, stratified by endpoint and seller, by taking the smallest content hashes.

    The sample is pseudorandom and deterministic. Each row's ``weight`` is the number of invoices it represents.
    Spark applies the rank limit in every task before the shuffle, so large sellers do not cause skew.
    """
    stratum_cols = ["endpoint", "seller_key"]
    unlabeled = cut_lineage(
        invoices.select(
            "content_hash",
            "endpoint",
            coalesce(seller_key(), lit("")).alias("seller_key"),
        ).join(labels.select("content_hash").distinct(), "content_hash", "left_anti")
    )
    rank = row_number().over(Window.partitionBy(*stratum_cols).orderBy("content_hash"))
    sampled = unlabeled.withColumn("rank", rank).filter(col("rank") <= per_stratum)
    stratum_size = col("count")
    return sampled.join(unlabeled.groupBy(*stratum_cols).count(), stratum_cols).select(
        "content_hash",
        *stratum_cols,
        stratum_size.alias("stratum_size"),
        (stratum_size / least(stratum_size, lit(per_stratum))).alias("weight"),
    )


def _to_map_column(columns: Mapping[str, Column]) -> Column:
    return map_from_arrays(lit(list(columns)), array(*columns.values()))
