"""Accounts payable reports over typed invoices: spend, aging and order fulfillment."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    transform,
    try_subtract,
    try_sum,
    when,
)

from billfold.functions.text import lower_key, upper_key
from billfold.functions.values import iso_date
from billfold.operators.columns import with_expensive_column
from billfold.operators.groups import last_per_key
from billfold.operators.invoices import (
    MONEY_SUM_TYPE,
    UNKNOWN,
    VERSION_ORDER,
    get_latest_invoices,
    invoice_month,
)

# Maximum days past due (inclusive) for each aging bucket.
AGING_BUCKETS = {"not_due": 0, "1-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "over_90"


def compute_monthly_spend(invoices: DataFrame) -> DataFrame:
    """Aggregate spend and tax by seller, currency and month, using only the latest version of each invoice."""
    latest_df = get_latest_invoices(
        invoices,
        _or_unknown(upper_key(col("totals.currency"))).alias("currency"),
        invoice_month().alias("invoice_month"),
        "totals.total",
        "totals.tax",
    )
    return latest_df.groupBy("seller_key", "currency", "invoice_month").agg(
        count("*").alias("invoices"),
        count_if(col("total").isNull()).alias("without_total"),
        _sum_money("total").alias("spend"),
        _sum_money("tax").alias("tax"),
    )


def compute_payables_aging(invoices: DataFrame, as_of: datetime.date) -> DataFrame:
    """Aggregate the stated amounts due by buyer, currency and aging bucket (days past due)."""
    latest_df = get_latest_invoices(
        invoices,
        _or_unknown(lower_key(col("buyer.name"))).alias("buyer_key"),
        _or_unknown(upper_key(col("invoice.amountDue.currency"))).alias("currency"),
        datediff(lit(as_of), iso_date(col("invoice.dueDate"))).alias("days"),
        col("invoice.amountDue.value").alias("amount"),
    )
    bucket = when(col("days").isNull(), UNKNOWN)
    for name, max_days in AGING_BUCKETS.items():
        bucket = bucket.when(col("days") <= max_days, name)
    return (
        latest_df.filter(col("amount") > 0)
        .groupBy(
            "buyer_key", "currency", bucket.otherwise(OLDEST_BUCKET).alias("bucket")
        )
        .agg(count("*").alias("invoices"), _sum_money("amount").alias("amount_due"))
    )


def find_open_order_lines(invoices: DataFrame) -> DataFrame:
    """Return the under- or over-shipped parts of each purchase order, aggregated across its invoices.

    A follow-up invoice lists only the outstanding quantity as ordered, so the ordered quantity is the
    maximum across invoices, while shipped quantities are summed.
    """

    def extract_quantities(line: Column) -> Column:
        return struct(
            upper_key(line["manufacturerPartNumber"]).alias("part_number"),
            coalesce(line["quantityOrdered"], lit(0)).alias("ordered"),
            coalesce(line["quantityShipped"], lit(0)).alias("shipped"),
        )

    key_columns = ["purchase_order", "number"]
    keyed_df = (
        with_expensive_column(invoices, "invoice", col("invoice"))
        .select(
            upper_key(col("invoice.purchaseOrderNumber")).alias("purchase_order"),
            upper_key(col("invoice.invoiceNumber")).alias("number"),
            *VERSION_ORDER,
            transform("lineItems", extract_quantities).alias("lines"),
        )
        .dropna(subset=key_columns)
    )
    return (
        last_per_key(keyed_df, key_columns, VERSION_ORDER)
        .select(*key_columns, inline("lines"))
        .dropna(subset="part_number")
        .groupBy(*key_columns, "part_number")
        .agg(try_sum("ordered").alias("ordered"), try_sum("shipped").alias("shipped"))
        .groupBy("purchase_order", "part_number")
        .agg(
            count("*").alias("invoices"),
            F.max("ordered").alias("ordered"),
            try_sum("shipped").alias("shipped"),
        )
        .withColumn("outstanding", try_subtract("ordered", "shipped"))
        .filter(~col("outstanding").eqNullSafe(0))
    )


def _or_unknown(key: Column) -> Column:
    return coalesce(key, lit(UNKNOWN))


def _sum_money(column_name: str) -> Column:
    return coalesce(F.sum(column_name), lit(0)).cast(MONEY_SUM_TYPE)
