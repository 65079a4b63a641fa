"""Maintain the latest record for each invoice as rescans and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from billfold.operators.groups import last_per_key
from billfold.operators.invoices import (
    INVOICE_KEY,
    VERSION_ORDER,
    typed_invoices,
    with_invoice_key,
)
from billfold.session import cut_lineage
from billfold.sources.versioned import VersionedTable
from billfold.streaming.sinks import for_each_batch


class InvoiceRegister:
    """Stores the latest invoice per seller and number in ``current``; invoices missing either key go to ``unkeyed``.

    The latest records are held in streaming state, so each micro-batch upserts only the changed records and
    never reads the stored register.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.current = VersionedTable(spark, f"{folder}/current", INVOICE_KEY)
        self.unkeyed = VersionedTable(spark, f"{folder}/unkeyed", ["content_hash"])

    def consume(
        self, replies: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Upsert invoices from a stream of extraction replies. A late, older invoice never overwrites a newer one."""
        invoices = with_invoice_key(
            typed_invoices(replies), "totals.currency", "totals.total"
        )
        # An invoice with a missing key gets its own group, so one pass over the JSON populates both tables.
        has_null_key = col("seller_key").isNull() | col("number_key").isNull()
        latest_df = last_per_key(
            invoices.dropDuplicates(["content_hash"]).withColumn(
                "alone", when(has_null_key, col("content_hash"))
            ),
            [*INVOICE_KEY, "alone"],
            VERSION_ORDER,
            count("*").alias("versions"),
            F.min("replied_at").alias("first_seen"),
        )
        return for_each_batch(
            latest_df,
            lambda df, _: self._store(df),
            f"{self.folder}/_checkpoint",
            trigger_interval,
        )

    def _store(self, updates_df: DataFrame) -> None:
        updates_df = cut_lineage(updates_df)
        invoice_cols = [*INVOICE_KEY, "content_hash", "replied_at", "currency", "total"]
        self.current.upsert(
            updates_df.filter(col("alone").isNull()).select(
                *invoice_cols, "versions", "first_seen"
            )
        )
        self.unkeyed.upsert(
            updates_df.filter(col("alone").isNotNull()).select(*invoice_cols)
        )
