"""Publish nested invoices as three flat tables for analysts, with ``content_hash`` as the join key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from billfold.operators.invoices import (
    flatten_headers,
    flatten_line_items,
    explode_serial_numbers,
)
from billfold.session import cut_lineage
from billfold.sources.versioned import TableSet


def publish_invoices(invoices: DataFrame, tables: TableSet) -> None:
    """Replace the ``headers``, ``lines`` and ``serial_numbers`` tables together, reading the invoices once."""
    invoices = cut_lineage(
        invoices.select(
            "content_hash", "invoice", "seller", "buyer", "lineItems", "totals"
        )
    )
    lines = flatten_line_items(invoices)
    tables.replace(
        headers=flatten_headers(invoices),
        lines=lines.drop("serial_numbers"),
        serial_numbers=explode_serial_numbers(lines),
    )


def read_published_headers(tables: TableSet) -> DataFrame:
    """Return the published headers with their line item and serial number counts."""
    count_cols = {"lines": "line_count", "serial_numbers": "serial_count"}
    headers = tables.read("headers")
    for table_name, count_col in count_cols.items():
        row_counts = (
            tables.read(table_name)
            .groupBy("content_hash")
            .agg(count("*").alias(count_col))
        )
        headers = headers.join(row_counts, "content_hash", "left")
    return headers.fillna(0, list(count_cols.values()))
