"""Invoice schema, with per-invoice parsing, flattening and validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    flatten,
    lit,
    struct,
    transform,
    trim,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from billfold.functions.binding import let
from billfold.functions.text import lower_key, matches_entirely, trimmed, upper_key
from billfold.functions.values import (
    MONEY,
    decorated_amount,
    iso_date,
    parse_date,
    format_month,
)
from billfold.functions.variants import string_at, typed_at
from billfold.operators.columns import explode_with_position, with_expensive_column
from billfold.operators.groups import last_per_key
from billfold.operators.replies import RESULT_COLUMN, filter_usable_replies, with_result
from billfold.operators.schemas import declared_field_columns

MONEY_SUM_TYPE = DecimalType(28, 2)
UNKNOWN = "unknown"

# The business key that identifies an invoice across files, and the columns that order its versions by arrival.
INVOICE_KEY = ("seller_key", "number_key")
VERSION_ORDER = ("replied_at", "content_hash")


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)

INVOICE_SCHEMA = _struct(
    invoice=_struct(
        invoiceNumber=_STRING,
        invoiceDate=_STRING,
        purchaseOrderNumber=_STRING,
        salesOrderNumber=_STRING,
        amountDue=_struct(currency=_STRING, value=MONEY),
        terms=_STRING,
        dueDate=_STRING,
    ),
    seller=_struct(name=_STRING, address=_STRING_ARRAY),
    buyer=_struct(name=_STRING, address=_STRING_ARRAY),
    shipTo=_struct(name=_STRING, attention=_STRING, address=_STRING_ARRAY),
    lineItems=ArrayType(
        _struct(
            lineNumber=_STRING,
            manufacturerPartNumber=_STRING,
            description=_STRING,
            quantityOrdered=LongType(),
            quantityShipped=LongType(),
            unitPrice=MONEY,
            extendedPrice=MONEY,
            serialNumbers=_STRING_ARRAY,
        )
    ),
    totals=_struct(
        subtotal=MONEY, tax=MONEY, shipping=MONEY, total=MONEY, currency=_STRING
    ),
)


def typed_replies(replies: DataFrame) -> DataFrame:
    """Add a ``usable`` flag and the six ``INVOICE_SCHEMA`` sections, which are null for unusable replies."""
    return with_invoice_sections(
        with_result(replies).withColumn("usable", col(RESULT_COLUMN).isNotNull())
    )


def typed_invoices(replies: DataFrame) -> DataFrame:
    """Filter to usable replies and add the six ``INVOICE_SCHEMA`` sections."""
    return with_invoice_sections(filter_usable_replies(replies))


def with_invoice_sections(results: DataFrame) -> DataFrame:
    """Replace ``RESULT_COLUMN`` with one column per invoice section. Sections that a query does not use are pruned.

    Non-string values in string fields, including objects and arrays, are serialized as JSON so that no model output
    is lost. Plain numeric strings are cast to numbers, and amounts are rounded to the nearest cent. Any other value
    that does not match the schema, such as a fractional quantity, becomes null.
    """
    return results.select("*", *declared_field_columns(INVOICE_SCHEMA)).drop(
        RESULT_COLUMN
    )


def seller_key() -> Column:
    """Return the seller name, normalized for matching."""
    return lower_key(col("seller.name"))


def number_key() -> Column:
    """Return the invoice number, normalized for matching."""
    return lower_key(col("invoice.invoiceNumber"))


def all_serials() -> Column:
    """Return the raw serial numbers from all line items of an invoice."""
    return coalesce(flatten(array_compact("lineItems.serialNumbers")), array())


def serial_keys() -> Column:
    """Return the distinct normalized serial numbers of an invoice, excluding the N/A placeholder."""
    return array_distinct(
        F.filter(transform(all_serials(), upper_key), lambda serial: serial != "N/A")
    )


def invoice_month() -> Column:
    """Return the month of the invoice date, or 'unknown' if the date is missing or invalid."""
    return coalesce(format_month(iso_date(col("invoice.invoiceDate"))), lit(UNKNOWN))


def key_fields() -> dict[str, Column]:
    """Map each manually reviewed field name to a string column in the format that reviewers enter."""
    return {
        "invoice_number": col("invoice.invoiceNumber"),
        "invoice_date": col("invoice.invoiceDate"),
        "purchase_order": col("invoice.purchaseOrderNumber"),
        "total": col("totals.total").cast("string"),
    }


def with_invoice_key(invoices: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``INVOICE_KEY`` and ``VERSION_ORDER`` columns along with ``columns``."""
    keyed_df = with_expensive_column(
        invoices,
        "_key",
        struct(seller_key().alias("seller_key"), number_key().alias("number_key")),
    )
    return keyed_df.select("_key.*", *VERSION_ORDER, *columns)


def get_latest_invoices(invoices: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` for the latest version of each invoice, dropping rows with a null in any key column."""
    keyed_df = with_invoice_key(invoices, *columns).dropna(subset=INVOICE_KEY)
    return last_per_key(keyed_df, INVOICE_KEY, VERSION_ORDER)


def explode_line_items(invoices: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``lineItems`` into one row per item, with ``position`` and ``line`` columns."""
    return explode_with_position(
        invoices, col("lineItems"), "position", "line", keep_empty
    )


def flatten_line_items(invoices: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one flat row per line item.

    With ``keep_empty``, an invoice without line items produces one row with null line fields.
    """
    return explode_line_items(invoices, keep_empty).select(
        "content_hash",
        "position",
        col("invoice.invoiceNumber").alias("invoice_number"),
        "totals.currency",
        *line_columns(),
    )


def line_columns() -> list[Column]:
    """Return the fields of the ``line`` struct as top-level columns."""
    return [
        col("line.lineNumber").alias("line_number"),
        col("line.manufacturerPartNumber").alias("part_number"),
        col("line.description"),
        col("line.quantityOrdered").alias("quantity_ordered"),
        col("line.quantityShipped").alias("quantity_shipped"),
        col("line.unitPrice").alias("unit_price"),
        col("line.extendedPrice").alias("extended_price"),
        col("line.serialNumbers").alias("serial_numbers"),
    ]


def flatten_headers(invoices: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one flat header row per invoice, with parsed dates and any ``extra_columns``."""
    return invoices.select(
        "content_hash",
        invoice_month().alias("invoice_month"),
        col("invoice.invoiceNumber").alias("invoice_number"),
        iso_date(col("invoice.invoiceDate")).alias("invoice_date"),
        iso_date(col("invoice.dueDate")).alias("due_date"),
        col("invoice.purchaseOrderNumber").alias("purchase_order"),
        col("seller.name").alias("seller_name"),
        col("buyer.name").alias("buyer_name"),
        "totals.currency",
        "totals.total",
        col("invoice.amountDue.value").alias("amount_due"),
        *extra_columns,
    )


def explode_serial_numbers(line_items: DataFrame) -> DataFrame:
    """Explode the output of ``flatten_line_items`` into one row per serial number, keeping nulls and duplicates."""
    return explode_with_position(
        line_items, col("serial_numbers"), "serial_position", "serial_number"
    ).select("content_hash", "position", "serial_position", "serial_number")


def reconcile_invoices(invoices: DataFrame) -> DataFrame:
    """Check that each invoice's line amounts, totals and serial number counts reconcile exactly.

    A flag is null if any of its operands is null.
    """

    def has_price_mismatch(line: Column) -> Column:
        return line["unitPrice"] * line["quantityShipped"] != line["extendedPrice"]

    def has_serial_count_mismatch(line: Column) -> Column:
        serial_count = array_size(line["serialNumbers"])
        return (serial_count > 0) & (serial_count != line["quantityShipped"])

    lines_sum = aggregate(
        "lineItems.extendedPrice",
        lit(0).cast(MONEY_SUM_TYPE),
        lambda acc, price: (acc + price).cast(MONEY_SUM_TYPE),
    )
    totals = col("totals")
    return invoices.withColumn("lines_sum", lines_sum).select(
        "content_hash",
        "lines_sum",
        (col("lines_sum") == totals["subtotal"]).alias("lines_ok"),
        (
            totals["subtotal"] + totals["tax"] + totals["shipping"] == totals["total"]
        ).alias("total_ok"),
        (totals["total"] == col("invoice.amountDue.value")).alias("amount_due_ok"),
        coalesce(array_size(F.filter("lineItems", has_price_mismatch)), lit(0)).alias(
            "bad_price_lines"
        ),
        coalesce(
            array_size(F.filter("lineItems", has_serial_count_mismatch)), lit(0)
        ).alias("bad_serial_lines"),
    )


def with_rule_violations(invoices: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array of the names of failed validation rules. It is empty for a valid invoice."""
    invoice_date = iso_date(col("invoice.invoiceDate"))
    due_date = iso_date(col("invoice.dueDate"))
    violation_conditions = {
        "missing_number": trimmed(col("invoice.invoiceNumber")).isNull(),
        "missing_seller": trimmed(col("seller.name")).isNull(),
        "missing_total": col("totals.total").isNull(),
        "bad_invoice_date": invoice_date.isNull(),
        "due_before_issue": due_date < invoice_date,
        "bad_currency": ~matches_entirely(
            col("totals.currency"), "[A-Z]{3}"
        ).eqNullSafe(True),
        "no_lines": coalesce(array_size("lineItems"), lit(0)) == 0,
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in violation_conditions.items())
    )
    return invoices.withColumn("broken_rules", array_compact(violations))


def normalize_invoice_values(replies: DataFrame) -> DataFrame:
    """Normalize the dates, total and currency of each usable reply, accepting localized dates and formatted amounts."""
    result = col(RESULT_COLUMN)

    def parse_date_at(path: str) -> Column:
        return let(
            trim(string_at(result, path)),
            lambda text: parse_date(text, "MM/dd/yyyy", "dd.MM.yyyy"),
        )

    total = let(
        string_at(result, "$.totals.total"),
        lambda text: when(
            text.isNull(), typed_at(result, "$.totals.total", MONEY)
        ).otherwise(decorated_amount(text)),
    )
    currency = let(
        trim(string_at(result, "$.totals.currency")),
        lambda code: when(matches_entirely(code, "[A-Za-z]{3}"), upper(code)),
    )
    return filter_usable_replies(replies).select(
        "content_hash",
        parse_date_at("$.invoice.invoiceDate").alias("invoice_date"),
        parse_date_at("$.invoice.dueDate").alias("due_date"),
        total.alias("total"),
        currency.alias("currency"),
    )
