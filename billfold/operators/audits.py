"""Cross-invoice audits: duplicate billing, reused serial numbers, seller aliases and price outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    min_by,
    shiftright,
    sqrt,
    struct,
    to_json,
    transform,
)

from billfold.functions.text import lower_key, upper_key
from billfold.operators.components import with_component
from billfold.operators.groups import join_salted_summary, with_salt, collect_salts
from billfold.operators.invoices import (
    INVOICE_KEY,
    VERSION_ORDER,
    number_key,
    seller_key,
    serial_keys,
    with_invoice_key,
    explode_line_items,
)
from billfold.session import cut_lineage


def find_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices with the same seller and number as an earlier one, along with the change in total."""
    keyed = with_invoice_key(invoices, "totals.total").dropna(subset=INVOICE_KEY)
    versions = with_salt(cut_lineage(keyed), "content_hash")
    groups = versions.groupBy(*INVOICE_KEY).agg(
        F.min(struct(*VERSION_ORDER, "total")).alias("original"),
        count("*").alias("copies"),
        collect_salts(),
    )
    return (
        join_salted_summary(versions, groups.filter(col("copies") > 1), INVOICE_KEY)
        .filter(col("content_hash") != col("original.content_hash"))
        .select(
            "content_hash",
            col("original.content_hash").alias("original_hash"),
            *INVOICE_KEY,
            (col("total") - col("original.total")).alias("total_change"),
            "copies",
        )
    )


def find_reused_serials(invoices: DataFrame) -> DataFrame:
    """Return the serial numbers billed under more than one invoice number."""
    serials = invoices.withColumn("number_key", number_key()).select(
        explode(serial_keys()).alias("serial_number"), "number_key", "replied_at"
    )
    return (
        serials.groupBy("serial_number")
        .agg(
            count_distinct("number_key").alias("invoice_numbers"),
            count("*").alias("documents"),
            F.min("replied_at").alias("first_seen"),
            F.max("replied_at").alias("last_seen"),
        )
        .filter(col("invoice_numbers") > 1)
    )


def cluster_sales(invoices: DataFrame) -> DataFrame:
    """Cluster invoices that are transitively linked by a shared invoice key (seller and number) or serial number."""
    keyed = cut_lineage(
        with_invoice_key(invoices, serial_keys().alias("serials")).drop("replied_at")
    )
    node = col("content_hash").alias("node")
    # Serial numbers are trimmed, so the leading space prevents invoice keys from colliding with them.
    invoice_key = concat(lit(" "), to_json(array(*INVOICE_KEY)))
    memberships = (
        keyed.dropna(subset=INVOICE_KEY)
        .select(node, invoice_key.alias("key"))
        .union(keyed.select(node, explode("serials")))
    )
    members = with_salt(
        cut_lineage(with_component(keyed.select(node), memberships)), "node"
    )
    cluster_sizes = members.groupBy("component").agg(
        count("*").alias("cluster_size"), collect_salts()
    )
    return join_salted_summary(members, cluster_sizes, ["component"]).select(
        col("node").alias("content_hash"),
        col("component").alias("cluster_id"),
        "cluster_size",
    )


def resolve_seller_identities(invoices: DataFrame) -> DataFrame:
    """Cluster seller names transitively linked by shared addresses, using the most frequent name as canonical."""
    address = array_compact(transform("seller.address", lower_key))
    address_counts = cut_lineage(
        invoices.groupBy(seller_key().alias("node"), address.alias("key"))
        .count()
        .dropna(subset="node")
    )
    name_counts = address_counts.groupBy("node").agg(F.sum("count").alias("invoices"))
    memberships = address_counts.filter(array_size("key") > 0).select("node", "key")
    members = with_salt(cut_lineage(with_component(name_counts, memberships)), "node")
    identities = members.groupBy("component").agg(
        min_by("node", struct(-col("invoices"), "node")).alias("canonical_key"),
        count("*").alias("spellings"),
        collect_salts(),
    )
    return join_salted_summary(members, identities, ["component"]).select(
        col("node").alias("seller_key"), "canonical_key", "invoices", "spellings"
    )


def find_price_outliers(
    invoices: DataFrame, factor: int = 2, min_lines: int = 5
) -> DataFrame:
    """Return line items priced more than ``factor`` times above or below the median for their part and currency."""
    group_keys = ["part_number", "currency"]
    price = col("unit_price")
    median = col("median")
    line_prices = explode_line_items(invoices).select(
        "content_hash",
        "position",
        upper_key(col("line.manufacturerPartNumber")).alias("part_number"),
        upper_key(col("totals.currency")).alias("currency"),
        col("line.unitPrice").alias("unit_price"),
    )
    lines = with_salt(
        cut_lineage(line_prices.dropna(subset=group_keys).filter(price > 0)),
        "content_hash",
    )
    medians = compute_lower_medians(lines, group_keys, "unit_price").filter(
        col("size") >= min_lines
    )
    summary = medians.join(lines.groupBy(*group_keys).agg(collect_salts()), group_keys)
    return (
        join_salted_summary(lines, summary, group_keys)
        .filter((price > median * factor) | (price * factor < median))
        .select(
            *line_prices.columns,
            median.alias("median_price"),
            col("size").alias("group_lines"),
        )
    )


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Compute the exact lower ``median`` of a positive amount and the group ``size`` for each key.

    Amounts are bucketed by the square root of their value in cents. Cumulative counts locate first the bucket
    that contains the median and then the amount within it, so no task sorts more than the square root of a
    group's price range, regardless of the group's row count.
    """
    weight = col("weight")
    preceding = col("before")
    counts = df.groupBy(*keys, amount_col).agg(count("*").alias("weight"))
    counts = counts.withColumn("band", floor(sqrt(col(amount_col) * 100)))
    window = Window.partitionBy(*keys)
    median_rank = shiftright(col("size") + 1, 1)
    median_buckets = (
        counts.groupBy(*keys, "band")
        .agg(F.sum(weight).alias("weight"))
        .withColumns(
            {
                "size": F.sum(weight).over(window),
                "before": F.sum(weight).over(window.orderBy("band")) - weight,
            }
        )
        .filter((preceding < median_rank) & (median_rank <= preceding + weight))
        .drop("weight")
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy(amount_col)
    return (
        counts.join(median_buckets, [*keys, "band"])
        .withColumn("before", preceding + F.sum(weight).over(bucket_window) - weight)
        .filter((preceding < median_rank) & (median_rank <= preceding + weight))
        .select(*keys, col(amount_col).alias("median"), "size")
    )
