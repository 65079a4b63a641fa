"""Unsupervised clustering of documents by layout template, without an all-pairs comparison.

Each document is represented by a feature set: its title, its element type bigrams, and the field labels that precede
a value at the start of a line, such as ``Invoice no:``. Documents with identical features form a variant. MinHash LSH
puts similar variants in the same buckets, and each variant links to the most frequent bucket leader that meets the
Jaccard similarity threshold. Each connected component of these links is a template.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    get,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    trim,
    try_divide,
    xxhash64,
)

from billfold.functions.text import clean_lines
from billfold.functions.trees import typed_elements
from billfold.operators.columns import with_expensive_column
from billfold.operators.components import connected_components
from billfold.operators.groups import (
    SALT_SET_COLUMN,
    join_salted_summary,
    with_salt,
    collect_salts,
)
from billfold.session import cut_lineage

# A field label is up to four words at the start of a line, followed by a colon or a word containing a digit. A single
# word followed by a short number is treated as an address line and excluded.
_ADDRESS_LINE = r"[^\s:]++\h++\d{1,5}$"
_LABEL_PATTERN = rf"(?md)^(?!{_ADDRESS_LINE})[^\s\d:<]++(?:\h++[^\s\d:]++){{0,3}}?(?::|(?=\h++[^\s\d]*+\d))"
_DATE_PATTERN = r"\d\d(?:\d\d-\d\d-\d\d|[./]\d\d[./]\d{4})"


def cluster_layouts(
    trees_df: DataFrame,
    min_similarity: float = 0.6,
    num_bands: int = 16,
    rows_per_band: int = 2,
) -> DataFrame:
    """Return each document with its template's ``cluster_id``, ``cluster_size`` and representative features (``traits``).

    ``similarity`` is the Jaccard index of the document's and the template's features. The per-document ``block_order``
    and ``date_format`` show which variations a template's rules must cover. Documents with no features, such as
    malformed responses, share one cluster with an empty feature list.
    """
    documents_df = with_salt(
        cut_lineage(_extract_layout_features(trees_df)), "content_hash"
    )
    variants_df = cut_lineage(
        documents_df.groupBy("node").agg(
            count("*").alias("uses"), first("own").alias("own"), collect_salts()
        )
    )
    components_df = connected_components(
        _build_leader_edges(variants_df, min_similarity, num_bands, rows_per_band)
    )
    members_df = variants_df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members_df = with_salt(
        members_df.withColumnRenamed(SALT_SET_COLUMN, "document_salts"), "node"
    )
    templates_df = members_df.groupBy("component").agg(
        F.max(struct("uses", "node", "own")).alias("typical"),
        F.sum("uses").alias("cluster_size"),
        collect_salts(),
    )
    clustered_df = join_salted_summary(members_df, templates_df, ["component"]).select(
        "node",
        col("typical.node").alias("cluster_id"),
        "cluster_size",
        _jaccard(col("own"), col("typical.own")).alias("similarity"),
        col("typical.own").alias("traits"),
        col("document_salts").alias(SALT_SET_COLUMN),
    )
    return join_salted_summary(documents_df, clustered_df, ["node"]).select(
        "content_hash",
        "cluster_id",
        "cluster_size",
        "similarity",
        "traits",
        "block_order",
        "date_format",
    )


def _extract_layout_features(trees_df: DataFrame) -> DataFrame:
    """Return each document's sorted features (``own``), their hash (``node``), its block order and its date format."""
    block_types = col("blocks.type")
    contents = col("blocks.content")
    titles = transform(
        F.filter("blocks", lambda block: block["type"] == "title"), _title_feature
    )
    type_bigrams = transform(
        block_types,
        lambda block_type, index: concat(
            block_type, lit(" > "), get(block_types, index + 1)
        ),
    )
    field_labels = regexp_extract_all("text", lit(_LABEL_PATTERN), 0)
    leading_labels = transform(
        contents,
        lambda content: regexp_substr(_first_line(content), lit(_LABEL_PATTERN)),
    )
    return (
        with_expensive_column(
            trees_df, "blocks", coalesce(typed_elements(col("parsed")), array())
        )
        .withColumn("text", clean_lines(array_join(contents, "\n")))
        .select(
            "content_hash",
            sort_array(
                array_distinct(
                    array_compact(concat(titles, type_bigrams, field_labels))
                )
            ).alias("own"),
            array_distinct(array_compact(leading_labels)).alias("block_order"),
            regexp_replace(regexp_substr("text", lit(_DATE_PATTERN)), r"\d", "9").alias(
                "date_format"
            ),
        )
        .withColumn("node", md5(to_json("own")))
    )


def _title_feature(block: Column) -> Column:
    return concat(
        lit("title = "), trim(regexp_replace(block["content"], r"\S*\d\S*", ""))
    )


def _first_line(text: Column) -> Column:
    return trim(substring_index(text, "\n", 1))


def _build_leader_edges(
    variants_df: DataFrame, min_similarity: float, num_bands: int, rows_per_band: int
) -> DataFrame:
    def hash_band(band: Column) -> Column:
        def min_hash(row: int) -> Column:
            return array_min(
                transform("own", lambda feature: xxhash64(feature, band, lit(row)))
            )

        return xxhash64(*map(min_hash, range(rows_per_band)))

    bucketed_df = variants_df.filter(array_size("own") > 0).select(
        "node",
        "uses",
        "own",
        explode(transform(lit(list(range(num_bands))), hash_band)).alias("bucket"),
    )
    bucketed_df = with_salt(bucketed_df, "node")
    leaders_df = bucketed_df.groupBy("bucket").agg(
        F.max(struct("uses", "node", "own")).alias("leader"), collect_salts()
    )
    return (
        join_salted_summary(bucketed_df, leaders_df, ["bucket"])
        .filter(_jaccard(col("own"), col("leader.own")) >= min_similarity)
        .groupBy("node")
        .agg(F.max(struct("leader.uses", "leader.node"))["node"].alias("other"))
    )


def _jaccard(left: Column, right: Column) -> Column:
    similarity = try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )
    return coalesce(similarity, lit(1.0))
