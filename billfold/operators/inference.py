"""Schema inference and schema drift tracking for free-form JSON replies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    inline_outer,
    lit,
    parse_json,
    sha2,
    sort_array,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from billfold.functions.binding import struct_of
from billfold.functions.shapes import (
    ancestor_paths,
    schema_field_paths,
    extract_child_fields,
    json_skeleton,
)
from billfold.operators.replies import filter_usable_replies
from billfold.session import cut_lineage

_LEVELS_PER_PASS = 5


def infer_field_types(
    replies: DataFrame,
    known_types: DataFrame | None = None,
    map_paths: Sequence[str] = (),
) -> DataFrame:
    """Infer the narrowest ``data_type`` per ``field_path`` that fits all usable replies and any ``known_types``.

    Mixed numeric types widen to 'double', and any other mix to 'string'. Objects at ``map_paths``, whose keys are
    data, are typed as 'map'. Paths nested under a string or map are excluded. A path with no value so far is typed
    as 'null', so that later replies can still determine its type.
    """
    is_map = col("field_path").isin(list(map_paths)) & (col("data_type") == "struct")
    data_type = when(is_map, "map").otherwise(col("data_type"))
    observed_types = _collect_observed_fields(replies).select(
        "field_path", data_type.alias("data_type")
    )
    distinct_types = array_remove(sort_array(collect_set("data_type")), "null")
    common_type = (
        when(
            array_size(distinct_types) <= 1,
            coalesce(get(distinct_types, 0), lit("null")),
        )
        .when(distinct_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    all_types = (
        observed_types if known_types is None else observed_types.union(known_types)
    )
    field_types = cut_lineage(
        all_types.groupBy("field_path").agg(common_type.alias("data_type"))
    )

    leaves = field_types.filter(col("data_type").isin("string", "map")).select(
        col("field_path").alias("ancestor")
    )
    ancestors = field_types.select(
        "field_path", explode(ancestor_paths(col("field_path"))).alias("ancestor")
    )
    return field_types.join(
        ancestors.join(leaves, "ancestor"), "field_path", "left_anti"
    )


def compute_field_history(
    attempts: DataFrame, declared_schema: StructType
) -> DataFrame:
    """Compute reply counts and first/last seen times per endpoint, path and JSON type, flagging declared paths."""
    data_type = col("data_type")
    json_type = (
        when(data_type == "struct", "object")
        .when(data_type.isin("bigint", "double"), "number")
        .otherwise(data_type)
    )
    time_range = [
        F.min("replied_at").alias("first_seen"),
        F.max("replied_at").alias("last_seen"),
    ]
    return (
        _collect_observed_fields(attempts, ["endpoint"], time_range)
        .dropna(subset="data_type")
        .withColumn("json_type", json_type)
        .dropDuplicates(["endpoint", "field_path", "json_type", "shape"])
        .groupBy("endpoint", "field_path", "json_type")
        .agg(
            F.sum("replies").alias("replies"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "declared",
            col("field_path").isin(list(schema_field_paths(declared_schema))),
        )
    )


def _collect_observed_fields(
    replies: DataFrame, keys: Sequence[str] = (), aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Return each ``field_path`` and ``data_type`` in the usable replies, grouped by ``keys`` and reply ``shape``.

    Replies have few distinct shapes, so they are first aggregated by shape into a ``replies`` count and any extra
    ``aggregates``. Only the shapes are then flattened, level by level, until no nested objects or arrays remain.
    """
    skeleton = col("skeleton")
    path = col("field_path")
    value = col("value")
    shapes = filter_usable_replies(replies).groupBy(
        *keys, json_skeleton(col("info.result")).alias("skeleton")
    )
    shapes = shapes.agg(count("*").alias("replies"), *aggregates).withColumn(
        "shape", unhex(sha2(skeleton, 256))
    )
    passthrough_cols = shapes.drop(skeleton).columns
    fields = shapes.select(
        *passthrough_cols,
        lit("").alias("field_path"),
        parse_json(skeleton).alias("value")
    )
    fields = fields.withColumn("data_type", lit("struct"))

    visited_field = struct_of(
        field_path=path, data_type=col("data_type"), value=lit(None)
    )
    next_level = inline_outer(
        concat(array(visited_field), extract_child_fields(path, value))
    )
    while True:
        for _ in range(_LEVELS_PER_PASS):
            fields = fields.select(*passthrough_cols, next_level)
        fields = cut_lineage(fields)
        if fields.filter(value.isNotNull()).isEmpty():
            return fields.filter(path != "").drop(value)
