"""Tests for clustering, medians and joins on data with skewed keys."""

import json
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from billfold.operators.audits import compute_lower_medians
from billfold.operators.columns import with_lookup_column
from billfold.operators.components import (
    connected_components,
    link_by_shared_keys,
    with_component,
)
from billfold.operators.groups import (
    join_salted_summary,
    join_salted_lookup,
    with_salt,
    collect_salts,
)
from billfold.queries.invoices import (
    duplicate_invoice_clusters,
    seller_identity_clusters,
)
from billfold.session import use_default_settings
from tests import brute_force
from tests.helpers import collect_by_key


def make_skewed_df(spark, size):
    return spark.range(size).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )


def test_duplicate_invoice_clusters_match_reference(spark, data_dir):
    keys = {}
    for row in brute_force.run_sql_part(data_dir, "invoices"):
        keys[row["content_hash"]] = {
            (serial or "").strip(" ").upper() for serial in row["serials"]
        } - {"", "N/A"}
        if row["seller_key"] and row["number_key"]:
            keys[row["content_hash"]].add((row["seller_key"], row["number_key"]))
    expected = {
        node: (min(group), len(group))
        for node, group in brute_force.find_connected_components(keys).items()
    }
    assert collect_by_key(duplicate_invoice_clusters(spark, data_dir)) == expected


def test_seller_identity_clusters_match_reference(spark, data_dir):
    counts, addresses = Counter(), defaultdict(set)
    for row in brute_force.run_sql_part(data_dir, "invoices"):
        if name := row["seller_key"]:
            raw_address = json.loads(row["j"])["seller"].get("address")
            lines = (
                [(line or "").strip(" ").lower() for line in raw_address]
                if isinstance(raw_address, list)
                else []
            )
            addresses[name] |= {tuple(filter(None, lines))} - {()}
            counts[name] += 1
    assert collect_by_key(seller_identity_clusters(spark, data_dir), "seller_key") == {
        name: (
            min(group, key=lambda member: (-counts[member], member)),
            counts[name],
            len(group),
        )
        for name, group in brute_force.find_connected_components(addresses).items()
    }


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_single_component(spark, shuffled):
    nodes = random.Random(1).sample(range(200), 200) if shuffled else list(range(200))
    edges_df = spark.createDataFrame(list(zip(nodes, nodes[1:])), "node int, other int")
    assert collect_by_key(connected_components(edges_df), "node") == dict.fromkeys(
        range(1, 200), (0,)
    )


def test_many_iterations_do_not_slow_query_planning(spark):
    edges_df = spark.range(20_000).select(
        col("id").alias("node"), (col("id") + 1).alias("other")
    )
    assert collect_by_key(
        connected_components(edges_df).groupBy("component").count(), "component"
    ) == {0: (20_000,)}


def test_random_graph_components_match_reference(spark):
    rng = random.Random(2)
    keys = {node: rng.choices(range(500), k=rng.randrange(4)) for node in range(400)}
    memberships_df = spark.createDataFrame(
        [(node, key) for node in keys for key in keys[node]], "node long, key long"
    )
    actual = collect_by_key(
        with_component(spark.range(400).toDF("node"), memberships_df), "node"
    )
    assert actual == {
        node: (min(group),)
        for node, group in brute_force.find_connected_components(keys).items()
    }


def test_shared_key_creates_one_edge_per_member_not_per_pair(spark):
    assert (
        link_by_shared_keys(make_skewed_df(spark, 30_000).toDF("node", "key")).count()
        == 10_000
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    salted_df = with_salt(make_skewed_df(spark, 60_000), "id")
    summary_df = salted_df.groupBy("key").agg(
        F.count("*").alias("size"), collect_salts()
    )
    with use_default_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        hot_key_df = (
            join_salted_summary(salted_df, summary_df, ["key"])
            .filter("size = 20000")
            .withColumn("task", spark_partition_id())
        )
        partition_sizes = [
            count
            for (count,) in collect_by_key(
                hot_key_df.groupBy("task").count(), "task"
            ).values()
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1.2 * 20_000 / 8


def test_salted_lookup_returns_all_matches_for_hot_key(spark):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (-1, "unused")], "key long, value string"
    )
    joined_df = join_salted_lookup(make_skewed_df(spark, 300), lookup_df, ["key"], "id")
    assert collect_by_key(joined_df.groupBy("value").count(), "value") == {
        "a": (100,),
        "b": (100,),
        "c": (1,),
    }


@pytest.mark.parametrize("entries", [0, 3, 5000])
def test_lookup_column_does_not_duplicate_rows_for_any_lookup_size(spark, entries):
    lookup_df = spark.range(entries).select(
        col("id").cast("string"), concat(lit('"v'), "id")
    )
    df = spark.createDataFrame([(1, "2"), (2, "x"), (3, None)], "id int, key string")
    actual = collect_by_key(
        with_lookup_column(df, "value", col("key"), lookup_df.union(lookup_df)), "id"
    )
    assert actual == {
        1: ("2", '"v2' if entries else None),
        2: ("x", None),
        3: (None, None),
    }


def test_medians_are_exact(spark):
    rng = random.Random(3)
    prices = {
        key: [
            Decimal(rng.randrange(1, 10 ** rng.choice([1, 4, 18]))) / 100
            for _ in range(size)
        ]
        for key, size in enumerate([1, 2, 3, 4, 5, 50, 51, 5000])
    }
    pairs = [(key, price) for key in prices for price in prices[key]]
    df = spark.createDataFrame(pairs, "key int, price decimal(18,2)")
    assert collect_by_key(compute_lower_medians(df, ["key"], "price"), "key") == {
        key: (statistics.median_low(values), len(values))
        for key, values in prices.items()
    }
