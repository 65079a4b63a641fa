"""Tests that compare sketch-based approximations with exact results."""

import math
from collections import Counter, defaultdict

from pyspark.sql.functions import col, count_if, lit, sha2, when

from billfold.operators.sketches import ContentBloomFilter, estimate_frequent_items
from billfold.queries.intake import approx_distinct_contents, approx_seen_content
from billfold.queries.invoices import approx_frequent_parts
from billfold.queries.quality import approx_stage_latency
from billfold.session import use_default_settings
from tests import brute_force
from tests.helpers import collect_by_key, load, collect_rows, sha256_hex


def test_approx_distinct_contents_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for file in brute_force.run_sql_part(data_dir, "files"):
        for group_key in (
            (file["folder"], file["month"]),
            (file["folder"], "*"),
            ("*", "*"),
        ):
            groups[group_key].append(file["content"])
    for row in collect_rows(approx_distinct_contents(spark, data_dir)):
        contents = groups.pop((row["folder"], row["month"]))
        exact_count = len(set(contents) - {None})
        assert row["files"] == len(contents) and abs(
            row["distinct_contents"] - exact_count
        ) <= max(2, 0.05 * exact_count)
    assert not groups


def test_approx_latency_quantiles_within_tolerance(spark, data_dir):
    landed_at = {
        key: file["modification_time"]
        for key, file in brute_force.contents(data_dir).items()
    }
    parsed_at, extracted_at = (
        {row["content_hash"]: row["replied_at"] for row in load(data_dir, table_name)}
        for table_name in ("parser_replies", "extractor_replies")
    )
    latencies = defaultdict(list)
    for stage, start_times, end_times in (
        ("parse", landed_at, parsed_at),
        ("extract", parsed_at, extracted_at),
    ):
        for key in start_times.keys() & end_times.keys():
            if end_times[key] >= start_times[key]:
                latencies[stage, f"{end_times[key]:%Y-%m}"].append(
                    (end_times[key] - start_times[key]).total_seconds()
                )
    for row in collect_rows(approx_stage_latency(spark, data_dir)):
        exact = sorted(latencies.pop((row["stage"], row["month"])))
        assert row["documents"] == len(exact)
        for column, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            min_rank = math.floor((quantile - 0.005) * len(exact))
            max_rank = math.ceil((quantile + 0.005) * len(exact))
            assert (
                exact[max(min_rank - 1, 0)]
                <= row[column]
                <= exact[min(max_rank, len(exact) - 1)]
            )
    assert not latencies


def test_approx_frequent_parts_within_tolerance(spark, data_dir):
    exact_counts = Counter(
        (line["part_number"] or "").strip(" ").upper()
        for line in brute_force.run_sql_part(data_dir, "lines")
    )
    del exact_counts[""]
    total = exact_counts.total()
    estimates = collect_by_key(approx_frequent_parts(spark, data_dir), "part_number")
    assert estimates.keys() >= {
        part for part, count in exact_counts.items() if count >= 0.005 * total
    }
    for part, (count, total_lines) in estimates.items():
        assert (
            total_lines == total
            and exact_counts[part] >= 0.004 * total
            and abs(count - exact_counts[part]) <= 0.001 * total
        )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    repeated_item = (
        when(bucket < 3333, "hot").when(bucket < 3383, "in").when(bucket < 3422, "out")
    )
    item = repeated_item.otherwise(col("id").cast("string"))
    estimates = collect_by_key(
        estimate_frequent_items(
            spark.range(1_000_000).select(item.alias("part")), "part", 0.0045
        ),
        "item",
    )
    assert estimates.keys() == {"hot", "in"}
    assert (
        abs(estimates["hot"][0] - 333_300) <= 450
        and abs(estimates["in"][0] - 5_000) <= 450
    )


def test_frequent_items_with_empty_partitions_or_no_rows(spark):
    parts_df = spark.range(0, 3, 1, 8).select(lit("only").alias("part"))
    with use_default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert collect_by_key(
            estimate_frequent_items(parts_df, "part", 0.1), "item"
        ) == {"only": (3, 3)}
        assert (
            collect_by_key(
                estimate_frequent_items(parts_df.filter("part is null"), "part", 0.1),
                "item",
            )
            == {}
        )


def test_approx_seen_content_has_no_false_negatives(spark, data_dir):
    known_contents = brute_force.contents(data_dir)
    hash_by_notice_id = {
        row["notice_id"]: sha256_hex(row["content"])
        for row in load(data_dir, "volume_arrivals")
    }
    actual = collect_by_key(approx_seen_content(spark, data_dir))
    assert {key: count for key, (count, _) in actual.items()} == Counter(
        filter(None, hash_by_notice_id.values())
    )
    assert all(seen for key, (_, seen) in actual.items() if key in known_contents)
    assert (
        sum(seen for key, (_, seen) in actual.items() if key not in known_contents) <= 3
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    contents_df = spark.range(300_000).withColumn(
        "content_hash", sha2(col("id").cast("string"), 256)
    )
    ContentBloomFilter(spark, str(tmp_path)).summarize(
        contents_df.filter("id < 200000")
    )
    probed_df = ContentBloomFilter(spark, str(tmp_path)).screen(contents_df)
    hits_by_membership = dict(
        probed_df.groupBy(col("id") < 200_000).agg(count_if("maybe_seen")).collect()
    )
    assert hits_by_membership[True] == 200_000 and hits_by_membership[False] < 500
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*")) < 2 * 200_000 + 65_536
    )
