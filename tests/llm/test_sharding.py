import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from billfold.llm.queries import shard_manifest
from billfold.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_dataframe,
    force_many_partitions,
    collect_tuples,
)

SKEWED_DOCUMENTS = [
    (doc_id, None, "en", "hot" if doc_id % 3 == 0 else f"s{doc_id % 7}")
    for doc_id in range(4000)
]


def assert_shards_balanced(assignments, num_shards):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_sample_corpus_manifest_is_balanced_and_complete(spark, sample_dir, sample):
    manifest_df = shard_manifest(spark, sample_dir)
    assert_shards_balanced(collect_tuples(manifest_df, "shard", "slot"), 40)
    assert sorted(
        collect_tuples(
            manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
    ) == sorted(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text, *_ in sample
    )


def test_shards_are_stratified_by_source(spark):
    row_counts = Counter(
        collect_tuples(
            assign_shards(create_dataframe(spark, SKEWED_DOCUMENTS), 13),
            "shard",
            "source",
        )
    )
    for source, total in Counter(row[3] for row in SKEWED_DOCUMENTS).items():
        assert all(
            abs(row_counts[shard, source] - total / 13) < 3 for shard in range(13)
        )


def test_single_row_sources_are_distributed_across_all_shards(spark):
    documents = [
        (doc_id, None, "en", "hot" if doc_id % 2 else f"s{doc_id}")
        for doc_id in range(2000)
    ]
    hot_row_counts = Counter(
        collect_tuples(
            assign_shards(create_dataframe(spark, documents), 5).filter(
                "source = 'hot'"
            ),
            "shard",
        )
    )
    assert all(170 < count < 230 for count in hot_row_counts.values())


def test_assignment_depends_on_seed_but_not_row_order_or_partitioning(spark):
    baseline = Counter(
        collect_tuples(
            assign_shards(
                create_dataframe(spark, SKEWED_DOCUMENTS + EDGE_CASE_DOCUMENTS), 5
            )
        )
    )
    with force_many_partitions(spark):
        assert (
            Counter(
                collect_tuples(
                    assign_shards(
                        create_dataframe(
                            spark, EDGE_CASE_DOCUMENTS + SKEWED_DOCUMENTS[::-1]
                        ),
                        5,
                    )
                )
            )
            == baseline
        )
    assert (
        Counter(
            collect_tuples(
                assign_shards(
                    create_dataframe(spark, SKEWED_DOCUMENTS + EDGE_CASE_DOCUMENTS),
                    5,
                    seed=1,
                )
            )
        )
        != baseline
    )


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_handles_edge_case_documents(spark, shards):
    actual = collect_tuples(
        assign_shards(create_dataframe(spark, EDGE_CASE_DOCUMENTS), shards)
    )
    assert Counter(row[:4] for row in actual) == Counter(EDGE_CASE_DOCUMENTS)
    assert_shards_balanced([row[4:] for row in actual], shards)


def test_written_part_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(create_dataframe(spark, SKEWED_DOCUMENTS), 2),
        str(tmp_path / "shards"),
        rows_per_file=1500,
    )
    assert pq.read_table(tmp_path / "shards/shard=1/part=1")[
        "slot"
    ].to_pylist() == list(range(1500, 2000))
