import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from billfold.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from billfold.llm.prefix_filter import prefixes, find_candidate_groups
from billfold.llm.queries import near_duplicates
from billfold.llm.shingles import hashed_shingles, numbered_shingles, similarity_sketch
from billfold.session import working_tables
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    create_dataframe,
    force_many_partitions,
    make_document_rows,
    generate_text,
    collect_tuples,
)


@given(st.lists(st.text("aAbÉé \t\n\x0b\x1c ", max_size=30), min_size=1, max_size=5))
def test_shingle_intersection_sizes_match_brute_force(texts):
    expected = [brute_force.shingles(text) for text in texts]
    for shingle_fn in (hashed_shingles, numbered_shingles):
        shingle_sets = [
            set(doc_shingles)
            for doc_shingles in shingle_fn(pa.array(["skipped", *texts])[1:], 5)
        ]
        assert [len(a & b) for a in shingle_sets for b in shingle_sets] == [
            len(a & b) for a in expected for b in expected
        ]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_fill_all_bins_and_estimate_jaccard_at_least_as_well_as_minhash(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(300):
        elements = rng.integers(1 << 63, size=size).astype(np.uint64)
        full_sketch = similarity_sketch(elements, 128)
        subset_sketch = similarity_sketch(elements[: size * 3 // 4], 128)
        assert max(full_sketch.max(), subset_sketch.max()) < 256 << 40
        estimates.append((full_sketch == subset_sketch).mean())
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < 1.15 * (0.75 * 0.25 / 128) ** 0.5


def test_union_sketch_equals_elementwise_minimum_of_sketches():
    elements = np.random.default_rng(0).integers(1 << 63, size=500).astype(np.uint64)
    subset_sketches = [
        similarity_sketch(subset, 64) for subset in np.split(elements, [1, 3, 60])
    ]
    assert (np.min(subset_sketches, axis=0) == similarity_sketch(elements, 64)).all()


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample):
    assert Counter(
        collect_tuples(near_duplicates(spark, sample_dir))
    ) == brute_force.expected_near_duplicate_rows(sample, 85)


def test_handles_edge_case_documents(spark):
    assert Counter(
        collect_tuples(
            cluster_near_duplicates(create_dataframe(spark, EDGE_CASE_DOCUMENTS))
        )
    ) == brute_force.expected_near_duplicate_rows(EDGE_CASE_DOCUMENTS, 80)
    assert Counter(
        collect_tuples(
            drop_near_duplicates(create_dataframe(spark, EDGE_CASE_DOCUMENTS))
        )
    ) == Counter(r for r in EDGE_CASE_DOCUMENTS if r[0] not in (6, 9))


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    texts = [
        " ".join(doc_words)
        for doc_words in (words, words[:89], words[:77], other_words, other_words[:88])
    ]
    clusters_df = cluster_near_duplicates(
        create_dataframe(spark, make_document_rows(texts)), NearDedupConfig(85)
    )
    assert sorted(collect_tuples(clusters_df, "doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 4),
    ]


def test_large_candidate_groups_keep_edges_across_blocks(spark):
    base_text = generate_text(1, 150)
    template = generate_text(2, 100)
    variants = [apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(90)]
    templated_texts = [
        f"{template} {generate_text(seed, 30)}" for seed in range(100, 160)
    ]
    suffixed_texts = [f"{text} again" for text in variants[3::8] + templated_texts[::6]]
    documents = make_document_rows(
        variants + templated_texts + suffixed_texts + [base_text] * 40
    )
    small_block_config = NearDedupConfig(85, block_shingles=10_000, block_documents=8)
    with force_many_partitions(spark, 8):
        clusters_df = cluster_near_duplicates(
            create_dataframe(spark, documents), small_block_config
        )
    assert Counter(
        collect_tuples(clusters_df)
    ) == brute_force.expected_near_duplicate_rows(documents, 85)


def test_variants_similar_only_to_original_cluster_without_all_pairs_comparison(
    spark, monkeypatch
):
    original = generate_text(1, 300)
    documents = make_document_rows(
        [*(apply_random_edits(original, seed, 4) for seed in range(300)), original]
    )
    monkeypatch.delattr("billfold.llm.near_dedup.prefixes")
    assert set(
        collect_tuples(
            cluster_near_duplicates(
                create_dataframe(spark, documents), NearDedupConfig(85)
            ),
            "component_id",
        )
    ) == {(0,)}


@pytest.mark.parametrize("batches", [1, 7])
def test_prefix_filter_keeps_all_similar_pairs_and_prunes_template_only_matches(
    spark, batches
):
    base_text = generate_text(1, 150)
    template = generate_text(2, 100)
    variants = [
        apply_random_edits(base_text, seed, 1 + seed % 4)[
            : len(base_text) - 9 * (seed % 7)
        ]
        for seed in range(60)
    ]
    texts = variants + [
        f"{template} {generate_text(seed, 30)}" for seed in range(100, 160)
    ]
    documents_df = create_dataframe(spark, make_document_rows(texts)).selectExpr(
        "doc_id AS id", "doc_id AS component", "text"
    )
    with working_tables(spark, "test") as store:
        members = collect_tuples(
            find_candidate_groups(prefixes(documents_df, batches, 5, 80, store), store),
            "group",
            "id",
        )

    candidate_pairs = {
        (left_id, right_id)
        for left_group, left_id in members
        for right_group, right_id in members
        if left_group == right_group
    }
    shingle_sets = list(enumerate(map(brute_force.shingles, texts)))
    similar_pairs = {
        (i, j)
        for (i, a), (j, b) in itertools.combinations(shingle_sets, 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    }
    assert len(similar_pairs) > 50 and similar_pairs <= candidate_pairs
    assert max(doc_id for _, doc_id in members) < len(variants)
