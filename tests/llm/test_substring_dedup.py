import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billfold.llm.queries import repeated_passages
from billfold.llm.substring_dedup import SubstringDedupConfig, remove_repeats
from billfold.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_dataframe,
    force_many_partitions,
    make_document_rows,
    generate_text,
    collect_tuples,
)

REPETITION_STRATEGY = st.tuples(
    st.text("ab\0é", min_size=1, max_size=4), st.integers(1, 90)
)


def assert_matches_brute_force(spark, documents, repeats):
    actual = collect_tuples(
        remove_repeats(create_dataframe(spark, documents), repeats),
        "doc_id",
        "removed_spans",
        "kept_bytes",
    )
    expected = brute_force.remove_repeated_substrings(
        [row[1] for row in documents], repeats.min_bytes
    )
    assert Counter(
        (doc_id, tuple(tuple(span.values()) for span in spans), kept_bytes)
        for doc_id, spans, kept_bytes in actual
    ) == (
        Counter(
            (row[0], *dedup_result) for row, dedup_result in zip(documents, expected)
        )
    )


def test_difference_cover_generates_all_residues():
    assert set(
        (np.subtract.outer(DIFFERENCE_COVER, DIFFERENCE_COVER) % PERIOD).ravel()
    ) == set(range(PERIOD))


@settings(deadline=None)
@given(st.lists(REPETITION_STRATEGY, max_size=5), st.integers(3, 99))
def test_concatenated_buckets_equal_suffix_array(repetitions, bucket_size):
    text = (
        "".join(
            fragment * repeat_count for fragment, repeat_count in repetitions
        ).encode()
        * 2
    )
    buckets = SuffixSorter(text).sorted_buckets(np.arange(len(text)), bucket_size)
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:] + b"\xff"
    )


def test_suffixes_with_long_common_prefix_are_split_across_buckets():
    assert (
        max(
            map(
                len, SuffixSorter(b"a" * 50_000).sorted_buckets(np.arange(50_000), 1000)
            )
        )
        <= 1001
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample):
    expected = brute_force.remove_repeated_substrings([row[1] for row in sample], 200)
    assert sorted(collect_tuples(repeated_passages(spark, sample_dir))) == sorted(
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text, *_), (spans, kept_bytes) in zip(sample, expected)
    )


def test_handles_edge_case_documents_and_boundary_conditions(spark):
    at_threshold, below_threshold, repeated, split_text = (
        generate_text(seed, 99)[:size]
        for seed, size in zip(range(20, 24), (200, 199, 230, 300))
    )
    texts = [
        f"<{at_threshold}>",
        at_threshold,
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"{repeated}|{repeated}",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    periodic_texts = [
        "x" * 200,
        "y" * 201,
        "ab" * 50_000 + generate_text(24, 99),
        EDGE_CASE_DOCUMENTS[-2][1][32_700:33_000],
    ]
    assert_matches_brute_force(
        spark,
        EDGE_CASE_DOCUMENTS + make_document_rows(texts + periodic_texts),
        SubstringDedupConfig(),
    )


def test_passage_shared_by_all_documents_is_distributed_across_anchors(spark):
    line = generate_text(1, 20)
    passage = generate_text(2, 45)
    texts = [
        f"{generate_text(seed, seed % 9)} {line} {generate_text(-seed, 40)} {passage} {generate_text(seed, 9)}"
        for seed in range(3, 300)
    ]
    with force_many_partitions(spark, 8):
        assert_matches_brute_force(
            spark, make_document_rows(texts), SubstringDedupConfig(200, 8, 64, 500)
        )


@pytest.mark.parametrize("min_bytes", [3, 14, 25])
def test_removes_short_repeats_from_random_texts(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("aaaé", k=rng.randrange(300))) for _ in range(30)]
    assert_matches_brute_force(
        spark, make_document_rows(texts), SubstringDedupConfig(min_bytes, 4, 100, 50)
    )


def test_splitting_multibyte_character_yields_valid_utf8_text(spark):
    result_df = remove_repeats(
        create_dataframe(spark, make_document_rows(["abcdeé", "abcdeè"])),
        SubstringDedupConfig(6),
    )
    assert sorted(collect_tuples(result_df, "kept_bytes", "kept_text")) == [
        (b"\xa8", "�"),
        (b"\xa9", "�"),
    ]
