"""Tests for tokenization, token length histograms and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billfold.llm import recipe
from billfold.llm.packing import (
    assemble_sequences,
    pack,
    plan_sequences,
    tokenize_into_pieces,
)
from billfold.llm.queries import packed_sequences, token_lengths
from billfold.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from billfold.llm.tokens import Encoder
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_dataframe,
    force_many_partitions,
    collect_tuples,
)

# Characters that Unicode normalization composes, decomposes or expands, assorted whitespace, and a special token.
EDGE_CASE_FRAGMENTS = [*"aZ'sé1.İΣß \n\t\x1c\x85  ́̈́क़각\U0001f600\0", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    return recipe.load_encoder().start()


def encode_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def get_sequence_lengths(placements):
    """Return the sorted token counts of the sequences, asserting there are no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def expected_histogram(lengths):
    return [
        (
            length,
            lengths.count(length),
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
            len(lengths),
            sum(lengths),
        )
        for length in sorted(set(lengths))
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, token_ids, texts):
    actual = [
        ids
        for batch in encode(pa.array(["skipped", *texts])[1:])
        for ids in batch.to_pylist()
    ]
    assert actual == list(map(token_ids, texts))


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    with pytest.raises(ValueError, match="word by word"):
        Encoder.from_file("byte_bpe_50k.json", by_word=True)
    (ids,) = Encoder.from_file("byte_bpe_50k.json").start()(
        pa.array(["Hello world", None])
    )
    assert ids.to_pylist() == [[15496, 995], []]


def test_length_statistics_on_sample_corpus(spark, sample_dir, sample, token_ids):
    lengths = [len(token_ids(row[1])) for row in sample]
    histogram_df = token_lengths(spark, sample_dir)
    assert sorted(collect_tuples(histogram_df)) == expected_histogram(lengths)
    limits = [0, lengths[0], 2048, 10**6]
    probabilities = [0.0, 0.25, 0.5, 0.999, 1.0]
    assert set(collect_tuples(truncated_totals(histogram_df, limits))) == {
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in limits
    }
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert sorted(
        collect_tuples(length_quantiles(histogram_df, probabilities))
    ) == list(zip(probabilities, quantiles))


def test_length_histogram_handles_edge_case_documents(spark, token_ids):
    histogram_df = length_histogram(
        create_dataframe(spark, EDGE_CASE_DOCUMENTS), recipe.load_encoder()
    )
    assert sorted(collect_tuples(histogram_df)) == expected_histogram(
        [len(token_ids(row[1])) for row in EDGE_CASE_DOCUMENTS]
    )


@given(st.lists(st.integers(1, 30), max_size=80))
def test_packing_plan_matches_brute_force(lengths):
    placements, ranks = [], []
    for step in plan_sequences(Counter(lengths), 30):
        for index in range(step.pieces):
            sequence, position = divmod(index, step.per_sequence)
            placements.append(
                (
                    step.first_sequence + sequence,
                    step.offset + position * step.length,
                    step.length,
                )
            )
            ranks.append((step.length, step.first_rank + index))
    assert sorted(ranks) == sorted(
        (length, rank) for length, n in Counter(lengths).items() for rank in range(n)
    )
    assert get_sequence_lengths(placements) == brute_force.compute_packed_lengths(
        lengths, 30
    )


def test_packing_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(0)
    assert (
        len(
            plan_sequences(
                {length: rng.randrange(1, 10**10) for length in range(1, 2049)}, 2048
            )
        )
        < 12 * 2048
    )


def test_packs_sample_corpus_with_minimal_padding(spark, sample_dir, sample, token_ids):
    actual = collect_tuples(packed_sequences(spark, sample_dir))
    assert sorted(row[:5] for row in actual) == sorted(
        (
            doc_id,
            start // 2048,
            start,
            len(piece := ids[start : start + 2048]),
            zlib.crc32(encode_token_ids(piece)),
        )
        for doc_id, ids in ((row[0], [*token_ids(row[1]), 0]) for row in sample)
        for start in range(0, len(ids), 2048)
    )
    sequence_lengths = get_sequence_lengths(
        (sequence, offset, length) for _, _, _, length, _, sequence, offset in actual
    )
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2048 + 1
    )


def test_edge_case_documents_round_trip_through_packing(spark, token_ids):
    boundary_documents = [(20, "a " * 511, "en", "web"), (21, "a " * 512, "en", "web")]
    with force_many_partitions(spark):
        packed_df = pack(
            tokenize_into_pieces(
                create_dataframe(spark, EDGE_CASE_DOCUMENTS + boundary_documents),
                recipe.load_encoder(),
                512,
                7,
            ),
            512,
        )
        sequences = collect_tuples(
            assemble_sequences(packed_df), "ids", "doc_ids", "lengths"
        )
    assert max(len(ids) for ids, _, _ in sequences) == 4 * 512
    assert Counter(
        (doc_id, ids[4 * (stop - length) : 4 * stop])
        for ids, doc_ids, lengths in sequences
        for doc_id, length, stop in zip(doc_ids, lengths, np.cumsum(lengths))
    ) == Counter(
        (doc_id, encode_token_ids(ids[start : start + 512]))
        for doc_id, ids in (
            (row[0], [*token_ids(row[1]), 7])
            for row in EDGE_CASE_DOCUMENTS + boundary_documents
        )
        for start in range(0, len(ids), 512)
    )


def test_pack_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.createDataFrame([(0,), (5,), (9,), (None,)], "length long"), 8)
