"""All names, addresses and numbers here are made up for the tests."""

import hashlib
import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from billfold.llm.pii import detect_pii, redact, detect_pii_spans, train_pii_model
from billfold.llm.pii_examples import generate_synthetic_lines
from billfold.llm.pii_spans import ENTITY_KINDS, with_quiet_breaks
from billfold.llm.queries import personal_data
from billfold.llm.semi_crf import Candidates, Example, SemiCrf
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_dataframe,
    make_document_rows,
    generate_text,
    collect_tuples,
)

FRAGMENTS = [
    *"a_.@-+ ()\n0٣é",
    "1",
    "255",
    "256",
    "x@y.z",
    "@y.z",
    "1.2.3",
    "4111 1111 1111 1111",
    "+49 30 1234567",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(
        create_dataframe(
            spark,
            EDGE_CASE_DOCUMENTS
            + make_document_rows(generate_text(seed, 40) for seed in range(50)),
        )
    )


def enumerate_labellings(num_tokens, num_kinds, start=0):
    """Yield every labelling of the tokens with entities up to three tokens long."""
    if start == num_tokens:
        yield []
        return
    yield from enumerate_labellings(num_tokens, num_kinds, start + 1)
    for stop, kind in itertools.product(
        range(start + 1, min(start + 3, num_tokens) + 1), range(num_kinds)
    ):
        yield from (
            [(start, stop, kind), *rest]
            for rest in enumerate_labellings(num_tokens, num_kinds, stop)
        )


@pytest.mark.parametrize("seed", range(20))
def test_crf_decoding_and_gradients_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [(a, b) for b in range(1, 6) for a in range(max(b - 3, 0), b)]
    crf = SemiCrf(rng.normal(-0.5, 1, (len(spans), 2)), rng.normal(size=(3, 2)))
    candidates = Candidates(*np.array(spans).T, np.arange(len(spans))[:, None])

    def count_features(segments):
        span_counts = np.zeros((len(spans), 2))
        transition_counts = np.zeros((3, 2))
        kind_by_stop = {}
        for start, stop, kind in segments:
            span_counts[spans.index((start, stop)), kind] += 1
            transition_counts[kind_by_stop.get(start, -1), kind] += 1
            kind_by_stop[stop] = kind
        return np.concatenate([span_counts, transition_counts])

    labellings = list(enumerate_labellings(5, 2))
    unnormalized_probs = np.exp(
        [
            (count_features(segments) * np.concatenate(crf)).sum()
            for segments in labellings
        ]
    )
    assert crf.decode([candidates]) == labellings[unnormalized_probs.argmax()]
    true_labelling = labellings[7 * seed]
    expected_counts = np.average(
        list(map(count_features, labellings)), axis=0, weights=unnormalized_probs
    )
    assert np.allclose(
        np.concatenate(crf.gradients(Example(5, candidates, true_labelling))),
        count_features(true_labelling) - expected_counts,
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_pattern_matches_are_preserved_and_batched_texts_are_independent(model, texts):
    for text, spans in zip(
        texts, detect_pii_spans(pa.array(["1.2.3.4", *texts])[1:], model), strict=True
    ):
        assert [span[:3] for span in spans if span[3]] == brute_force.find_plain_pii(
            text
        )
        assert [spans] == detect_pii_spans(pa.array([text]), model)


def test_held_out_precision_and_recall(model):
    pattern_spans = set()
    model_spans = set()
    true_spans = set()
    for line, spans in generate_synthetic_lines(
        [generate_text(99, 2000, "de")], 500, seed=99
    ):
        true_spans |= {
            (line, ENTITY_KINDS[span.kind], span.start, span.end) for span in spans
        }
        for *span, is_pattern_match in detect_pii_spans(pa.array([line]), model)[0]:
            (pattern_spans if is_pattern_match else model_spans).add((line, *span))
    assert len(true_spans & (pattern_spans | model_spans)) > 0.97 * len(
        true_spans
    ) and len(model_spans & true_spans) > 0.97 * len(model_spans)


def test_splitting_long_lines_preserves_spans(model, monkeypatch):
    synthetic_lines = (
        line
        for line, _ in generate_synthetic_lines([generate_text(98, 2000)], 300, seed=98)
    )
    texts = pa.array(
        [
            " ".join(
                f"{line}{generate_text(i, i % 60)}"
                for i, line in enumerate(synthetic_lines)
            )
        ]
    )
    monkeypatch.setattr("billfold.llm.pii._DECODED_BYTES", 1000)
    (spans,) = detect_pii_spans(texts, model)
    assert with_quiet_breaks(texts[0].as_py()).count("\n") > 100 and len(spans) > 200
    monkeypatch.setattr("billfold.llm.pii.with_quiet_breaks", str)
    assert [spans] == detect_pii_spans(texts, model)


def test_redacts_pii_missed_by_patterns(spark, model):
    expected = {
        "Write to jane dot doe at example dot org or call 555-0199.": "Write to <EMAIL> or call <PHONE>.",
        "😀 Dr. Alice Smith lives at 12 Elm Street,\nid 123-45-6789": "😀 <NAME> lives at <ADDRESS>,\nid <NATIONAL_ID>",
        "try +1 (202) 555-0143 192.0.2.17 now": "try <PHONE> <IP> now",
        "pay 4111.1111.1111.1111, not 4111 1111 1111 1112 now": "pay <CARD>, not 4111 1111 1111 1112 now",
        "overlap: x@192.0.2.17!": "overlap: <EMAIL>!",
        None: None,
    }
    expected |= {
        text: text
        for text in [
            "",
            "Version 2.0.1 of 2020-01-02 cost $1,250.00 in 1999.",
            "Meet at the dot.",
        ]
    }
    result_df = detect_pii(create_dataframe(spark, make_document_rows(expected)), model)
    assert (
        dict(collect_tuples(result_df.select("text", redact(col("text"), col("pii")))))
        == expected
    )


def test_handles_edge_case_documents_and_long_texts(spark, model):
    email_suffix = " end@example.org"
    texts = [
        body + email_suffix
        for body in (
            "a" * 300_000,
            "0" * 50_000 + ".1.1.999",
            "7 ; " * 20_000,
            generate_text(1, 50_000),
        )
    ]
    actual = collect_tuples(
        detect_pii(
            create_dataframe(spark, EDGE_CASE_DOCUMENTS + make_document_rows(texts)),
            model,
        ),
        "text",
        "pii",
    )
    assert Counter(text for text, spans in actual if not spans) == Counter(
        row[1] for row in EDGE_CASE_DOCUMENTS
    )
    assert [
        [text[span["start"] : span["end"]] for span in spans]
        for text, spans in actual
        if spans
    ] == [[email_suffix[1:]]] * 4


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample):
    results_by_id = {
        doc_id: rest
        for doc_id, *rest in collect_tuples(personal_data(spark, sample_dir))
    }
    assert len(results_by_id) == len(sample)
    for doc_id, text, *_ in sample:
        pattern_spans = brute_force.find_plain_pii(text)
        serialized_spans = ["{}:{}:{}".format(*span) for span in pattern_spans]
        *counts, digest, spans = results_by_id[doc_id]
        assert counts == [
            sum(span[0] == kind for span in pattern_spans) for kind in ENTITY_KINDS[:4]
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(",")) and bool(spans) == bool(
            pattern_spans
        )
