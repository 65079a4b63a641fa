"""Detect and redact personally identifiable information (PII).

Regexes match the standard formats of email addresses, IP addresses, card numbers and phone numbers. A semi-Markov
conditional random field (semi-CRF) detects what they miss: obfuscated or country-specific formats, adjacent numbers,
national IDs, names with titles and street addresses.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_type

from billfold.llm.batches import slices_by_size, text_slices
from billfold.llm.pii_examples import generate_training_examples
from billfold.llm.pii_spans import (
    CUE,
    ENTITY_KINDS,
    LineBatch,
    Span,
    find_pattern_spans,
    with_quiet_breaks,
)
from billfold.llm.rows import sanitize_utf8, text_or_empty, hash_uniform
from billfold.llm.semi_crf import SemiCrf

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
_SLICE_BYTES = 2 << 20
_DECODED_BYTES = 512 << 10


def train_pii_model(
    documents: DataFrame,
    num_passages: int = 1000,
    passage_chars: int = 200,
    num_lines: int = 4000,
    seed: int = 0,
) -> SemiCrf:
    """Train the model on ``num_lines`` lines built by inserting synthetic entities into corpus text.

    The text comes from a seeded sample of about ``num_passages`` documents, taking ``passage_chars`` characters from
    each. If the corpus is empty, the model is trained with random words as context.
    """
    sampled_df = documents.where(
        hash_uniform(seed, "doc_id", "text") * documents.count() < num_passages
    )
    start = hash_uniform(seed, "text") * greatest(
        length("text") - passage_chars, lit(0)
    )
    sample = (
        sampled_df.select(
            substring(text_or_empty(), start.cast("int") + 1, passage_chars)
        )
        .distinct()
        .collect()
    )
    return SemiCrf.fit(
        generate_training_examples(
            sorted(passage for (passage,) in sample), num_lines, seed
        ),
        len(ENTITY_KINDS),
    )


def detect_pii(documents: DataFrame, model: SemiCrf) -> DataFrame:
    """Add a ``pii`` column of spans over the full text, each with ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by kind in ``ENTITY_KINDS`` order.
    All regex matches are kept, and the model adds any entity they do not fully cover. Null or empty text has no spans.
    Rows are processed independently, so duplicates and IDs do not affect the result. An existing ``pii`` column is
    replaced, other columns are preserved, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        span_chunks = (
            detect_pii_spans(chunk, SemiCrf(*broadcast_model.value))
            for chunk in text_slices(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays([pa.array(chunk, _SPANS_TYPE) for chunk in span_chunks])

    return documents.withColumn("pii", detect_spans_udf(sanitize_utf8(col("text"))))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span from ``detect_pii`` with a ``<KIND>`` placeholder. Overlapping spans share one placeholder."""

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += text[cursor : span["start"]], f"<{span['kind'].upper()}>"
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                redact_text(text, text_spans) if text_spans else text
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    return redact_udf(make_valid_utf8(text), spans)


def detect_pii_spans(
    texts: pa.Array, model: SemiCrf
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans of each text, in the format described in ``detect_pii``. Texts must be non-null."""
    # Split long lines so that only the text around cues is decoded.
    full_lines, line_text_indices, line_starts = _find_candidate_lines(texts)
    split_lines = pa.array(
        map(with_quiet_breaks, full_lines.to_numpy(zero_copy_only=False)), pa.string()
    )
    fragments, line_indices, starts_in_line = _find_candidate_lines(split_lines)
    text_indices = line_text_indices[line_indices]
    starts = line_starts[line_indices] + starts_in_line

    spans_by_text = [[] for _ in range(len(texts))]
    for chunk in slices_by_size(pc.binary_length(fragments).to_numpy(), _DECODED_BYTES):
        batch = LineBatch(fragments[chunk].to_numpy(zero_copy_only=False))
        for span, by_pattern in sorted(_detect_line_spans(batch, model)):
            line_index = batch.line_starts.searchsorted(span.start, "right") - 1
            offset = int(starts[chunk][line_index] - batch.line_starts[line_index])
            spans_by_text[text_indices[chunk][line_index]].append(
                (
                    ENTITY_KINDS[span.kind],
                    span.start + offset,
                    span.end + offset,
                    by_pattern,
                )
            )
    return spans_by_text


def _find_candidate_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lines containing a cue, the index of each line's text, and its code point offset in that text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    candidate_indices = np.flatnonzero(pc.match_substring_regex(lines, CUE))
    text_indices = lines_by_text.value_parent_indices().to_numpy()[candidate_indices]
    positions = np.cumulative_sum(
        pc.utf8_length(lines).to_numpy() + 1, include_initial=True
    )
    return (
        lines.take(candidate_indices),
        text_indices,
        positions[candidate_indices]
        - positions[lines_by_text.offsets.to_numpy()[text_indices]],
    )


def _detect_line_spans(batch: LineBatch, model: SemiCrf) -> Iterator[tuple[Span, bool]]:
    """Yield ``(span, by_pattern)`` for each regex match, then for each model prediction they do not fully cover."""
    match_mask = np.zeros(len(batch.text), bool)
    for span in find_pattern_spans(batch.text):
        match_mask[span.start : span.end] = True
        yield span, True
    for first, stop, kind in model.decode(batch.candidates()):
        span = Span(int(batch.starts[first]), kind, int(batch.ends[stop - 1]))
        if not match_mask[span.start : span.end].all():
            yield span, False
