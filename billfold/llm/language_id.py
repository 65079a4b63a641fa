"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A suffix automaton greedily parses a text, in one pass, into the longest phrases that occur in a language's reference
text. Each phrase is encoded as a position in the reference or as a literal byte. The phrase count times the bits per
phrase estimates the text's cross-entropy, and the language with the lowest estimate is predicted. Text in an unknown
language is detected by phrases much shorter than those of the predicted language's held-out passages.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    row_number,
    sort_array,
    substring,
)

from billfold.llm.batches import text_slices
from billfold.llm.rows import nest_columns, sanitize_utf8, unnest_columns, hash_uniform
from billfold.session import cut_lineage

UNDETERMINED = "und"
LETTER = r"\p{L}"

# Parsing is vectorized over thousands of chunks. A chunk boundary ends a phrase, which affects all languages equally.
CHUNK_BYTES = 512
_CHUNKS_PER_BATCH = 8192
# Sentinel bytes that never occur in valid UTF-8.
_PADDING, _FREE = 0xFE, 0xFF
_LETTERS_ONLY = bytes(
    code if code >= 0x80 or chr(code).isalpha() else 0x20 for code in range(256)
)
_HELD_OUT_PASSAGES = slice(7, None, 8)
# Smoothing pseudo-count of typical-length phrases: a word or two is too little evidence of an unknown language.
_CREDITED_PHRASES = 4


class Automaton(NamedTuple):
    """A suffix automaton whose transition table is compressed by row displacement.

    State ``s`` has a transition on byte ``b`` if ``labels[s + b] == b``, leading to ``targets[s + b]``. State 0 has no
    transitions, and ``openings[b]`` is the state after a phrase's first byte. Unseen text in the reference language
    typically has a mean phrase length of at least ``usual_length`` bytes.
    """

    labels: np.ndarray
    targets: np.ndarray
    openings: np.ndarray
    bits_per_phrase: float
    usual_length: float = 1.5

    @classmethod
    def of(cls, reference: bytes) -> "Automaton":
        """Build the automaton that accepts exactly the substrings of ``reference``."""
        transitions = _build_suffix_automaton(reference)
        offsets = _compute_row_displacements(transitions)
        slots = [
            offset + byte
            for offset, state in zip(offsets, transitions)
            for byte in state
        ]
        labels = np.full(offsets[-1] + 256, _FREE, np.uint8)
        targets = np.zeros(offsets[-1] + 256, np.int32)
        labels[slots] = [byte for state in transitions for byte in state]
        targets[slots] = [
            offsets[target] for state in transitions for target in state.values()
        ]
        start_states = np.array(
            [
                offsets[transitions[0][byte]] if byte in transitions[0] else 0
                for byte in range(256)
            ],
            np.int32,
        )
        return cls(labels, targets, start_states, math.log2(len(reference) + 256))

    def count_phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix. A byte not in the reference counts as one phrase."""
        states, counts = np.zeros((2, chunks.shape[1]), np.int32)
        for current_bytes in chunks:
            slots = np.add(states, current_bytes, dtype=np.intp)
            mismatch = self.labels.take(slots) != current_bytes
            states = self.targets.take(slots)
            states += mismatch * (self.openings.take(current_bytes) - states)
            counts += mismatch
        return counts - (chunks == _PADDING).sum(axis=0)


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts for parsing and collapse runs of ASCII digits, punctuation and whitespace into one space."""

    def collapse_non_letters(text: bytes) -> bytes:
        codes = np.frombuffer(b" %b " % text.translate(_LETTERS_ONLY), np.uint8)
        is_letter = codes != ord(" ")
        return b" " + codes[1:][is_letter[1:] | is_letter[:-1]].tobytes()

    return [
        collapse_non_letters(text)
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]


def train_languages(
    labelled: DataFrame,
    passages_per_language: int = 512,
    passage_chars: int = 256,
    max_passages: int = 16_384,
) -> dict[str, Automaton]:
    """Train one automaton per ``lang`` on a seeded sample of ``text`` passages, at most one passage per row.

    The sample, and therefore the model size, is capped at ``passages_per_language`` passages of ``passage_chars``
    characters. The cap is lowered as needed to stay within ``max_passages`` in total; if there are more languages than
    that, the rarest are dropped. Rows with a null language or no letters are ignored, and passages are deduplicated.
    """
    valid_rows = labelled.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
    rows = valid_rows.select(
        "lang", "text", hash_uniform(0, "doc_id", "text").alias("draw")
    )
    counts = rows.groupBy("lang").agg(
        F.count("*").alias("rows"), F.min("draw").alias("lowest")
    )
    languages = cut_lineage(counts.orderBy(desc("rows"), "lang").limit(max_passages))
    sample_size = min(passages_per_language, max_passages // max(1, languages.count()))

    candidates = rows.join(broadcast(languages), "lang").filter(
        col("draw") <= greatest(2 * sample_size / col("rows"), col("lowest"))
    )
    start = hash_uniform(0, "text") * greatest(F.length("text") - passage_chars, lit(0))
    sample = (
        candidates.groupBy(
            "lang",
            substring("text", start.cast("int") + 1, passage_chars).alias("passage"),
        )
        .agg(F.min("draw").alias("draw"))
        .withColumn(
            "number", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("number") <= sample_size)
    )
    by_language = sample.groupBy("lang").agg(sort_array(collect_list("passage")))
    return {
        lang: _train_automaton(passages) for lang, passages in by_language.collect()
    }


def identify_languages(
    documents: DataFrame, model: Mapping[str, Automaton]
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, both computed only from the full ``text``.

    The score is the predicted language's probability among the model's languages, scaled by how close the text's mean
    phrase length comes to that language's typical length. It is therefore low for ties and for unknown languages. Ties
    are broken by language name. Null text, text without letters, and any text under an empty model get ``und`` with
    score 0. Rows are classified independently, so duplicates and ids have no effect. Other columns pass through unless
    an output column has the same name, and empty input gives an empty result.
    """
    languages = np.array([*sorted(model), UNDETERMINED])
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        [tuple(model[lang]) for lang in languages[:-1]]
    )

    def predict(texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, LETTER))
        if len(valid_indices) and broadcast_model.value:
            automata = [Automaton(*fields) for fields in broadcast_model.value]
            lang_indices[valid_indices], scores[valid_indices] = _classify_texts(
                normalize_texts(texts.take(valid_indices)), automata
            )
        return pa.StructArray.from_arrays(
            [languages[lang_indices], scores], ["lang", "score"]
        )

    @arrow_udf("struct<lang: string, score: double>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, CHUNK_BYTES * _CHUNKS_PER_BATCH // 2)
        return pa.concat_arrays([predict(text_slice) for text_slice in slices])

    # Mark the UDF nondeterministic, or the optimizer would inline it into a downstream filter and parse each text twice.
    rows = nest_columns(
        documents, found=predict_udf.asNondeterministic()(sanitize_utf8(col("text")))
    )
    return unnest_columns(rows, lang_pred=col("found.lang"), score=col("found.score"))


def phrase_counts(texts: list[bytes], automata: list[Automaton]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per automaton. Texts must be non-empty."""
    chunk_counts = [math.ceil(len(text) / CHUNK_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * CHUNK_BYTES, bytes([_PADDING]))
        for text, count in zip(texts, chunk_counts)
    )
    matrix = np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES)
    counts = []
    for start in range(0, len(matrix), _CHUNKS_PER_BATCH):
        columns = matrix[start : start + _CHUNKS_PER_BATCH].T.copy()
        counts.append(
            np.stack(
                [automaton.count_phrases(columns) for automaton in automata], axis=1
            )
        )
    return np.add.reduceat(
        np.concatenate(counts), np.cumsum(chunk_counts) - chunk_counts
    )


def _train_automaton(passages: list[str]) -> Automaton:
    """Train an automaton, setting ``usual_length`` to the 25th percentile of held-out mean phrase lengths."""
    raw_held_out = passages[_HELD_OUT_PASSAGES]
    del passages[_HELD_OUT_PASSAGES]
    reference, *held_out = normalize_texts(
        pa.array([" ".join(passages), *raw_held_out])
    )
    automaton = Automaton.of(reference)
    counts = phrase_counts(held_out, [automaton])[:, 0] if held_out else []
    mean_lengths = [len(passage) / count for passage, count in zip(held_out, counts)]
    # A passage that costs under one bit per byte duplicates training data and is not representative of unseen text.
    valid_lengths = [
        length
        for length in mean_lengths
        if automaton.usual_length < length < automaton.bits_per_phrase
    ]
    return (
        automaton._replace(usual_length=np.quantile(valid_lengths, 0.25))
        if valid_lengths
        else automaton
    )


def _classify_texts(
    texts: list[bytes], automata: list[Automaton]
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text, the index of the automaton with the lowest cross-entropy and a confidence score."""
    counts = phrase_counts(texts, automata)
    bits = counts * [automaton.bits_per_phrase for automaton in automata]
    best_indices = bits.argmin(axis=1)
    probability = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)

    # The first byte of a phrase is always accepted, so only the remaining bytes count as evidence.
    best_counts = counts[np.arange(len(texts)), best_indices]
    matched_bytes = [len(text) for text in texts] - best_counts
    expected_per_phrase = np.take(
        [automaton.usual_length - 1 for automaton in automata], best_indices
    )
    fit = (matched_bytes / expected_per_phrase + _CREDITED_PHRASES) / (
        best_counts + _CREDITED_PHRASES
    )
    return best_indices, probability * np.minimum(fit, 1)


def _build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Build each state's transitions with the online algorithm of Blumer et al. (1985). State 0 is the root."""
    transitions: list[dict[int, int]] = [{}]
    links, depths, last = [-1], [0], 0

    def add_state(state_transitions: dict[int, int], link: int, depth: int) -> int:
        transitions.append(state_transitions)
        links.append(link)
        depths.append(depth)
        return len(transitions) - 1

    for byte in reference:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = transitions[state][byte]
        if depths[target] > depths[state] + 1:
            links[last] = links[target] = clone = add_state(
                dict(transitions[target]), links[target], depths[state] + 1
            )
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = links[state]
    return transitions


def _compute_row_displacements(transitions: list[dict[int, int]]) -> list[int]:
    """Assign increasing row offsets, starting at 1, so that no two states' transitions collide in the table."""
    offsets, offset, occupied_mask = [], 0, 0
    for state in transitions:
        row_mask = sum(1 << byte for byte in state)
        shift = next(
            shift for shift in range(1, 257) if not occupied_mask >> shift & row_mask
        )
        offset, occupied_mask = offset + shift, occupied_mask >> shift | row_mask
        offsets.append(offset)
    return offsets
