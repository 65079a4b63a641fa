"""Encode texts to token ids, without truncation, using a vocabulary file from the ``tokenizers`` library."""

import functools
import itertools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from billfold.llm.batches import text_slices
from billfold.llm.rows import sanitize_utf8

Encode = Callable[[pa.Array], Iterator[pa.ListArray]]
"""A function that maps texts to their token ids, yielding batches in input order."""

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 32 << 20
_CALL_BYTES = 4 << 10
_PROBE_TEXT = "It's 12 o'clock,\n\tsaid  Zoë ... twice"


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is serialized with the task, so only the driver needs its file.

    With ``by_word``, token ids are cached per word, which is several times faster. This produces the same ids only
    if the tokenizer discards whitespace and tokenizes each word independently.
    """

    definition: str = field(repr=False)
    by_word: bool = False

    @classmethod
    def from_file(
        cls, filename: str, directory: str | None = None, by_word: bool = False
    ) -> "Encoder":
        """Load a vocabulary file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        encoder = cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            ),
            by_word,
        )
        if by_word:
            text_ids, *word_ids = _encode_texts(
                encoder._tokenizer(), pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
            ).to_pylist()
            if text_ids != list(itertools.chain(*word_ids)):
                raise ValueError(
                    f"{filename} encodes white space, so it cannot be applied word by word"
                )
        return encoder

    def count(self, text: Column) -> Column:
        """Count the tokens in a text, excluding special tokens. Null counts as 0."""
        encode = self.for_tasks(SparkSession.active())

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [ids.value_lengths() for ids in encode(texts)]
            ).cast(pa.int64())

        return arrow_udf(count_tokens, "long")(sanitize_utf8(text))

    def for_tasks(self, spark: SparkSession) -> Encode:
        """Return an encode function for Spark tasks. Each worker reuses one tokenizer and word cache across tasks."""
        # Each worker holds its own copy of a broadcast value and evicts it on the first task that does not use it.
        worker_cache = spark.sparkContext.broadcast([])

        def encode(texts: pa.Array) -> Iterator[pa.ListArray]:
            if not worker_cache.value:
                worker_cache.value.append(self.start())
            return worker_cache.value[0](texts)

        return encode

    def start(self) -> Encode:
        """Initialize the tokenizer in the current process and return its encode function."""
        tokenizer = self._tokenizer()
        encode = (
            _WordEncoder(tokenizer).encode
            if self.by_word
            else functools.partial(_encode_texts, tokenizer)
        )
        return lambda texts: map(encode, text_slices(texts.fill_null(""), _SLICE_BYTES))

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordEncoder:
    """Encodes texts word by word with a bounded cache. There is no eviction, since frequent words appear early."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known = pa.schema(
            {"word": pa.string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._known["word"], distinct_words)
        cache_hits = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        cache_misses = np.delete(np.arange(len(distinct_words)), cache_hits)
        new_words = distinct_words.take(cache_misses)
        id_chunks = [
            self._encode_words(batch) for batch in text_slices(new_words, _CALL_BYTES)
        ]
        new_ids = pa.chunked_array(id_chunks, _TOKEN_IDS_TYPE).combine_chunks()
        if len(cache_misses) and self._known.nbytes < _CACHE_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table([new_words, new_ids], self._known.schema)]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.concatenate([cache_hits, cache_misses]).argsort()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode a batch of words in one tokenizer call, mapping tokens back to words by their start offsets."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        word_starts = np.cumulative_sum(
            pc.utf8_length(words).to_numpy() + 1, include_initial=True
        )
        list_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), pa.array(encoding.ids, pa.uint32())
        )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ],
        _TOKEN_IDS_TYPE,
    )
