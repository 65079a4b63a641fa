"""Regexes for standard PII formats, and span-level features for the model that detects the remaining formats."""

import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from billfold.llm.hashing import GOLDEN_RATIO_64, mix64
from billfold.llm.semi_crf import FEATURE_BITS, Candidates

ENTITY_KINDS = ("email", "ip", "card", "phone", "national_id", "name", "address")
MAX_ENTITY_TOKENS = 16

# Gazetteers: the model identifies these words by their word class, not just their shape.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Monsieur",
    "Madame",
    "Sr",
    "Sra",
)
STREET_SUFFIXES = (
    "Street",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
    "Blvd",
    "Court",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "gov", "io", "uk")
PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "fax",
    "mobile",
    "telefon",
    "téléphone",
    "teléfono",
)
CARD_WORDS = ("card", "visa", "mastercard", "karte", "carte", "tarjeta")
_WORD_CLASSES = {
    word.lower(): f"<{words[0]}>"
    for words in (
        TITLES,
        STREET_SUFFIXES,
        TOP_LEVEL_DOMAINS,
        PHONE_WORDS,
        CARD_WORDS,
        ("at",),
        ("dot",),
    )
    for word in words
}

# Every entity fits on one line and contains a cue (a digit, "@", "dot" or a title), so other lines can skip decoding.
_CUE_WORDS = "|".join(["dot", *TITLES])
CUE = rf"(?i)[0-9@]|\b(?:{_CUE_WORDS})\b"
CUE_PATTERN = re.compile(CUE, re.ASCII)
_TOKEN = re.compile(r"([^\W_]+|\S|\n)")
# Features use two tokens of context around a span, so two newlines prevent leakage from adjacent lines.
_LINE_SEPARATOR = "\n\n"
_SPAN_ENDS_PER_BATCH = 512
# A space is a safe split point if it has enough non-cue words on both sides that no entity or feature can include it.
_NON_CUE_WORDS = (
    rf"(?: (?!(?i:{_CUE_WORDS})\b)[^\W\d_]++[^\w\s@]*+){{{MAX_ENTITY_TOKENS + 2}}}"
)
_SAFE_SPLIT_PATTERN = re.compile(rf"({_NON_CUE_WORDS})(?={_NON_CUE_WORDS} ) ")

# Regexes for the standard formats, written to scan long runs of matching characters only once.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """An entity covering code points ``[start, end)``. ``kind`` is an index into ``ENTITY_KINDS``."""

    start: int
    kind: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, sorted by start and then kind."""

    def find_valid_matches(
        pattern: re.Pattern, is_valid: Callable[[str], bool]
    ) -> Iterator[tuple[int, int]]:
        return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))

    matches_by_kind = (
        _find_email_addresses(text),
        find_valid_matches(_IP, lambda value: all(map(_is_octet, value.split(".")))),
        find_valid_matches(
            _CARD,
            lambda value: len(_extract_digits(value)) <= 19
            and luhn_sum(_extract_digits(value)) % 10 == 0,
        ),
        find_valid_matches(
            _PHONE, lambda value: 10 <= len(_extract_digits(value)) <= 15
        ),
    )
    return sorted(
        Span(start, kind, end)
        for kind, matches in enumerate(matches_by_kind)
        for start, end in matches
    )


def with_quiet_breaks(line: str) -> str:
    """Split a long line by replacing spaces far from any cue with newlines. Detected spans are unaffected."""
    return _SAFE_SPLIT_PATTERN.sub("\\1\n", line)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn sum, which is a multiple of ten for a valid card number."""
    return sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )


class _Token(NamedTuple):
    """Token attributes for feature extraction. ``category`` is a coarser version of ``shape``; both are hashes."""

    shape: int
    category: int
    is_cue: bool = False
    is_break: bool = False
    is_sign: bool = False
    is_plain_word: bool = False
    exceeds_octet: bool = False
    digits: int = 0
    # The token's contribution to a Luhn sum when followed by an even or odd number of digits.
    luhn_even: int = 0
    luhn_odd: int = 0

    @classmethod
    def of(cls, token: str) -> "_Token":
        if not token.isalnum():
            return cls(
                _hash_feature(token),
                _hash_feature(token),
                is_cue=token == "@",
                is_break=token == "\n",
                is_sign=True,
            )
        if digits := _extract_digits(token):
            is_number = token == digits
            category = "digits" if is_number else "code" if len(token) > 16 else "mixed"
            return cls(
                _hash_feature(
                    f"digits {min(len(token), 20)}" if is_number else category
                ),
                _hash_feature(category),
                is_cue=True,
                exceeds_octet=is_number and not _is_octet(digits),
                digits=len(digits),
                luhn_even=luhn_sum(digits),
                luhn_odd=luhn_sum(digits + "0"),
            )
        word_class = _WORD_CLASSES.get(token.lower(), "")
        shape_hash = _hash_feature(
            word_class
            + ("lower" if token.islower() else "title" if token.istitle() else "upper")
        )
        return cls(
            shape_hash,
            shape_hash,
            is_cue=bool(word_class and CUE_PATTERN.match(token)),
            is_plain_word=not word_class,
        )


class LineBatch:
    """Lines concatenated into one ``text`` for batch scoring. ``line_starts`` holds the offset of each line.

    A token is an alphanumeric run or a single symbol. ``starts`` and ``ends`` hold the end-exclusive token offsets.
    """

    def __init__(self, lines: Sequence[str]):
        self.text = _LINE_SEPARATOR.join(["", *lines, ""])
        self.line_starts = np.cumsum(
            [len(line) + len(_LINE_SEPARATOR) for line in ["", *lines]]
        )[:-1]
        gaps_and_tokens = _TOKEN.split(self.text)
        boundaries = np.fromiter(map(len, gaps_and_tokens), np.int64).cumsum()
        self.starts = boundaries[:-1:2]
        self.ends = boundaries[1::2]

        encoded_tokens = pa.array(
            gaps_and_tokens[1::2], pa.string()
        ).dictionary_encode()
        token_attributes = np.array(
            [_Token.of(token) for token in encoded_tokens.dictionary.to_numpy(False)],
            np.uint32,
        )
        # Columnar layout: one array per attribute across all tokens, plus each attribute's exclusive prefix sums.
        self._tokens = _Token(
            *token_attributes.T.take(encoded_tokens.indices.to_numpy(), axis=1)
        )
        self._sums = _Token(
            *np.cumulative_sum(
                self._tokens, axis=1, dtype=np.uint32, include_initial=True
            )
        )
        self._spaced = np.append(False, self.starts[1:] > self.ends[:-1])

    def candidates(self) -> Iterator[Candidates]:
        """Yield all bounded-length, single-line spans that contain a cue and do not end in a symbol, ordered by stop."""
        stops = np.arange(1, len(self.starts) + 1)
        min_first = np.maximum(
            np.maximum.accumulate(stops * self._tokens.is_break),
            stops - MAX_ENTITY_TOKENS,
        )
        last_cue = np.maximum.accumulate(stops * self._tokens.is_cue) - 1
        last_tokens = np.flatnonzero(
            (last_cue >= min_first) & (self._tokens.is_sign == 0)
        )
        for offset in range(0, len(last_tokens), _SPAN_ENDS_PER_BATCH):
            # One row per end token; each column extends the span one token to the left.
            last_indices = last_tokens[offset : offset + _SPAN_ENDS_PER_BATCH, None]
            first_indices = last_indices - np.arange(MAX_ENTITY_TOKENS)
            is_valid = (first_indices >= min_first[last_indices]) & (
                first_indices <= last_cue[last_indices]
            )
            sequences = [
                sequence[is_valid]
                for sequence in self._sequences(first_indices.clip(0))
            ]
            first = first_indices[is_valid]
            last = np.broadcast_to(last_indices, first_indices.shape)[is_valid]
            features = np.stack(self._features(first, last, *sequences))
            hashes = mix64(
                features + mix64(np.arange(len(features), dtype=np.uint64))[:, None]
            )
            yield Candidates(
                first, last + 1, (hashes >> (64 - FEATURE_BITS)).view(np.int64).T
            )

    def _sequences(self, first_indices: np.ndarray) -> list[np.ndarray]:
        """Return shape sequence hashes, category sequence hashes and category bitsets for rows of left-extending spans."""
        length = np.arange(1, MAX_ENTITY_TOKENS + 1, dtype=np.uint64)
        position_code = 2 * length + (self._spaced[first_indices + 1] & (length > 1))
        shapes = self._tokens.shape[first_indices]
        categories = self._tokens.category[first_indices]
        return [
            mix64(shapes + position_code).cumsum(axis=1),
            mix64(categories + position_code).cumsum(axis=1),
            np.bitwise_or.accumulate(np.uint64(1) << (categories & 63), axis=1),
        ]

    def _features(
        self,
        first: np.ndarray,
        last: np.ndarray,
        shapes: np.ndarray,
        categories: np.ndarray,
        category_set: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute all span features from the first and last token indices and the output of ``_sequences``."""
        category = self._tokens.category
        has_leading_space = self._spaced
        sums = self._sums

        def sum_over_span(prefix_sums: np.ndarray) -> np.ndarray:
            return prefix_sums[last + 1] - prefix_sums[first]

        digits = sum_over_span(sums.digits).clip(max=20)
        first_category = category[first]
        last_category = category[last]
        left_context = _combine_hashes(category[first - 1], has_leading_space[first])
        right_context = _combine_hashes(category[last + 1], has_leading_space[last + 1])
        return [
            np.zeros_like(shapes),
            (last - first).astype(np.uint64),
            sum_over_span(sums.is_plain_word).clip(max=3),
            shapes,
            categories,
            category_set,
            _combine_hashes(categories, sum_over_span(sums.exceeds_octet) > 0),
            _combine_hashes(digits, self._pass_luhn(first, last, digits)),
            _combine_hashes(digits, category_set),
            _combine_hashes(first_category, last_category),
            _combine_hashes(
                first_category,
                _combine_hashes(category[first + 1], has_leading_space[first + 1]),
            ),
            _combine_hashes(
                last_category,
                _combine_hashes(category[last - 1], has_leading_space[last]),
            ),
            _combine_hashes(left_context, first_category),
            _combine_hashes(left_context, digits),
            _combine_hashes(
                left_context,
                _combine_hashes(category[first - 2], has_leading_space[first - 1]),
            ),
            _combine_hashes(right_context, last_category),
            _combine_hashes(
                right_context,
                _combine_hashes(category[last + 2], has_leading_space[last + 2]),
            ),
        ]

    def _pass_luhn(
        self, first: np.ndarray, last: np.ndarray, digits: np.ndarray
    ) -> np.ndarray:
        """Return whether each span has the digit count of a card number and passes the Luhn check."""
        is_valid = (digits >= 14) & (digits <= 19)
        first = first[is_valid, None]
        last = last[is_valid, None]
        token_indices = first + np.arange(MAX_ENTITY_TOKENS)
        in_span = token_indices <= last
        token_indices = np.minimum(token_indices, last)
        trailing_digits = (
            self._sums.digits[last + 1] - self._sums.digits[token_indices + 1]
        )
        contributions = np.where(
            trailing_digits % 2,
            self._tokens.luhn_odd[token_indices],
            self._tokens.luhn_even[token_indices],
        )
        is_valid[is_valid] = contributions.sum(axis=1, where=in_span) % 10 == 0
        return is_valid


def _find_email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by matching the domain, then scanning back over the local part up to the previous match."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _hash_feature(name: str) -> int:
    return zlib.crc32(name.encode())


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left * GOLDEN_RATIO_64 + right * (GOLDEN_RATIO_64 >> 1 | 1)


def _extract_digits(text: str) -> str:
    return "" if text.isalpha() else _NOT_DIGITS.sub("", text)


def _is_octet(digits: str) -> bool:
    return len(significant := digits.lstrip("0")) <= 3 and int(significant or 0) <= 255
