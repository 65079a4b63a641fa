"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

import itertools
import re
from collections import Counter


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub(r"[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_near_duplicate_rows(documents, percent):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text, *_ in documents]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if shingle_set and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(candidates, 2)
        if 100 * (overlap := len(left & right))
        >= percent * (len(left) + len(right) - overlap)
    ]
    labels = label_connected_components([doc_id for doc_id, _ in shingled_docs], edges)
    return Counter(
        (doc_id, len(shingle_set), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingle_set in shingled_docs
    )


def remove_repeated_substrings(texts, length):
    """Yield the removed spans and the remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def factorize_greedily(text, reference):
    phrase_count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        phrase_count, start = phrase_count + 1, stop
    return phrase_count


def compute_packed_lengths(lengths, capacity):
    """Return the sorted bin loads after pairing large items and placing the rest by best-fit decreasing."""
    large_items = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bin_loads = []
    while large_items:
        largest = large_items.pop(0)
        paired_length = next(
            (length for length in large_items if largest + length <= capacity), 0
        )
        if paired_length:
            large_items.remove(paired_length)
        bin_loads.append(largest + paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    return sorted(bin_loads)


def find_plain_pii(text):
    """Return the (kind, start, end) of each plain-format PII match, ordered by start and then kind."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card_number(value):
        doubled = [
            2 * digit - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]
        ]
        return (
            14 <= len(extract_digits(value)) <= 19
            and (sum(extract_digits(value)[::-2]) + sum(doubled)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
