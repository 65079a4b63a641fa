"""Generate labelled training data for the PII model by inserting synthetic entities and hard negatives into corpus text.

In templates, ``#`` stands for a random digit and ``{name}`` is filled by ``_PLACEHOLDER_GENERATORS``. All entities are
synthetic; none come from real personal data.
"""

import random
import re
from collections.abc import Iterator, Sequence

import numpy as np

from billfold.llm.pii_spans import (
    CARD_WORDS,
    CUE_PATTERN,
    ENTITY_KINDS,
    PHONE_WORDS,
    STREET_SUFFIXES,
    TITLES,
    TOP_LEVEL_DOMAINS,
    LineBatch,
    Span,
    luhn_sum,
)
from billfold.llm.semi_crf import Example

ENTITY_TEMPLATES = {
    "email": (
        "{user}@{word}.{tld}",
        "{user}@{word}#.{word}.{tld}",
        "{user} @ {word}.{tld}",
        "{user} at {word} dot {tld}",
        "{word} dot {word} at {word} dot {tld}",
        "{user} AT {word} DOT {tld}",
        "{user} [at] {word} [dot] {tld}",
        "{user}[at]{word}[dot]{tld}",
        "{user} (at) {word} (dot) {tld}",
    ),
    "ip": ("{octet}.{octet}.{octet}.{octet}", "{octet}[.]{octet}[.]{octet}[.]{octet}"),
    "card": ("{card}",),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    "national_id": ("###-##-####",),
    "name": (
        "{title}. {Word}",
        "{title} {Word}",
        "{title}. {Word} {Word}",
        "{title} {Word} {Word}",
    ),
    "address": ("{number} {Word} {street}", "{number} {Word} {Word} {street}"),
}
_CARD_FORMATS = (
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "#### ###### #####",
)
_USERNAME_TEMPLATES = (
    "{word}",
    "{word}.{word}",
    "{word}_{word}",
    "{word}##",
    "{word}.##",
)
# Formats that count as PII only when preceded by a context keyword.
_CONTEXT_TEMPLATES = {
    "card": (CARD_WORDS, ("#" * 16,)),
    "phone": (PHONE_WORDS, ("###-####", "#" * 10, "### ### ####")),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{number}",
    "{number} {number}",
    "{number} {Word}",
    "{number}%",
    "({number})",
    "[{number}]",
    "{digits}",
    *["{non_card}"] * len(_CARD_FORMATS),
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "####-####",
    "###-###",
    "##:##:##",
    "####-##-## ##:##",
    "$#,###.##",
    "#,###,###",
    "# ### ###",
    "{number}.{number}",
    "{word} #.",
    "{Word} #.#.",
    "{WORD} #.#",
    "#.##.#",
    "##.#.1####.###",
    "{octet}.{octet}.{octet}.{non_octet}",
    "{non_octet}.{octet}.{octet}.{octet}",
    "978-#-##-######-#",
    "{WORD}-{digits}",
    "{word}#",
    '{word} = "{hex}"',
    "{number} @ {number}.##",
    "@{word}",
    "dot",
    "at {word} dot",
    "{number} ms",
)
_PUNCTUATION = ".,;:!?)\"'*#%&$|"

_PLACEHOLDER_GENERATORS = {
    "word": lambda rng: "".join(
        rng.choices("abcdefghijklmnopqrstuvwxyzéü", k=rng.randint(5, 9))
    ),
    "Word": lambda rng: _fill_template("{word}", rng).title(),
    "WORD": lambda rng: _fill_template("{word}", rng).upper(),
    "user": lambda rng: _fill_template(rng.choice(_USERNAME_TEMPLATES), rng),
    "tld": lambda rng: rng.choice(TOP_LEVEL_DOMAINS),
    "title": lambda rng: rng.choice(TITLES),
    "street": lambda rng: rng.choice(STREET_SUFFIXES),
    "octet": lambda rng: str(rng.randrange(rng.choice([10, 256, 256]))),
    "non_octet": lambda rng: str(rng.randrange(256, 1000)),
    "number": lambda rng: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
    "digits": lambda rng: _fill_template("#" * rng.randint(5, 13), rng),
    "hex": lambda rng: rng.randbytes(rng.choice([16, 20, 32])).hex(),
    "card": lambda rng: _generate_card_number(rng, 0),
    "non_card": lambda rng: _generate_card_number(rng, rng.randint(1, 9)),
}


def generate_synthetic_lines(
    passages: Sequence[str], num_lines: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic lines with their entity spans. Passage words that could be part of an entity are excluded."""
    rng = random.Random(seed)
    words = [
        word
        for word in " ".join(passages).split()
        if len(word) < 20 and not CUE_PATTERN.search(word)
    ]
    words += [
        _fill_template(template, rng)
        for template in ("{word}", "{word},", "{word}.", "{Word}", "{word}") * 20
    ]

    def sample_context() -> str:
        start = rng.randrange(len(words))
        return "".join(f"{word} " for word in words[start : start + rng.randrange(5)])

    for _ in range(num_lines):
        line, spans = sample_context(), []
        for _ in range(2):
            kind, prefix, entity_text = _generate_entity(rng)
            line += prefix
            if kind:
                spans.append(
                    Span(
                        len(line),
                        ENTITY_KINDS.index(kind),
                        len(line) + len(entity_text),
                    )
                )
            right_context = sample_context()
            # Without punctuation in between, a capitalized word after a name would look like part of that name.
            add_punctuation = (
                rng.random() < 0.3 or kind == "name" and not right_context[:1].islower()
            )
            line += f"{entity_text}{rng.choice(_PUNCTUATION) * rng.choice([1, 1, 3]) if add_punctuation else ''} {right_context}"
        yield line, spans


def generate_training_examples(
    passages: Sequence[str], num_lines: int, seed: int
) -> Iterator[Example]:
    """Convert the output of ``generate_synthetic_lines`` into token-level training examples."""
    for text, spans in generate_synthetic_lines(passages, num_lines, seed):
        batch = LineBatch([text])
        token_starts = batch.starts - batch.line_starts[0]
        segments = [
            (*np.searchsorted(token_starts, [span.start, span.end]).tolist(), span.kind)
            for span in spans
        ]
        yield Example(len(token_starts), next(batch.candidates()), segments)


def _generate_entity(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random entity's kind (None for a hard negative), its context keyword prefix, and its text."""
    if rng.random() < 0.5:
        return None, "", _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
    (kind,) = rng.choices(
        ENTITY_KINDS, [6 + len(ENTITY_TEMPLATES[kind]) for kind in ENTITY_KINDS]
    )
    prefix, templates = "", ENTITY_TEMPLATES[kind]
    if kind in _CONTEXT_TEMPLATES and rng.random() < 0.4:
        keywords, context_templates = _CONTEXT_TEMPLATES[kind]
        keyword = rng.choice(keywords)
        prefix = rng.choice([keyword, keyword.title()]) + rng.choice([" ", ": "])
        templates = rng.choice([templates, context_templates])
    return kind, prefix, _fill_template(rng.choice(templates), rng)


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        return (
            _PLACEHOLDER_GENERATORS[match[1]](rng)
            if match[1]
            else str(rng.randrange(10))
        )

    return re.sub(r"#|\{(\w+)\}", fill_placeholder, template)


def _generate_card_number(rng: random.Random, checksum_offset: int) -> str:
    """Generate a card number in a random format, with its Luhn check digit off by ``checksum_offset`` (0 is valid)."""
    payload = _fill_template(rng.choice(_CARD_FORMATS)[:-1], rng)
    return payload + str(
        (checksum_offset - luhn_sum("".join(filter(str.isdigit, payload)) + "0")) % 10
    )
