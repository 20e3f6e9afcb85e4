"""Synthetic training examples for the PII tagger, used when no annotated data is available.

Synthetic mentions are injected into passages of real text. Each has one anchor mention, identified by a pattern or a
cue word, and may repeat without a cue or in a variant format, so that only a skip edge can label it. The same variants
are also injected without an anchor, as hard negatives, so that the tagger cannot rely on surface form alone.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import cycle, islice
from random import Random
from typing import NamedTuple

from citelake.llm.pii_graph import COPULAS, NAME_FIELDS, SECRET_FIELDS, TITLES
from citelake.llm.pii_patterns import Mention, passes_luhn, find_pattern_mentions

_PASSAGE_WORDS = 60
_MAX_WORD_LENGTH = 64
_REPEAT_COUNTS = (0, 0, 1, 1, 2, 3, 8)
_SECRET_LENGTHS = (6, 9, 17, 24, 39, 70)
_CUE_WORD_PATTERN = re.compile(
    rf"\b(?:{'|'.join(TITLES + NAME_FIELDS + SECRET_FIELDS)})\b", re.IGNORECASE
)

# Words that can follow a field name and a copula but are not the field's value.
_PREDICATES = "a an the not no in on to that too now required missing invalid wrong nicht ein pas un le la el".split()


class _SyntheticEntity(NamedTuple):
    """A synthetic PII `value`, its cue prefix (`lead`), and the variants used for repeat mentions (`returns`)."""

    lead: str
    value: str
    returns: Sequence[str]


def _random_string(
    rng: Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _random_cue(rng: Random, words: Sequence[str]) -> str:
    return rng.choice([str.lower, str.title, str.title, str.upper])(rng.choice(words))


def _generate_name(rng: Random) -> _SyntheticEntity:
    first, last, second_last = (
        _random_string(rng, string.ascii_lowercase, 2, 10).title() for _ in range(3)
    )
    last = rng.choice([last, last, last, f"{last}-{second_last}"])
    title_prefix = _random_cue(rng, TITLES) + rng.choice([" ", ". "])
    field_prefix = _random_cue(rng, NAME_FIELDS) + rng.choice(
        [": ", f" {rng.choice(COPULAS)} "]
    )
    if rng.random() < 0.15:
        return _SyntheticEntity(field_prefix, last.lower(), [last.lower(), last])
    value, variants = rng.choice(
        [(last, []), (f"{first} {last}", [first, f"{first} {last}"])]
    )
    return _SyntheticEntity(
        rng.choice([title_prefix, title_prefix, field_prefix]),
        value,
        [last, last, last.upper(), *variants],
    )


def _generate_secret(rng: Random) -> _SyntheticEntity:
    separator = rng.choice(
        ["=", " = ", ": ", '="', ' = "', '": "', f" {rng.choice(COPULAS)} "]
    )
    alphabets = [
        "0123456789abcdef",
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    value = _random_string(
        rng, rng.choice(alphabets), rng.choice(_SECRET_LENGTHS)
    ) + rng.choice(string.digits)
    if rng.random() < 0.2:
        value = _random_string(rng, string.ascii_lowercase, 4, 16)
    return _SyntheticEntity(_random_cue(rng, SECRET_FIELDS) + separator, value, [value])


def _generate_phone(rng: Random) -> _SyntheticEntity:
    area, exchange, line = (
        _random_string(rng, string.digits, length) for length in (3, 3, 4)
    )
    local_number = f"({area}) {exchange}-{line}"
    return _SyntheticEntity(
        "",
        f"+{rng.randint(1, 99)} {local_number}",
        [local_number, f"{exchange}-{line}", f"{exchange}.{line}"],
    )


def _generate_card(rng: Random) -> _SyntheticEntity:
    payload = _random_string(rng, string.digits, 15)
    number = next(
        payload + digit for digit in string.digits if passes_luhn(payload + digit)
    )
    digit_groups = [number[start : start + 4] for start in range(0, 16, 4)]
    return _SyntheticEntity(
        "",
        rng.choice([number, "-".join(digit_groups)]),
        [sep.join(digit_groups) for sep in "./_"],
    )


def _generate_ip(rng: Random) -> _SyntheticEntity:
    octets = [str(rng.randrange(256)) for _ in range(4)]
    return _SyntheticEntity("", ".".join(octets), ["-".join(octets), "_".join(octets)])


def _generate_email(rng: Random) -> _SyntheticEntity:
    mailbox = _random_string(rng, string.ascii_lowercase, 3, 12) + rng.choice(
        ["", str(rng.randrange(100))]
    )
    domain = _random_string(rng, string.ascii_lowercase, 3, 10) + ".example"
    return _SyntheticEntity(
        "", f"{mailbox}@{domain}", [f"{mailbox}.{domain}", f"{mailbox}_{domain}"]
    )


def _generate_negative(rng: Random) -> str:
    number = _random_string(rng, string.digits, 1, 18)
    word = _random_string(rng, string.ascii_lowercase, 2, 10)
    field = _random_cue(rng, NAME_FIELDS + SECRET_FIELDS)
    serial = _random_string(rng, string.digits, 16)
    field_negative = (
        field
        + rng.choice([" ", ". ", ", "])
        + rng.choice([word, word.title(), number[:4]])
    )
    title_negative = _random_cue(rng, TITLES) + rng.choice(
        [f" {word}", f", {word.title()}", f" {number}"]
    )
    return rng.choice(
        [
            number,
            serial,
            ".".join(number[:3]),
            field_negative,
            field_negative,
            title_negative,
        ]
    )


def _generate_cued_negatives(rng: Random) -> list[str]:
    """Generate non-PII lowercase words after cues: a field predicate, and a word that may repeat without its cue."""
    field = _random_cue(rng, NAME_FIELDS + SECRET_FIELDS)
    word = _random_string(rng, string.ascii_lowercase, 2, 10)
    cued_word = f"{_random_cue(rng, TITLES + NAME_FIELDS + SECRET_FIELDS)} {word}"
    return [
        f"{field} {rng.choice(COPULAS)} {rng.choice(_PREDICATES)}",
        cued_word,
        *[word] * rng.randint(0, 2),
    ]


def _generate_repeated_negatives(rng: Random) -> list[str]:
    """Generate repeated, mostly capitalised non-name words, so that repetition alone never implies a name."""
    words = [
        _random_cue(rng, [_random_string(rng, string.ascii_lowercase, 3, 10)])
        for _ in range(rng.randint(1, 3))
    ]
    phrases = [" ".join(words)] * rng.choice([1, 2, 4, 16])
    return rng.choice([phrases, [" ".join(phrases)], [", ".join(phrases)]])


_ENTITY_GENERATORS: dict[str, Callable[[Random], _SyntheticEntity]] = {
    "email": _generate_email,
    "ip": _generate_ip,
    "card": _generate_card,
    "phone": _generate_phone,
    "name": _generate_name,
    "secret": _generate_secret,
}


def _inject_mentions(words: Sequence[str], rng: Random) -> tuple[str, list[Mention]]:
    segments: list[tuple[str, str, str | None]] = [("", word, None) for word in words]
    injected = [
        ("", negative, None)
        for negative in [_generate_negative(rng)] * rng.randint(1, 3)
        + _generate_repeated_negatives(rng)
    ]
    injected += [("", negative, None) for negative in _generate_cued_negatives(rng)]
    for kind in rng.choices([*_ENTITY_GENERATORS, "name", "name", "secret"], k=3):
        entity, label = _ENTITY_GENERATORS[kind](rng), rng.choice([kind, kind, None])
        injected += [(entity.lead, entity.value, kind)] * bool(label)
        injected += [
            ("", rng.choice(entity.returns), label)
            for _ in range(rng.choice(_REPEAT_COUNTS) + (not label))
        ]
    # Insert each segment at a distinct position, because two adjacent numbers would be parsed as one.
    for position, segment in sorted(
        zip(rng.sample(range(len(segments) + 1), len(injected)), injected), reverse=True
    ):
        segments.insert(position, segment)
    text, mentions = "", []
    for prefix, value, kind in segments:
        text += prefix + value
        mentions += [Mention(len(text) - len(value), len(text), kind)] * bool(kind)
        text += (
            '" '
            if prefix.endswith('"')
            else rng.choice([" ", ", ", ". "]) if kind else " "
        )
    return text, mentions + find_pattern_mentions(text)


def generate_synthetic_examples(
    texts: Sequence[str], count: int
) -> Iterator[tuple[str, list[Mention]]]:
    """Yield `count` deterministic annotated passages, cycling through `texts` and padding short ones with random words.

    Existing cue words are removed, because any PII they introduce is unannotated and would be treated as a negative.
    """
    rng = Random(0)
    for words in islice(cycle([text.split(" ") for text in texts] or [[]]), count):
        start = rng.randint(0, max(0, len(words) - _PASSAGE_WORDS))
        passage = words[start : start + _PASSAGE_WORDS]
        filtered_words = [
            word
            for word in passage
            if len(word) <= _MAX_WORD_LENGTH and not _CUE_WORD_PATTERN.search(word)
        ]
        padding = [
            _random_string(rng, string.ascii_lowercase, 2, 8)
            for _ in range(_PASSAGE_WORDS - len(filtered_words))
        ]
        yield _inject_mentions(filtered_words + padding, rng)
