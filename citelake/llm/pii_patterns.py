"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched left to right without overlaps. A match that fails validation is dropped, and no part of it is
rescanned. Every search runs in linear time, even on megabytes of consecutive letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# PII kinds in tie-breaking order. The first four are detected by patterns.
PII_KINDS = ("email", "ip", "card", "phone", "name", "secret")
PATTERN_KINDS = PII_KINDS[:4]

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Mention(NamedTuple):
    """A PII span of the given `kind`, from code point `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    kind: str

    @property
    def order(self) -> tuple[int, int]:
        return self.start, PII_KINDS.index(self.kind)


def passes_luhn(digits: str) -> bool:
    """Return whether the number has a valid Luhn check digit."""
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def _find_emails(text: str) -> Iterator[Mention]:
    """Yield email mentions, scanning left from each `@` to avoid trying every character as the start of a mailbox."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield Mention(start, domain.end(), "email")
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_valid_ip(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def _is_valid_card_number(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_valid_phone_number(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def find_pattern_mentions(text: str) -> list[Mention]:
    """Return all valid matches, sorted by start offset and then kind. Matches of different kinds may overlap."""
    mentions = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_valid_ip),
            ("card", _CARD_PATTERN, _is_valid_card_number),
            ("phone", _PHONE_PATTERN, _is_valid_phone_number),
        ):
            mentions += [
                Mention(*match.span(), kind)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(mentions, key=lambda mention: mention.order)
