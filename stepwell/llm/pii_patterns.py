"""PII entity kinds, and rule-based detection of four of them using regexes and validators such as the Luhn checksum."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *PATTERN_KINDS,
    "secret",
    "bank_account",
    "national_id",
    "name",
    "address",
    "birth_date",
)


class Span(NamedTuple):
    """A code point range [`start`, `end`) with `kind` as an index into `KINDS`. Spans sort by start, then by kind."""

    start: int
    kind: int
    end: int


# Possessive quantifiers avoid backtracking, and searches never start inside a character run, so matching is linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AFTER_GAP = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind. Matches that fail validation are dropped, not rescanned."""
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, (find_matches, is_valid) in enumerate(_RULES)
        for match in find_matches(text)
        if is_valid(match[0])
    )


def passes_luhn(digits: str) -> bool:
    undoubled, doubled = digits[::-2], digits[-2::-2]
    return (
        sum(map(int, undoubled))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in doubled)
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches. A match can start inside a character run only where the previous match ends."""
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _EMAIL_AFTER_GAP.search(
        text, position
    ):
        yield match
        position = match.end()


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    digits = _NON_DIGITS.sub("", text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_NON_DIGITS.sub("", text)) <= 15


_RULES: list[tuple[Callable[[str], Iterator[re.Match]], Callable[[str], bool]]] = [
    (_find_emails, bool),
    (_IP.finditer, _is_ip),
    (_CARD.finditer, _is_card),
    (_PHONE.finditer, _is_phone),
]
