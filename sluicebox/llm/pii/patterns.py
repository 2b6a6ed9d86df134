"""Regex-based PII detection and account number checksums.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
without retrying a shorter one. Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Only try the first digit of a run: if no address starts there, none starts at a later digit.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """An entity's ``kind`` and its half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield email, IPv4, card number and international phone number spans, grouped by kind."""
    yield from _find_emails(text)
    checks = (
        ("ip", IP, is_ipv4),
        ("card", CARD, is_card_number),
        ("phone", PHONE, _is_phone),
    )
    for kind, pattern, is_valid in checks:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return NON_DIGIT.sub("", text)


def is_ipv4(text: str) -> bool:
    """Return whether the text is four dot-separated numbers, each at most 255."""
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return bool(IP.fullmatch(text)) and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def is_card_number(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, doubling every second digit from the right."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(account: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an alphanumeric account number; 1 means valid."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by domain first; matching the local part first is quadratic on long words."""
    previous_end = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > previous_end and text[start - 1] in EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            previous_end = domain.end()
            yield Span("email", start, previous_end)
