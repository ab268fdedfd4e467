"""Detect identifiers in a text: format-validated matches and unclassified candidates.

Offsets are in code points, with exclusive ends. Every search runs in linear time.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# PII kinds that can be detected by format, in reporting order.
FORMATTED_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Credentials: quoted hexadecimal keys, AWS access key ids and password assignments.
ACCESS_KEY_PREFIX = "AKIA"
_SECRET_PATTERNS = (
    re.compile(r'"([0-9a-f]{32,64})"'),
    re.compile(rf"({ACCESS_KEY_PREFIX}[0-9A-Z]{{16}})\b"),
    re.compile(
        r"=(?i:(?<=password=)|(?<=passwd=)|(?<=secret=)|(?<=api_key=))([\w+/-]{6,}+)"
    ),
)

# Matches up to nine groups of digits, or a token containing a digit or "@".
_IDENTIFIER_CANDIDATE = re.compile(
    r"""(?<![\w.%+@-])(?:
        \+?\(?[0-9]++(?:(?:\)\ ?|\ \(|[\ ./-])[0-9]++){0,8}(?![\w@]|[.+-]\w)
        | (?=[\w.%+-]*?[0-9@])\w++(?:[.%+@-]\w++)*+
    )""",
    re.VERBOSE,
)
_IDENTIFIER_LENGTHS = range(7, 321)


class Span(NamedTuple):
    start: int
    end: int
    kind: str | None


def find_formatted_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each format, skipping invalid ones."""
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _EMAIL_AT_BOUNDARY.search(
        text, position
    ):
        yield Span(*match.span(), "email")
        position = match.end()
    formats = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in formats:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(*match.span(), kind)
    for pattern in _SECRET_PATTERNS:
        yield from (Span(*match.span(1), SECRET) for match in pattern.finditer(text))


def find_all_spans(text: str) -> list[Span]:
    """Return the formatted spans, plus non-overlapping identifier candidates with ``kind=None``."""
    spans = list(find_formatted_spans(text))
    is_covered = bytearray(len(text))
    for start, end, _ in spans:
        is_covered[start:end] = b"\1" * (end - start)
    for start, end in map(re.Match.span, _IDENTIFIER_CANDIDATE.finditer(text)):
        if end - start in _IDENTIFIER_LENGTHS and 1 not in is_covered[start:end]:
            spans.append(Span(start, end, None))
    return spans


def get_identifier_shape(identifier: str) -> str:
    """Classify an identifier's shape. A pattern applies only to the shape it was learned from."""
    if "@" in identifier:
        return "address"
    return "code" if any(map(str.isalpha, identifier)) else "number"


def _is_ip(match: str) -> bool:
    octets = (digits.lstrip("0") for digits in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = match.replace(" ", "").replace("-", "")[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
