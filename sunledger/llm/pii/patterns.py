"""Regex-based PII detection for email addresses, IP addresses, card numbers and international phone numbers."""

from __future__ import annotations

from collections.abc import Iterator

import regex


def _is_valid_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(found: str) -> bool:
    digits = _extract_digits(found)
    if not 12 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_valid_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def _extract_digits(found: str) -> str:
    return "".join(filter(str.isdigit, found))


# The regex and validator for each PII kind. If a match fails at the start of a character run, it also fails at every
# later position in that run. `(*SKIP)` avoids those retries, which keeps the search linear on very long runs.
_PATTERNS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_valid_ip),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_valid_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_valid_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)
# A text without any of these characters cannot match any pattern.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield `(kind, start, end)` for each kind's leftmost non-overlapping matches, dropping any that fail validation."""
    for kind, (pattern, is_valid) in _PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
