"""Regex-based PII detection and validation for emails, IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

from tallyworks.llm.crf import Span

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(_LOCAL_PART + r"+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# If a match fails at the start of a character run, it fails at every offset in that run. The
# lookbehinds skip those attempts, which would take quadratic time on long runs.
_NEXT_EMAIL = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PREFILTER = re.compile("[0-9@]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, line by line.

    IP octets must not exceed 255, card numbers must have 13 to 19 digits and pass the Luhn check,
    and phone numbers must have 9 to 15 digits. Invalid matches are dropped without retrying their
    substrings.
    """
    spans, stop = [], 0
    while candidate := _PREFILTER.search(text, stop):
        start = text.rfind("\n", 0, candidate.start()) + 1
        stop = text.find("\n", candidate.start())
        stop = stop if stop >= 0 else len(text)
        line = (text, start, stop)
        matches_by_kind = (
            _find_emails(*line),
            (
                match
                for match in _IP.finditer(*line)
                if all(map(_is_octet, match[0].split(".")))
            ),
            (
                match
                for match in _CARD.finditer(*line)
                if _is_card(_extract_digits(match[0]))
            ),
            (
                match
                for match in _PHONE.finditer(*line)
                if 9 <= len(_extract_digits(match[0])) <= 15
            ),
        )
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind):
            spans += [(kind, *match.span()) for match in matches]
    return spans


def _find_emails(text: str, start: int, stop: int) -> Iterator[re.Match]:
    while match := _EMAIL.match(text, start, stop) or _NEXT_EMAIL.search(
        text, start, stop
    ):
        yield match
        start = match.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(part: str) -> bool:
    return not part[:-3].strip("0") and int(part[-3:]) <= 255


def _is_card(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
