"""PII patterns: strict ones whose matches are always redacted, and loose ones that only generate candidates.

Every search is linear in the text length, because a match can only begin at the start of a run of its characters.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

KINDS = EMAIL, IP, CARD, PHONE, SECRET = "email", "ip", "card", "phone", "secret"
# PII kinds with a strict pattern. Access tokens and keys can only be detected from their format and context.
STRICT_KINDS = EMAIL, IP, CARD, PHONE


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int

    @property
    def order(self) -> tuple[int, int, int]:
        return KINDS.index(self.kind), self.start, self.end


def extract_digits(text: str) -> str:
    return "".join(_NUMBER.findall(text))


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(value // 10 + value % 10 for value in doubled)
    ) % 10 == 0


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    return 16 <= len(digits := extract_digits(found)) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 8 <= len(extract_digits(found)) <= 15


_NUMBER = re.compile("[0-9]+")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Strict numeric patterns, each paired with a validator for its matches.
_STRICT_MATCHERS = {
    IP: (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    CARD: (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    PHONE: (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind and start."""
    spans = list(_find_strict_emails(text))
    for kind, (pattern, is_valid) in _STRICT_MATCHERS.items():
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_strict_emails(text: str) -> Iterator[Span]:
    prev_end = prev_at_pos = 0
    for match in _AT_DOMAIN.finditer(text):
        min_start = max(prev_end, prev_at_pos)
        prev_at_pos = match.start()
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield Span(EMAIL, start, match.end())
            prev_end = match.end()


# A text must match this for any other pattern here to match. Written for Arrow's regex engine, which tests whole batches.
PREFILTER_PATTERN = r"[0-9@]|(?i:[\[({]at[\])}]| dot |[\[({]dot[\])}])"

_AT = re.compile(r" ?[\[({]at[\])}] ?| @ |@| at ", re.IGNORECASE)
_DOT = r"(?: ?[\[({]dot[\])}] ?|\.| dot )"
_NAME = r"[\w%+-]{1,64}+"
_DOMAIN_LABEL = re.compile(rf"{_DOT}[\w-]{{1,63}}+", re.IGNORECASE)
_DOMAIN = re.compile(
    rf"[\w-]{{1,63}}+(?:{_DOMAIN_LABEL.pattern}){{1,6}}", re.IGNORECASE
)
_LOCAL_PART_PATTERN = re.compile(
    rf"(?<![\w%+-]){_NAME}(?:{_DOT}{_NAME}){{0,3}}\Z", re.IGNORECASE
)
_MAX_LOCAL_PART_LENGTH = 96

_IPV6_CANDIDATE = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}(?<=[0-9A-Fa-f])(?!\w)"
)
_NUMBER_RUN = re.compile(r"[0-9]++(?:[ ()./ -]{1,3}[0-9]++)*+")
# Minimum and maximum digit counts for candidates of each numeric kind.
_DIGIT_LIMITS = {PHONE: (9, 15), CARD: (13, 19), IP: (4, 12)}
_MAX_DIGIT_GROUPS = 7
_LONG_TOKEN = re.compile(
    r"(?<![\w+-])(?=[A-Za-z_+-]{0,255}+[0-9])[A-Za-z0-9_+-]{16,256}+(?![\w+-])"
)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Return all spans that might be PII. Spans can overlap, as each choice of boundaries is a separate candidate."""
    tokens = (
        Span(SECRET, *match.span())
        for match in _LONG_TOKEN.finditer(text)
        if any(map(str.isalpha, match[0]))
    )
    return chain(
        _find_email_candidates(text),
        _find_number_candidates(text),
        _find_ipv6_candidates(text),
        tokens,
    )


def _find_email_candidates(text: str) -> Iterator[Span]:
    for at_sign in _AT.finditer(text):
        domain = _DOMAIN.match(text, at_sign.end())
        local_part = domain and _LOCAL_PART_PATTERN.search(
            text, max(0, at_sign.start() - _MAX_LOCAL_PART_LENGTH), at_sign.start()
        )
        if local_part:
            for label in _DOMAIN_LABEL.finditer(text, *domain.span()):
                yield Span(EMAIL, local_part.start(), label.end())


def _find_number_candidates(text: str) -> Iterator[Span]:
    for run in _NUMBER_RUN.finditer(text):
        groups = [group.span() for group in _NUMBER.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            n_digits = 0
            for n_groups, (group_start, end) in enumerate(
                groups[i : i + _MAX_DIGIT_GROUPS], 1
            ):
                n_digits += end - group_start
                for kind, (min_digits, max_digits) in _DIGIT_LIMITS.items():
                    if min_digits <= n_digits <= max_digits and (
                        kind != IP or n_groups == text.count(".", start, end) + 1 == 4
                    ):
                        yield Span(
                            kind,
                            (
                                _extend_start_to_prefix(text, start, end)
                                if kind == PHONE
                                else start
                            ),
                            end,
                        )


def _extend_start_to_prefix(text: str, start: int, end: int) -> int:
    """Move ``start`` back to include a leading plus sign and an opening parenthesis that is closed inside the span."""
    start -= text.endswith("+", 0, start)
    return start - (
        text.endswith("(", 0, start)
        and text.count(")", start, end) > text.count("(", start, end)
    )


def _find_ipv6_candidates(text: str) -> Iterator[Span]:
    if ":" in text:
        yield from (
            Span(IP, *match.span())
            for match in _IPV6_CANDIDATE.finditer(text)
            if _NUMBER.search(match[0])
        )
