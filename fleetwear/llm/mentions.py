"""Extract known-format PII, candidate identifiers and their context patterns from a single text.

All searches run in linear time, even on a text that is one long word or number.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_ALPHANUMERIC = string.ascii_letters + string.digits
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS_OR_IP = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_FROM_FIRST_DIGIT = re.compile(r"[0-9][A-Za-z0-9._/-]*")
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_NUMBER = re.compile(r"\w*\d\w*")

_IDENTIFIER_MARKS = "._/-"
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 48
# The number of tokens (before, after) a mention in each of its context patterns.
_PATTERN_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


class Mention(NamedTuple):
    """A span in code point offsets, with its text and context patterns. ``kind`` is None for candidates."""

    kind: str | None
    start: int
    end: int
    instance: str
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return known-format mentions ordered by kind and start, followed by candidates that overlap none of them."""
    known_spans = list(find_known_spans(text))
    intervals = sorted((start, end) for _, start, end in known_spans)
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    candidates = [
        (None, start, end)
        for start, end in _find_candidate_spans(text)
        if max_ends[bisect_left(intervals, (end,))] <= start
    ]
    return [
        Mention(kind, start, end, text[start:end], _context_patterns(text, start, end))
        for kind, start, end in known_spans + candidates
    ]


def find_known_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each kind's leftmost non-overlapping matches. Matches that fail validation are dropped, not retried."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = _extend_left(text, domain.start(), cursor, _ALPHANUMERIC + "._%+-")
        if start < domain.start():
            yield "email", start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()
    for match in _DIGITS_OR_IP.finditer(text):
        if match[1] and all(_is_valid_octet(octet) for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _digits(match[0])) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of ASCII letters, digits and ``._/-`` that contain a digit and meet the minimum length."""
    cursor = 0
    for match in _FROM_FIRST_DIGIT.finditer(text):
        candidate = text[
            _extend_left(
                text, match.start(), cursor, _ALPHANUMERIC + _IDENTIFIER_MARKS
            ) : match.end()
        ]
        cursor = match.end()
        start = cursor - len(candidate.lstrip(_IDENTIFIER_MARKS))
        length = len(candidate.strip(_IDENTIFIER_MARKS))
        if length >= _MIN_IDENTIFIER_LENGTH:
            yield start, start + length


def _context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return lowercase patterns with at least one word, such as ``call me at <>``. Tokens with a digit become 0."""
    before = _context_tokens(text[max(start - _CONTEXT_CHARACTERS, 0) : start])
    after = _context_tokens(text[end : end + _CONTEXT_CHARACTERS])
    shapes = (
        (left, right)
        for left, right in _PATTERN_SHAPES
        if left <= len(before) and right <= len(after)
    )
    patterns = (
        [*before[len(before) - left :], "<>", *after[:right]] for left, right in shapes
    )
    return [" ".join(tokens) for tokens in patterns if any(map(str.isalpha, tokens))]


def _context_tokens(context: str) -> list[str]:
    return _CONTEXT_TOKEN.findall(_NUMBER.sub("0", context.lower()))


def _extend_left(text: str, position: int, min_start: int, allowed_chars: str) -> int:
    return min_start + len(text[min_start:position].rstrip(allowed_chars))


def _is_valid_octet(octet: str) -> bool:
    return len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
