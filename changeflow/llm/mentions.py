"""Detect PII in known formats (seeds) and map between character offsets and word indices."""

import re
import string
from bisect import bisect_right
from collections.abc import Iterable, Iterator

SEED_KINDS = ("email", "ip", "card", "phone")
# Words are split on whitespace and indexed from 0. A single space between digits does not split.
WORD_SEPARATOR_PATTERN = r"[\x20\x09-\x0D](?!(?<=[0-9] )[0-9])[\x20\x09-\x0D]*"
# Leading and trailing punctuation to strip from a word when extracting its value.
EDGE_PUNCTUATION = ".,:;!?()[]{}<>\"'`*/+-«»“”‘’"

_PREFILTER_PATTERN = re.compile(r"[0-9@]")
_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_seeds(text: str) -> list[dict]:
    """Return seeds ordered by kind and start offset, with their `first` and `last` word indices."""
    spans = list(find_seed_spans(text)) if _PREFILTER_PATTERN.search(text) else []
    separator_ends = (
        [sep.end() for sep in re.finditer(WORD_SEPARATOR_PATTERN, text)]
        if spans
        else []
    )
    return [
        {
            "kind": kind,
            "start": start,
            "end": end,
            "value": text[start:end],
            "first": bisect_right(separator_ends, start),
            "last": bisect_right(separator_ends, end - 1),
        }
        for kind, start, end in spans
    ]


def seed_words(text: str) -> list[int]:
    """Return the indices of the words that overlap a seed."""
    return [
        i for seed in find_seeds(text) for i in range(seed["first"], seed["last"] + 1)
    ]


def find_value_spans(
    text: str, word_indices: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of the given words, excluding surrounding punctuation."""
    separator_spans = [
        (0, 0),
        *(sep.span() for sep in re.finditer(WORD_SEPARATOR_PATTERN, text)),
        (len(text), len(text)),
    ]
    for index in word_indices:
        start = separator_spans[index][1]
        end = separator_spans[index + 1][0]
        word = text[start:end]
        yield end - len(word.lstrip(EDGE_PUNCTUATION)), start + len(
            word.rstrip(EDGE_PUNCTUATION)
        )


def find_seed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost, non-overlapping matches of each format that pass validation."""
    yield from (("email", *span) for span in _find_email_spans(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backwards from each `@` to guarantee linear time."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    if not 13 <= len(digits) <= 19:
        return False
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
