"""Reference license detector that scans a single text sentence by sentence and rule by rule."""

import re
from collections.abc import Iterator
from itertools import pairwise, takewhile

from changeflow.llm.license_rules import (
    LICENSE_CATEGORIES,
    UNKNOWN,
    UNKNOWN_GRANT_ID,
    LicenseCatalog,
    LicenseRule,
)


def detect_licenses(
    text: str | None, catalog: LicenseCatalog
) -> tuple[list[str], str, list[str]]:
    """Return the detected licenses, their strictest category and the recognized sentence ids."""
    sentences = re.split(r"(?<!\bv)\.\s|\n\s*\n", (text or "").lower(), flags=re.ASCII)
    recognized = [
        (position, identifier)
        for position, sentence in enumerate(sentences)
        if any(cue in sentence for cue in catalog.cues)
        for identifier in _extract_identifiers(sentence, catalog)
    ]
    unmatched, matched_rules = list(recognized), []
    for rule in catalog.rules:
        size = len(rule.sentences)
        for start in range(len(unmatched) - size + 1):
            if _matches_rule(rule, unmatched[start : start + size]):
                unmatched[start : start + size] = [(None, None)] * size
                matched_rules.append(rule)
    default_category = UNKNOWN if recognized else "none"
    category = max(
        (rule.terms for rule in matched_rules),
        key=LICENSE_CATEGORIES.index,
        default=default_category,
    )
    return (
        sorted({rule.license for rule in matched_rules}),
        category,
        [name for _, name in recognized],
    )


def _matches_rule(rule: LicenseRule, candidates: list[tuple]) -> bool:
    positions, identifiers = zip(*candidates)
    if identifiers != rule.sentences:
        return False
    return rule.gap is None or all(
        b - a - 1 <= rule.gap for a, b in pairwise(positions)
    )


def _extract_identifiers(sentence: str, catalog: LicenseCatalog) -> Iterator[str]:
    phrases = _match_phrases(sentence, catalog)
    is_granted = False
    for position, (kind, identifier) in enumerate(phrases):
        if kind in ("grant", "denial"):
            is_granted = kind == "grant"
            phrases_in_scope = takewhile(
                lambda phrase: phrase[1] is not None, phrases[position + 1 :]
            )
            if is_granted and "name" not in dict(phrases_in_scope):
                yield UNKNOWN_GRANT_ID
        elif kind == "clause" or is_granted:
            yield identifier


def _match_phrases(
    sentence: str, catalog: LicenseCatalog
) -> list[tuple[str, str | None]]:
    """Return the kind and identifier of each matched phrase. Earlier patterns take precedence."""
    patterns = {
        **{("name", name): pattern for name, pattern in catalog.names.items()},
        ("denial", None): catalog.denial,
        **{("clause", name): pattern for name, pattern in catalog.sentences.items()},
        ("grant", None): catalog.grant,
    }
    text = " ".join(["", *re.findall("[a-z0-9]+", sentence), ""]).replace(
        "licence", "license"
    )
    phrase_by_placeholder = {}
    for index, (phrase, pattern) in enumerate(patterns.items()):
        placeholder = f"{phrase[0][0].upper()}{index}"
        phrase_by_placeholder[placeholder], text = phrase, re.sub(
            f" (?:{pattern})(?= )", f" {placeholder}", text
        )
    return [
        phrase_by_placeholder[word]
        for word in text.split()
        if word in phrase_by_placeholder
    ]
