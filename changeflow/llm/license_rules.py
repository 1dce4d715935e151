"""Sentence patterns for common licence notices, and rules that map their sequences to licences."""

from dataclasses import dataclass, field, replace

# Licence categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, UNKNOWN, RESTRICTED, PROPRIETARY = (
    LICENSE_CATEGORIES
)

# Sentence id for a grant that does not name a known licence.
UNKNOWN_GRANT_ID = "grant-Unknown"


@dataclass(frozen=True)
class LicenseRule:
    """A rule that detects a licence when the ids in `sentences` appear in sequence.

    Up to `gap` unrecognised sentences are allowed between consecutive ids (unlimited by default).
    """

    license: str
    terms: str
    sentences: tuple[str, ...]
    gap: int | None = None


@dataclass(frozen=True)
class LicenseCatalog:
    """The patterns and rules used by the licence scanner.

    Patterns are regular expressions over normalised sentences: lowercase ASCII words and numbers
    delimited by single spaces, with "licence" spelled "license". Only sentences containing a keyword
    from `cues` are scanned. `sentences` maps ids to standalone patterns. Patterns in `names` count
    only after a `grant` in the same sentence, up to the next `denial`. Names are matched first, in
    order, and replaced with `N` plus an index before the other patterns run. `rules` are applied in
    order, and each consumes the sentences it matches.
    """

    cues: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]
    names: dict[str, str] = field(default_factory=dict)
    grant: str = "(?!)"
    denial: str = "(?!)"


_WORD_PATTERN = "(?: [a-z0-9]+)"
_NAME_FOLLOWS = (
    "(?: (?:the|an?|gnu|terms|conditions|and|of|either|both|version|[0-9]+)){0,9} N"
)
_GRANT_VERB = "(?:released|distributed|published|available|provided|offered|shared|used|modify it)"
_UNDER = f"{_WORD_PATTERN}{{0,6}}? under"
_DEDICATION = "(?:released|dedicated|placed) (?:into|to|in) the public domain"

# Exclude "under the License", which only refers to an earlier mention, and contributor agreements,
# which grant the reader no rights.
_GRANT = (
    f"(?:(?:re|sub)?license[ds]{_UNDER}|spdx license identifier|(?<=^ )license(?={_NAME_FOLLOWS})"
    f"|(?:{_GRANT_VERB}{_UNDER}|governed by)(?={_NAME_FOLLOWS}|(?: [^ ]+){{0,8}} licenses? ))"
    "(?! (?:the|this|that) license | one or more contributor )"
)
_DENIAL = (
    "(?:not|never|no longer|cannot|neither|nor|[a-z]{2,5}n t)"
    f"(?:(?: (?:be|been|yet|ever|currently|[a-z]{{2,12}}ed(?: or)?)){{0,5}}"
    f" (?:(?:licensed|{_GRANT_VERB}){_WORD_PATTERN}{{0,3}}?(?<! except)(?<! but) under|governed by|{_DEDICATION})"
    f"|(?: under)?(?={_NAME_FOLLOWS}))"
)

_VERSION = "(?: license)?(?: as published by the free software foundation)?(?: either| version| v){0,3}"
_ATTRIBUTION = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_SA = "(?:sa|share ?alike)"
_APACHE = "apache(?: software)?"
_MPL = "(?:mozilla public|mpl)"
_EPL = "(?:eclipse public|epl)"
_LGPL = "(?:(?:lesser|library) general public|lgpl)"
_AGPL = "(?:affero general public|agpl)"
_GPL = "(?:general public|gpl)"

# Licences granted by name, as (SPDX-style identifier, category, name pattern).
_NAMED_LICENSES = (
    ("MIT", PERMISSIVE, "mit"),
    ("ISC", PERMISSIVE, "isc"),
    ("Apache-2.0", PERMISSIVE, f"{_APACHE}{_VERSION} ?v?2"),
    ("Apache", PERMISSIVE, _APACHE),
    ("BSD-2-Clause", PERMISSIVE, "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", PERMISSIVE, "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSD", PERMISSIVE, "bsd"),
    ("BSL-1.0", PERMISSIVE, "(?:boost software license|bsl 1 0)"),
    ("MPL-2.0", COPYLEFT, f"{_MPL}{_VERSION} ?v?2"),
    ("MPL", COPYLEFT, _MPL),
    ("EPL-2.0", COPYLEFT, f"{_EPL}{_VERSION} ?v?2"),
    ("EPL", COPYLEFT, _EPL),
    ("LGPL-2.1", COPYLEFT, f"{_LGPL}{_VERSION} ?v?2 1"),
    ("LGPL-3.0", COPYLEFT, f"{_LGPL}{_VERSION} ?v?3"),
    ("LGPL", COPYLEFT, _LGPL),
    ("AGPL-3.0", COPYLEFT, f"{_AGPL}{_VERSION} ?v?3"),
    ("AGPL", COPYLEFT, _AGPL),
    ("GPL-2.0", COPYLEFT, f"{_GPL}{_VERSION} ?v?2"),
    ("GPL-3.0", COPYLEFT, f"{_GPL}{_VERSION} ?v?3"),
    ("GPL", COPYLEFT, _GPL),
    ("GFDL", COPYLEFT, "(?:gnu free documentation license|gfdl)"),
    ("CC0-1.0", PUBLIC_DOMAIN, "(?:cc0|creative commons (?:zero|cc0))"),
    ("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    *(
        (
            f"CC-BY{suffix}{version and f'-{version}'}",
            category,
            f"{_ATTRIBUTION}{conditions}{version and f'{_VERSION} {version}'}".replace(
                ".", " "
            ),
        )
        for suffix, category, conditions in (
            ("-NC-ND", RESTRICTED, f" {_NC} {_ND}"),
            ("-NC-SA", RESTRICTED, f" {_NC} {_SA}"),
            ("-NC", RESTRICTED, f" {_NC}"),
            ("-ND", RESTRICTED, f" {_ND}"),
            ("-SA", COPYLEFT, f" {_SA}"),
            ("", PERMISSIVE, ""),
        )
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0", "")
    ),
    ("Unknown", UNKNOWN, f"(?:and|or) (?:the|an?){_WORD_PATTERN}{{1,3}} license"),
)

# Key phrases that identify the clauses of licences quoted in full.
_CLAUSES = {
    "copyright": "copyright(?: c)? [0-9]{4}",
    "rights-reserved": "all rights reserved",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "unencumbered": "free and unencumbered software",
    "dedication": _DEDICATION,
    "as-is": "software is provided(?: by(?: [a-z0-9]+){1,12})? as is",
}

_BSD_CLAUSES = ("bsd-permission", "bsd-source", "bsd-binary")
_GRANT_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        (*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, (*_BSD_CLAUSES, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", PERMISSIVE, _BSD_CLAUSES),
    LicenseRule("MIT", PERMISSIVE, ("mit-permission", "mit-notice")),
    LicenseRule("MIT-0", PERMISSIVE, ("mit-permission", "as-is")),
    LicenseRule("ISC", PERMISSIVE, ("isc-permission", "as-is")),
    LicenseRule("Zlib", PERMISSIVE, ("zlib-permission", "zlib-origin")),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ("unencumbered", "dedication")),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, ("dedication",)),
    *(
        LicenseRule(name, category, (f"grant-{name}",))
        for name, category, _ in _NAMED_LICENSES
    ),
)

COMMON_LICENSES = LicenseCatalog(
    cues=(
        "licen",
        "under",
        "governed",
        "distribut",
        "right",
        "permission",
        "software",
        "domain",
    ),
    sentences=_CLAUSES,
    names={f"grant-{name}": pattern for name, _, pattern in _NAMED_LICENSES},
    grant=_GRANT,
    denial=_DENIAL,
    rules=(
        # Treat an "all rights reserved" copyright line just before a grant as part of that notice.
        *(
            replace(
                rule, sentences=("copyright", "rights-reserved", *rule.sentences), gap=2
            )
            for rule in _GRANT_RULES
        ),
        *_GRANT_RULES,
        LicenseRule("All-Rights-Reserved", PROPRIETARY, ("rights-reserved",)),
    ),
)
