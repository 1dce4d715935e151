"""Test licence detection across notice variants. The copyright holders are fictitious."""

import random

from changeflow.llm.license_rules import (
    COMMON_LICENSES,
    RESTRICTED,
    LicenseCatalog,
    LicenseRule,
)
from changeflow.llm.licenses import scan_licenses
from tests.llm.corpora import make_edge_case_texts, generate_text
from tests.llm.plain_licenses import detect_licenses
from tests.support.datasets import assert_rows

HOLDER = "Copyright (c) 2020 Example Ltd.\nAll rights reserved.\n\n"
BSD_PERMISSION = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above\n * copyright notice.\n"
)
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = " * 3. No name may be used to endorse or promote products derived from this software."
MIT_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
)
MIT_NOTICE = "The above copyright notice and this permission notice shall be included. "
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation; either version 2."""
NON_COMMERCIAL = "licensed under a Creative Commons Attribution-NonCommercial License"
FOUNDATION = """Licensed to the Foundation under one or more contributor license agreements. The ASF
licenses this file to you under the Apache License, Version 2.0 (the "License"). Software
distributed under the License is distributed on an "AS IS" BASIS."""

CASES = [
    ("Some text.\nReleased under the MIT License.\nMore text", ["MIT"], "permissive"),
    (
        "no full stop\nLICENSED UNDER THE APACHE LICENCE, VERSION 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1"], "copyleft"),
    ("License: GPLv3", ["GPL-3.0"], "copyleft"),
    (GPL, ["GPL-2.0"], "copyleft"),
    ("Governed by the Mozilla Public License, v. 2.0.", ["MPL-2.0"], "copyleft"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Dedicated to the public domain.", ["Public-Domain"], "public_domain"),
    (HOLDER, ["All-Rights-Reserved"], "proprietary"),
    (
        "Licensed under MIT. All rights reserved.",
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    (HOLDER + BSD_PERMISSION + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (
        BSD_PERMISSION + BSD_SOURCE + BSD_BINARY + BSD_NAME,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_PERMISSION + BSD_BINARY + BSD_SOURCE, [], "unknown"),
    (MIT_PERMISSION + MIT_NOTICE + AS_IS, ["MIT"], "permissive"),
    (MIT_PERMISSION + AS_IS, ["MIT-0"], "permissive"),
    (MIT_PERMISSION + "One. Two. Three. " + MIT_NOTICE, ["MIT"], "permissive"),
    (
        HOLDER + "A. B. C. Licensed under MIT.",
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["GPL-3.0", "MIT"], "copyleft"),
    (
        "Dual licensed under the MIT and GPL version 2 licenses",
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC-SA 2.0", ["CC-BY-NC-SA-2.0"], "restricted"),
    (NON_COMMERCIAL, ["CC-BY-NC"], "restricted"),
    ("licensed under the GNU General Public License", ["GPL"], "copyleft"),
    (FOUNDATION, ["Apache-2.0"], "permissive"),
    ("It may not be distributed under the MIT License", [], "none"),
    ("It was never released into the public domain", [], "none"),
    ("Licensed under the GPL, not the MIT License.", ["GPL"], "copyleft"),
    ("Released under the Example Community License.", ["Unknown"], "unknown"),
    ("Licensed under MIT and the Example License.", ["MIT", "Unknown"], "unknown"),
    ("They were released under pressure from MIT.", [], "none"),
    ("It is not licensed under the MIT License.", [], "none"),
    ("She studied at MIT and has a driving licence.", [], "none"),
]


def test_detects_licenses_from_ordered_sentences(documents):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    cases += [(doc_id, (text, [], "none")) for doc_id, text in make_edge_case_texts()]
    cases.append((100, ("A sentence. " * 50_000 + GPL, ["GPL-2.0"], "copyleft")))
    scanned = scan_licenses(documents([(doc_id, case[0]) for doc_id, case in cases]))
    assert_rows(
        scanned.drop("sentence_ids"), [(doc_id, *case[1:]) for doc_id, case in cases]
    )


def test_detects_granted_licenses_in_generated_notices(documents):
    rng, rows, expected = random.Random(1), [], []
    license_names = {
        "MIT": "the MIT License",
        "Apache-2.0": "Apache-2.0",
        "GPL-3.0": "the GNU GPL v3",
        "LGPL": "the GNU Lesser General Public Licence",
        "CC-BY-ND-2.5": "CC BY-ND 2.5",
        "CC-BY": "a Creative Commons Attribution license",
    }
    grant_phrases = [
        "is licensed under",
        "is made available to all under the terms of",
        "is governed by",
    ]
    non_grant_phrases = [
        "isn't licensed under",
        "may not be copied or distributed under",
        "is a talk about",
    ]
    for doc_id in range(300):
        sentences, granted = [], set()
        for _ in range(rng.randint(1, 3)):
            phrase = rng.choice(grant_phrases + non_grant_phrases)
            license_ids = rng.sample(sorted(license_names), rng.randint(1, 3))
            joined_names = rng.choice([" and ", ", or ", " / "]).join(
                map(license_names.get, license_ids)
            )
            sentences += [f"This work {phrase} {joined_names}", generate_text(rng, 8)]
            granted |= set(license_ids if phrase in grant_phrases else ())
        text = ". ".join(sentences).replace(" ", rng.choice([" ", "  ", "\n * "]))
        rows.append((doc_id, rng.choice([text, text.upper()])))
        expected.append((doc_id, sorted(granted)))
    assert_rows(scan_licenses(documents(rows)).select("doc_id", "licenses"), expected)


def test_mixed_and_corrupted_notices_match_reference_implementation(documents):
    rng, texts = random.Random(2), []
    for _ in range(600):
        words = []
        for notice, *_ in rng.choices(CASES, k=rng.randint(1, 4)):
            words += [
                *notice.split(" "),
                rng.choice(["", ".", "\n\n", "and", ". A. B."]),
            ]
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(
                ["", "not", ".", generate_text(rng, 2)]
            )
        texts.append(" ".join(words))
    rows = [*enumerate(texts), *make_edge_case_texts()]
    expected = [
        (doc_id, *detect_licenses(text, COMMON_LICENSES)) for doc_id, text in rows
    ]
    assert len({category for _, _, category, _ in expected}) == 7
    assert_rows(scan_licenses(documents(rows)), expected)


def test_custom_catalog(documents):
    catalog = LicenseCatalog(
        cues=("staff", "share"),
        sentences={"staff": "for staff only", "secret": "do not share"},
        rules=(LicenseRule("In-House", RESTRICTED, ("staff", "secret")),),
    )
    scanned = scan_licenses(documents([(1, "For staff only. Do NOT share!")]), catalog)
    assert_rows(scanned, [(1, ["In-House"], "restricted", ["staff", "secret"])])


def test_empty_input(documents):
    assert scan_licenses(documents([])).isEmpty()
