"""Test that license matching ignores formatting differences but rejects modified wording."""

import random
import re
import textwrap
from itertools import combinations
from pathlib import Path

import pytest

from playtally.llm.license_texts import (
    FULL_TEXTS,
    load_known_licenses,
    long_license_digests,
)
from playtally.llm.licenses import scan_licenses
from tests.llm.corpus import collect_by_id, documents, prose, table
from tests.measuring import get_max_operator_rows


def scan_texts(spark, texts, catalog_df=None):
    docs_df = documents(spark, list(enumerate(texts)))
    results = collect_by_id(
        scan_licenses(docs_df, catalog_df or load_known_licenses(spark))
    )
    return [results[doc_id] for doc_id in range(len(texts))]


def normalize_text(text):
    return re.sub(r"\W", "", text.lower())


def test_detects_every_known_license_text(spark):
    catalog = load_known_licenses(spark).collect()
    results = scan_texts(spark, [row.text for row in catalog])
    assert [(row.licenses, row.category) for row in results] == [
        ([entry.license], entry.category) for entry in catalog
    ]


def test_ignores_case_punctuation_copyright_lines_and_spelling_variants(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    comment = textwrap.fill(
        mit.replace("sublicense", "sub-licence"), 33, subsequent_indent=" * "
    )
    # The copyright holders are fictional.
    texts = [
        mit,
        f"Copyright (c) 2021 Nobody Ltd.\r\n© Nobody Else\r\n{comment.upper()}".replace(
            '"', "“"
        ),
        bsd.replace("\n1. ", "\n* ")
        .replace("\n2. ", "\n(b) ")
        .replace("HOLDER OR", "OWNER OR"),
        mit.replace("is hereby", "is not hereby"),
        mit[:-200],
    ]
    results = scan_texts(spark, texts)
    assert [row.licenses for row in results] == [
        ["MIT"],
        ["MIT"],
        ["BSD-3-Clause"],
        [],
        [],
    ]
    assert results[0].digest == results[1].digest and results[1].findings[0].entire


def test_detects_full_line_matches_within_document(spark):
    lines = [
        prose(1, 60_000),
        "All rights reserved.",
        FULL_TEXTS["MPL-2.0"].strip(),
        prose(2),
    ]
    lines += ["licenced under cc by-nc 4.0", "Not released under the MIT License."]
    (result,) = scan_texts(spark, ["\n".join(lines)])
    assert list(map(tuple, result.findings)) == [
        (2, 2, "All-Rights-Reserved", False),
        (3, 4, "MPL-2.0", False),
        (6, 6, "CC-BY-NC-4.0", False),
    ]
    assert result.category == "restricted"


def test_detects_license_on_same_line_as_copyright_notice(spark):
    mit, bsd = (" ".join(FULL_TEXTS[name].split()) for name in ("MIT", "BSD-3-Clause"))
    # The copyright holders are fictional.
    cases = {
        "Copyright (c) 2021 Nobody. All rights reserved.": ["All-Rights-Reserved"],
        "Copyright 2021 Nobody. Licensed under the Apache License, Version 2.0.": [
            "Apache-2.0"
        ],
        f"Copyright (c) 2021 N. O. Body {mit}": ["MIT"],
        f"MIT License Copyright (c) 2021 Nobody Ltd. {mit} {prose(1)}": ["MIT"],
        f"© Nobody, all rights reserved. {bsd}": [
            "All-Rights-Reserved",
            "BSD-3-Clause",
        ],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "Copyright 2021 Nobody, not licensed under the MIT License.": [],
        f"Copyright (c) 2021 Nobody {mit.replace('is hereby', 'is not hereby')}": [],
    }
    *results, baseline = scan_texts(spark, [*cases, FULL_TEXTS["MIT"]])
    assert [row.licenses for row in results] == list(cases.values())
    assert results[2].digest == baseline.digest and results[4].category == "permissive"


def test_scan_matches_brute_force_search(spark):
    catalog = {
        "A": "Use it. Share it.",
        "B": "Share it.",
        "C": "Use it not! Share it. Use it.",
    }
    sentences = ["Use it.", "SHARE, it.", "Use it not!", "Do share it."]
    rng, texts, expected = random.Random(0), [], []
    for _ in range(200):
        parts = [
            rng.choice(sentences) + rng.choice(" \n") for _ in range(rng.randint(1, 9))
        ]
        line_numbers = [1 + "".join(parts[:i]).count("\n") for i in range(len(parts))]
        findings = {
            (
                line_numbers[start],
                line_numbers[end - 1],
                name,
                end - start == len(parts),
            )
            for start, end in combinations(range(len(parts) + 1), 2)
            for name, license_text in catalog.items()
            if normalize_text("".join(parts[start:end])) == normalize_text(license_text)
        }
        texts.append("".join(parts))
        expected.append(sorted(findings))
    rows = [
        (name, "permissive", license_text) for name, license_text in catalog.items()
    ]
    catalog_df = table(spark, rows, "license string, category string, text string")
    results = scan_texts(spark, texts, catalog_df)
    assert [list(map(tuple, row.findings)) for row in results] == expected


def test_detects_long_licenses_from_system_copies(spark):
    names = {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    names |= {name: f"{name}.0" for name in ("GPL-2", "GPL-3", "LGPL-3")}
    paths = [Path("/usr/share/common-licenses", name) for name in names]
    if not all(path.exists() for path in paths):
        pytest.skip("this system has no copies of the published licences")
    apache, *others = (path.read_text() for path in paths)
    # The copyright holder is fictional.
    filled_in = apache.replace("[yyyy] [name of copyright owner]", "2021 Nobody Ltd.")
    quoted = f"{prose(1)}\n{apache.partition('APPENDIX:')[0]}\n{prose(2)}"
    texts = [
        apache,
        *others,
        filled_in.upper(),
        quoted,
        quoted.replace("irrevocable", "revocable"),
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    results = collect_by_id(
        scan_licenses(
            docs_df, load_known_licenses(spark).limit(0), long_license_digests()
        )
    )
    expected = [[name] for name in (*names.values(), "Apache-2.0", "Apache-2.0")] + [[]]
    assert [results[doc_id].licenses for doc_id in range(len(texts))] == expected
    assert all(
        any(finding.entire for finding in results[doc_id].findings)
        for doc_id in range(8)
    )


def test_handles_edge_cases_with_custom_catalog(spark):
    catalog = [("A", "odd", "Do as you like")] * 2 + [("B", None, "do AS you like!")]
    catalog += [("C", "odd", "..."), ("D", "odd", None), (None, "odd", "nameless")]
    catalog_df = table(spark, catalog, "license string, category string, text string")
    rows = [(1, None), (2, ""), (3, "nameless"), *[(None, "Do as you like.")] * 2]
    results = collect_by_id(scan_licenses(documents(spark, rows), catalog_df))
    assert {doc_id: row.licenses for doc_id, row in results.items()} == {
        1: [],
        2: [],
        3: [],
        None: ["A", "B"],
    }
    assert results[1].digest == results[2].digest and results[1].category is None
    assert scan_licenses(documents(spark, []), catalog_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="more than 10"):
        scan_licenses(documents(spark, []), catalog_df, max_known_bytes=10)


def test_deduplicates_passage_lookups_and_reports_all_occurrences(spark):
    catalog = [("A", "permissive", "Use it freely")]
    catalog_df = table(spark, catalog, "license string, category string, text string")
    text = "".join(f"Use it {n}\n" for n in range(500)) + "Use it freely\n" * 3
    result_df = scan_licenses(documents(spark, [(1, text)]), catalog_df)
    assert get_max_operator_rows(spark, lambda: [result_df]) == 4
    assert [finding.first_line for finding in result_df.first().findings] == [
        501,
        502,
        503,
    ]
