"""Test license detection on synthetic source trees."""

import math
import re
from collections import Counter

import pytest

from reviewmart.llm.license_texts import PROPRIETARY, TEMPLATES
from reviewmart.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import frame, random_text

SCHEMA = "doc_id bigint, repo string, path string, text string"
GPL_HEADER = """/* Copyright 2020 Somebody. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify it under the terms of
 * the GNU General Public License as published by the Free Software Foundation; either
 * version 2 of the License, or (at your option) any later version.
 */
int main() {}"""


def longest_template(spdx_id):
    return max((text for name, text in TEMPLATES if name == spdx_id), key=len)


def max_cosine_similarity(passage):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower()))

    doc_freq = Counter(term for _, text in TEMPLATES for term in count_terms(text))

    def compute_normalized_tfidf(text):
        idf = {
            term: 1 + math.log((len(TEMPLATES) + 1) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        vector = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return {
            term: value / math.hypot(*vector.values()) for term, value in vector.items()
        }

    query = compute_normalized_tfidf(passage)
    return max(
        sum(
            value * query.get(term, 0)
            for term, value in compute_normalized_tfidf(text).items()
        )
        for _, text in TEMPLATES
    )


def test_detects_declared_and_inherited_licenses(spark, as_on_a_cluster):
    notice = "Kindly licensed under CC BY-NC 4.0."
    bsd_text = "Copyright (c) Somebody\nAll rights reserved.\n\n" + longest_template(
        "BSD-3-Clause"
    ).replace(". ", ".\n\n")
    cases = [
        ("a", "LICENSE", longest_template("MIT"), "MIT", "LICENSE"),
        ("a", "src/deep/x.py", "print()", "MIT", "LICENSE"),
        (
            "a",
            "./vendor//COPYING.txt",
            bsd_text,
            "BSD-3-Clause",
            "./vendor//COPYING.txt",
        ),
        ("a", "vendor/lib/y.c", None, "BSD-3-Clause", "./vendor//COPYING.txt"),
        ("a", "vendor2/y.c", "", "MIT", "LICENSE"),
        ("a", "vendor/z.c", GPL_HEADER, "GPL-2.0", "vendor/z.c"),
        (
            "a",
            "odd/LICENCE.md",
            "Ask me before you touch this.",
            UNRECOGNISED,
            "odd/LICENCE.md",
        ),
        (
            "a",
            "odd/license.py",
            "def check_license(key): ...",
            UNRECOGNISED,
            "odd/LICENCE.md",
        ),
        ("a", None, "A driving licence was found under the bed.", "MIT", "LICENSE"),
        (
            "b",
            "long.txt",
            f"{random_text(40_000, 1)}\n{notice}\n{random_text(50, 2)}",
            "CC-BY-NC-4.0",
            "long.txt",
        ),
        ("b", "src/x.py", "print()", None, None),
        ("b", "page", "All rights reserved.", PROPRIETARY, "page"),
        (None, "LICENSE-MIT", "SPDX-License-Identifier: MIT", "MIT", "LICENSE-MIT"),
        (None, "LICENSE-ISC", "SPDX-License-Identifier: ISC", "ISC", "LICENSE-ISC"),
        (None, "f", "", "ISC", "LICENSE-ISC"),
    ]
    rows = [(doc_id or None, *case) for doc_id, case in enumerate(cases)] * 2
    actual = scan_licenses(frame(spark, [row[:4] for row in rows], SCHEMA)).collect()
    origins = [
        "none" if not row[4] else "own" if row[2] == row[5] else "inherited"
        for row in rows
    ]
    assert Counter(
        (*row[:4], row.license_path, row.origin) for row in actual
    ) == Counter((*row[:3], *row[4:], origin) for row, origin in zip(rows, origins))
    similarity = {row.path: row.similarity for row in actual}
    assert similarity["long.txt"] == pytest.approx(max_cosine_similarity(notice))
    assert similarity["vendor/lib/y.c"] == pytest.approx(
        max_cosine_similarity(bsd_text)
    )


def test_detects_inline_license_notices(spark):
    # The copyright holders are fictional.
    cases = {
        "// Copyright (c) 2020 Jane Doe. Released under the MIT License.": "MIT",
        "# Copyright 2020 Acme Corp. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Copyright (c) 2021 Acme Inc. All rights reserved.": PROPRIETARY,
        "Copyright 2021 Acme Inc. All rights reserved. Released under the ISC License.": "ISC",
        "Home | About us | Shop | Contact | Licensed under CC BY-SA 4.0 | Imprint | Jobs | Press": "CC-BY-SA-4.0",
        f"{random_text(40, 1)}. Kindly licensed under\nCC BY-NC 4.0. {random_text(40, 2)}": "CC-BY-NC-4.0",
        f"{random_text(40, 1)} released under the GNU General Public License, version 2 {random_text(40, 2)}": "GPL-2.0",
        f"{random_text(40, 1)}. A driving licence was found under the bed. She went to MIT.": None,
    }
    rows = [(doc_id, "a", f"{doc_id}.txt", text) for doc_id, text in enumerate(cases)]
    actual = sorted(scan_licenses(frame(spark, rows, SCHEMA)).collect())
    assert [row.license for row in actual] == list(cases.values())
    assert all(row.origin == ("own" if row.license else "none") for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(frame(spark, [], SCHEMA)).count() == 0
