"""Test licence matching against a TF-IDF reference, and inheritance on a synthetic file tree."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from headwire.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from headwire.llm.licences import scan_licences
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

FILE_SCHEMA = "doc_id BIGINT, path STRING, text STRING"

APACHE_TITLE = "Apache License\nVersion 2.0, January 2004"
SPDX_HEADER = "// SPDX-License-Identifier: BSD-3-Clause\nfn g() {}"
GPL_HEADER = """/*
 * Copyright 2001 Somebody. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() {}"""


def reference_cosine_match(notice: str) -> tuple[float, str]:
    def count_terms(text):
        words = re.findall(r"\d+(?:\.\d+)+|[^\W_]+", text.lower())
        return Counter(words + [" ".join(pair) for pair in pairwise(words)])

    licence_terms = {
        (licence, term)
        for licence, template in TEMPLATES
        for term in count_terms(template)
    }
    doc_freq = Counter(term for _, term in licence_terms)
    n_licences = len(dict(TEMPLATES))

    def vectorize(text):
        weights = {
            term: (1 + math.log(term_freq))
            * (1 + math.log((1 + n_licences) / (1 + doc_freq[term])))
            for term, term_freq in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    notice_vector = vectorize(notice)
    return max(
        (
            sum(
                weight * notice_vector.get(term, 0)
                for term, weight in vectorize(template).items()
            ),
            licence,
        )
        for licence, template in TEMPLATES
    )


def test_cosine_similarities_match_reference(spark):
    notices = [
        "The code and the data are licensed under the MIT licence",
        "licensed under CC BY-SA 4.0, see the license",
        "use is subject to the apache license 2.0",
    ]
    files_df = make_df(
        spark, FILE_SCHEMA, [(doc_id, "f", text) for doc_id, text in enumerate(notices)]
    )
    result_df = scan_licences(files_df, min_cosine=0)
    for doc_id, cosine, licence in collect_sorted_rows(
        result_df, "doc_id", "cosine", "licence"
    ):
        assert (pytest.approx(cosine), licence) == reference_cosine_match(
            notices[doc_id]
        )


def test_files_declare_or_inherit_their_licences(spark, any_size):
    text_with_late_notice = f"{generate_text(1, 200_000)}\nLicensed under CC BY-NC 4.0.\n{generate_text(2, 50)}"
    cases = [
        ("LICENSE", "MIT License\n\nCopyright 2020 Somebody", "MIT", "LICENSE"),
        ("a.py", "print('She lost her driving licence.')", "MIT", "LICENSE"),
        ("a.py", "print('She lost her driving licence.')", "MIT", "LICENSE"),
        ("src/deep/b.py", None, "MIT", "LICENSE"),
        ("src/c.c", GPL_HEADER, "GPL-2.0", "src/c.c"),
        ("src/d.txt", text_with_late_notice, "CC-BY-NC-4.0", "src/d.txt"),
        (
            "src/e.txt",
            "(c) Somebody. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "src/e.txt",
        ),
        ("lib/copying.md", APACHE_TITLE, "Apache-2.0", "lib/copying.md"),
        ("lib/x/y/f.py", "", "Apache-2.0", "lib/copying.md"),
        ("lib/g.rs", SPDX_HEADER, "BSD-3-Clause", "lib/g.rs"),
        ("library/h.py", f"licence {'1.' * 100_000}", "MIT", "LICENSE"),
        ("own/LICENSE", "Ask us first.", "NOASSERTION", "own/LICENSE"),
        ("own/i.py", "", "NOASSERTION", "own/LICENSE"),
        (None, "nothing", None, None),
    ]
    files_df = make_df(
        spark, FILE_SCHEMA, [(None, path, text) for path, text, _, _ in cases]
    )
    result_df = scan_licences(with_conflicting_columns(files_df))
    assert Counter(
        collect_sorted_rows(result_df, "path", "licence", "declared_in", "origin")
    ) == Counter(
        (
            path,
            licence,
            source,
            "none" if not source else "own" if source == path else "inherited",
        )
        for path, _, licence, source in cases
    )


def test_bundled_licences_do_not_override_primary_licence(spark):
    bundled_notices = "Licensed under the MIT License.\n\nReleased under the Mozilla Public License 1.1"
    text = (
        f"All rights reserved.\n\n{APACHE_TITLE}\n\nBundled works:\n\n{bundled_notices}"
    )
    files_df = make_df(
        spark, FILE_SCHEMA, [(0, "p/LICENSE", text), (1, "p/a.py", ""), (2, "b.py", "")]
    )
    assert collect_sorted_rows(
        scan_licences(files_df), "doc_id", "licence", "other_licences"
    ) == [
        (0, "Apache-2.0", ["MIT", "MPL-1.1"]),
        (1, "Apache-2.0", ["MIT", "MPL-1.1"]),
        (2, None, []),
    ]


def test_distinguishes_similar_licences(spark):
    clauses = re.split(r"(?<=[.:]) ", dict(TEMPLATES)["BSD-3-Clause"])
    texts = {
        "BSD-2-Clause": "\n\n  * ".join(clauses[:-1]),
        "BSD-3-Clause": "\n\n  * ".join(clauses),
        "GPL-1.0": "GNU GENERAL PUBLIC LICENSE\n  Version 1, February 1989",
        "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999",
    }
    result_df = scan_licences(
        make_df(spark, FILE_SCHEMA, [(None, *item) for item in texts.items()])
    )
    assert collect_sorted_rows(result_df, "path", "licence") == [
        (name, name) for name in texts
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(make_df(spark, FILE_SCHEMA, [])).count() == 0
