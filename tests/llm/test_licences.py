"""Tests for licence scanning. All files and copyright holders are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from loadloom.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from loadloom.llm.licences import UNRECOGNISED, scan_licences
from tests.compare import to_sorted_tuples
from tests.llm.corpora import generate_text, table, with_conflicting_columns

FILES_SCHEMA = "doc_id long, path string, text string"


def scan_files(spark, files: dict, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files.items())]
    return scan_licences(table(spark, rows, FILES_SCHEMA), **options)


def make_licensed_source(licence: str) -> str:
    words = max(TEMPLATES[licence], key=len).split()
    lines = "".join(
        f" * {' '.join(words[i : i + 9])}\n" for i in range(0, len(words), 9)
    )
    return f"/* Copyright 2031 Nobody Ltd.\n * All rights reserved.\n *\n{lines} */\n\nint x;"


def test_detects_notices_and_headers_anywhere_in_text(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This page is licensed under CC BY 4.0": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "// SPDX-License-Identifier: GPL-2.0": "GPL-2.0",
        "DISTRIBUTED UNDER THE MIT LICENCE": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "You need a licence to drive, and permission to park here.": None,
        **{
            make_licensed_source(name): name
            for name in ("BSD-2-Clause", "BSD-3-Clause", "LGPL-2.1", "GPL-2.0")
        },
    }
    files = {
        f"f{n:02}": f"{generate_text(n, 20_000)}\n{text}\n{generate_text(0, 50)}"
        for n, text in enumerate(expected)
    }
    result_df = scan_files(spark, files)
    assert [
        licence for _, licence in to_sorted_tuples(result_df, "path", "licence")
    ] == list(expected.values())
    assert not re.search(
        "Python|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_detects_notices_within_long_line(spark):
    notices = [
        (name, " ".join(t.split())) for name, texts in TEMPLATES.items() for t in texts
    ]
    cases = [
        *((name, 40 + n, text, 60) for n, (name, text) in enumerate(notices)),
        *(
            ("MIT", n, "Released under the MIT License.", 80 - n)
            for n in (0, 1, 40, 41, 79, 80)
        ),
        (None, 40, "we met at the MIT campus", 40),
    ]
    files = {
        f"f{n:03}": f"{generate_text(n, words_before)} {text} {generate_text(n + 1, words_after)}"
        for n, (_, words_before, text, words_after) in enumerate(cases)
    }
    actual = to_sorted_tuples(scan_files(spark, files), "path", "licence")
    assert [licence for _, licence in actual] == [name for name, *_ in cases]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": ["license to copy and copy again"], "B": ["license to sell"]}
    text = "a license to copy copy copy"

    def count_terms(document: str) -> Counter:
        tokens = document.split()
        return Counter([*tokens, *map(" ".join, zip(tokens, tokens[1:]))])

    doc_freq = Counter(
        term for (template,) in templates.values() for term in count_terms(template)
    )

    def compute_tf_idf(document: str) -> dict:
        return {
            term: (
                (1 + math.log(count)) * (1 + math.log(2 / doc_freq[term]))
                if term in doc_freq
                else 1
            )
            for term, count in count_terms(document).items()
        }

    doc_vector = compute_tf_idf(text)
    template_vector = compute_tf_idf(templates["A"][0])
    cosine = sum(doc_vector[term] * template_vector.get(term, 0) for term in doc_vector)
    cosine /= math.hypot(*doc_vector.values()) * math.hypot(*template_vector.values())
    actual = scan_files(
        spark, {"f": text}, templates=templates, min_similarity=0.1
    ).first()
    assert (actual.licence, actual.similarity) == ("A", pytest.approx(cosine))


def match_licences_brute_force(
    files: dict, templates: dict, min_similarity: float
) -> list[tuple]:
    def count_terms(text: str) -> Counter:
        tokens = re.findall(r"[0-9]+(?:\.[0-9]+)?|[a-z]+", text.lower())
        return Counter([*tokens, *map(" ".join, zip(tokens, tokens[1:]))])

    doc_freq = Counter(
        t for texts in templates.values() for t in set().union(*map(count_terms, texts))
    )
    idf = {
        term: 1 + math.log(len(templates) / count) for term, count in doc_freq.items()
    }

    def to_unit_vector(text: str) -> dict:
        counts = count_terms(text).items()
        weights = {t: (1 + math.log(n)) * idf[t] if t in idf else 1 for t, n in counts}
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vectors = [
        (name, to_unit_vector(text))
        for name, texts in templates.items()
        for text in texts
    ]

    def find_best_match(vector: dict) -> tuple:
        cosines = [
            (round(sum(vector[t] * u.get(t, 0) for t in vector), 9), name)
            for name, u in template_vectors
        ]
        ranked = sorted(
            (name == ALL_RIGHTS_RESERVED, -c, name)
            for c, name in cosines
            if c >= min_similarity
        )
        return (ranked[0][2], pytest.approx(-ranked[0][1])) if ranked else (None, None)

    return [
        (path, *find_best_match(to_unit_vector(text))) for path, text in files.items()
    ]


@pytest.mark.parametrize("least", [0.3, 0.6])
def test_prefilter_retains_all_brute_force_matches(spark, least):
    templates = {**TEMPLATES, "House": ["Share it freely among friends"]}
    notices = [
        "Available under CC BY-NC-SA 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
        "Distributed under the GPL v3",
        "Share it freely among friends",
    ]
    template_tokens = [
        re.findall(r"[\w.]+", text) for texts in templates.values() for text in texts
    ]
    shingles = {
        " ".join(tokens[i : i + 3])
        for tokens in template_tokens
        for i in range(len(tokens))
    }
    texts = [*notices, *sorted(shingles)]
    files = {f"f{n:04}": text for n, text in enumerate(texts)}
    result_df = scan_files(spark, files, templates=templates, min_similarity=least)
    expected = match_licences_brute_force(files, templates, least)
    assert all(licence for _, licence, _ in expected[: len(notices)])
    assert to_sorted_tuples(result_df, "path", "licence", "similarity") == expected


def test_ignores_words_that_only_resemble_licence_acronyms(spark):
    files = {
        "a": "Komm mit.",
        "b": "MIT",
        "c": "under the mit license",
        "d/LICENSE": "mit",
    }
    actual = to_sorted_tuples(scan_files(spark, files), "path", "licence")
    assert actual == [("a", None), ("b", "MIT"), ("c", "MIT"), ("d/LICENSE", "MIT")]


def test_detects_licence_spanning_multiple_paragraphs(spark):
    clauses = max(TEMPLATES["BSD-3-Clause"], key=len).replace(". ", ".\n\n")
    text = f"{generate_text(1, 500)}\n\n{clauses}\n\n{generate_text(2, 500)}"
    assert scan_files(spark, {"f": text}).first().licence == "BSD-3-Clause"


def test_files_inherit_from_the_nearest_licence_file(spark, like_a_cluster):
    body = generate_text(1, 900)
    files = {
        "LICENSE": make_licensed_source("MIT"),
        "a.txt": "",
        "lib/COPYING.txt": f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{body}",
        "lib//deep/er/b.c": None,
        "lib/own.c": make_licensed_source("Apache-2.0"),
        "lib/vendor/LICENCE": "Ask us first.",
        "lib/vendor/c.c": "int c;",
        "library/license.py": "pass",
    }
    assert to_sorted_tuples(
        scan_files(spark, files), "path", "licence", "origin", "declared_in"
    ) == [
        ("LICENSE", "MIT", "licence_file", "LICENSE"),
        ("a.txt", "MIT", "inherited", "LICENSE"),
        ("lib//deep/er/b.c", "GPL-3.0", "inherited", "lib/COPYING.txt"),
        ("lib/COPYING.txt", "GPL-3.0", "licence_file", "lib/COPYING.txt"),
        ("lib/own.c", "Apache-2.0", "header", "lib/own.c"),
        ("lib/vendor/LICENCE", UNRECOGNISED, "licence_file", "lib/vendor/LICENCE"),
        ("lib/vendor/c.c", UNRECOGNISED, "inherited", "lib/vendor/LICENCE"),
        ("library/license.py", "MIT", "inherited", "LICENSE"),
    ]


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    notice = "Released under the ISC License"
    rows = [
        (None, None, None),
        (1, None, notice),
        (None, "LICENSE", notice),
        *[(2, "x", notice)] * 2,
    ]
    result_df = scan_licences(
        with_conflicting_columns(table(spark, rows, FILES_SCHEMA))
    )
    assert to_sorted_tuples(result_df, "doc_id", "path", "licence", "similarity") == [
        (None, None, None, None),
        (None, "LICENSE", "ISC", 1.0),
        (1, None, "ISC", 1.0),
        (2, "x", "ISC", 1.0),
    ]
    assert scan_files(spark, {}).collect() == []
