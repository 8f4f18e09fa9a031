import math
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

from conclave.llm import licenses
from conclave.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    standard_templates,
)
from conclave.runtime.workspace import create_small_dataframe
from tests.llm.samples import by_id, generate_words, with_conflicting_columns

# All projects and copyright holders are fictional.
CODE = "\nint main() { return 0; }\n"
LONG = " ".join(generate_words(0, 15_000))
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Widgets Ltd. All rights reserved.\n\n"
GPL_NOTICE = "This work is licensed under the GNU General Public License, version 3."
UNKNOWN = licenses.UNKNOWN_LICENSE

FILES = [
    (
        "a/LICENSE",
        f"MIT License\n\n{COPYRIGHT_NOTICE}{LICENSE_TEXTS['MIT']}",
        "MIT",
        "a/LICENSE",
    ),
    ("a/main.c", CODE, "MIT", "a/LICENSE"),
    ("./a//deep/er/empty.c", None, "MIT", "a/LICENSE"),
    ("a/license.py", "def check_license(): ...", "MIT", "a/LICENSE"),
    (
        "a/gpl.py",
        textwrap.indent(COPYRIGHT_NOTICE + LICENSE_TEXTS["GPL-2.0"], "# ", bool) + CODE,
        "GPL-2.0",
        "a/gpl.py",
    ),
    (
        "a/lgpl.c",
        textwrap.indent(LICENSE_TEXTS["LGPL-3.0"], "// ") + CODE,
        "LGPL-3.0",
        "a/lgpl.c",
    ),
    (
        "a/bsd.c",
        f"/* {COPYRIGHT_NOTICE}{LICENSE_TEXTS['BSD-3-Clause']} */{CODE}",
        "BSD-3-Clause",
        "a/bsd.c",
    ),
    (
        "a/tag.rs",
        "// SPDX-License-Identifier: Apache-2.0" + CODE,
        "Apache-2.0",
        "a/tag.rs",
    ),
    (
        "a/vendor/COPYING.txt",
        COPYRIGHT_NOTICE + LICENSE_TEXTS["BSD-2-Clause"],
        "BSD-2-Clause",
        "a/vendor/COPYING.txt",
    ),
    ("a/vendor/x/y.c", "", "BSD-2-Clause", "a/vendor/COPYING.txt"),
    ("a/vendored.c", CODE, "MIT", "a/LICENSE"),
    (
        "a/secret/LICENSE",
        "Ask our lawyers for permission.",
        UNKNOWN,
        "a/secret/LICENSE",
    ),
    ("a/secret/z.c", CODE, UNKNOWN, "a/secret/LICENSE"),
    ("ab/other.c", "She lost her driving licence under the bridge.", UNKNOWN, None),
    ("b/long.txt", f"{LONG}. {GPL_NOTICE} And {LONG}", "GPL-3.0", "b/long.txt"),
    (
        "b/photo.txt",
        "Some text.\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "b/photo.txt",
    ),
    ("b/page.txt", COPYRIGHT_NOTICE, ALL_RIGHTS_RESERVED, "b/page.txt"),
    (None, "Released under the MIT License.", "MIT", None),
    (None, CODE, UNKNOWN, None),
    (
        "g/COPYING-GPL-3.0-only.txt",
        LICENSE_TEXTS["GPL-3.0"],
        "GPL-3.0",
        "g/COPYING-GPL-3.0-only.txt",
    ),
    ("g/src/license_check.py", CODE, "GPL-3.0", "g/COPYING-GPL-3.0-only.txt"),
    ("g/src/x.c", CODE, "GPL-3.0", "g/COPYING-GPL-3.0-only.txt"),
    ("a/story.txt", "The steam was released under pressure.", "MIT", "a/LICENSE"),
]
SPDX_EXPRESSIONS = {
    "GPL-2.0 WITH Linux-syscall-note": "GPL-2.0",
    "MIT AND GPL-3.0": "GPL-3.0",
    "(Apache-2.0 OR (LGPL-2.1-or-later AND MIT))": "LGPL-2.1",
    "GPL-3.0+ see the file COPYING": "GPL-3.0",
    **dict.fromkeys(
        ["LGPL-2.0-or-later", "SSPL-1.0", "BUSL-1.1", "CC-BY-NC-3.0", "BSD-4-Clause"],
        UNKNOWN,
    ),
    "MIT AND SSPL-1.0": UNKNOWN,
}
HEADERS = {
    f"SPDX-License-Identifier: {expression}": name
    for expression, name in SPDX_EXPRESSIONS.items()
}
HEADERS |= dict.fromkeys(
    ["Licensed under the GPL", "Released under the EUPL", "License: Proprietary"],
    UNKNOWN,
)
FILES += [
    (f"a/{i}.c", f"/* {text} */{CODE}", name, f"a/{i}.c")
    for i, (text, name) in enumerate(HEADERS.items())
]


def files(rows):
    return with_conflicting_columns(
        create_small_dataframe("doc_id long, path string, text string", rows).coalesce(
            2
        )
    )


@pytest.fixture(scope="module")
def found():
    rows = [(doc_id, *row[:2]) for doc_id, row in enumerate(FILES)]
    return by_id(
        licenses.scan_licenses(
            files([*rows, rows[0], (None, "ab/LICENSE", GPL_NOTICE)])
        )
    )


def test_inline_notice_takes_precedence_over_nearest_license_file(found):
    assert [(found[i]["license"], found[i]["source_path"]) for i in sorted(found)] == [
        row[2:] for row in FILES
    ]
    assert [found[i]["origin"] for i in (0, 1, 13)] == ["notice", "inherited", "none"]
    assert found[1]["family"] == "permissive"


def test_results_match_brute_force_tfidf_scoring():
    def count_terms(text):
        words = re.findall(r"[a-z]+|\d+(?:\.\d+)?", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    templates = [(name, text) for name, _, text in standard_templates()]
    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in templates for term in count_terms(text)
        }
    )

    def compute_normalized_tfidf(text):
        idf = {
            term: math.log1p(len(dict(templates)) / max(doc_freq[term], 1))
            for term in count_terms(text)
        }
        vector = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    def add_noise(text):
        words = re.findall(r"[\w.]+", text.lower())
        return " ".join(
            rng.choice([word, "also", ""], p=[0.7, 0.1, 0.2]) for word in words
        )

    rng = np.random.default_rng(0)
    template_vectors = [
        (name, compute_normalized_tfidf(text)) for name, text in templates
    ]
    notices = [add_noise(text) for _, text in templates * 2]
    results = by_id(
        licenses.scan_licenses(
            files([(i, f"{i}.c", text) for i, text in enumerate(notices)])
        )
    )
    for i, text in enumerate(notices):
        notice_vector, cue_match = compute_normalized_tfidf(text), re.search(
            licenses.LICENSE_CUE_PATTERN, text
        )
        scores = [
            (
                sum(
                    weight * vector.get(term, 0)
                    for term, weight in notice_vector.items()
                ),
                name,
            )
            for name, vector in template_vectors
            if cue_match or 2 * len(vector.keys() & notice_vector.keys()) >= len(vector)
        ]
        best_score = max(
            [cosine for cosine, _ in scores if cosine >= 0.6], default=None
        )
        assert results[i]["cosine"] == pytest.approx(best_score)
        assert results[i]["license"] in (
            [name for cosine, name in scores if cosine == pytest.approx(best_score)]
            or [UNKNOWN]
        )
    assert (
        100
        < sum(row["license"] == UNKNOWN for row in results.values())
        < len(notices) - 100
    )


def test_root_license_file_is_inherited_with_custom_templates():
    templates = create_small_dataframe(
        "license string, family string, text string",
        [("House", None, "Use it in our house only")],
    )
    rows = [
        (1, "LICENSE.md", "Use it in our house only."),
        (2, "x.c", CODE),
        (3, "/src/y.c", CODE),
    ]
    assert [
        row.license for row in licenses.scan_licenses(files(rows), templates).collect()
    ] == ["House"] * 3


def test_detects_every_template_in_non_license_files():
    templates = list(standard_templates())
    rows = [
        (i, f"src/{i}.c", f"/* {text} */\n{CODE}")
        for i, (_, _, text) in enumerate(templates)
    ]
    long_file_row = (-2, "notes.txt", f"{LONG}\nReleased under the GPLv3\n{LONG}")
    results = by_id(
        licenses.scan_licenses(
            files([*rows, long_file_row, (-1, "LICENSE", LICENSE_TEXTS["MIT"])])
        )
    )
    expected = {i: (name, "notice", 1) for i, (name, _, _) in enumerate(templates)} | {
        -2: ("GPL-3.0", "notice", 1)
    }
    assert {
        i: (results[i]["license"], results[i]["origin"], results[i]["cosine"])
        for i in expected
    } == expected


def test_detects_custom_template_in_source_files_with_any_one_word_missing():
    words = "Use it in our own house only and nowhere else".split()
    templates = create_small_dataframe(
        "license string, family string, text string", [("House", None, " ".join(words))]
    )
    rows = [
        (i, f"{i}.c", " ".join(words[:i] + words[i + 1 :]) + CODE)
        for i in range(len(words) + 1)
    ]
    assert [
        row.license for row in licenses.scan_licenses(files(rows), templates).collect()
    ] == ["House"] * len(rows)


def test_partial_license_name_matches_only_in_licensing_context():
    rows = [
        (0, "a.txt", "Ohne Zucker? Mit."),
        (1, "needs.txt", "curl\nzlib\n"),
        (2, "b.txt", "Apache License"),
    ]
    results = by_id(licenses.scan_licenses(files([*rows, (3, "c/LICENSE", "MIT")])))
    assert [results[i]["license"] for i in range(4)] == [
        UNKNOWN,
        UNKNOWN,
        "Apache-2.0",
        "MIT",
    ]


def test_empty_table():
    assert licenses.scan_licenses(files([])).count() == 0
