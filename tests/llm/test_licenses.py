"""Test license matching against a reference TF-IDF, and license inheritance in a synthetic directory tree."""

import math
import re
import textwrap
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from manchete.llm import jobs
from manchete.llm.license_templates import RIGHTS_RESERVED, STANDARD_TEXTS, TEMPLATES
from manchete.llm.licenses import TemplateMatcher, scan_licenses
from tests.llm.corpora import (
    make_df,
    sorted_tuples,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

FILES_SCHEMA = "doc_id long, path string, text string"
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": RIGHTS_RESERVED,
}


def match(
    texts: list[str], whole: bool = False, min_cosine: float = 0.7
) -> list[tuple]:
    matches = TemplateMatcher(TEMPLATES, min_cosine).match(
        pa.array(texts), pa.array([whole] * len(texts))
    )
    return list(zip(*(column.to_pylist() for column in matches.values())))


def test_cosine_similarity_matches_reference_tfidf():
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[^\W_]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    n_licenses = len({name for name, _ in TEMPLATES})
    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in TEMPLATES for term in count_terms(text)
        }
    )

    def vectorize(text: str) -> Counter:
        idf = {
            term: 1 + math.log((1 + n_licenses) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return Counter({term: weight / norm for term, weight in weights.items()})

    texts = [
        "Our code is released under the MIT License, MIT!",
        " ".join(STANDARD_TEXTS["ISC"].split()[9:] + ["ko"]),
    ]
    templates = [(name, vectorize(text)) for name, text in TEMPLATES]
    for query, actual in zip(
        map(vectorize, texts), match(texts, whole=True, min_cosine=0.1)
    ):
        cosine, name = max(
            (sum(query[term] * template[term] for term in query), name)
            for name, template in templates
        )
        assert actual == (name, pytest.approx(cosine))


# The copyright holders are fictional.
@pytest.mark.parametrize(
    ("header", "wanted"),
    [
        (
            "// Copyright 2020 Bako Ritum Lanpi Inc. Licensed under the MIT License.",
            "MIT",
        ),
        (
            "// Copyright 2020 Bako Ritum Lanpi Inc. All rights reserved.",
            RIGHTS_RESERVED,
        ),
        (
            "// Copyright (c) Bako Ritum. All rights reserved.\n// Licensed under the MIT License.",
            "MIT",
        ),
        ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "MIT"),
        (
            "# This source code is licensed under the MIT license found in the\n# LICENSE file in the root.",
            "MIT",
        ),
        (
            "# Use of this source code is governed by the ISC license\n# that can be found in the LICENSE file.",
            "ISC",
        ),
        (
            "# This source code is licensed under the Bako license found in the\n# LICENSE file in the root.",
            None,
        ),
        ("I lost my license. It was at MIT. All of it is in the file.", None),
    ],
)
def test_detects_notices_in_surrounding_text(header, wanted):
    [(actual, _)] = match([f"{header}\n{generate_text(1, 50)}"])
    assert actual == wanted


def test_identifies_standard_texts_in_mid_file_comments():
    def embed_as_comment(text: str) -> str:
        # The copyright holder is fictional.
        lines = [
            "Copyright (c) 2021 Bako Ritum Ltd.",
            "All rights reserved.",
            "",
            *textwrap.wrap(text, 70),
        ]
        return "\n".join(
            [
                generate_text(1, 3000),
                *(f" * {line}" for line in lines),
                generate_text(2, 50),
            ]
        )

    assert [
        name for name, _ in match(list(map(embed_as_comment, STANDARD_TEXTS.values())))
    ] == list(STANDARD_TEXTS)


def test_unknown_licenses_and_unrelated_text_do_not_match():
    texts = [
        "Licensed under the Bakori License.",
        "the",
        "You may need a license to use this road.",
        "",
        generate_text(1, 200),
    ]
    assert match(texts) == [(None, None)] * len(texts)


def test_license_file_matching_rejects_other_versions_and_incidental_mentions():
    mention = f"Bakori Public Terms\n{generate_text(1, 300)}\n\nGNU General Public License, version 3\n\n{generate_text(2, 300)}"
    texts = [
        "Mozilla Public License\nVersion 1.1",
        "Licensed under CC BY-SA 3.0",
        mention,
    ]
    assert match(texts, whole=True) == [(None, None)] * 3


def test_system_license_texts_are_identified_or_left_unmatched():
    expected = {
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-2.0",
        )
    }
    expected |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    expected |= {"BSD": "BSD-3-Clause", "Artistic": None, "MPL-1.1": None}
    files = [
        file
        for name in expected
        if (file := Path("/usr/share/common-licenses", name)).is_file()
    ]
    if not files:
        pytest.skip("the system has no common license texts")
    actual = match([file.read_text(encoding="utf-8") for file in files], whole=True)
    assert [name for name, _ in actual] == [expected[file.name] for file in files]


def test_detects_sample_notices_without_matching_unrelated_text(sample_dir):
    texts = [text for [text] in read_rows(sample_dir, "documents", "text")]
    expected = [
        next((NOTICES[line] for line in text.split("\n") if line in NOTICES), None)
        for text in texts
    ]
    actual = [name for name, _ in match(texts)]
    assert any(expected) and all(
        name == expected_name
        for name, expected_name in zip(actual, expected)
        if expected_name
    )
    assert all(
        re.search("(?i)licen|rights", text) for text, name in zip(texts, actual) if name
    )


def test_files_inherit_from_nearest_license_file(spark):
    code = generate_text(1, 40)
    mit = STANDARD_TEXTS["MIT"]
    gpl = STANDARD_TEXTS["GPL-3.0"]
    cases = [
        ("a/LICENSE", mit, "MIT", "license_file", "a/LICENSE"),
        ("a/x.py", code, "MIT", "inherited", "a/LICENSE"),
        ("a/x.py", code, "MIT", "inherited", "a/LICENSE"),
        ("/a//deep/er/x.py", None, "MIT", "inherited", "a/LICENSE"),
        ("a/license.py", "", "MIT", "inherited", "a/LICENSE"),
        (
            "a/own.py",
            f"{code}\n# SPDX-License-Identifier: Apache-2.0",
            "Apache-2.0",
            "header",
            "a/own.py",
        ),
        (
            "a/u.py",
            "# SPDX-License-Identifier: SSPL-1.0",
            "NOASSERTION",
            "header",
            "a/u.py",
        ),
        (
            "a/v.py",
            "# SPDX-License-Identifier: MIT AND GPL-3.0",
            "NOASSERTION",
            "header",
            "a/v.py",
        ),
        (
            "a/w.py",
            "# SPDX-License-Identifier: (MIT OR GPL-3.0)",
            "MIT",
            "header",
            "a/w.py",
        ),
        (
            "a/y.py",
            "# SPDX-License-Identifier: GPL-2.0-only",
            "GPL-2.0",
            "header",
            "a/y.py",
        ),
        (
            "a/z.py",
            f"# Licensed under the Bakori License.\n{code}",
            "NOASSERTION",
            "header",
            "a/z.py",
        ),
        ("a/lib/COPYING.txt", gpl, "GPL-3.0", "license_file", "a/lib/COPYING.txt"),
        ("a/lib/LICENSE", gpl, "GPL-3.0", "license_file", "a/lib/LICENSE"),
        (
            "a/lib/sub/y.c",
            generate_text(2, 30_000),
            "GPL-3.0",
            "inherited",
            "a/lib/COPYING.txt",
        ),
        ("a/library/y.c", code, "MIT", "inherited", "a/LICENSE"),
        ("a/odd/Licence.md", None, "NOASSERTION", "license_file", "a/odd/Licence.md"),
        ("a/odd/z.c", code, "NOASSERTION", "inherited", "a/odd/Licence.md"),
        ("b/z.c", code, None, None, None),
        ("", code, None, None, None),
        (None, code, None, None, None),
        (None, mit, "MIT", "header", None),
    ]
    files = make_df(
        spark, [(None, path, text) for path, text, *_ in cases], FILES_SCHEMA
    )
    actual = (
        scan_licenses(with_conflicting_columns(files, "license", "directory", "cosine"))
        .drop("doc_id", "cosine")
        .collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (path, *expected) for path, _, *expected in cases
    )


def test_root_license_is_inherited_and_empty_input_returns_no_rows(spark, tmp_path):
    files = make_df(
        spark,
        [
            (1, "LICENSE", STANDARD_TEXTS["ISC"]),
            (2, "x", ""),
            (3, "a/b/x", ""),
            (4, None, ""),
        ],
        FILES_SCHEMA,
    )
    files.write.parquet(f"{tmp_path}/files.parquet")
    actual = (
        jobs.find_licenses(spark, str(tmp_path)).select("doc_id", "license").collect()
    )
    assert sorted_tuples(actual) == [(1, "ISC"), (2, "ISC"), (3, "ISC"), (4, None)]
    assert scan_licenses(make_df(spark, [], FILES_SCHEMA)).isEmpty()
