"""License scanner tests. All files, copyright holders and license assignments are fictional."""

import random
import textwrap

import numpy as np
import pytest

from pharmaloom.llm.license_scan import TemplateIndex, scan_licenses
from pharmaloom.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    standard_templates,
)
from pharmaloom.operators.frames import literal_table
from tests.llm.corpora import generate_text
from tests.support import assert_rows_equal

FILE_SCHEMA = "repository string, path string, text string"
COPYRIGHT_NOTICE = "Copyright (c) 2021 Example Ltd. All rights reserved.\n\n"
MIT = COPYRIGHT_NOTICE + LICENSE_TEXTS["MIT"][0]
GPL = "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nMore."


def make_file_with_header(text: str, comment_prefix: str) -> str:
    lines = (COPYRIGHT_NOTICE + textwrap.fill(" ".join(text.split()), 70)).splitlines()
    return "".join(f"{comment_prefix} {line}\n" for line in lines) + "\nimport this\n"


def test_template_index_matches_dense_cosine_similarity():
    index = TemplateIndex()
    templates = standard_templates()
    vectors = [index.vector(text) for _, text in templates]
    for text in (
        "Licensed under version 2 of the Apache thing",
        MIT[:400],
        "released under CC BY",
    ):
        query_vector = index.vector(text)
        terms = sorted(set(query_vector).union(*vectors))
        dense = np.array(
            [
                [vector.get(term, 0) for term in terms]
                for vector in (query_vector, *vectors)
            ]
        )
        norms = np.linalg.norm(dense, axis=1)
        cosines = dense[1:] @ dense[0] / (norms[1:] * norms[0])
        assert index.nearest(text) == (
            templates[cosines.argmax()][0],
            pytest.approx(cosines.max()),
        )
    assert all(index.nearest(text) == (name, 1.0) for name, text in templates)


def test_detects_headers_and_notices_at_any_position(spark):
    bsd_with_holder = LICENSE_TEXTS["BSD-3-Clause"][0].replace(
        "the copyright holder", "Example"
    )
    cases = [
        (make_file_with_header(LICENSE_TEXTS["Apache-2.0"][1], "#"), "Apache-2.0"),
        (make_file_with_header(LICENSE_TEXTS["BSD-2-Clause"][0], "//"), "BSD-2-Clause"),
        (make_file_with_header(bsd_with_holder, "--"), "BSD-3-Clause"),
        (make_file_with_header(LICENSE_TEXTS["GPL-3.0"][1], ";"), "GPL-3.0"),
        (make_file_with_header(LICENSE_TEXTS["LGPL-2.1"][1], "%"), "LGPL-2.1"),
        ("/* SPDX-License-Identifier: MPL-2.0 */\nint main;", "MPL-2.0"),
        (
            generate_text(1, 100_000)
            + "\nThis page is licensed under CC BY-NC-SA 4.0.",
            "CC-BY-NC-SA-4.0",
        ),
        (
            "All rights reserved.\nwords. Released under the MIT License. More words.",
            "MIT",
        ),
        (generate_text(2) + "\nAll rights reserved.", ALL_RIGHTS_RESERVED),
        ("She lost her driving license in the spring.", None),
        (None, None),
    ]
    files = [("repo", f"{i:02}.txt", text) for i, (text, _) in enumerate(cases)]
    rows = sorted(scan_licenses(literal_table(spark, files, FILE_SCHEMA)).collect())
    assert [row.license for row in rows] == [name for _, name in cases]


def test_files_inherit_nearest_ancestor_license(spark):
    cases = [
        ("a", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        ("a", "src/deep/er/x.py", "", "MIT", "inherited", "LICENSE"),
        ("a", "src/deep/er/x.py", "", "MIT", "inherited", "LICENSE"),
        ("a", "src/license.py", None, "MIT", "inherited", "LICENSE"),
        ("a", "lib/COPYING.txt", GPL, "GPL-2.0", "license_file", "lib/COPYING.txt"),
        (
            "a",
            "lib/LICENSE-OTHER",
            "ask us",
            "NOASSERTION",
            "license_file",
            "lib/LICENSE-OTHER",
        ),
        ("a", "./lib//sub/y.c", "", "GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("a", "library/y.c", "", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "lib/z.c",
            "// Licensed under the ISC License.",
            "ISC",
            "notice",
            "lib/z.c",
        ),
        ("a", "own/LICENSE.md", None, "NOASSERTION", "license_file", "own/LICENSE.md"),
        ("a", "own/x", "", "NOASSERTION", "inherited", "own/LICENSE.md"),
        ("a", None, "", None, "none", None),
        ("b", "lib/y.c", "", None, "none", None),
        (None, "/LICENCE", GPL, "GPL-2.0", "license_file", "/LICENCE"),
        (None, "", "", "GPL-2.0", "inherited", "/LICENCE"),
    ]
    files_df = literal_table(spark, [case[:3] for case in cases], FILE_SCHEMA)
    assert_rows_equal(
        scan_licenses(files_df).drop("similarity"),
        [case[:2] + case[3:] for case in cases],
    )


def test_inheritance_on_skewed_random_tree_matches_ancestor_traversal(spark, at_scale):
    rng = random.Random(12)
    folders = [tuple(rng.choices("abc", k=rng.randrange(6))) for _ in range(200)]
    folder_licenses = {
        folder: rng.choice(["MIT", "ISC"]) for folder in folders[:25] if folder
    }
    files = [
        ("r", "/".join([*parts, "LICENSE"]), LICENSE_TEXTS[name][0])
        for parts, name in folder_licenses.items()
    ]
    expected = [
        (path, name) for (_, path, _), name in zip(files, folder_licenses.values())
    ]
    for i, folder in enumerate(folders + [("a", "b")] * 150):
        ancestors = (folder[:depth] for depth in range(len(folder), -1, -1))
        files.append(("r", "/".join([*folder, f"{i}.txt"]), "text"))
        expected.append(
            (
                files[-1][1],
                next(
                    (
                        folder_licenses[parts]
                        for parts in ancestors
                        if parts in folder_licenses
                    ),
                    None,
                ),
            )
        )
    result = scan_licenses(literal_table(spark, files, FILE_SCHEMA))
    assert_rows_equal(result.select("path", "license"), expected)
