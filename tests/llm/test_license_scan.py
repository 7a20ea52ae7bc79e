"""Licences of files by notice and by directory (files made up for the test)."""

from __future__ import annotations

from pathlib import Path

from estatelens.llm import license_scan
from estatelens.llm.license_scan import TEMPLATES, file_licenses

FILES = [
    ("a/LICENSE", TEMPLATES["MIT"] + " Some more words of the file follow here."),
    ("a/x.txt", "Nothing about rights."),
    ("a/b/c/y.txt", None),
    ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."),
    ("a/b/z.txt", "First line.\nThis work is licensed under the GNU General Public License, version 3.\nLast line."),
    ("a/bc/q.txt", ""),
    ("top.txt", "licence unknown, a poem on licences and other things of no legal kind"),
    (None, "All rights reserved."),
    ("notes/1", "All rights reserved."),
    ("notes/2", "A text beside a file that is hardly more than a notice."),
]


def test_notice_then_nearest_directory(spark):
    files = spark.createDataFrame([(p, t, "x") for p, t in FILES], "path string, text string, license string").repartition(3)
    got = {r["path"]: (r["license"], r["found_in"]) for r in file_licenses(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/x.txt": ("MIT", "a"),
        "a/b/c/y.txt": ("Apache-2.0", "a/b"),
        "a/b/LICENSE": ("Apache-2.0", "a/b/LICENSE"),
        "a/b/z.txt": ("GPL-3.0", "a/b/z.txt"),
        "a/bc/q.txt": ("MIT", "a"),
        "top.txt": (None, None),
        None: ("Proprietary", None),
        "notes/1": ("Proprietary", "notes/1"),
        "notes/2": (None, None),
    }
    assert file_licenses(files.limit(0)).count() == 0


GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
"""


def test_full_texts_and_usual_headers(spark):
    full = {p.stem: p.read_text() for p in (Path(license_scan.__file__).parent / "licenses").glob("*.txt")}
    assert len(full) > 15
    files = [(f"{name}/LICENSE", "Copyright (c) 2020 Jane Doe\n\n" + text.replace("\n", "\r\n"), name) for name, text in full.items()]
    files += [(f"{name}/src/a.py", "print(1)", name) for name in full]
    # However much comes before the text, it is read whole.
    files += [(f"late/{name}/LICENSE", ("-" * 79 + "\n") * 40 + text, name) for name, text in full.items()]
    prose = "A paragraph that tells of other things goes on for a good while. " * 5
    files += [
        ("x/gpl.py", GPL_HEADER + "import os", "GPL-3.0"),
        ("x/gpl2.py", GPL_HEADER.replace("version 3", "version 2"), "GPL-2.0"),
        ("x/agpl.py", GPL_HEADER.replace("GNU General", "GNU Affero General"), "AGPL-3.0"),
        ("x/tag.c", "// SPDX-License-Identifier: Apache-2.0\nint a;", "Apache-2.0"),
        ("x/tag2.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
        ("x/mit.txt", "Copyright (c) 2020 Jane Doe. Released under the MIT License.", "MIT"),
        ("x/end.txt", prose + "Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("x/bsd.c", "Copyright 2020 Jane Doe. All rights reserved.\nUse of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file.", "BSD-3-Clause"),
        ("x/other.txt", "Released under the Invented License.", None),
        ("y/LICENSE", prose * 20, None),
    ]
    got = {r["path"]: r["license"] for r in file_licenses(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()}
    assert got == {path: name for path, _, name in files}
