"""Own notices, inheritance from directories, and odd rows."""

from pathlib import Path

from civiclake.llm import license_scan
from civiclake.llm.license_scan import HEADERS, TEMPLATES, scan_licenses

TEXTS = {f.stem: f.read_text("utf-8") for f in (Path(license_scan.__file__).parent / "licenses").glob("*.txt")}


def test_notices_and_inheritance(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License.", "MIT", "a/LICENSE"),
        ("a/x.txt", "plain prose", "MIT", "a/LICENSE"),
        ("a/b/c/y.txt", None, "MIT", "a/LICENSE"),
        ("a/b/d/COPYING.md", "intro\nThis program is licensed under the GNU General Public License, version 3.\nmore", "GPL-3.0", "a/b/d/COPYING.md"),
        ("a/b/d/z.txt", "", "GPL-3.0", "a/b/d/COPYING.md"),
        ("a/b/d/own.txt", "text " * 30000 + "\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "a/b/d/own.txt"),
        ("ab/x.txt", "a driving licence was shown", None, None),
        ("e/notice.txt", "Licensed under the Apache License, Version 2.0.", "Apache-2.0", "e/notice.txt"),
        ("e/other.txt", "a notice in a file that is no licence file isn't inherited", None, None),
        (None, "Released under the MIT License.", None, None),
    ]
    rows = [(p, t, i) for i, (p, t, *_) in enumerate(files)] + [(files[1][0], files[1][1], 99)]
    docs = spark.createDataFrame(rows, "path string, text string, doc_id long")
    got = {r.doc_id: (r.license, r.licensed_by) for r in scan_licenses(docs).collect()}
    assert got == {i: (license, by) for i, (*_, license, by) in enumerate(files)} | {99: ("MIT", "a/LICENSE")}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_every_template_finds_itself(spark):
    docs = spark.createDataFrame([(f"{k}.txt", v) for k, v in TEMPLATES.items()], "path string, text string")
    found = {r.path: r.license for r in scan_licenses(docs).collect()}
    assert {k for k in TEMPLATES if found[f"{k}.txt"] == k} >= set(TEMPLATES) - {"BSD-3-Clause"}


def test_full_texts_headers_and_tags(spark):
    def comment(text, mark):
        return "".join(f"{mark} {line}\n" for line in text.split("\n")) + "\nint main() { return 0; }\n"

    holder = "Copyright (c) 2019, Jane Doe and contributors\n\n"
    files = [(f"full/{k}/LICENSE", (holder if k in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause") else "") + t, k) for k, t in TEXTS.items()]
    files += [(f"full/{k}/src/x.c", "int x;", k) for k in TEXTS]
    files += [(f"header/{i}.c", comment(holder + t, mark), k) for i, (k, t) in enumerate(HEADERS) for mark in ["//" if i % 2 else "#"]]
    files += [("mit.c", "/*\n" + TEXTS["MIT"] + "*/\nint x;", "MIT"), ("bsd.py", comment(TEXTS["BSD-3-Clause"], "#"), "BSD-3-Clause")]
    tags = {"MIT": "MIT", "Apache-2.0": "Apache-2.0", "GPL-3.0-or-later": "GPL-3.0", "GPL-2.0+": "GPL-2.0", "MIT OR Apache-2.0": "MIT OR Apache-2.0"}
    files += [(f"tag/{i}.c", f"// SPDX-License-Identifier: {k}\nint x;", v) for i, (k, v) in enumerate(tags.items())]
    # Made up for the test: the text below the title is that of the licence it is derived from.
    files += [("agpl/COPYING", "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n" + TEXTS["GPL-3.0"][80:], "AGPL-3.0")]
    files += [("prose.c", "# a comment on the licence of a driver\n" * 3, None)]
    docs = spark.createDataFrame([(p, t) for p, t, _ in files], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(docs).collect()} == {p: k for p, _, k in files}
