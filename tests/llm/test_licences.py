import textwrap

import pytest

from zonedispatch.llm.licence_texts import LICENCES
from zonedispatch.llm.licences import file_licences

FULL = dict(LICENCES)

FILES = [
    ("a/LICENSE", "Some project\n\nReleased under the MIT License.\n"),
    ("a/b/c/x.py", "code"),
    ("a/b/y.py", "# Licensed under the Apache License, Version 2.0.\ncode " * 2),
    ("a/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("a/d/e/f/z.py", None),
    ("a/d/own.py", "(c) 2020\nAll rights reserved."),
    ("ab/x.py", "the MIT School released a version under the general licence of work and many other words"),
    ("top.py", ""),
    (None, "All rights reserved."),
]


def test_own_notice_first_then_nearest_directory(spark):
    df = spark.createDataFrame([(*f, "x") for f in FILES], "path string, text string, licence string")
    got = {r.path: (r.licence, r.found_in) for r in file_licences(df.coalesce(1)).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/c/x.py": ("MIT", "a"),
        "a/b/y.py": ("Apache-2.0", "a/b/y.py"),
        "a/d/COPYING.txt": ("GPL-3.0-only", "a/d/COPYING.txt"),
        "a/d/e/f/z.py": ("GPL-3.0-only", "a/d"),
        "a/d/own.py": ("NOASSERTION", "a/d/own.py"),
        "ab/x.py": (None, None),
        "top.py": (None, None),
    }


def test_licence_file_at_the_root_covers_everything(spark):
    df = spark.createDataFrame([("LICENSE", "Licensed under CC BY-NC 4.0"), ("x/y/z.txt", "text")], "path string, text string")
    assert {r.licence for r in file_licences(df).collect()} == {"CC-BY-NC-4.0"}


def test_empty_table(spark):
    assert file_licences(spark.createDataFrame([], "path string, text string")).collect() == []


@pytest.mark.parametrize("licence", FULL)
def test_full_licence_files(spark, licence):
    """As files carry them: wrapped, with a title, a holder and the usual reservation of rights."""
    text = "\n\n".join(textwrap.fill(p, 72) for p in FULL[licence].strip().split("\n\n"))
    whole = f"Some Project License\n\nCopyright (c) 2020, Zebedee Quux\nAll rights reserved.\n\n{text}\n"
    header = "/*\n" + textwrap.indent(whole, " * ", lambda _: True) + " */\n\nint main() { return answer; }\n" * 40
    plain = [(f"other/{i}.txt", f"ordinary words of the text number {i} and of no licence") for i in range(300)]
    files = [("a/LICENSE", whole), ("a/src/x.c", "int x;"), ("b/y.c", header), ("c/LICENSE", "All rights reserved.\n"), *plain]
    got = {r.path: r.licence for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {p: l for p, l in got.items() if l} == {
        "a/LICENSE": licence, "a/src/x.c": licence, "b/y.c": licence, "c/LICENSE": "NOASSERTION",
    }


def test_wrapped_notices_and_headings(spark):
    files = [
        ("wrapped.py", "# A module.\n# Licensed under the Apache\n# License, Version 2.0\n# See the manual for more.\n"),
        ("gpl.txt", "      GNU GENERAL PUBLIC LICENSE\n        Version 3, 29 June 2007\n\n" + "Everyone may copy this document. " * 50),
        ("newlines.txt", "\n\n\n"),
        ("long.txt", "license " * 100_000),
        ("holder.txt", "Copyright 2020"),
    ]
    got = {r.path: r.licence for r in file_licences(spark.createDataFrame(files, "path string, text string").coalesce(1)).collect()}
    assert got == {"wrapped.py": "Apache-2.0", "gpl.txt": "GPL-3.0-only", "newlines.txt": None, "long.txt": None, "holder.txt": None}
