"""Licences by their own texts and headers, quality limits that differ between groups, and ordinary words near secrets."""

import random

import pytest
from pyspark.sql import functions as F

from mallflow.llm.licenses import GNU_ENDS, GNU_HEADER, GNU_WARRANTY, licence_texts, scan_licenses
from mallflow.llm.quality_rules import apply_quality_rules
from mallflow.llm.secret_scan import find_secrets


def licences(spark, files):
    return {r["path"]: (r["licence"], r["origin"]) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}


def test_every_licence_text_is_told_from_its_other_versions(spark):
    files = []
    for licence, text in licence_texts():
        words = f"Copyright 2019 by people made up for the test. {text}".split()
        files.append((f"{licence}/terms.txt", "\n".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9))))
        files.append((f"{licence}/below/code.py", "x = 1"))
    want = {path: (path.split("/")[0], "text" if path.endswith("txt") else "directory") for path, _ in files}
    assert licences(spark, files) == want


@pytest.mark.parametrize("version", ["1", "2", "3"])
def test_wrapped_headers_keep_their_version(spark, version):
    words = (GNU_HEADER + GNU_WARRANTY + GNU_ENDS[0]).format(name="GNU General Public License", version=version).split()
    header = "\n".join(" * " + " ".join(words[i : i + 11]) for i in range(0, len(words), 11))
    files = [("a.c", f"/*\n * A program made up for the test.\n *\n{header}\n */\n\nint main() {{}}"), ("b.c", f"// SPDX-License-Identifier: GPL-{version}.0-or-later\n\nint x;"), ("c.c", "int y;")]
    assert licences(spark, files) == {"a.c": (f"GPL-{version}.0", "notice"), "b.c": (f"GPL-{version}.0", "notice"), "c.c": (None, None)}


def test_notices_stay_with_their_own_text(spark):
    files = [("d/note", "Released under the MIT License."), ("d/other", "some text"), ("same", "Released under the MIT License."), ("same", "Nothing here has a known licence"), (None, None)]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string")).select("path", "licence").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [("d/note", "MIT"), ("d/other", None), ("same", "MIT"), ("same", None), (None, None)]))


def test_limits_follow_from_each_group(spark):
    # Made-up texts: one source is prose, the other is code with many symbols.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    text = lambda symbols: " ".join(word() + "$" * ((symbols + i) // 60) for i in range(60))
    rows = [(i, text(rng.randrange(2)), "en", "prose") for i in range(300)] + [(300 + i, text(rng.randrange(20, 30)), "en", "code") for i in range(300)]
    rows += [(1000, text(25), "en", "prose"), (1001, text(25), "en", "code"), (1002, text(90), "en", "code"), (1003, "too short", "en", "code"), (1004, None, None, None)]
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"]: r["kept"] for r in found.collect()}
    assert [kept[i] for i in range(1000, 1005)] == [False, True, False, False, False]
    assert sum(kept[i] for i in range(600)) == 600


def test_ordinary_strings_near_sensitive_words_are_no_secrets(spark):
    # Names, hosts and numbers made up for the test.
    usual = ["Wolverhampton", "authorization", "internationalisation", "mail.example.com", "192.168.100.201", "+44-20-7946-0958", "4111-1111-1111-1111", "administrator", "ConfigurationManager"]
    rows = [(i, f"the secret token for the machine that we use is {x} and it works well") for i, x in enumerate(usual)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where(F.size("findings") > 0).count() == 0
