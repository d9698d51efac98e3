"""Finding out under which licence each file of a tree may be used.

Whole licence files, header blocks and single lines are compared as sparse TF-IDF vectors with the texts, headers
and one-line notices of known licences, one for each version. A file without a notice takes on the licence of the nearest
directory above it that has a licence file. Everything here is DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

import math
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mallflow.session import work_dir
from mallflow.sources.tables import write_parquet

# Usual headers and one-line notices of common licences, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MIT", "Released under the MIT License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, the Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0, the Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights under CC0 1.0 Universal."),
]
# The GNU licences: identifier without its version, name, versions.
GNU = [("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")), ("LGPL", "GNU Library General Public License", ("2.0",)), ("AGPL", "GNU Affero General Public License", ("3.0",))]
GNU_HEADER = "This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
GNU_WARRANTY = " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the {name} along with this program; if not, "
GNU_ENDS = ("see http://www.gnu.org/licenses/.", "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")
# Licences that share nearly all of their text with another: which one, and what to replace in it.
VARIANTS = {
    "AGPL-3.0": ("GPL-3.0", "GNU General Public License", "GNU Affero General Public License"),
    "CC-BY-4.0": ("CC-BY-SA-4.0", "-ShareAlike", ""),
    "CC-BY-NC-4.0": ("CC-BY-SA-4.0", "ShareAlike", "NonCommercial"),
}

# A notice has one of these words.
NOTICE = r"(?i)licen[sc]e|copyright|permission is|redistribution|CC0|free software|copying"
# Licence texts have at least one of these words in LEGAL_SHARE words; others are not compared as a whole.
LEGAL = r"(?i)licen[sc]|copyright|permi[ts]|warrant|distribut"
LEGAL_SHARE = 60
LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying)([.-]|$)"

# Tasks that share the files of one directory.
PARTS = 32


def licence_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of each licence known in full."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in package_files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    for licence, (base, old, new) in VARIANTS.items():
        texts[licence] = texts[base].replace(old, new).replace(old.upper(), new.upper())
    return sorted(texts.items())


def notice_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of headers, one-line notices and identifier tags."""
    out = list(NOTICES)
    for short, name, versions in GNU:
        for version in versions:
            licence, spoken = f"{short}-{version}", version.removesuffix(".0")
            header = GNU_HEADER.format(name=name, version=spoken)
            out += [(licence, header), (licence, f"This work is licensed under the {name}, version {spoken}.")]
            out += [(licence, header + GNU_WARRANTY.format(name=name) + end) for end in GNU_ENDS]
            out += [(licence, f"SPDX-License-Identifier: {licence}-{which}") for which in ("only", "or-later")]
    return out + [(licence, f"SPDX-License-Identifier: {licence}") for licence, _ in licence_texts()]


def _terms(text: str) -> Column:
    """Words and numbers of a notice, with marks such as "by-nc" and "2.0" whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))


def _template_vectors(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """``(template, licence, term, idf, weight)``: unit vectors; terms that many templates share count for little."""
    templates = spark.createDataFrame([(i, *x) for i, x in enumerate(known)], "template int, licence string, text string")
    terms = templates.select("template", "licence", F.explode(_terms("text")).alias("term")).groupBy("template", "licence", "term").agg(F.count("*").alias("n"))
    idf = F.log((1 + len(known)) / F.count("*").over(Window.partitionBy("term"))).alias("idf")
    terms = terms.select("*", idf).withColumn("weight", (1 + F.log("n")) * F.col("idf"))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    return terms.withColumn("weight", F.col("weight") / length).drop("n")


def match_notices(notices: DataFrame, similarity: float, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """The best licence for each distinct ``notice``: ``(notice, licence, score)``, from ``similarity`` up.

    ``known`` lists ``(licence, text)`` to compare with: headers and one-line notices, unless given. The score is the
    cosine of TF-IDF vectors; a term that no template has counts as the rarest. Of licences that are equally close,
    the first by name is taken.
    """
    known = known or notice_texts()
    vectors = _template_vectors(notices.sparkSession, known)
    rarest = F.lit(math.log(1 + len(known)))
    notices = notices.withColumn("notice_id", F.sha2("notice", 256))
    terms = notices.select("notice_id", F.explode(_terms("notice")).alias("term")).groupBy("notice_id", "term").agg((1 + F.log(F.count("*"))).alias("tf"))
    # Both lists are as long as the templates, whatever the corpus.
    weighted = terms.join(F.broadcast(vectors.select("term", "idf").distinct()), "term", "left")
    lengths = weighted.groupBy("notice_id").agg(F.sqrt(F.sum((F.col("tf") * F.coalesce("idf", rarest)) ** 2)).alias("length"))
    products = terms.join(F.broadcast(vectors), "term").groupBy("notice_id", "template", "licence").agg(F.sum(F.col("tf") * F.col("idf") * F.col("weight")).alias("product"))
    scored = products.join(lengths, "notice_id").withColumn("score", F.round(F.col("product") / F.col("length"), 6)).where(F.col("score") >= similarity)
    best = scored.groupBy("notice_id").agg(F.min(F.struct((-F.col("score")).alias("order"), "licence", "score")).alias("best"))
    return notices.join(best, "notice_id").select("notice", "best.licence", "best.score")


def scan_licenses(files: DataFrame, similarity: float = 0.6) -> DataFrame:
    """Find the licence of each of ``files(path, text, ...)``.

    Returns ``(path, licence, origin, score)`` for every row. ``origin`` is ``text`` if the whole text is that of a
    licence. Else it is ``notice`` if a header (lines up to an empty one) or a single line is close enough to a
    licence's notice; the closest counts. Else it is ``directory`` if a directory above the file has a licence file,
    and the nearest such directory gives the licence. Else all three are null, as for null paths without a notice. A licence file is
    one that holds the text of a licence, or a notice if it is called LICENSE, LICENCE, UNLICENSE or COPYING. If a
    directory has several, whole texts count before notices, then the closest match, then the first path. Rows that repeat a
    path each have the notices of their own text.
    """
    folder = work_dir(files.sparkSession, "licences")
    text_id = F.xxhash64("text").alias("text_id")
    noticed = files.where(F.col("text").rlike(NOTICE))
    legal = F.regexp_count("text", F.lit(LEGAL)) * LEGAL_SHARE >= F.size(F.split("text", r"\s+"))
    blocks = F.array_union(F.split("text", r"\n\s*\n"), F.split("text", "\n"))
    part = lambda origin, notice: F.struct(F.lit(origin).alias("origin"), notice.alias("notice"))
    whole = F.when(legal, F.array(part("text", F.col("text")))).otherwise(F.array())
    parts = F.transform(F.filter(blocks, lambda block: block.rlike(NOTICE)), lambda block: part("notice", block))
    noticed = write_parquet(noticed.select("path", text_id, F.inline(F.concat(whole, parts))), f"{folder}/notices")
    of = lambda origin: noticed.where(F.col("origin") == origin).select("notice").distinct()
    matched = match_notices(of("text"), similarity, licence_texts()).withColumn("origin", F.lit("text"))
    matched = write_parquet(matched.unionByName(match_notices(of("notice"), similarity).withColumn("origin", F.lit("notice"))), f"{folder}/matched")
    own = noticed.join(matched, ["origin", "notice"])
    # Whole texts come before notices.
    rank = (F.col("origin") == "notice").alias("rank")

    name = F.regexp_extract("path", "[^/]*$", 0)
    above = F.regexp_replace("path", "/?[^/]*$", "")
    giving = own.where(name.rlike(LICENCE_FILE) | (F.col("origin") == "text")).where("path IS NOT NULL")
    directories = giving.groupBy(above.alias("directory")).agg(F.min(F.struct(rank, (-F.col("score")).alias("order"), "path", "licence", "score")).alias("given"))
    directories = write_parquet(directories.select("directory", "given.licence", "given.score"), f"{folder}/directories")

    # Each directory looks at itself and at all directories above it; the longest path is the nearest.
    parts = F.split("below", "/")
    levels = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    below = files.where("path IS NOT NULL").select(above.alias("below")).distinct()
    nearest = below.select("below", F.explode(F.array_distinct(levels)).alias("directory")).join(directories, "directory")
    nearest = nearest.groupBy("below").agg(F.max(F.struct(F.length("directory").alias("depth"), "licence", "score")).alias("given"))

    # A directory may hold a large part of all files, so its files are dealt over several tasks.
    share = F.pmod(F.xxhash64("path"), F.lit(PARTS)).alias("part")
    nearest = nearest.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))

    closest = own.groupBy("path", "text_id").agg(F.min(F.struct(rank, (-F.col("score")).alias("order"), "licence", "score", "origin")).alias("own"))
    out = files.select("path", text_id, above.alias("below"), share).alias("f")
    out = out.join(closest.alias("o"), F.expr("f.path <=> o.path AND f.text_id = o.text_id"), "left").select("f.path", "below", "part", "own").join(nearest, ["below", "part"], "left")
    origin = F.coalesce("own.origin", F.when(F.col("given").isNotNull(), "directory"))
    return out.select("path", F.coalesce("own.licence", "given.licence").alias("licence"), origin.alias("origin"), F.coalesce("own.score", "given.score").alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every text of the table ``documents``, with a directory for each source and language in it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), F.coalesce("lang", F.lit("unknown")), "doc_id")
    found = scan_licenses(docs.select(path.alias("path"), "text"))
    return found.select(F.regexp_extract("path", "[^/]*$", 0).cast("long").alias("doc_id"), "path", "licence", "origin", "score")
