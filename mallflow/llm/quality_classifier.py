"""Judging document quality from the text and from the site that it comes from.

A classifier reads each text. A site, and each section of it, then gets the average quality of its documents,
pulled towards the average of the level above: the fewer documents it has, the more. A document's
probability combines its own evidence with what is known of its section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallflow.llm.linear import fit_logistic, logistic
from mallflow.llm.words import text_blocks, word_hashes
from mallflow.session import work_dir
from mallflow.sources.tables import write_parquet

# Texts are measured in slices of so many rows, so that memory doesn't grow with the batch.
SLICE = 500
FEATURES = ["words", "word_length", "distinct_words", "repeated_runs", "capitals", "digits", "symbols", "marks", "pipes", "short_lines"]


def text_features(column: pa.Array) -> np.ndarray:
    """Figures on the shape of each text, in the order of ``FEATURES``; shares are between 0 and 1."""
    out = np.zeros((len(column), len(FEATURES)))
    kind = np.zeros((256, 5), bool)
    kind[65:91, 0] = kind[48:58, 1] = kind[33, 3] = kind[124, 4] = True
    kind[[ord(c) for c in "#*$%&<>^~=_{}[]\\"], 2] = True
    for first, words, places in word_hashes(column):
        for i, (a, b) in enumerate(zip(places[:-1], places[1:])):
            own = words[a:b]
            if len(own):
                runs = own[:-1] == own[1:]
                out[first + i, [0, 2, 3]] = np.log1p(len(own)), len(np.unique(own)) / len(own) ** 0.9, runs.mean() if len(runs) else 0
    for first, data, offsets in text_blocks(column):
        counts = np.vstack([np.zeros((1, 5), np.int64), np.cumsum(kind[data], axis=0)])
        lines = np.concatenate([[0], np.cumsum(data == 10)])
        size = np.maximum(np.diff(offsets), 1)
        rows = slice(first, first + len(size))
        out[rows, 4:9] = np.diff(counts[offsets], axis=0) / size[:, None]
        out[rows, 9] = np.minimum(np.diff(lines[offsets]) * 20 / size, 1)
        out[rows, 1] = np.log(size / np.expm1(out[rows, 0]).clip(1))
    return out


def _expand(x: np.ndarray) -> np.ndarray:
    """Shares also on a scale that tells none from few."""
    return np.hstack([x, np.sqrt(x[:, 3:]), np.minimum(x[:, 3:] * 50, 1)])


def text_quality(docs: DataFrame, labelled: DataFrame, most: int = 20_000) -> DataFrame:
    """``docs`` with a column ``evidence``: the probability that the text is good, from the text alone.

    ``labelled(doc_id, quality)`` names texts of ``docs`` that are good (1) or not (0). At most ``most`` of them,
    chosen by a hash of their ids, are learned from. Without labels of both kinds the evidence is 0.5.
    """
    picked = labelled.where("quality IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("quality"))
    picked = picked.dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(text_features(batch.column(0)).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], ["row", "quality"])

    rows = sample.mapInArrow(measure, "row array<double>, quality double").collect()  # at most ``most`` short rows
    target = np.array([r["quality"] for r in rows])
    centre, scale, weights = 0.0, 1.0, None
    if len(set(target)) == 2:
        seen = _expand(np.array([r["row"] for r in rows]))
        centre, scale = seen.mean(axis=0), seen.std(axis=0) + 1e-6
        weights = fit_logistic((seen - centre) / scale, target)

    text = docs.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE):
                part = batch.slice(begin, SLICE)
                evidence = np.full(part.num_rows, 0.5)
                if weights is not None:
                    found = (_expand(text_features(part.column(text))) - centre) / scale
                    evidence = logistic(found @ weights[:-1] + weights[-1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(evidence)], [*part.schema.names, "evidence"])

    return docs.mapInArrow(judge, T.StructType([*docs.schema.fields, T.StructField("evidence", T.DoubleType())]))


def _shrunk(groups: DataFrame, above: str, name: str) -> DataFrame:
    """Average quality of each group (columns ``total`` and ``n``), pulled towards the column ``above``.

    The level above counts as so many documents as make the groups' spread beyond chance: if groups differ
    no more than their sizes explain, it outweighs all but the largest.
    """
    chance = F.col(above) * (1 - F.col(above))
    apart = F.col("n") * (F.col("total") / F.col("n") - F.col(above)) ** 2
    row = groups.agg(F.sum(apart - chance).alias("beyond"), F.sum("n").alias("n"), F.avg(chance).alias("chance")).first()
    prior = min(max((row["chance"] or 0) * (row["n"] or 0) / max(row["beyond"] or 0, 1e-6), 1.0), 1e4)
    return groups.withColumn(name, (F.col("total") + prior * F.col(above)) / (F.col("n") + prior))


def _logit(p: str) -> Column:
    p = F.least(F.greatest(F.col(p), F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def classify_quality(docs: DataFrame, labelled: DataFrame, site: Column, section: Column, keep_from: float = 0.5) -> DataFrame:
    """Judge ``docs(doc_id, text, ...)``; all rows and columns come back with ``quality`` and ``kept``.

    ``quality`` is the probability that the document is good: its text's own evidence (see ``text_quality``),
    moved by how much better or worse its site's section is than the whole corpus. ``site`` and ``section``
    are columns of ``docs`` or made from them; null is a site or section of its own. ``kept`` says whether
    ``quality`` reaches ``keep_from``. Null and empty texts are judged as texts without words. Columns named
    ``evidence``, ``quality`` or ``kept`` are replaced.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "quality")
    named = docs.drop("evidence", "quality", "kept").withColumn("_site", F.coalesce(site.cast("string"), F.lit("")))
    named = named.withColumn("_section", F.coalesce(section.cast("string"), F.lit("")))
    judged = write_parquet(text_quality(named, labelled), f"{folder}/judged")
    sections = judged.groupBy("_site", "_section").agg(F.sum("evidence").alias("total"), F.count("*").alias("n"))
    sections = write_parquet(sections, f"{folder}/sections")
    overall = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    sites = sections.groupBy("_site").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).withColumn("_all", F.lit(overall))
    sites = _shrunk(sites, "_all", "_site_quality").select("_site", "_site_quality", "_all")
    sections = _shrunk(sections.join(sites, "_site"), "_site_quality", "_section_quality")
    sections = sections.select("_site", "_section", (_logit("_section_quality") - _logit("_all")).alias("_shift"))
    out = judged.join(sections, ["_site", "_section"])
    out = out.withColumn("quality", 1 / (1 + F.exp(-(_logit("evidence") + F.col("_shift"))))).withColumn("kept", F.col("quality") >= keep_from)
    return out.select(*[c for c in docs.columns if c not in ("evidence", "quality", "kept")], "quality", "kept")


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of every text of the table ``documents``, whose sources are sites with a section per language."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = classify_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.col("source"), F.col("lang"))
    return judged.select("doc_id", "quality", "kept")
