"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

Lines are compared as sets of word n-grams. The join is exact: two similar sets share one of their rarest
members, so only those are looked up, and lines that share one are compared in full. Texts are turned into sets by Arrow
functions, as hashing runs of words in SQL functions took most of the time; all joins are Spark's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallflow.llm.sketches import count_table
from mallflow.llm.words import gram_hashes, hash_spans, mix, text_blocks, word_spans
from mallflow.sources.tables import StepTables

# Words in a line token.
GRAM = 5
# Cells of the frequency table, as a power of two.
FREQUENCY_BITS = 20


def line_tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The runs of five words in the lines of each text; a shorter line is one run.

    Blocks of ``(row, line, owner, runs)``: the text of each line and the line's number in it, then for each run the
    place of its line in these two and a 64-bit hash. Words stand between ASCII white space.
    """
    for first, data, offsets in text_blocks(column):
        breaks = np.flatnonzero(data == 10) + 1
        edges = np.unique(np.concatenate([offsets, breaks]))
        rows = np.searchsorted(offsets, edges[:-1], "right") - 1
        lines = np.searchsorted(breaks, edges[:-1], "right") - np.searchsorted(breaks, offsets[rows], "right")
        starts, ends, places = word_spans(data, edges)
        words, counts = hash_spans(data, starts, ends), np.diff(places)
        own = np.repeat(np.arange(len(counts)), counts)
        inside = own[: -GRAM + 1] == own[GRAM - 1 :]
        owners, runs = [own[: -GRAM + 1][inside]], [gram_hashes(words, GRAM)[inside]]
        for size in range(1, GRAM):
            short = np.flatnonzero(counts == size)
            owners.append(short)
            runs.append(gram_hashes(words, size)[places[short]])
        yield first + rows, lines, np.concatenate(owners), np.concatenate(runs)


def line_sets(docs: DataFrame, frequency: np.ndarray, percent: int | None = None) -> DataFrame:
    """``(at, size, sig1, sig2, tokens)`` of every line with a word: its place ``(doc_id, line)`` and its set.

    Tokens are distinct runs, the rarest by ``frequency`` first; two signatures name the whole set. With ``percent``
    only as many tokens are listed as a set so similar must have one of.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, lines, owners, runs in line_tokens(batch.column(1)):
                seen = np.minimum(frequency[(runs & np.uint64(len(frequency) - 1)).astype(np.int64)], (1 << 20) - 1)
                tokens = seen.astype(np.uint64) << np.uint64(44) | runs >> np.uint64(20)
                order = np.lexsort((tokens, owners))
                owners, tokens = owners[order], tokens[order]
                new = np.ones(len(tokens), bool)
                new[1:] = (owners[1:] != owners[:-1]) | (tokens[1:] != tokens[:-1])
                owners, tokens = owners[new], tokens[new]
                if not len(tokens):
                    continue
                own, starts, sizes = np.unique(owners, return_index=True, return_counts=True)
                sigs = [np.add.reduceat(mix(x), starts).view(np.int64) for x in (tokens, tokens ^ np.uint64(0xA5A5A5A5))]
                listed = sizes if percent is None else sizes - -(-percent * sizes // 100) + 1
                tokens = tokens[np.arange(len(tokens)) - np.repeat(starts, sizes) < np.repeat(listed, sizes)]
                at = pa.StructArray.from_arrays([batch.column(0).take(pa.array(rows[own])), pa.array(lines[own], pa.int32())], ["doc_id", "line"])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(listed)]), pa.int32()), pa.array(tokens.view(np.int64)))
                yield pa.RecordBatch.from_arrays([at, pa.array(sizes, pa.int32()), *map(pa.array, sigs), lists], ["at", "size", "sig1", "sig2", "tokens"])

    return docs.mapInArrow(collect, "at struct<doc_id: long, line: int>, size int, sig1 long, sig2 long, tokens array<long>")


def _could_match(percent: int) -> str:
    """Length and positional filter: can lines l and r be similar, if the key is the first token they share?"""
    return (
        f"100 * least(l.size, r.size) >= {percent} * greatest(l.size, r.size) AND "
        f"{100 + percent} * least(l.size - l.place, r.size - r.place) >= {percent} * (l.size + r.size)"
    )


def _matches(pairs: DataFrame, docs: DataFrame, frequency: np.ndarray, percent: int, tables: StepTables, name: str) -> DataFrame:
    """The later lines ``(doc_id, line)`` of those pairs ``(later, earlier)`` whose sets are similar."""
    pairs = tables.store(f"{name}-pairs", pairs.distinct())
    ends = pairs.select(F.explode(F.array("later", "earlier")).alias("at")).distinct()
    own = line_sets(docs.join(ends.select("at.doc_id").distinct(), "doc_id", "left_semi"), frequency)
    sets = tables.store(f"{name}-sets", own.select("at", F.col("tokens").alias("grams")).join(ends, "at", "left_semi"))
    both = pairs.join(sets.select(F.col("at").alias("later"), F.col("grams").alias("l")), "later").join(sets.select(F.col("at").alias("earlier"), F.col("grams").alias("e")), "earlier")
    both = both.select("later", F.size(F.array_intersect("l", "e")).alias("shared"), (F.size("l") + F.size("e")).alias("sizes"))
    matches = tables.store(f"{name}-matches", both.where(f"100 * shared >= {percent} * (sizes - shared)").select("later.*").distinct())
    tables.drop(f"{name}-pairs", f"{name}-sets")
    return matches


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines ``(doc_id, line)`` that are similar to an earlier line; ``line`` counts from 0 within the text.

    Earlier means a smaller ``doc_id``, or the same and further up. Equal sets are found by grouping. For
    the others, each list of lines that share a rare token is compared with its earliest line first, so that a
    group of many near copies costs a comparison each. Only lines that this leaves open are compared with all
    earlier ones in their lists.
    """
    tables = StepTables(docs.sparkSession, "repeated-lines")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    frequency = count_table(docs.select("text"), lambda column: (runs for *_, runs in line_tokens(column)), FREQUENCY_BITS)
    ranked = tables.store("ranked", line_sets(docs, frequency, percent))

    same = ["size", "sig1", "sig2"]
    ranked = ranked.join(ranked.groupBy(*same).agg(F.min("at").alias("first")), same)
    copies = tables.store("copies", ranked.where("at != first").select("at.*").distinct())
    # A set so small that one difference is too many has only equal partners.
    keys = ranked.where(f"at = first AND 100 * size >= {percent} * (size + 1)").select("at", "size", F.posexplode("tokens").alias("place", "key"))
    keys = keys.repartition("key")  # once, for both the heads of the lists and the lists
    heads = keys.groupBy("key").agg(F.min(F.struct("at", "size", "place")).alias("head"), F.max("at").alias("last")).where("head.at != last")
    lists = tables.store("lists", keys.join(heads.drop("last"), "key"))
    tables.drop("ranked")

    first = lists.select(F.struct("at", "size", "place").alias("l"), F.col("head").alias("r")).where("l.at != r.at").where(_could_match(percent))
    near = _matches(first.select(F.col("l.at").alias("later"), F.col("r.at").alias("earlier")), docs, frequency, percent, tables, "first")
    left = lists.where("at != head.at").join(near.select(F.struct("doc_id", "line").alias("at")), "at", "left_anti")
    rest = left.alias("l").join(lists.alias("r"), F.expr(f"l.key = r.key AND l.at > r.at AND r.at != l.head.at AND {_could_match(percent)}"))
    more = _matches(rest.select(F.col("l.at").alias("later"), F.col("r.at").alias("earlier")), docs, frequency, percent, tables, "rest")
    tables.drop("lists")
    return copies.union(near).union(more).distinct()


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Take out of ``docs(doc_id, text, ...)`` every line that is similar to an earlier one.

    Lines are similar if their sets of five-word runs have a Jaccard similarity of at least ``percent`` / 100.
    A line of one to four words is a single run, so only equal ones repeat it. Lines without words stay. Returns all rows and columns, with the shortened ``text`` and
    a last column ``removed_lines``, which replaces one of that name. A text that loses all its lines is empty. Null texts, and rows with a
    null ``doc_id``, stay as they are. Rows that repeat a ``doc_id`` lose the same lines, by their places.
    """
    gone = repeated_lines(docs, percent).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    out = docs.drop("removed_lines").join(gone, F.col("doc_id") == F.col("_doc"), "left")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("_gone", i)), "\n")
    removed = F.when(F.col("_gone").isNull() | F.col("text").isNull(), 0).otherwise(F.size("_gone"))
    return out.withColumn("removed_lines", removed).withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)).drop("_doc", "_gone")


def documents_without_repeated_lines(spark, folder: str) -> DataFrame:
    """The table ``documents`` without lines that repeat an earlier one: ``(doc_id, text, removed_lines)``."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "text", "removed_lines")
