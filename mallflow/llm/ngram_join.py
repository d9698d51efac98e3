"""Similarity join of documents on their sets of word n-grams (Jaccard).

The join treats sets by size. A small set is turned into all its subsets of a fixed size: two small sets
that are similar enough have such a subset in common. For a large set that would be too many, so it is
looked up in inverted lists of shingles instead, of which only those of its rarest shingles need a scan.
The boundary between small and large is the one of the lowest estimated cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallflow.operators.components import connected_components
from mallflow.llm.sketches import count_table
from mallflow.llm.words import gram_hashes, mix, shingle_set, word_hashes
from mallflow.sources.tables import StepTables

# Sets above this size are never turned into subsets.
LARGEST_SMALL = 32
# Cells of the frequency table, as a power of two (4 bytes a cell).
FREQUENCY_BITS = 22
# Cells of the filter for documents that have a candidate, as a power of two.
FILTER_BITS = 22
# What comparing two sets costs, in emitted keys.
COMPARISON = 40


def required_overlap(smaller: int, percent: int) -> int:
    """The least overlap that a set of this size has with a similar set that is no smaller."""
    return -(-2 * percent * smaller // (100 + percent))


def subset_sizes(size: int, percent: int) -> list[int]:
    """The sizes of the subsets that a set has to list to meet every similar small set."""
    return sorted({required_overlap(n, percent) for n in range(-(-percent * size // 100), size + 1) if n})


def subset_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One key for each subset of the sizes that matter; equal subsets have equal keys."""
    parts = mix(shingles)
    total = parts.sum(dtype=np.uint64)
    keys = []
    for size in subset_sizes(len(parts), percent):
        left_out = len(parts) - size
        gone = np.zeros(1, np.uint64)
        if left_out:
            places = np.fromiter((i for c in combinations(range(len(parts)), left_out) for i in c), np.int64).reshape(-1, left_out)
            gone = parts[places].sum(axis=1, dtype=np.uint64)
        keys.append(mix(total - gone + np.uint64(size)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def prefix(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, rarest first: every similar set has one of them among its own rarest."""
    length = len(shingles) - -(-percent * len(shingles) // 100) + 1
    seen = np.minimum(frequency[(shingles & np.uint64(len(frequency) - 1)).astype(np.int64)], (1 << 20) - 1)
    rank = (seen.astype(np.uint64) << np.uint64(44)) | (shingles >> np.uint64(20))
    if length < len(rank):
        rank = rank[rank <= np.partition(rank, length - 1)[length - 1]]
    return np.sort(rank)


def _sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a text column as (row, its shingle set)."""
    for first, words, places in word_hashes(column, fold=True):
        for i in range(len(places) - 1):
            yield first + i, shingle_set(words[places[i] : places[i + 1]], n)


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """``(doc_id, n_shingles, sig1, sig2)``: the size of each document's set and 128 bits that name the set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, batch.num_rows), np.uint64)
            for row, shingles in _sets(batch.column(1), n):
                out[:, row] = len(shingles), mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x.view(np.int64)) for x in out)], ["doc_id", "n_shingles", "sig1", "sig2"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, sig1 long, sig2 long")


def size_boundary(docs: DataFrame, sizes: dict[int, int], frequency: np.ndarray, n: int, percent: int) -> int:
    """The largest set size for which listing subsets is cheaper than scanning inverted lists.

    ``sizes`` has the number of sets of each size up to ``LARGEST_SMALL``. Subsets cost a key each; a scan
    costs the entries of the lists, as the frequency table estimates them, each of which may need a comparison.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = np.zeros(LARGEST_SMALL + 1)
        usual = float(np.median(frequency))
        for batch in batches:
            for _, shingles in _sets(batch.column(0), n):
                if 0 < len(shingles) <= LARGEST_SMALL:
                    seen = (prefix(shingles, frequency, percent) >> np.uint64(44)).astype(float)
                    cost[len(shingles)] += len(seen) + COMPARISON * np.maximum(seen - 1 - usual, 0).sum() / 2
        yield pa.RecordBatch.from_pydict({"size": np.arange(len(cost)), "cost": cost})

    short = docs.where(F.length("text") <= LARGEST_SMALL * 40).select("text")
    lists = {r["size"]: r["cost"] for r in short.mapInArrow(scan, "size long, cost double").groupBy("size").agg(F.sum("cost").alias("cost")).collect()}
    best, least, subsets = 0, sum(lists.values()), 0.0
    for size in range(1, LARGEST_SMALL + 1):
        subsets += sizes.get(size, 0) * sum(comb(size, c) for c in subset_sizes(size, percent))
        cost = subsets + sum(v for k, v in lists.items() if k > size)
        if cost <= least:
            best, least = size, cost
    return best


def candidate_keys(docs: DataFrame, frequency: np.ndarray, boundary: int, n: int, percent: int) -> DataFrame:
    """``(key, sig, doc, size, place)``: what each set is looked up by; similar sets share a key.

    ``place`` counts the shingles that come before the key in the set's order (0 for a subset's key).
    """
    listed_from = -(-percent * (boundary + 1) // 100)  # a large set may be similar to small ones from this size

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, rows, sizes, sigs = [], [], [], [], []
            ids = batch.column(0).to_numpy(zero_copy_only=False)

            def add(found: np.ndarray, place: np.ndarray) -> None:
                keys.append(found)
                places.append(place)
                rows.append(np.full(len(found), ids[row]))
                sizes.append(np.full(len(found), len(shingles)))
                sigs.append(np.full(len(found), sig))

            for row, shingles in _sets(batch.column(1), n):
                if not len(shingles):
                    continue
                sig = mix(shingles).sum(dtype=np.uint64)
                if len(shingles) <= boundary:
                    found = subset_keys(shingles, percent)
                    add(found, np.zeros(len(found), np.int64))
                if len(shingles) >= listed_from:
                    found = prefix(shingles, frequency, percent)
                    add(found, np.arange(len(found)))
                if sum(map(len, keys[-2:])) and len(keys) > 4000:
                    yield _key_batch(keys, sigs, rows, sizes, places)
                    for x in (keys, places, rows, sizes, sigs):
                        x.clear()
            if keys:
                yield _key_batch(keys, sigs, rows, sizes, places)

    source = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(keys_of, "key long, sig long, doc long, size int, place int")


def _key_batch(keys: list, sigs: list, rows: list, sizes: list, places: list) -> pa.RecordBatch:
    whole = np.concatenate
    arrays = [whole(keys).view(np.int64), whole(sigs).view(np.int64), whole(rows).astype(np.int64), whole(sizes).astype(np.int32), whole(places).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["key", "sig", "doc", "size", "place"])


def shingle_sets(docs: DataFrame, n: int, wanted: np.ndarray) -> DataFrame:
    """``(doc, shingles)`` of the documents whose ids have a cell in the filter ``wanted``."""

    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted[_id_cells(batch.column(0), len(wanted))]))
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                sets = [shingles.view(np.int64) for _, shingles in _sets(part.column(1), n)]
                offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))], ["doc", "shingles"])

    source = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(list_sets, "doc long, shingles array<long>")


def _id_cells(ids: pa.Array, cells: int) -> np.ndarray:
    return (mix(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) & np.uint64(cells - 1)).astype(np.int64)


def _could_match(percent: int) -> str:
    """Whether sets l and r can be similar, if the shared key is the first that they have in common."""
    return (
        f"100 * least(l.size, r.size) >= {percent} * greatest(l.size, r.size) AND "
        f"{100 + percent} * least(l.size - l.place, r.size - r.place) >= {percent} * (l.size + r.size)"
    )


def _links(pairs: DataFrame, docs: DataFrame, n: int, percent: int, tables: StepTables, name: str) -> DataFrame:
    """Those of the pairs ``(a, b)`` of documents that are similar, checked shingle by shingle.

    A filter of fixed size keeps the sets of documents without a partner from being moved.
    """
    pairs = tables.store(f"{name}-pairs", pairs.distinct())
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    wanted = count_table(ends, lambda ids: [_id_cells(ids, 1 << FILTER_BITS).astype(np.uint64)], FILTER_BITS) > 0
    sets = tables.store(f"{name}-sets", shingle_sets(docs, n, wanted))
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("_b"))
    both = pairs.join(left, "a").join(right, "b")
    both = both.select("a", "b", F.size(F.array_intersect("_a", "_b")).alias("shared"), (F.size("_a") + F.size("_b")).alias("sizes"))
    links = tables.store(f"{name}-links", both.where(f"100 * shared >= {percent} * (sizes - shared)").select("a", "b").distinct())
    tables.drop(f"{name}-pairs", f"{name}-sets")
    return links


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word ``n``-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes ``docs(doc_id, text, ...)`` and returns ``(doc_id, n_shingles, component_id)`` for every row:
    the size of its set and the smallest ``doc_id`` that it reaches over links between similar documents.
    Letters A to Z count as lower case. A text of fewer than ``n`` words is one shingle. A null or empty
    text has no shingles and no links: its component is its own id, as is that of a text like no other.
    A null id gives a null component. A repeated id is one document for the links: it has the links of each of its rows.

    Equal sets are handled as one. Of the others, candidates share a key (see ``candidate_keys``) and are
    checked exactly. First each list's members are compared with its smallest member, which ties groups of
    near copies together in a number of comparisons that grows with the group, not with its square; then
    members that the list's smallest member has not reached are compared with all others in the list.
    """
    tables = StepTables(docs.sparkSession, "similar-documents")
    docs = docs.select("doc_id", "text")
    signed = tables.store("signatures", signatures(docs, n))
    sizes = {r["n_shingles"]: r["count"] for r in signed.where(F.col("n_shingles").between(1, LARGEST_SMALL)).groupBy("n_shingles").count().collect()}
    frequency = count_table(docs.select("text"), lambda column: (gram_hashes(words, n) for _, words, _ in word_hashes(column, fold=True)), FREQUENCY_BITS)
    boundary = size_boundary(docs, sizes, frequency, n, percent)

    keys = candidate_keys(docs, frequency, boundary, n, percent)
    keys = keys.groupBy("key", "sig").agg(F.min("doc").alias("doc"), F.first("size").alias("size"), F.min("place").alias("place"))
    keys = tables.store("keys", keys.drop("sig"))
    # Most keys stand alone. Counting them moves far less than looking for the smallest member of each.
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    members = tables.store("members", keys.join(shared, "key", "left_semi"))
    tables.drop("keys")
    heads = members.groupBy("key").agg(F.min(F.struct("doc", "size", "place")).alias("head"), F.max("doc").alias("last")).where("head.doc != last")
    lists = tables.store("lists", members.join(heads.drop("last"), "key"))
    tables.drop("members")

    first = lists.select(F.struct("doc", "size", "place").alias("l"), F.col("head").alias("r")).where("l.doc != r.doc").where(_could_match(percent))
    links = _links(first.select(F.col("r.doc").alias("a"), F.col("l.doc").alias("b")), docs, n, percent, tables, "first")

    reached = tables.store("reached", connected_components(links))
    named = lists.join(reached.select(F.col("node").alias("doc"), "component"), "doc", "left")
    heads = reached.select(F.col("node").alias("_head"), F.col("component").alias("_component"))
    named = named.join(heads, F.col("head.doc") == F.col("_head"), "left")
    named = named.select("key", "doc", "size", "place", F.coalesce("component", "doc").alias("part"), F.coalesce("_component", "head.doc").alias("main"))
    named = tables.store("named", named)
    tables.drop("lists", "reached")
    stray = named.where("part != main").alias("l")
    rest = stray.join(named.alias("r"), F.expr(f"l.key = r.key AND l.part != r.part AND (r.part = r.main OR l.doc < r.doc) AND {_could_match(percent)}"))
    rest = rest.select(F.least("l.doc", "r.doc").alias("a"), F.greatest("l.doc", "r.doc").alias("b"))
    links = links.union(_links(rest, docs, n, percent, tables, "rest"))
    tables.drop("named")

    groups = signed.where("n_shingles > 0").groupBy("n_shingles", "sig1", "sig2").agg(F.min("doc_id").alias("node"))
    repeated = signed.where("n_shingles > 0").groupBy("doc_id").agg(F.min(F.struct("sig1", "sig2")).alias("x"), F.max(F.struct("sig1", "sig2")).alias("y")).where("x != y").select("doc_id")
    return _with_components(signed, groups, links, repeated)


def _with_components(signed: DataFrame, groups: DataFrame, links: DataFrame, repeated: DataFrame) -> DataFrame:
    same = ["n_shingles", "sig1", "sig2"]
    # An id with several texts ties the groups of its texts together.
    ties = signed.join(repeated, "doc_id", "left_semi").join(groups, same).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = connected_components(links.union(ties))
    groups = groups.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    out = signed.join(groups, same, "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def near_copies(spark, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, over the table ``documents``."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), n=3, percent=90)
