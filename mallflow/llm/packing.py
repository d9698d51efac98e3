"""Packing documents into training sequences of a fixed length, with as few sequences as possible.

Only lengths matter for packing, and a sequence has at most a thousand or so of them. So the plan is made for a
histogram of lengths, whatever the number of documents, and Spark then deals the documents into it.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mallflow.session import work_dir
from mallflow.sources.tables import write_parquet

# How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Filling = tuple[int, tuple[int, ...]]  # so many sequences that each hold pieces of these lengths


def _best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Put pieces, longest first, into the fullest sequence that has room; equal sequences are handled together."""
    room: dict[int, list[Filling]] = {}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        for space in sorted(room):
            while space >= size and left and room[space]:
                times, held = room[space].pop()
                fits = min(space // size, -(-left // times))
                used = min(times, left // fits)
                if used < times:
                    room[space].append((times - used, held))
                room.setdefault(space - fits * size, []).append((used, held + (size,) * fits))
                left -= used * fits
        each = capacity // size
        if left >= each:
            room.setdefault(capacity - each * size, []).append((left // each, (size,) * each))
        if left % each:
            room.setdefault(capacity - left % each * size, []).append((1, (size,) * (left % each)))
    return [x for held in room.values() for x in held]


def _completions(counts: dict[int, int], sizes: list[int], space: int, slack: int, start: int = 0) -> Iterator[tuple[int, ...]]:
    """Sets of pieces that leave at most ``slack`` of the space; larger pieces first.

    A piece that fills the space alone dominates all other fillings, so nothing follows it.
    """
    if counts.get(space):
        yield (space,)
        return
    if space <= slack and not (sizes and sizes[-1] <= space and counts[sizes[-1]]):
        yield ()
    for i in range(start, len(sizes)):
        size = sizes[i]
        if size < space and counts[size]:
            counts[size] -= 1
            for rest in _completions(counts, sizes, space - size, slack, i):
                counts[size] += 1
                yield (size, *rest)
                counts[size] -= 1
            counts[size] += 1


def plan_fillings(counts: dict[int, int], capacity: int, steps: int = 1_000) -> list[Filling]:
    """Fill as few sequences as possible with ``counts[length]`` pieces of each length.

    Bin completion: take the longest piece left, try the undominated fillings around it, least room to spare
    first, and go on with what remains. A branch ends when its lost room rules out fewer sequences than the best
    plan has. That plan is a best-fit one at first. The search ends when the total length proves the plan to be
    the best, or after ``steps`` fillings; the plan then holds all pieces just the same.
    """
    counts = {size: n for size, n in counts.items() if n}
    total = sum(size * n for size, n in counts.items())
    best = _best_fit(counts, capacity)
    fewest, least = sum(n for n, _ in best), -(-total // capacity)
    sizes = sorted(counts, reverse=True)
    left = dict(counts)
    path: list[Filling] = []
    lost = 0
    stack: list[Iterator[tuple[int, ...]]] = []

    def fillings() -> Iterator[tuple[int, ...]]:
        largest = next(s for s in sizes if left[s])
        own = dict(left)
        own[largest] -= 1
        may_lose = (fewest - 1) * capacity - total - lost
        tried = set()
        # Tightest fillings first: what they may leave free doubles up to all that a better plan can lose.
        for slack in sorted({may_lose >> k for k in range(12)} | {0}) if may_lose >= 0 else ():
            for rest in islice(_completions(own, [s for s in sizes if own[s]], capacity - largest, slack), 50):
                if rest not in tried:
                    tried.add(rest)
                    yield (largest, *rest)

    if fewest > least:
        stack.append(fillings())
    while stack and steps and fewest > least:
        steps -= 1
        held = next(stack[-1], None)
        if held is None:
            stack.pop()
            if path:
                times, before = path.pop()
                lost -= times * (capacity - sum(before))
                for size in before:
                    left[size] += times
            continue
        times = min(left[size] // n for size, n in Counter(held).items())
        waste = times * (capacity - sum(held))
        if lost + waste > (fewest - 1) * capacity - total:
            times, waste = 1, capacity - sum(held)
            if lost + waste > (fewest - 1) * capacity - total:
                continue
        path.append((times, held))
        lost += waste
        for size in held:
            left[size] -= times
        if any(left.values()):
            rest = _best_fit({s: n for s, n in left.items() if n}, capacity)
            if (now := sum(n for n, _ in path) + sum(n for n, _ in rest)) < fewest:
                fewest, best = now, path + rest
            stack.append(fillings())
        else:
            fewest, best = sum(n for n, _ in path), list(path)
            stack.append(iter(()))
    return best


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, special: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens=dict(special))


def _special_tokens(vocabulary: str) -> tuple[tuple[str, int], ...]:
    """Tokens that stand for themselves in a text, with their ids, from the tokenizer file beside the ranks."""
    path = f"{os.path.splitext(vocabulary)[0]}.json"
    if not os.path.exists(path):
        return ()
    with open(path, encoding="utf-8") as file:
        return tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Turn texts into token ids and cut those beyond ``capacity``; the first piece takes the odd length.

    ``task`` and ``nth`` number the pieces of each length within a task, so that they can be dealt out later.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((ranks, _special_tokens(vocabulary)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, seen = _encoding(*shared.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(begin, 500)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                    start = 0
                    for piece in range(-(-len(ids) // capacity)):
                        stop = (len(ids) - 1) % capacity + 1 + piece * capacity
                        own = ids[start:stop]
                        rows.append((doc, piece, start, len(own), zlib.crc32(own), own.view("<i4") if keep_ids else None, task, seen[len(own)]))
                        seen[len(own)] += 1
                        start = stop
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, task long, nth long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = True) -> DataFrame:
    """Pack ``docs(doc_id, text, ...)`` into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is a file of byte-level tokens and their ranks. The tokenizer file of the same name with the
    ending ``.json``, if there is one, gives the special tokens. ``end_id`` ends each document. Returns a row
    for each piece of a document: ``(doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset)``, where
    ``start`` counts the document's ids before the piece and ``offset`` those of the sequence before it.
    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit numbers. Without ``keep_ids``
    the column ``ids`` is null, which saves writing them.

    Only documents longer than a sequence are cut. A null or empty text is the end id alone. Rows with null or
    repeated ids are packed like all others. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "packing")
    pieces = write_parquet(cut_documents(docs, vocabulary, capacity, end_id, keep_ids), f"{folder}/pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = write_parquet(counts, f"{folder}/counts")
    # At most one row for each possible length reaches the driver.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    dealt, places, sequence = Counter(), [], 0
    for times, held in plan_fillings(histogram, capacity):
        offset = 0
        for size, each in sorted(Counter(held).items(), reverse=True):
            places.append((size, dealt[size], dealt[size] + times * each, each, sequence, offset))
            dealt[size] += times * each
            offset += size * each
        sequence += times
    plan = spark.createDataFrame(places, "length long, low long, high long, each long, first long, room long")

    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = pieces.join(counts.select("task", "length", before.alias("before")), ["task", "length"]).withColumn("nth", F.col("nth") + F.col("before"))
    # The plan has a few rows for each possible length, so it is small whatever the corpus.
    placed = numbered.alias("p").join(F.broadcast(plan.alias("q")), F.expr("p.length = q.length AND nth >= low AND nth < high"))
    return placed.select(
        "doc_id", "piece", "start", "p.length", "ids_crc32", "ids",
        F.expr("first + (nth - low) div each").alias("sequence_id"), F.expr("room + (nth - low) % each * p.length").alias("offset"),
    )


def packed_sequences(spark, folder: str) -> DataFrame:
    """Where each piece of each document of the table ``documents`` goes in sequences of 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary, keep_ids=False).drop("ids")
