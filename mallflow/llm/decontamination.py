"""Finding benchmark passages in a corpus by greedy string tiling.

A tile is a run of words that a document and a benchmark item share. Tiles are taken longest first and never
overlap, so a passage whose sentences were reordered is still covered, piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallflow.llm.sketches import count_table
from mallflow.llm.words import gram_hashes, mix, word_hashes
from mallflow.session import work_dir
from mallflow.sources.tables import write_parquet

# Cells of the filter that spares documents without any seed the join, as a power of two.
FILTER_BITS = 22
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _running_hashes(words: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of all beginnings of a word sequence."""
    sums = [0]
    for word in words.tolist():
        sums.append((sums[-1] * int(_BASE) + word) & 0xFFFFFFFFFFFFFFFF)
    return np.array(sums, np.uint64)


def _windows(sums: np.ndarray, taken: np.ndarray, length: int) -> np.ndarray:
    """Places at which ``length`` free words start, and the hash of each such window."""
    used = np.concatenate(([0], np.cumsum(taken)))
    free = np.flatnonzero(used[length:] == used[:-length])
    return free, sums[free + length] - sums[free] * np.uint64(pow(int(_BASE), length, 1 << 64))


def tiles(document: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Cover two word sequences with common runs: ``(place in document, place in item, length)``.

    Each round looks for the longest run that is free on both sides, by halving over window lengths with
    running hashes, and marks all runs of that length that don't overlap. It ends below ``shortest`` words.
    """
    sums = _running_hashes(document), _running_hashes(item)
    taken = np.zeros(len(document), bool), np.zeros(len(item), bool)
    found = []

    def common(length: int) -> list[tuple[int, int]]:
        (at, left), (to, right) = (_windows(s, t, length) for s, t in zip(sums, taken))
        order = np.argsort(right, kind="stable")
        places = np.searchsorted(right[order], left)
        places[places == len(right)] = 0
        hit = np.flatnonzero(right[order][places] == left) if len(right) else []
        return [(int(at[i]), int(to[j])) for i in hit for j in order[places[i] : np.searchsorted(right[order], left[i], "right")]]

    longest = min(map(len, taken))
    while longest >= shortest:
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        if low < shortest:
            break
        for i, j in common(low):
            if not taken[0][i : i + low].any() and not taken[1][j : j + low].any():
                taken[0][i : i + low] = taken[1][j : j + low] = True
                found.append((i, j, low))
        longest = low
    return found


def _seeds(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Hashes of the seeds of each text, once as they are and once scrambled, for a filter with two cells each."""
    for _, words, places in word_hashes(column, fold=True):
        for start, stop in zip(places[:-1], places[1:]):
            seeds = gram_hashes(words[start:stop], length)
            yield seeds
            yield mix(seeds)


def _items(benchmark: DataFrame, length: int) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, places in word_hashes(batch.column(1), fold=True):
                parts = [words[a:b] for a, b in zip(places[:-1], places[1:])]
                seeds = [np.unique(gram_hashes(x, length)).view(np.int64) for x in parts]
                yield pa.RecordBatch.from_pydict({"item_id": batch.column(0)[first : first + len(parts)], "item": pa.array([x.view(np.int64) for x in parts], pa.list_(pa.int64())), "seeds": pa.array(seeds, pa.list_(pa.int64()))})

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(split, "item_id long, item array<long>, seeds array<long>")


def _seeded(docs: DataFrame, seen: np.ndarray, length: int) -> DataFrame:
    """Of each document that may hold a seed: the words in and around its seeds, and the seeds."""
    mask = np.uint64(len(seen) - 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, seeds = [], [], []
            for first, words, places in word_hashes(batch.column(1), fold=True):
                grams = gram_hashes(words, length)
                hits = np.flatnonzero(seen[(grams & mask).astype(np.int64)] & seen[(mix(grams) & mask).astype(np.int64)])
                row = np.searchsorted(places, hits, "right") - 1
                inside = hits + length <= places[row + 1]
                hits, row = hits[inside], row[inside]
                for i in np.unique(row):
                    own = hits[row == i]
                    keep = np.zeros(places[i + 1] - places[i] + 1, np.int64)
                    np.add.at(keep, own - places[i], 1)
                    np.add.at(keep, own - places[i] + length, -1)
                    kept = np.flatnonzero(np.cumsum(keep)[:-1])
                    part = words[places[i] + kept]
                    # A word that occurs nowhere else stands between stretches that aren't adjacent.
                    gaps = np.flatnonzero(np.diff(kept) > 1) + 1
                    part = np.insert(part, gaps, mix(gaps.astype(np.uint64) + np.uint64(1 << 40)))
                    ids.append(batch.column(0)[first + int(i)])
                    parts.append(part.view(np.int64))
                    seeds.append(np.unique(grams[own]).view(np.int64))
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array([x.as_py() for x in ids], pa.int64()), "words": pa.array(parts, pa.list_(pa.int64())), "seeds": pa.array(seeds, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(search, "doc_id long, words array<long>, seeds array<long>")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item, wholly or mostly, in any order of its parts.

    Takes ``docs(doc_id, text, ...)`` and ``benchmark(item_id, text, ...)``; returns one row for each pair of
    them in which tiles of at least ``shortest`` words cover at least the share ``coverage`` of the item's words:
    ``(doc_id, item_id, item_words, matched_words, n_tiles, coverage)``. Letters A to Z count as lower case.

    Items of fewer than ``shortest`` words have no seeds and are never found; the same holds for null and empty
    texts on either side. Rows with a null id are left out. Of repeated ids the best covered pair counts. An empty
    table on either side gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "benchmark-passages")
    items = write_parquet(_items(benchmark, shortest).where("item_id IS NOT NULL"), f"{folder}/items")
    seen = count_table(benchmark.select("text"), lambda column: _seeds(column, shortest), FILTER_BITS) > 0
    found = write_parquet(_seeded(docs, seen, shortest), f"{folder}/seeded")
    seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    pairs = found.select("doc_id", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "item_id").distinct()
    both = pairs.join(found.select("doc_id", "words"), "doc_id").join(items.select("item_id", "item"), "item_id")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words, item in zip(batch.column(2), batch.column(3)):
                words, item = (x.values.to_numpy().view(np.uint64) for x in (words, item))
                lengths = [length for _, _, length in tiles(words, item, shortest)]
                rows.append((len(item), sum(lengths), len(lengths)))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "item_id", "item_words", "matched_words", "n_tiles"])

    covered = both.select("doc_id", "item_id", "words", "item").mapInArrow(cover, "doc_id long, item_id long, item_words long, matched_words long, n_tiles long")
    covered = covered.withColumn("coverage", F.col("matched_words") / F.col("item_words")).where(F.col("coverage") >= coverage)
    best = covered.groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "item_words", "matched_words", "n_tiles")).alias("best"))
    return best.select("doc_id", "item_id", "best.item_words", "best.matched_words", "best.n_tiles", "best.coverage")


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Documents of the table ``documents`` that hold an item of the table ``benchmark``."""
    return find_benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

