"""Scoring texts for toxicity with weak supervision.

Many simple voters each look for one word beginning that toxic texts favour, or for one pattern. None is
reliable by itself. A generative model of their votes estimates how accurate each is and which ones
repeat each other, and so gives every training text a probability of being toxic. A linear classifier learned
on those probabilities then scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallflow.llm.linear import fit_logistic, logistic
from mallflow.llm.words import PUNCTUATION, hash_spans, lower, mix, text_blocks, word_spans

# Lengths, in bytes, of the word beginnings that are looked at; the last takes in nearly all whole words.
BEGINNINGS = (4, 5, 6, 8, 40)


def _stems(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of rows as (first row, hashes of all word beginnings, the row in the block of each)."""
    for first, data, offsets in text_blocks(column):
        data = lower(data)
        starts, ends, places = word_spans(data, offsets, PUNCTUATION)
        row = np.repeat(np.arange(len(places) - 1), np.diff(places))
        hashes, rows = [], []
        for n, before in zip(BEGINNINGS, (0, *BEGINNINGS)):
            longer = ends - starts > before  # else it has been seen whole
            hashes.append(hash_spans(data, starts[longer], np.minimum(ends, starts + n)[longer]))
            rows.append(row[longer])
        yield first, np.concatenate(hashes), np.concatenate(rows)


def _patterns(column: pa.Array) -> np.ndarray:
    """Votes of the pattern voters for each text: shouting, strings of exclamation marks, abuse of asterisks."""
    votes = np.zeros((len(column), 3), np.float32)
    for first, data, offsets in text_blocks(column):
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            own = data[a:b]
            letters = ((own | 32) >= 97) & ((own | 32) <= 122)
            capital = letters & (own < 97)
            marks = own == 33
            votes[first + i] = capital.sum() > 0.5 * max(letters.sum(), 20), (marks[1:] & marks[:-1]).sum() > 2, ((own[1:] == 42) & letters[:-1]).sum() > 2
    return votes


def _features(column: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """How often each entry of the sorted lexicon occurs in each text, as log(1 + n)."""
    found = np.zeros((len(column), len(lexicon)), np.float32)
    if len(lexicon):
        known = np.zeros(1 << 16, bool)
        known[(lexicon & np.uint64(0xFFFF)).astype(np.int64)] = True
        for first, hashes, rows in _stems(column):
            maybe = known[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
            hashes, rows = hashes[maybe], rows[maybe]
            entry = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
            hit = lexicon[entry] == hashes
            np.add.at(found, (first + rows[hit], entry[hit]), 1)
    return np.log1p(found)


def find_lexicon(texts: DataFrame, entries: int, fewest: int = 5) -> np.ndarray:
    """Hashes of the word beginnings that most set toxic texts apart, best first, from ``texts(text, toxic)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch.column(1).to_pylist(), np.int64)
            parts = []
            for first, hashes, rows in _stems(batch.column(0)):
                order = np.lexsort((hashes, rows))
                hashes, rows = hashes[order], rows[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
                hashes, rows = hashes[new], rows[new]
                text = np.zeros(rows.max(initial=-1) + 1, np.uint64)
                np.add.at(text, rows, hashes)
                parts.append((hashes, toxic[first + rows], mix(text)[rows]))
            if parts:
                hashes, labels, names = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(hashes)
                stems, begin, texts_ = np.unique(hashes[order], return_index=True, return_counts=True)
                if len(stems):
                    bad, where = np.add.reduceat(labels[order], begin), np.bitwise_xor.reduceat(names[order], begin)
                    columns = stems.view(np.int64), bad, texts_.astype(np.int64), where.view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["stem", "toxic", "texts", "place"])

    counts = texts.mapInArrow(count, "stem long, toxic long, texts long, place long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"), F.expr("bit_xor(place)").alias("place"))
    # Beginnings of one word that occur in the same texts say the same: one is enough.
    counts = counts.where(F.col("toxic") >= fewest).groupBy("toxic", "texts", "place").agg(F.min("stem").alias("stem"))
    total = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).first()
    share = (total["toxic"] or 0) / max(total["texts"], 1)
    odds = F.log((F.col("toxic") + 0.5) / (F.col("texts") - F.col("toxic") + 0.5) * (1 - share) / max(share, 1e-9))
    best = counts.withColumn("gain", F.col("toxic") * odds).where(odds > 2).orderBy(F.desc("gain"), "stem").limit(entries)
    return np.array([r["stem"] for r in best.collect()], np.int64).view(np.uint64)


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability that each text is toxic, given 0/1 ``votes[text, voter]``.

    Expectation maximisation over the voters' rates in toxic and other texts, from first guesses ``start``.
    Voters whose votes agree beyond what the class explains share their weight: each counts by one over
    the sum of its squared correlations, small ones aside. A voter that doesn't vote abstains, which says nothing.
    """
    p = np.clip(start.astype(float), 0.02, 0.98)
    silent = ~votes.any(axis=1)
    for _ in range(rounds):
        high, low = ((w @ votes + 0.1) / (w.sum() + 0.2 + 1e-9) for w in (p, 1 - p))
        rest = votes - p[:, None] * high - (1 - p)[:, None] * low
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        together = (rest / spread).T @ (rest / spread) / max(len(rest), 1)
        weight = 1 / np.maximum(np.where(together > 0.3, together**2, 0).sum(axis=0), 1)
        prior = (p[silent].sum() + 0.1) / (silent.sum() + 0.2)
        now = logistic(np.log(prior / (1 - prior)) + votes @ (np.maximum(np.log(high / low), 0) * weight))
        if len(p) == 0 or np.abs(now - p).max() < 1e-3:
            return now
        p = now
    return p


def score_toxicity(docs: DataFrame, labelled: DataFrame, voters: int = 512, most: int = 20_000) -> DataFrame:
    """Score each text of ``docs(doc_id, text, ...)``: ``(doc_id, score)``, from 0 to 1, higher for toxic.

    ``labelled(doc_id, toxic)`` names texts of ``docs`` to learn from; at most ``most`` of them are used, chosen
    by a hash of their ids. The score depends on the text alone. A null or empty text gets the score of a text
    without any sign of toxicity. Without labelled texts of both kinds every score is 0. Null labels are left out; rows
    with null or repeated ids are scored like others.
    """
    spark = docs.sparkSession
    picked = labelled.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("long").alias("toxic"))
    picked = picked.dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", "toxic").persist()
    lexicon = np.sort(find_lexicon(sample, voters)) if sample.agg(F.countDistinct("toxic")).first()[0] == 2 else np.zeros(0, np.uint64)
    weights = np.array([-30.0])
    if len(lexicon):

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.hstack([_features(batch.column(0), lexicon), _patterns(batch.column(0))])
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in rows.astype(np.float32)], pa.binary()), batch.column(1)], ["row", "toxic"])

        rows = sample.mapInArrow(look, "row binary, toxic long").collect()  # at most ``most`` rows of ``voters`` + 3 numbers
        seen = np.stack([np.frombuffer(r["row"], np.float32) for r in rows]).astype(float)
        believed = label_model((seen > 0).astype(float), np.array([r["toxic"] for r in rows]))
        weights = fit_logistic(seen[:, : len(lexicon)], believed, penalty=0.1)
    sample.unpersist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                scores = logistic(_features(part.column(1), lexicon) @ weights[:-1] + weights[-1])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by the checksum of their ids, on which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Toxicity of all texts of the table ``documents``, learned from four fifths of the table ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scores = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
