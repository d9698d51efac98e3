"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers see a space and then the text: one that works on bytes gets the space with the text, and one of word
pieces adds it itself. Character and piece spans say where most tokens end. Where several tokens share a character, as in
rare scripts and emoji, the bytes of each token say where it ends within the character.

How often two tokens overlap is counted over the whole corpus. Texts are handled in blocks: each block lists its
distinct pairs once, only these lists are counted, and the counts go back to the blocks.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mallflow.llm.text_units import UnitCache, separable, text_units
from mallflow.llm.token_files import from_planes, to_planes
from mallflow.session import work_dir
from mallflow.sources.tables import write_parquet

# Documents are aligned in slices of so many rows, and their links are listed in blocks of about so many characters.
SLICE = 100
BLOCK_CHARS = 2_000_000
# A link is one number: the id of the first tokenizer, then so many bits with that of the second.
ID_BITS = 20
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_alphabet() -> dict[str, int]:
    """The byte for each character in byte-level vocabularies: printable Latin-1 characters stand for themselves, others follow from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _is_text(data: bytes) -> bool:
    try:
        return bool(data.decode())
    except UnicodeDecodeError:
        return False


class Vocabulary:
    """The bytes of each token, and what the alignment needs to know about them."""

    def __init__(self, tokens: list[bytes]):
        if len(tokens) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary of {len(tokens)} tokens has ids of more than {ID_BITS} bits")
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.whole = np.array([_is_text(t) for t in tokens])

    def packed(self, units: list[str], encodings: list[tuple[list[int], list[tuple[int, int]]]], added: int = 0) -> list[bytes | None]:
        """The tokens of each unit as 64-bit numbers, id and size in bytes; None for a unit that the tokens don't spell.

        A token of whole characters ends where its span does. Tokens that share a character have the same span, so
        their own bytes tell their sizes. Spans leave out ``added`` characters at the start of each unit.
        """
        ids = np.fromiter(chain.from_iterable(x for x, _ in encodings), np.int64)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(x for _, x in encodings)), np.int64).reshape(-1, 2)
        data = "".join(units).encode()
        characters = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        firsts = np.cumsum([0, *map(len, units)])
        tokens = np.cumsum([0, *(len(x) for x, _ in encodings)])
        spans += np.repeat(firsts[:-1], np.diff(tokens))[:, None] + added
        spans[tokens[:-1], 0] = firsts[:-1]
        spans = characters[spans]
        sizes = np.where(self.whole[ids], spans[:, 1] - spans[:, 0], self.sizes[ids])
        packed, size = (ids << 32 | sizes).astype("<i8").tobytes(), 8
        found = [packed[start * size : end * size] for start, end in pairwise(tokens.tolist())]
        if b"".join([self.tokens[i] for i in ids.tolist()]) != data:
            found = [own if b"".join([self.tokens[i] for i in x]) == unit.encode() else None for own, unit, (x, _) in zip(found, units, encodings)]
        return found


class Aligned(NamedTuple):
    """What a slice of documents has in common in both tokenizers."""

    counts: np.ndarray  # a row for each document: COUNTS
    digests: list[str]
    n_pairs: np.ndarray  # distinct links of each document
    pairs: np.ndarray  # these links, document after document and in ascending order
    times: np.ndarray  # how often the document has each


class Aligner:
    """Aligns texts as both tokenizers see them, with a space before them."""

    def __init__(self, tokenizer: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps all cores busy already
        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        alphabet, names = byte_alphabet(), (self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size()))
        words = (self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))
        self.tokens_a = Vocabulary([bytes(alphabet.get(c, 0) for c in name) for name in names])
        self.tokens_b = Vocabulary([bytes.fromhex(byte[1]) if (byte := BYTE_PIECE.fullmatch(word)) else word.replace("▁", " ").encode() for word in words])
        self.cut = separable(token.decode("utf-8", "replace") for token in (*self.tokens_a.tokens, *self.tokens_b.tokens))
        self.known = UnitCache(self._encode)
        # Each id with what may follow it in a list of groups: first those of A, then those of B.
        self.names = [f"{i}{mark}" for marks, vocabulary in ((",|", self.tokens_a), (",;", self.tokens_b)) for i in range(len(vocabulary.tokens)) for mark in marks]

    def _encode(self, units: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        a = [(x.ids, x.offsets) for x in self.a.encode_batch(units, add_special_tokens=False)]
        b = [(x["ids"], x["offsets"]) for x in self.b.encode([unit[1:] for unit in units], return_type="offset_mapping", num_threads=1)]
        # The model itself adds the space before a text.
        pairs = zip(self.tokens_a.packed(units, a), self.tokens_b.packed(units, b, added=1))
        return (None if None in pair else pair for pair in pairs)

    def align(self, texts: list[str | None]) -> Aligned:
        """Cut the tokens of each text into groups where tokens of both end, and link tokens whose bytes overlap."""
        units = [(text_units(f" {text}") if self.cut else [f" {text}"]) if text else [] for text in texts]
        self.known.learn(units)
        found = [[self.known[unit] for unit in text] for text in units]
        found = [[] if None in text else text for text in found]
        ids, ends, owners = [], [], []
        for side in (0, 1):
            own = [b"".join([unit[side] for unit in text]) for text in found]
            packed = np.frombuffer(b"".join(own), "<i8")
            ids.append(packed >> 32)
            ends.append(np.cumsum(packed & 0xFFFFFFFF))
            owners.append(np.repeat(np.arange(len(texts)), [len(x) // 8 for x in own]))
        marks = np.zeros(len(owners[0]) and ends[0][-1] + 1, np.uint8)
        marks[ends[0]] = 1
        marks[ends[1]] |= 2
        # Between two neighbouring ends of either kind lies one token of each, so every such stretch is a link.
        kinds = marks[marks > 0]
        in_a, in_b = (np.cumsum(has) - has for has in (kinds & 1, kinds >> 1))
        owner = owners[0][in_a]
        pairs, times = np.unique(owner << 2 * ID_BITS | ids[0][in_a] << ID_BITS | ids[1][in_b], return_counts=True)
        counts = [np.bincount(x, minlength=len(texts)) for x in (*owners, owner[kinds == 3], owner)]
        n_pairs = np.bincount(pairs >> 2 * ID_BITS, minlength=len(texts))
        return Aligned(np.stack(counts, 1), self._digests(ids, ends, marks == 3, counts[0] + counts[1]), n_pairs, pairs & ((1 << 2 * ID_BITS) - 1), times)

    def _digests(self, ids: list[np.ndarray], ends: list[np.ndarray], common: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; ``common`` says where tokens of both end."""
        before = np.cumsum(common) - common
        order = np.argsort(np.concatenate([2 * before[ends[0]], 2 * before[ends[1]] + 1]), kind="stable")
        names = np.concatenate([2 * ids[0] + common[ends[0]], 2 * (ids[1] + len(self.tokens_a.tokens)) + common[ends[1]]])[order].tolist()
        words = ["".join([self.names[i] for i in names[start:end]]) for start, end in pairwise([0, *np.cumsum(sizes).tolist()])]
        return [hashlib.sha256(word[:-1].encode()).hexdigest() if word else "" for word in words]


@lru_cache(maxsize=2)
def _aligner(tokenizer: str, pieces: bytes) -> Aligner:
    return Aligner(tokenizer, pieces)


def aligned_blocks(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Align the texts and list the distinct pairs of each block.

    Returns a row for each block: its documents, and for each distinct pair the number of documents that have it.
    ``links`` says which pairs each document has and how often, as compressed numbers.
    """
    with open(tokenizer, encoding="utf-8") as file, open(pieces, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), model.read()))
    columns = ["doc_id", *COUNTS, "groups_sha256", "n_pairs"]

    def block(ids: list[int | None], parts: list[Aligned]) -> pa.RecordBatch:
        counts, n_pairs, pairs, times = (np.concatenate([getattr(x, name) for x in parts]) for name in ("counts", "n_pairs", "pairs", "times"))
        distinct, places, held = np.unique(pairs, return_inverse=True, return_counts=True)
        # Pairs of a document are in ascending order, so the steps from one to the next are small numbers.
        links = [*to_planes(np.diff(places.astype("<u4"), prepend=np.uint32(0)), level=1), *to_planes(times, level=1)]
        fields = [pa.array(ids, pa.int64()), *map(pa.array, counts.T.copy()), pa.array([x for part in parts for x in part.digests], pa.string()), pa.array(n_pairs)]
        own = pa.StructArray.from_arrays(fields, columns)
        return pa.RecordBatch.from_pydict(
            {
                "block": pa.array([uuid.uuid4().hex]),
                "documents": pa.ListArray.from_arrays([0, len(own)], own),
                "links": pa.array([links], pa.list_(pa.binary())),
                "pairs": pa.array([distinct], pa.list_(pa.int64())),
                "held": pa.array([held], pa.list_(pa.int32())),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        ids, parts, chars = [], [], 0
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE):
                own, texts = (column.to_pylist() for column in batch.slice(begin, SLICE).columns)
                ids += own
                parts.append(aligner.align(texts))
                chars += sum(len(text or "") for text in texts)
                if chars >= BLOCK_CHARS:
                    yield block(ids, parts)
                    ids, parts, chars = [], [], 0
        if parts:
            yield block(ids, parts)

    one = ", ".join(f"{c}: {'string' if c == 'groups_sha256' else 'long'}" for c in columns)
    schema = f"block string, documents array<struct<{one}>>, links array<binary>, pairs array<long>, held array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def align_tokenizers(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Align the tokens of two tokenizers over ``docs(doc_id, text, ...)``.

    ``tokenizer`` is the path of a byte-level tokenizer file (A), ``pieces`` that of a SentencePiece model that adds a
    space before texts (B). Returns a row for each document: ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``, the
    shortest stretches that are whole tokens of both; ``n_links``, pairs of tokens that overlap; ``n_best``, those of them
    whose ids are linked in as many documents as any pair with the same A id; ``count_sum``, the sum over links of the
    number of documents with such a link; ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2,b3``.

    Strings of special tokens are plain text. A null or empty text, or one that either tokenizer changes, has no tokens:
    its numbers are 0 and the digest is empty. Rows with null or repeated ids are documents like all others.
    """
    folder = work_dir(docs.sparkSession, "token_alignment")
    blocks = write_parquet(aligned_blocks(docs, tokenizer, pieces), f"{folder}/blocks")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "pair"))
    listed = listed.select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.held").alias("held"))
    counts = listed.groupBy("pair").agg(F.sum("held").alias("count"))
    counts = write_parquet(counts.withColumn("a", F.shiftright("pair", ID_BITS)), f"{folder}/counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = listed.select("block", "place", "pair").join(counts, "pair").select(F.col("block").alias("of"), "place", "count", "best")

    names = ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]

    def weigh(own: pa.Table, found: pa.Table) -> pa.Table:
        documents, links = own.column("documents").combine_chunks().flatten(), own.column("links")[0].as_py()
        sizes = documents.field("n_pairs").to_numpy()
        total = int(sizes.sum())
        places = np.cumsum(from_planes(links[:4], total), dtype=np.uint32)
        times = from_planes(links[4:], total).astype(np.int64)
        count, best = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        order = found.column("place").to_numpy()
        count[order], best[order] = found.column("count").to_numpy(), found.column("best").to_numpy()
        ends = np.cumsum(sizes)
        sums = [np.concatenate([[0], np.cumsum(times * values[places])]) for values in (best, count)]
        columns = [documents.field(c) for c in ("doc_id", *COUNTS)] + [pa.array(x[ends] - x[ends - sizes]) for x in sums]
        return pa.Table.from_arrays([*columns, documents.field("groups_sha256")], names)

    schema = ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in names)
    return blocks.select("block", "documents", "links").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(weigh, schema)


def token_links(spark, folder: str) -> DataFrame:
    """Align a byte-level and a word-piece tokenizer over the table ``documents``."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return align_tokenizers(docs, os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
