"""Token ids in binary files that compress well and can be read from any place.

A file holds the ids of consecutive documents, in blocks of a fixed number of ids. Each block is turned into four
planes, the first bytes of all its ids, then the second ones, and so on, and every plane is compressed by itself:
upper bytes hardly vary, so their planes almost vanish. Layout, with little-endian numbers::

    "IDPLANE1"
    the planes of all blocks, one after the other (zstandard)
    the chunk index: for each block its place in the file, its number of ids and the sizes of its planes (64-bit)
    the document index: doc_id and n_tokens of each document (an Arrow stream)
    the places of both indexes (64-bit), "IDPLANE1"
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mallflow.llm.text_units import UnitCache, separable, text_units
from mallflow.session import work_dir
from mallflow.sources.tables import write_parquet

MAGIC = b"IDPLANE1"
PLANES = 4
BLOCK_IDS = 1 << 16
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
# Texts are encoded in slices of so many rows.
SLICE = 500


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a Hadoop-style location; ``file:`` locations are local or mounted folders."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def to_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """The compressed byte planes of a block of ids, lowest bytes first."""
    packer = zstandard.ZstdCompressor(level=level)
    return [packer.compress(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids of a block from its compressed planes."""
    unpacker = zstandard.ZstdDecompressor()
    whole = np.empty((count, PLANES), np.uint8)
    for i, plane in enumerate(planes):
        whole[:, i] = np.frombuffer(unpacker.decompress(plane, max_output_size=count), np.uint8)
    return whole.view("<u4").reshape(-1)


class TokenFileWriter:
    """Writes one file; ``add`` takes the documents in order."""

    def __init__(self, path: str):
        where, name = _open(path)
        where.create_dir(name.rpartition("/")[0], recursive=True)
        self.path, self.ids = path, 0
        self._file = where.open_output_stream(name, compression=None)
        self._file.write(MAGIC)
        self._place, self._chunks, self._documents = len(MAGIC), [], ([], [])
        self._waiting, self._held = [], 0

    def add(self, document: int | None, ids: bytes) -> None:
        """Append a document, whose ids are little-endian 32-bit numbers."""
        self._documents[0].append(document)
        self._documents[1].append(len(ids) // PLANES)
        self._waiting.append(ids)
        self._held += len(ids)
        self.ids += len(ids) // PLANES
        if self._held >= BLOCK_IDS * PLANES:
            self._flush(whole_blocks=True)

    def _flush(self, whole_blocks: bool) -> None:
        ids = np.frombuffer(b"".join(self._waiting), "<u4")
        stop = len(ids) - len(ids) % BLOCK_IDS if whole_blocks else len(ids)
        for start in range(0, stop, BLOCK_IDS):
            block = ids[start : min(start + BLOCK_IDS, stop)]
            planes = to_planes(block)
            self._file.write(b"".join(planes))
            self._chunks.append((self._place, len(block), *map(len, planes)))
            self._place += sum(map(len, planes))
        self._waiting = [ids[stop:].tobytes()]
        self._held = len(self._waiting[0])

    def close(self) -> int:
        """Write the rest and the indexes; returns the size of the file."""
        self._flush(whole_blocks=False)
        chunks = np.array(self._chunks, "<i8").tobytes()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, DOCUMENTS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in self._documents], schema=DOCUMENTS))
        tail = chunks + sink.getvalue().to_pybytes() + struct.pack("<qq", self._place, self._place + len(chunks)) + MAGIC
        self._file.write(tail)
        self._file.close()
        return self._place + len(tail)


def read_documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file in order, as ``(doc_id, ids)``; one block and one document are in memory at a time."""
    where, name = _open(path)
    with where.open_input_file(name) as file:
        end = file.size()
        file.seek(end - 16 - len(MAGIC))
        chunk_index, document_index, magic = struct.unpack("<qq8s", file.read())
        if magic != MAGIC:
            raise ValueError(f"{path} isn't a whole file of token ids")
        file.seek(chunk_index)
        chunks = np.frombuffer(file.read(document_index - chunk_index), "<i8").reshape(-1, 2 + PLANES)
        documents = pa.ipc.open_stream(file.read(end - 16 - len(MAGIC) - document_index)).read_all()
        left, nth = np.zeros(0, "<u4"), 0
        for document, size in zip(*(column.to_pylist() for column in documents.columns)):
            parts, missing = [left[:size]], size - len(left)
            left = left[size:]
            while missing > 0:
                place, count, *sizes = chunks[nth].tolist()
                file.seek(place)
                left = from_planes([file.read(n) for n in sizes], count)
                parts.append(left[:missing])
                missing, left, nth = missing - count, left[missing:], nth + 1
            yield document, np.concatenate(parts)


@lru_cache(maxsize=2)
def _ids_of_units(tokenizer: str) -> UnitCache:
    """The ids of units as bytes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps all cores busy already
    encoder = Tokenizer.from_str(tokenizer)
    return UnitCache(lambda units: (array("I", x.ids).tobytes() for x in encoder.encode_batch_fast(units, add_special_tokens=False)), most=1_500_000)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, file_ids: int = 1 << 26) -> DataFrame:
    """Write the token ids of ``docs(doc_id, text, ...)``, in ascending order of ``doc_id``, to files in ``folder``.

    ``tokenizer`` is the path of a tokenizer file; ``end_id`` ends each document. A file is closed once it has
    ``file_ids`` ids, so its size doesn't grow with the corpus. Returns ``(path, bytes, start, ids, documents)``,
    where ``start`` counts the ids in all files before it. Each attempt of a task writes files of its own, and only the
    returned list, which is kept in ``folder`` too, says which files count.

    A null or empty text is the end id alone. Rows without an id come first, and rows with equal ids follow each
    other, in an order that depends on their texts alone. An empty table gives no files.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    encoder = Tokenizer.from_str(vocabulary)
    cut = separable(encoder.decode_batch([[i] for i in range(encoder.get_vocab_size())], skip_special_tokens=False))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _ids_of_units(shared.value)
        task, nth, out, documents = TaskContext.get().partitionId(), 0, None, 0

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"path": [out.path], "task": [task], "nth": [nth], "ids": [out.ids], "documents": [documents], "bytes": [out.close()]})

        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE):
                ids, texts = (column.to_pylist() for column in batch.slice(begin, SLICE).columns)
                texts = [text_units(text) if cut else [text] for text in (text or "" for text in texts)]
                cache.learn(texts)
                for document, text in zip(ids, texts):
                    if out is None:
                        out, documents = TokenFileWriter(f"{folder}/ids/{uuid.uuid4().hex}.ids"), 0
                    out.add(document, b"".join([*map(cache.__getitem__, text), end]))
                    documents += 1
                    if out.ids >= file_ids:
                        yield done()
                        out, nth = None, nth + 1
        if out is not None:
            yield done()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = write_parquet(rows.mapInArrow(write, "path string, task long, nth long, ids long, documents long, bytes long"), f"{folder}/written")
    # A row for each file, and a file has millions of ids.
    before = F.sum("ids").over(Window.orderBy("task", "nth").rowsBetween(Window.unboundedPreceding, -1))
    return write_parquet(files.select("path", "bytes", F.coalesce(before, F.lit(0)).alias("start"), "ids", "documents"), f"{folder}/files")


def read_token_files(files: DataFrame, keep_ids: bool = True) -> DataFrame:
    """The documents in files of token ids ``(path, start, ...)``: ``(doc_id, start, n_tokens, ids_crc32, ids)``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the unsigned checksum of the document's ids
    as little-endian 32-bit numbers. Without ``keep_ids`` the column ``ids`` is null.
    """
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                rows = []
                for document, ids in read_documents(path):
                    rows.append((document, start, len(ids), zlib.crc32(ids), ids.view("<i4") if keep_ids else None))
                    start += len(ids)
                    if len(rows) == SLICE:
                        yield table(rows)
                        rows = []
                if rows:
                    yield table(rows)

    tasks = max(1, files.count())
    return files.select("path", "start").repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def stored_tokens(spark, folder: str) -> DataFrame:
    """Write the table ``documents`` as files of token ids, and list what the files hold: a row for each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, work_dir(spark, "token_files"))
    return read_token_files(files, keep_ids=False).drop("ids")
