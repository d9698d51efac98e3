"""A table of how often hashed things occur, of fixed size whatever the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mallflow.llm.token_files import from_planes, to_planes

BLOCK = 1 << 16


def count_table(texts: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """Count all hashes of the one text column of ``texts`` in ``2**bits`` cells, by their low bits.

    A cell holds at least the count of each of its hashes. Every task counts its own rows, tables are
    added up block by block on the cluster, and only the sum (4 bytes a cell) reaches the caller.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for some in hashes(batch.column(0)):
                places = (some & np.uint64((1 << bits) - 1)).astype(np.int64)
                if len(places) > 1 << (bits - 3):
                    cells += np.bincount(places, minlength=1 << bits)
                else:
                    np.add.at(cells, places, 1)
        for block in np.flatnonzero(cells.reshape(-1, min(BLOCK, len(cells))).any(axis=1)):
            yield piece(block, cells[block * BLOCK : (block + 1) * BLOCK])

    def piece(block: int, part: np.ndarray) -> pa.RecordBatch:
        # Most counts are small, so the planes of their upper bytes take no room.
        planes = to_planes(np.minimum(part, 2**31 - 1), level=1)
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([planes], pa.list_(pa.binary()))], ["block", "cells"])

    def add(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in pieces:
            for planes in batch.column("cells"):
                total += from_planes(planes.as_py(), size)
        yield piece(batch.column("block")[0].as_py(), total)

    size = min(BLOCK, 1 << bits)
    parts = texts.mapInArrow(count, "block long, cells array<binary>")
    table = np.zeros(1 << bits, np.int32)
    for row in parts.groupBy("block").applyInArrow(add, "block long, cells array<binary>").collect():
        table[row["block"] * BLOCK : row["block"] * BLOCK + size] = from_planes(row["cells"], size)
    return table
