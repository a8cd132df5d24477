"""Packing tokenized documents into fixed-length sequences by bounded-space best fit.

A packer keeps a limited number of open sequences. A bitset has a bit for each amount of
free space that some open sequence has, so the tightest fit is its lowest bit at or above
the piece's length. When a new sequence would exceed the limit, the fullest one closes."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwire.llm.tokens import byte_bpe

#: The id that ends a document, and the open sequences of a packer. The long pieces of a batch
#: come first, so that many sequences have to stay open until the short ones come.
END, OPEN = 2, 4096


class BestFit:
    """Places pieces as they come; ``first`` is the number of the first sequence."""

    def __init__(self, capacity: int, most_open: int = OPEN, first: int = 0):
        self.capacity, self.most_open, self.next = capacity, most_open, first
        self.free, self.by_free, self.open = 0, [[] for _ in range(capacity + 1)], 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece and the piece's offset there."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            free, sequence, self.next = self.capacity, self.next, self.next + 1
        if free > length:
            self.by_free[free - length].append(sequence)
            self.free |= 1 << (free - length)
            self.open += 1
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free &= ~(1 << free)
        self.open -= 1
        return sequence


def pieces(size: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may fall short."""
    start, length = 0, size % capacity or min(size, capacity)
    while start < size:
        yield start, length
        start, length = start + length, capacity


def pack(documents: DataFrame, tokenizer: str, capacity: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for each piece of
    every row: a document is its token ids and an end id, null texts having the end id
    only, and documents longer than ``capacity`` are cut.

    Each split of the input is packed by itself, in one pass and without a shuffle; it
    leaves a few sequences that aren't full. The longest pieces of a batch go first.
    ``tokenizer`` is the path of a byte-level ``tokenizer.json`` on every executor."""

    def fill(batches):
        context = TaskContext.get()
        packer = BestFit(capacity, first=(context.partitionId() if context else 0) << 33)
        encode = byte_bpe(tokenizer)
        for batch in batches:
            ids = (np.array([*encode(t or ""), END], "<u4").tobytes() for t in batch.column(1).to_pylist())
            rows = [
                (at, piece, start, length, zlib.crc32(own[4 * start : 4 * (start + length)]))
                for at, own in enumerate(ids)
                for piece, (start, length) in enumerate(pieces(len(own) // 4, capacity))
            ]
            rows.sort(key=lambda r: -r[3])
            placed = [packer.place(r[3]) for r in rows]
            columns = [pa.array(x, pa.int64()) for x in (*zip(*rows, strict=True), *zip(*placed, strict=True))] if rows else []
            if columns:
                columns[0], columns[1] = batch.column(0).take(columns[0]), columns[1].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(fill, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
