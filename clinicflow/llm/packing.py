"""Packing token pieces into training sequences of fixed capacity.

Bounded-space online best fit: pieces arrive one by one, and each goes to the open sequence with the least free space
that still holds it. A bitset has one bit per free space, so finding that sequence is one bit scan. The number of
open sequences is fixed; when a new one is needed beyond it, the fullest closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import corpus
from clinicflow.llm.tokens import encoder, tokenizer_file

CAPACITY = 4096
OPEN_SEQUENCES = 1024
BYTES_PER_PACKER = 64 << 20
END_ID = 1
ROWS_AT_ONCE = 1000  # a batch of long texts would fill a worker's memory


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(begin, ROWS_AT_ONCE)


class BestFit:
    """Places lengths of 1 to ``capacity`` into sequences, with at most ``limit`` of them open."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free_bits, self.open, self.started = 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of the next piece."""
        if fits := self.free_bits >> length:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            free, sequence = self.capacity, self.started
            self.started += 1
        if left := free - length:
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every document, an end id included, cut only where a document exceeds ``capacity``.

    Reads ``doc_id`` and ``text`` and returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text is the end id
    alone. Rows with the same or a null ``doc_id`` each keep their own pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = END_ID.to_bytes(4, "little")
        for batch in _small(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist()), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(
    pieces: DataFrame, packers: int, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity`` each, as
    from :func:`token_pieces`; other columns stay). ``packers`` tasks each pack their share into sequences of their own.

    Pieces arrive in the order of a hash of their document, so the same pieces are packed alike when a task runs
    again. An empty table gives an empty result.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, first = BestFit(capacity, open_sequences), TaskContext.get().partitionId() << 40
        for batch in _small(batches):
            placed = np.array([fit.place(n) for n in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    order = F.xxhash64("doc_id", "piece")
    dealt = pieces.repartition(packers, order).sortWithinPartitions(order, *pieces.columns)
    return dealt.mapInArrow(place, f"{_ddl(pieces)}, sequence_id long, offset long")


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in frame.dtypes)


def packers_for(docs: DataFrame) -> int:
    """One task for each 64 MB of text."""
    return 1 + corpus.text_bytes(docs) // BYTES_PER_PACKER


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of ``docs`` with their places in packed sequences."""
    return pack(token_pieces(docs, tokenizer or tokenizer_file(), capacity), packers_for(docs), capacity)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    docs = corpus.read(spark, folder, "documents")
    pieces = token_pieces(docs, tokenizer_file())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))  # no ids are shuffled
    return pack(pieces, packers_for(docs))
