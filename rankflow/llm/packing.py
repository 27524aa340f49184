"""Packing documents into fixed-length training sequences.

Each task packs its own documents online by the sum-of-squares rule.  A
document longer than a sequence first fills whole sequences.  What is left of
it goes into the open sequence whose fill level makes the sum, over all
levels, of the squared number of open sequences smallest.  That keeps the open
sequences spread over many levels, so that a later document finds one it
completes.

At the end of a task the fullest open sequences are topped up with pieces cut
from the emptiest ones.  The one partly filled sequence that remains is divided
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rankflow.llm.texts import bounded_chunks
from rankflow.llm.token_ids import TextEncoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

#: Open sequences a task holds before it tops them up and starts afresh.
MOST_OPEN = 6_000

#: Sequence ids of one task start at its partition number times this.
IDS_PER_TASK = 1 << 33


class Packer:
    """Packs pieces of token ids; finished pieces gather in ``rows``, and their ids in
    ``ids`` if wanted."""

    def __init__(self, length: int, first_id: int = 0, with_ids: bool = False):
        self.length, self.next_id, self.with_ids = length, first_id, with_ids
        # Entry h counts the open sequences with h tokens.  The halves at both
        # ends make one formula hold for opening and for completing a sequence.
        self.levels = np.zeros(length + 1)
        self.levels[0], self.levels[length] = 0.5, -0.5
        self.usable = np.full(length + 1, -np.inf)
        self.usable[0] = 0.5
        self.open: dict[int, list[list]] = {}
        self.n_open = 0
        self.rows: list[tuple] = []
        self.ids: list[np.ndarray] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        size, whole = len(ids), len(ids) // self.length * self.length
        for start in range(0, whole, self.length):
            self._write([(doc_id, start, ids[start : start + self.length], size)])
        if size > whole:
            self._place((doc_id, whole, ids[whole:], size))
        if self.n_open > MOST_OPEN:
            self.finish()

    def _place(self, piece: tuple) -> None:
        size = len(piece[2])
        level = int(np.argmin(self.levels[size:] - self.usable[: self.length - size + 1]))
        pieces = self.open[level].pop() if level else []
        if level:
            self._count(level, -1)
        # A copy, so that an open sequence doesn't hold its whole batch in memory.
        pieces.append((*piece[:2], piece[2].copy(), piece[3]))
        if level + size == self.length:
            self._write(pieces)
        else:
            self.open.setdefault(level + size, []).append(pieces)
            self._count(level + size, 1)

    def _count(self, level: int, change: int) -> None:
        self.n_open += change
        self.levels[level] += change
        self.usable[level] = self.levels[level] or -np.inf

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(np.ascontiguousarray(ids)), doc_tokens, self.next_id, offset))
            if self.with_ids:
                self.ids.append(ids.astype(np.int32))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Closes all open sequences without padding."""
        waiting = [(level, pieces) for level in sorted(self.open) for pieces in self.open[level]]
        spare: list[tuple] = []  # pieces of the emptiest sequences, taken from the end
        first = 0
        while waiting[first:]:
            level, pieces = waiting.pop()
            while level < self.length and (spare or waiting[first:]):
                if not spare:
                    spare = waiting[first][1]
                    first += 1
                taken, rest = _cut(spare.pop(), self.length - level)
                pieces.append(taken)
                level += len(taken[2])
                if rest:
                    spare.append(rest)
            if level == self.length:
                self._write(pieces)
            else:
                spare = pieces
        while spare:  # up to one sequence's length, or a few pieces left over
            total = sum(len(p[2]) for p in spare)
            size, pieces = min(self.length, 1 << (total.bit_length() - 1)), []
            while size:
                taken, rest = _cut(spare.pop(0), size)
                pieces.append(taken)
                size -= len(taken[2])
                if rest:
                    spare.insert(0, rest)
            self._write(pieces)
        for level in self.open:
            self._count(level, -len(self.open[level]))
        self.open = {}

    def take_rows(self) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in list(zip(*self.rows, strict=True)) or [[]] * 7]
        names = [field.split()[0] for field in PIECES.split(", ")]
        if self.with_ids:
            columns.append(pa.array(self.ids, pa.list_(pa.int32())))
            names.append("ids")
        self.rows, self.ids = [], []
        return pa.record_batch(columns, names=names)


def _cut(piece: tuple, size: int) -> tuple[tuple, tuple | None]:
    doc_id, start, ids, doc_tokens = piece
    rest = (doc_id, start + size, ids[size:], doc_tokens) if len(ids) > size else None
    return (doc_id, start, ids[:size], doc_tokens), rest


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 4096, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens, with
    its token ``ids`` if wanted.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is its end id alone.  Repeated rows are packed as often as they
    occur.  An empty table gives no rows.  There is no shuffle: each input
    partition is packed where it is read, and a lost task packs its own
    partition again, under the same sequence ids.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json, end_id)
        packer = Packer(length, TaskContext.get().partitionId() * IDS_PER_TASK, with_ids)
        for chunk in bounded_chunks(batches):
            ids, starts = encoder.encode(chunk.column("text"))
            for doc_id, a, b in zip(chunk.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                packer.add(doc_id, ids[a:b])
            yield packer.take_rows()
        packer.finish()
        yield packer.take_rows()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES + ", ids array<int>" * with_ids)
