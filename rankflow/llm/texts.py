"""Texts as Arrow columns inside a task: bounded chunks and word dictionaries.

Word-based operators do their per-word work once per distinct word of a chunk;
Arrow finds the distinct words, so Python never loops over running text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once in a task.  A longer single text is one chunk.
CHUNK_BYTES = 2 << 20


def bounded_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold at most ``limit`` bytes in ``column``,
    or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def word_dictionary(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Splits texts at ASCII white space.

    Returns the distinct words, the running text as positions in them, and
    where each text starts in it (one entry more than texts).  Null is an
    empty text.  The empty word stands where white space begins or ends a text.
    """
    if not len(texts):
        return [], np.zeros(0, np.int32), np.zeros(1, np.int64)
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), starts - starts[0]


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per word, or one row per word) in each text."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]
