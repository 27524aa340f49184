"""Token-id files: documents' token ids as packed 64-bit words.

A file set is a Parquet folder.  A row is a block of consecutive documents: the
documents' ids and token counts, the tokens of all of them as Simple-8b words
(see ``word_packing``), and the offsets and escapes needed to decode any part.
``part`` and ``part_start`` (tokens of the part before the block) give the order
of blocks, and documents run through the set in ascending order of ``doc_id``.

Spark writes the files, so they may lie in any store that it reaches, and a
failed task leaves nothing behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.texts import bounded_chunks
from rankflow.llm.token_ids import TextEncoder
from rankflow.llm.word_packing import PackedWords, pack, unpack

#: A block ends with the document that reaches this many tokens.
BLOCK_TOKENS = 1 << 17

BLOCKS = (
    "part int, part_start long, doc_ids array<long>, doc_tokens array<int>, n_tokens long,"
    " words binary, offsets binary, escape_places binary, escape_values binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encodes whole texts, each followed by ``end_id``, and writes them to ``path``.

    A null or empty text is its end id alone.  Documents that share a ``doc_id``
    follow each other by a hash of the text, identical rows in any order, and may
    lie in several parts.  An empty table gives an empty file set.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json, end_id)
        part, part_start = TaskContext.get().partitionId(), 0
        schema = pa.schema(
            [("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32())), ("n_tokens", pa.int64())]
            + [(name, pa.binary()) for name in ("words", "offsets", "escape_places", "escape_values")]
        )
        for chunk in bounded_chunks(batches):
            ids, starts = encoder.encode(chunk.column("text"))
            doc_ids = chunk.column("doc_id").to_pylist()
            first = 0
            while first < len(doc_ids):
                last = min(int(np.searchsorted(starts, starts[first] + BLOCK_TOKENS)), len(doc_ids))
                packed = pack(ids[starts[first] : starts[last]])
                row = [part, part_start, doc_ids[first:last], np.diff(starts[first : last + 1]), packed.size]
                row += [a.tobytes() for a in (packed.words, packed.offsets, packed.escape_places, packed.escape_values)]
                yield pa.record_batch([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)
                first, part_start = last, part_start + packed.size

    # Tie-breakers let a doc_id that many rows share spread over several parts.
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("_text"), F.monotonically_increasing_id().alias("_row"))
    order = ["doc_id", "_text", "_row"]
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("doc_id", "text").mapInArrow(encode, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, from the files: doc_id, start (tokens of all
    documents before it), n_tokens and the crc32 of its ids as little-endian
    unsigned 32-bit integers.

    The driver sees one number per part, never a document.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = dict(zip([p["part"] for p in parts], np.cumsum([0, *(p["n"] for p in parts)]).tolist(), strict=False))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(_packed(row)).astype("<u4")
                ends = np.cumsum(row["doc_tokens"], dtype=np.int64)
                begins = ends - row["doc_tokens"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                columns = [row["doc_ids"], begins + row["part_start"] + before[row["part"]], row["doc_tokens"], sums]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _packed(row: dict) -> PackedWords:
    kinds = {"words": np.uint64, "offsets": np.int64, "escape_places": np.int64, "escape_values": np.uint64}
    return PackedWords(*(np.frombuffer(row[name], kind) for name, kind in kinds.items()), row["n_tokens"])
