"""Spelling variants: words one edit apart, grouped under the form that is common.

Two words one edit apart either have the same length and differ in one letter, or
the longer one gives the shorter when a letter is deleted.  So every word
generates its deletions and its replacements by a smaller letter, and each pair of
neighbours is met once.  The edits are looked up in Bloom filters of all words, one
filter per word length, which every task holds.  Only what the filters let
through is written out and joined with the vocabulary, which removes the false ones.

A word's hash is a sum over its letters, so an edit's hash follows from the word's
hash without spelling the edit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.session import materialize

#: What a word is made of: ASCII letters and the letters and signs of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
_CODES = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint32)

#: Words of this length or more share a filter.
LAST_SHARD = 64
#: Filter bits per word, and least 64-bit blocks in a filter.
BITS_PER_WORD, LEAST_BLOCKS = 16, 4_096
#: Most blocks of all filters together (32 MB).  A vocabulary that needs more gets fewer
#: bits per word, so more false candidates are shuffled; results stay the same.
MOST_BLOCKS = 1 << 22
#: Blocks that one task fills, words that one task edits, letters edited at once.
SEGMENT, WORDS_PER_TASK, LETTERS_AT_ONCE = 1 << 13, 50_000, 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def words_of(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """doc_id and word for every run of at least ``shortest`` letters of the texts.

    Only A-Z are lower-cased.  Null and empty texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _letter_values(codes: np.ndarray) -> np.ndarray:
    return _mixed((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _BASE, np.uint64), dtype=np.uint64)


def _slots(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The block of each hash and the four bits that it sets there."""
    hashes = _mixed(hashes)
    bits = [np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63)) for k in range(4)]
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and letter codes (a row per word) of the words of each length."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        text = "".join(words.take(pa.array(own)).to_pylist())
        yield own, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(own), length)


def _build_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter for each word length, as arrays of 64-bit blocks."""
    shard = F.least(F.char_length("word"), F.lit(LAST_SHARD))
    counts = {r["shard"]: r["count"] for r in vocabulary.groupBy(shard.alias("shard")).count().collect()}
    share = min(BITS_PER_WORD / 64, (MOST_BLOCKS - LAST_SHARD * LEAST_BLOCKS) / max(sum(counts.values()), 1))
    blocks = {length: LEAST_BLOCKS + int(n * share) for length, n in counts.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, codes in _by_length(batch.column("word")):
                length = min(codes.shape[1], LAST_SHARD)
                hashes = (_letter_values(codes) * _powers(codes.shape[1])).sum(axis=1, dtype=np.uint64)
                block, bits = _slots(hashes, blocks[length])
                columns = [np.full(len(own), length), block // SEGMENT, block % SEGMENT, np.bitwise_or.reduce(bits).view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["shard", "segment", "block", "bits"])

    def fill(rows: pa.Table) -> pa.Table:
        part = np.zeros(SEGMENT, np.int64)
        np.bitwise_or.at(part, rows["block"].to_numpy(), rows["bits"].to_numpy())
        return pa.table({"shard": rows["shard"][:1], "segment": rows["segment"][:1], "part": pa.array([part.tobytes()])})

    placed = vocabulary.select("word").mapInArrow(place, "shard long, segment long, block long, bits long")
    filters = {length: np.zeros((-(-n // SEGMENT), SEGMENT), np.uint64) for length, n in blocks.items()}
    for row in placed.groupBy("shard", "segment").applyInArrow(fill, "shard long, segment long, part binary").toLocalIterator():
        filters[row["shard"]][row["segment"]] = np.frombuffer(row["part"], np.uint64)
    return {length: f.reshape(-1)[: blocks[length]] for length, f in filters.items()}


def _passed(hashes: np.ndarray, blocks: np.ndarray | None) -> np.ndarray:
    """Positions of the hashes that a filter holds, or seems to."""
    if blocks is None:
        return np.zeros(0, np.int64)
    block, bits = _slots(hashes, len(blocks))
    found, kept = blocks[block], np.arange(len(hashes))
    for bit in bits:
        hit = found[kept] & bit[kept] != 0
        kept = kept[hit]
    return kept


def _spelled(codes: np.ndarray) -> pa.Array:
    """Words from rows of letter codes."""
    text = np.ascontiguousarray(codes).view(f"<U{codes.shape[1]}").reshape(-1)
    return pa.array(text.tolist(), pa.string())


def _edits(codes: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Deletions and replacements of words of one length that the filters let through:
    the position of the word that was edited, and the edit."""
    count, length = codes.shape
    terms = _letter_values(codes) * _powers(length)
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    total = upto[:, -1:]
    if length > 1:
        # Of a repeated letter only the last is deleted: the others give the same word.
        word, place = np.nonzero(np.pad(codes[:, 1:] != codes[:, :-1], ((0, 0), (0, 1)), constant_values=True))
        hashes = (upto - terms + (total - upto) * np.uint64(_INVERSE))[word, place]
        hit = _passed(hashes, filters.get(min(length - 1, LAST_SHARD)))
        word, place = word[hit], place[hit]
        for at in range(0, len(word), max(LETTERS_AT_ONCE // length, 1)):
            own = slice(at, at + max(LETTERS_AT_ONCE // length, 1))
            kept = np.arange(length - 1) + (np.arange(length - 1) >= place[own, None])
            yield word[own], _spelled(codes[word[own, None], kept])
    values, powers = _letter_values(_CODES), _powers(length)
    flat, rest = codes.reshape(-1), (total - terms).reshape(-1)
    for at in range(0, len(flat), LETTERS_AT_ONCE):
        slot, letter = np.nonzero(_CODES < flat[at : at + LETTERS_AT_ONCE, None])
        slot += at
        hit = _passed(rest[slot] + values[letter] * powers[slot % length], filters.get(min(length, LAST_SHARD)))
        slot, letter = slot[hit], letter[hit]
        for part in np.array_split(np.arange(len(slot)), len(slot) * length // LETTERS_AT_ONCE + 1):
            edited = codes[slot[part] // length]
            edited[np.arange(len(part)), slot[part] % length] = _CODES[letter[part]]
            yield slot[part] // length, _spelled(edited)


def _neighbours(vocabulary: DataFrame, words: int) -> DataFrame:
    """word, n, other and other_n for every two words one edit apart, in both directions."""
    filters = vocabulary.sparkSession.sparkContext.broadcast(_build_filters(vocabulary))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, codes in _by_length(batch.column("word")):
                for word, edits in _edits(codes, filters.value):
                    yield pa.record_batch([*batch.take(pa.array(own[word])).columns, edits], names=["word", "n", "other"])

    spread = vocabulary.repartition(words // WORDS_PER_TASK + 1)
    candidates = spread.mapInArrow(edit, "word string, n long, other string")
    pairs = materialize(candidates.join(vocabulary.selectExpr("word as other", "n as other_n"), "other").select("word", "n", "other", "other_n"))
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def group_spellings(words: DataFrame, shortest: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """Every word with the common form that it seems to be a variant of.

    ``words`` has a row, with ``word``, for each time that a word occurs.  Words of
    fewer than ``shortest`` letters or ``least`` occurrences are left out.  Words are
    near if one inserted, deleted or replaced letter tells them apart.  A word's form
    is its most frequent near word (of equals the first in code-point order), if that
    occurs at least ``factor`` times as often.

    Returns word, form (null if none), root (the last form, reached from form to form;
    the word itself if it has none), n (occurrences), n_near (near words) and form_n.
    Words must be made of ``LETTERS``, with A-Z in lower case.  Null is no word, and no
    words give no rows; other columns are ignored.
    """
    long_enough = words.where(F.char_length("word") >= shortest)
    vocabulary = materialize(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    near = _neighbours(vocabulary, vocabulary.count()).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"), "n")).alias("best")
    )
    has_form = -F.col("best.less") >= factor * F.col("best.n")
    near = near.select("word", "n_near", F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n"))
    near = materialize(near)
    # Each form occurs more often than the word before it, so there are no cycles, and
    # every step doubles how far a word sees.
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.selectExpr("word as root", "root as next")
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
        if not moved:
            break
    found = vocabulary.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
