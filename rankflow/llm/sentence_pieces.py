"""SentencePiece encoding and decoding by suffix-array matching.

The words of a batch that are new to a task are joined into one text and its
suffixes are sorted.  Two binary searches per piece of the vocabulary then give
the range of suffixes that begin with it, and so every place where it occurs.  These occurrences are the
edges of the words' lattices.  Sorted by position, they are relaxed in the
model's order: of the edges that join two neighbouring pieces the best-scored,
and of equal ones the leftmost, replaces them, until none is left.

This is for models of merged pairs (BPE) with identity normalisation.  In these
no piece goes on from a letter into a space, so words are encoded apart.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from rankflow.llm.texts import bounded_chunks

SPACE = "▁"
#: Letters whose suffixes are sorted at once, and words a task remembers.
SORTED_AT_ONCE, REMEMBERED_WORDS = 400_000, 400_000
#: Letters from which a word is relaxed on its own, and letters of a word relaxed at once.
LONG_WORD, WHOLE_WORD = 64, 50_000
#: Pieces next to the end of a part that are encoded again with what follows.
UNSETTLED = 20
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceModel:
    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or proto.normalizer_spec.name != "identity":
            raise ValueError("only BPE models with identity normalisation are supported")
        if any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces if p.type == 1):
            raise ValueError("a piece of this model spans two words")
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.pieces = [p.piece for p in proto.pieces]
        self.kinds = [p.type for p in proto.pieces]
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == 6}
        self.unknown = self.kinds.index(2)
        self.spelled = [self._spell(p.piece, p.type) for p in proto.pieces]
        normal = [i for i, kind in enumerate(self.kinds) if kind == 1]
        self.ids = np.array(normal)
        # Place of each piece in the order of merging; the last entry stands for "no piece".
        order = np.unique([-p.score for p in proto.pieces], return_inverse=True)[1]
        self.order = np.append(order, len(order)).astype(np.int64)
        self.longest = max(len(self.pieces[i]) for i in normal)
        self.sizes = np.array([len(self.pieces[i]) for i in normal])
        self.sought = np.array([self.pieces[i] for i in normal], f"U{self.longest + 1}")
        # Longer than any suffix and filled with the last letter there is: sorts behind all that begin with the piece.
        self.after = np.array([self.pieces[i].ljust(self.longest + 1, "\U0010ffff") for i in normal])
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _spell(piece: str, kind: int) -> bytes:
        """What a piece adds to a decoded text, by its kind: byte, control, unknown or plain."""
        if kind == 6:
            return bytes([int(piece[1:-1], 16)])
        return {3: b"", 2: " ⁇ ".encode()}.get(kind, piece.replace(SPACE, " ").encode())

    def _edges(self, text: str) -> np.ndarray:
        """The piece that starts at each place and has each size, -1 where none does."""
        letters = np.frombuffer((text + "\0" * self.longest).encode("utf-32-le"), np.uint32)
        windows = np.lib.stride_tricks.sliding_window_view(letters, self.longest)[: len(text)]
        suffixes = np.ascontiguousarray(windows).view(f"U{self.longest}").ravel()
        order = np.argsort(suffixes)
        ordered = suffixes[order]
        first, last = np.searchsorted(ordered, self.sought), np.searchsorted(ordered, self.after)
        counts = last - first
        starts = order[np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
        edges = np.full((len(text), self.longest + 2), -1, np.int32)
        edges[starts, np.repeat(self.sizes, counts)] = np.repeat(self.ids, counts)
        return edges

    def _relax(self, edges: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the pieces of many words, in the order of the text.

        In each round every word that still has an edge over two pieces takes its best.
        """
        begin = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        end, counts, done = begin + 1, sizes, []

        def rate(i: np.ndarray) -> np.ndarray:
            """Order of the edges over the pieces i and i + 1."""
            size = np.minimum(end[i + 1] - begin[i], self.longest + 1)
            return self.order[edges[begin[i], size]]

        rank = np.full(len(begin), self.order[-1])
        inner = np.setdiff1d(np.arange(len(begin)), np.cumsum(counts) - 1, assume_unique=True)
        rank[inner] = rate(inner)
        while len(begin):
            first = np.cumsum(counts) - counts
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), first)
            going = best >> 32 < self.order[-1]
            at = best[going] & 0xFFFFFFFF
            end[at] = end[at + 1]
            keep = np.repeat(going, counts)
            done.append((begin[~keep], end[~keep]))
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            begin, end, rank, counts = begin[keep], end[keep], rank[keep], counts[going] - 1
            first = np.cumsum(counts) - counts
            rank[at] = self.order[-1]
            changed = np.concatenate([at[at + 1 < first + counts], at[at > first] - 1])
            rank[changed] = rate(changed)
        begin, end = (np.concatenate(x) for x in zip(*done, strict=True))
        by_place = np.argsort(begin)
        return begin[by_place], end[by_place]

    def _relax_long(self, edges: np.ndarray, start: int, end: int) -> tuple[list[int], list[int]]:
        """The same for one long word, whose edges wait in a heap."""
        after = {i: i + 1 for i in range(start, end)}  # end of the piece at each place
        before = {i + 1: i for i in range(start, end)}  # and start of the one that ends there
        waiting: list[tuple] = []

        def offer(a: int, b: int) -> None:
            """The edge over the pieces a to b and b to the next end, if there is one."""
            piece = edges[a, min(after[b] - a, self.longest + 1)]
            if piece >= 0:
                heapq.heappush(waiting, (self.order[piece], a, b, after[b]))

        for i in range(start, end - 1):
            offer(i, i + 1)
        while waiting:
            _, a, b, c = heapq.heappop(waiting)
            if after.get(a) == b and after.get(b) == c:
                del after[b], before[b]
                after[a], before[c] = c, a
                if a > start:
                    offer(before[a], a)
                if c < end:
                    offer(a, c)
        begins = sorted(after)
        return begins, [after[a] for a in begins]

    def _learn(self, words: list[str]) -> None:
        words.sort(key=len)
        at = 0
        while at < len(words):
            batch, size = [], 0
            while at < len(words) and (not batch or size + len(words[at]) < SORTED_AT_ONCE):
                batch.append(words[at])
                size += len(words[at]) + 1
                at += 1
            text = "\0".join(batch)  # each word is relaxed alone, so no edge counts across this mark
            edges = self._edges(text)
            sizes = np.fromiter(map(len, batch), np.int64, len(batch))
            starts = np.cumsum(sizes + 1) - sizes - 1
            short = int(np.searchsorted(sizes, LONG_WORD))
            parts = [self._relax(edges, starts[:short], sizes[:short])] if short else []
            parts += [self._relax_long(edges, a, a + n) for a, n in zip(starts[short:].tolist(), sizes[short:].tolist(), strict=True)]
            begin, end = (np.concatenate(x).astype(np.int64) for x in zip(*parts, strict=True))
            ids = edges[begin, end - begin]
            bounds = np.searchsorted(begin, np.append(starts, len(text) + 1))
            lacking = np.flatnonzero(ids < 0)  # single letters that the vocabulary lacks
            spelled = [self._spelled_out(text[i]) for i in begin[lacking].tolist()]
            more = np.fromiter(map(len, spelled), np.int64, len(spelled))
            counts = np.ones(len(ids), np.int64)
            counts[lacking] = more
            ids = np.repeat(ids, counts)
            ids[ids < 0] = [i for letter in spelled for i in letter]
            places = (np.concatenate([[0], np.cumsum(counts)])[bounds] * 4).tolist()
            data = ids.tobytes()
            self.known.update(zip(batch, [data[a:b] for a, b in zip(places, places[1:], strict=False)], strict=True))

    def _spelled_out(self, letter: str) -> list[int]:
        return [self.bytes.get(b, self.unknown) for b in letter.encode()] if self.bytes else [self.unknown]

    def _ends(self, text: str) -> list[int]:
        """Where the pieces of one word end."""
        return self._relax_long(self._edges(text), 0, len(text))[1]

    def _parts(self, word: str) -> list[str]:
        """A very long word in parts that have the same pieces as the whole.

        A word's pieces are those of which any two neighbours stay as they are when
        encoded by themselves.  So a cut between two such pieces changes nothing.
        """
        parts, at = [], 0
        ends = self._ends(word[:WHOLE_WORD])
        while at + WHOLE_WORD < len(word):
            for k in range(len(ends) - UNSETTLED, 0, -1):
                cut = at + ends[k]
                following = self._ends(word[cut : cut + WHOLE_WORD])
                pair = word[at + ends[k - 1] : cut + following[0]]
                if self._ends(pair) == [ends[k] - ends[k - 1], len(pair)]:
                    break
            else:
                break
            parts.append(word[at:cut])
            at, ends = cut, following
        return [*parts, word[at:]]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; null and empty texts have none."""
        split = [_WORDS.findall(self.prefix + text.replace(" ", SPACE)) if text else [] for text in texts]
        split = [[part for word in words for part in (self._parts(word) if len(word) > WHOLE_WORD else (word,))] for words in split]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn(list({word for words in split for word in words if word not in self.known}))
        return [np.frombuffer(b"".join([self.known[word] for word in words]), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; bytes that aren't UTF-8 become U+FFFD."""
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" " if self.prefix else "")


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ``piece_ids`` of the whole text and ``decoded``, the text they give back.

    Decoding restores a text exactly unless it holds the mark for spaces itself,
    which comes back as a space.  Null and empty texts have no pieces and decode to
    an empty text.  Repeated rows stay; other columns are ignored; an empty table
    gives an empty one.  Words of any length are encoded in parts of bounded size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model)
        for chunk in bounded_chunks(batches, limit=4 << 20):
            ids = pieces.encode(chunk.column("text").to_pylist())
            decoded = [pieces.decode(i) for i in ids]
            columns = [chunk.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "piece_ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, piece_ids array<int>, decoded string")
