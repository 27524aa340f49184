"""Toxicity from subword embeddings.

A word is the mean of the embeddings of its character n-grams, so a misspelt or
inflected form that was never seen lies near the forms that were.  The few most
toxic passages of a text, of two words each, are averaged and go through a linear
softmax.  So a text is judged by its worst words, however long it is and wherever
they stand, but not by a single one.

Embeddings and softmax are fitted together by gradient descent.  Labels are
given for whole texts only.  So a toxic text first counts as toxic throughout,
and later only by its worst passages, against the worst passages of clean texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rankflow.llm.texts import bounded_chunks, word_dictionary

#: Words in a passage.
PASSAGE = 2
#: Passages by which a text is judged.
WORST = 3
#: Log-odds that passages are toxic of which no n-gram is known.
NOTHING_SAID = -0.5
#: Lengths of n-grams, with a mark at both ends of a word.
NGRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 17
DIMENSIONS = 4


def ngram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams of the words, and the word of each."""
    letters = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    word_of = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    buckets, owners = [], []
    for n in NGRAMS:
        m = max(len(letters) - n + 1, 0)
        inside = np.flatnonzero(word_of[:m] == word_of[len(letters) - m :])
        code = np.full(len(inside), n, np.uint64)
        for k in range(n):
            code = (code ^ letters[inside + k]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        buckets.append((code % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(word_of[inside])
    return np.concatenate(buckets), np.concatenate(owners)


def passages(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every passage, given where texts start.

    The last passage of a text ends with it and may overlap the one before.  A
    text without words has none.
    """
    sizes = np.diff(starts)
    counts = -(-sizes // PASSAGE)
    text_of = np.repeat(np.arange(len(sizes)), counts)
    place = (np.arange(counts.sum()) - (np.cumsum(counts) - counts)[text_of]) * PASSAGE
    lengths = np.minimum(sizes, PASSAGE)[text_of]
    return starts[:-1][text_of] + np.minimum(place, sizes[text_of] - lengths), lengths, text_of


def worst_passages(logits: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """The ``WORST`` most toxic passages of every text, or all it has, by text."""
    order = np.lexsort([-logits, text_of])
    return order[np.arange(len(order)) - np.searchsorted(text_of, text_of) < WORST]


@dataclass
class ToxicityModel:
    """What scoring needs: each bucket's embedding times the softmax weights."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance that each text is toxic; one without words has the chance of
        a passage that says nothing."""
        words, codes, starts = word_dictionary(pc.utf8_lower(texts))
        buckets, owners = ngram_buckets(words)
        counts = np.maximum(np.bincount(owners, minlength=len(words)), 1)
        values = np.bincount(owners, self.weights[buckets], len(words)) / counts
        first, lengths, text_of = passages(starts)
        sums = np.concatenate([[0], np.cumsum(values[codes])])
        logits = (sums[first + lengths] - sums[first]) / lengths
        chosen = worst_passages(logits, text_of)
        counts = np.bincount(text_of[chosen], minlength=len(texts))
        worst = np.bincount(text_of[chosen], logits[chosen], len(texts)) / np.maximum(counts, 1)
        return 1 / (1 + np.exp(-(worst + self.bias).clip(-500, 500)))


class _Adam:
    def __init__(self, value: np.ndarray, rate: float):
        self.value, self.rate, self.steps = value, rate, 0
        self.mean, self.square = np.zeros_like(value), np.zeros_like(value)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        scale = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self.value -= scale * self.mean / (np.sqrt(self.square) + 1e-8)


def _mean_by(owners: np.ndarray, members: np.ndarray, n_owners: int, n_members: int):
    """Averages rows of ``members`` per owner, and sends gradients back."""
    share = 1 / np.maximum(np.bincount(owners, minlength=n_owners), 1)

    def gather(rows: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(owners, column[members], n_owners) for column in rows.T], axis=1) * share[:, None]

    def back(gradient: np.ndarray) -> np.ndarray:
        scaled = gradient * share[:, None]
        return np.stack([np.bincount(members, column[owners], n_members) for column in scaled.T], axis=1)

    return gather, back


def fit_toxicity(sample: list[tuple[int, str]], first_steps: int = 60, steps: int = 20, refinements: int = 8) -> ToxicityModel:
    """Fits on (0 or 1, text) pairs.  Without both labels, every text gets the
    chance of the one label there is, or one half."""
    labels = np.array([label for label, _ in sample], np.int64)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 0.0 if not len(labels) else 6.0 * (2 * labels[0] - 1))
    words, codes, starts = word_dictionary(pc.utf8_lower(pa.array([text for _, text in sample], pa.string())))
    first, lengths, text_of = passages(starts)
    toxic = labels[text_of] == 1
    buckets, owners = ngram_buckets(words)
    per_word = np.maximum(np.bincount(owners, minlength=len(words)), 1)

    draw = np.random.default_rng(7)
    table = _Adam(draw.normal(0, 1e-3, (BUCKETS, DIMENSIONS)), 0.05)
    softmax = _Adam(draw.normal(0, 1, (DIMENSIONS, 2)), 0.05)

    def descend(chosen: np.ndarray, owner: np.ndarray, steps: int) -> None:
        """Gradient steps of embeddings and softmax together; passages of the same
        ``owner`` (0, 1, ...) are judged by their average."""
        sizes = lengths[chosen]
        slots = np.repeat(first[chosen] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        used, members = np.unique(codes[slots], return_inverse=True)
        own_buckets, own_words = ngram_buckets([words[u] for u in used])
        to_words, from_words = _mean_by(own_words, own_buckets, len(used), BUCKETS)
        to_owners, from_owners = _mean_by(np.repeat(owner, sizes), members, owner.max() + 1, len(used))
        marked = np.bincount(owner, toxic[chosen]) > 0
        truth = np.stack([~marked, marked], axis=1)
        # Halfway between counting averages alike and counting both labels alike.
        weight = np.where(marked, np.sqrt((~marked).sum() / marked.sum()), 1)[:, None]
        weight /= weight.sum()
        for _ in range(steps):
            means = to_owners(to_words(table.value))
            logits = means @ softmax.value + [0, NOTHING_SAID]
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - truth) * weight
            table_gradient = from_words(from_owners(error @ softmax.value.T))
            softmax.step(means.T @ error)
            table.step(table_gradient)

    # At first all passages of toxic texts against as many of clean ones, each by itself.
    clean = np.flatnonzero(~toxic)
    chosen = np.union1d(np.flatnonzero(toxic), draw.choice(clean, min(len(clean), toxic.sum()), replace=False))
    descend(chosen, np.arange(len(chosen)), first_steps)
    hard = np.zeros((0, 2), np.int64)
    for turn in range(refinements):
        weights = table.value @ (softmax.value[:, 1] - softmax.value[:, 0])
        sums = np.concatenate([[0], np.cumsum((np.bincount(owners, weights[buckets], len(words)) / per_word)[codes])])
        worst = worst_passages((sums[first + lengths] - sums[first]) / lengths, text_of)
        # Then the worst passages of each toxic text, against all that were ever the
        # worst of a clean text.
        picked = np.stack([worst, turn * len(starts) + text_of[worst]], axis=1)
        hard = np.concatenate([hard, picked[~toxic[worst]]])
        both = np.concatenate([hard, picked[toxic[worst]]])
        descend(both[:, 0], np.unique(both[:, 1], return_inverse=True)[1], steps)
    return ToxicityModel(table.value @ (softmax.value[:, 1] - softmax.value[:, 0]), NOTHING_SAID)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) to ``docs``, which needs ``text``.

    Whole texts are read.  Null and empty texts get the score of a text without
    words.  An existing column ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in bounded_chunks(batches):
            yield pa.record_batch([*chunk.columns, pa.array(model.score(chunk.column("text")))], names=[*chunk.schema.names, "toxicity"])

    return docs.mapInArrow(score, StructType([*docs.schema]).add("toxicity", "double"))
