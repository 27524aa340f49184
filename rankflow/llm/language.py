"""Language identification by compression: prediction by partial matching.

A model per language predicts each byte of a word from up to four bytes before
it, starting at the space in front of the word.  Where a context never saw the
byte, the model pays for an escape and drops to the next shorter context, and
at last to a flat guess over all bytes.  The language whose frozen statistics
give a text the shortest code is the answer.

Fitting turns the context trees into one sorted table.  For every context and
next byte seen in any language it holds the code length in each language,
escapes included, so texts are scored with array look-ups, once per distinct word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rankflow.llm.texts import bounded_chunks, sums_by_text, word_dictionary

#: Bytes of context.
ORDER = 4
UNKNOWN = "und"


@dataclass
class LanguageModels:
    languages: list[str]
    seen: list[np.ndarray]  # by order: sorted codes of context and next byte
    lengths: list[np.ndarray]  # their code lengths, a column per language
    contexts: list[np.ndarray]  # by order: sorted codes of contexts
    escapes: list[np.ndarray]  # code lengths of an escape from them

    def word_lengths(self, words: list[str]) -> np.ndarray:
        """Code length (nats) of each word in each language, a row per word."""
        data, word_of = _spelled(words)
        total = np.zeros((len(data), len(self.languages)))
        todo = np.flatnonzero(data != 32)
        todo = np.union1d(todo, np.flatnonzero((data == 32) & (np.diff(word_of, append=-1) != 0)))
        for order in range(ORDER, -1, -1):
            codes = _codes(data, order)[todo]
            # A context must not reach into the word before.
            inside = (todo >= order) & (word_of[np.maximum(todo - order, 0)] == word_of[todo])
            at = np.minimum(np.searchsorted(self.seen[order], codes), len(self.seen[order]) - 1)
            found = inside & (self.seen[order][at] == codes)
            total[todo[found]] += self.lengths[order][at[found]]
            left = inside & ~found
            codes = codes[left] >> np.uint64(8)
            at = np.minimum(np.searchsorted(self.contexts[order], codes), len(self.contexts[order]) - 1)
            known = self.contexts[order][at] == codes
            total[todo[left][known]] += self.escapes[order][at[known]]
            todo = todo[~found]
        total[todo] += np.log(256)
        return sums_by_text(total, np.searchsorted(word_of, np.arange(len(words) + 1)))


def _spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes, each word with a space before and after it, and the
    word that each byte belongs to."""
    coded = [b" %b " % word.encode() for word in words]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    return np.frombuffer(b"".join(coded), np.uint8), np.repeat(np.arange(len(coded)), sizes)


def _codes(data: np.ndarray, order: int) -> np.ndarray:
    """Each byte and the ``order`` bytes before it, as one number."""
    codes = data.astype(np.uint64)
    for back in range(1, order + 1):
        codes[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    return codes


def fit_languages(sample: list[tuple[str, str]]) -> LanguageModels:
    """Models of the languages in (language, text) pairs."""
    texts = defaultdict(list)
    for language, text in sample:
        texts[language].append(text)
    models = LanguageModels(sorted(texts), [], [], [], [])
    counts = []  # by language and order: codes and how often they occur
    for language in models.languages:
        words, codes, _ = word_dictionary(pc.ascii_lower(pa.array(texts[language], pa.string())))
        data, word_of = _spelled(words)
        often = np.bincount(codes, minlength=len(words))[word_of]
        predicted = np.diff(word_of, prepend=-1) == 0  # all but the space in front
        own = []
        for order in range(ORDER + 1):
            inside = predicted & (np.arange(len(data)) >= order)
            inside[order:] &= word_of[: len(data) - order] == word_of[order:]
            codes_here, place = np.unique(_codes(data, order)[inside], return_inverse=True)
            own.append((codes_here, np.bincount(place, often[inside])))
        counts.append(own)
    shape = len(models.languages)
    for order in range(ORDER + 1 if shape else 0):
        seen = np.unique(np.concatenate([own[order][0] for own in counts]))
        contexts = np.unique(seen >> np.uint64(8))
        lengths, escapes = np.zeros((len(seen), shape)), np.zeros((len(contexts), shape))
        context_of = np.searchsorted(contexts, seen >> np.uint64(8))
        if order:
            shorter = np.searchsorted(models.seen[-1], seen & np.uint64((1 << 8 * order) - 1))
        for k, own in enumerate(counts):
            codes, often = own[order]
            place = np.searchsorted(seen, codes)
            total = np.bincount(context_of[place], often, len(contexts))
            kinds = np.bincount(context_of[place], minlength=len(contexts))
            # A context gives escapes one count for each different byte it has seen.
            known = kinds > 0
            escapes[known, k] = np.log((total + kinds)[known] / kinds[known])
            lengths[:, k] = escapes[context_of, k] + (models.lengths[-1][shorter, k] if order else np.log(256))
            lengths[place, k] = np.log((total + kinds)[context_of[place]] / often)
        for table, part in ((models.seen, seen), (models.lengths, lengths), (models.contexts, contexts), (models.escapes, escapes)):
            table.append(part)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to ``docs``, which needs ``text``.

    ``score`` is the probability of the language if all were equally likely
    before.  A text that is null or has no letter gets ``und`` and 0, as do all
    texts if no language was learned.  Equal code lengths go to the language first in
    the alphabet.  Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in bounded_chunks(batches):
            texts = chunk.column("text")
            names = np.full(len(texts), UNKNOWN, object)
            scores = np.zeros(len(texts))
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if models.languages and lettered.any():
                words, codes, starts = word_dictionary(pc.ascii_lower(texts))
                lengths = sums_by_text(models.word_lengths(words)[codes], starts)
                best = lengths.argmin(axis=1)
                chance = 1 / np.exp(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
                names[lettered] = np.array(models.languages, object)[best[lettered]]
                scores[lettered] = chance[lettered]
            yield pa.record_batch([*chunk.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*chunk.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(identify, schema)
