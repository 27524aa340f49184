"""Token ids of whole texts from a ``tokenizers`` file.

Tokenizers that split text into words before applying their merges give a word
the same ids wherever it stands.  For those, each distinct word of a task is
tokenized once with the library's model and running text is assembled from the
results, which is several times faster than encoding running text.  Any other
tokenizer encodes each text directly.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from rankflow.llm.texts import word_dictionary

#: Distinct words a task remembers before it starts afresh (about 200 bytes each).
REMEMBERED_WORDS = 500_000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, read once by the caller and sent to tasks.

    ``folder`` defaults to the folder named in ``TOKENIZER_DIR``.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes Arrow text columns to token ids, one end id after each text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.end = np.array([end_id], np.uint32).tobytes()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.pattern = self._word_pattern(spec)
        self.known: dict[str, bytes] = {}
        self.letters = _byte_letters()

    @staticmethod
    def _word_pattern(spec: dict) -> regex.Pattern | None:
        """The pattern of words, if words are encoded apart from each other."""
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        normal = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        split = steps[0]
        apart = (
            normal == ["NFC", "Replace", "Lowercase"]
            and [s.get("type") for s in steps] == ["Split", "ByteLevel"]
            and (split["behavior"], split["invert"]) == ("Removed", True)
            and not steps[1]["add_prefix_space"]
            and not steps[1]["use_regex"]
        )
        return regex.compile(split["pattern"]["Regex"]) if apart else None

    def _direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def _learn(self, word: str) -> bytes:
        """Ids of a word that isn't known yet, as bytes."""
        known = word
        if not word.isascii():
            # Final sigma is lower-cased without regard to its place in the word.
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        if word.isalpha():
            ids = self._model_ids(word)
        else:
            parts = self.pattern.findall(word)
            ids = b"".join([self.known.get(part) or self._model_ids(part) for part in parts])
        self.known[known] = ids
        return ids

    def _model_ids(self, word: str) -> bytes:
        spelled = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
        self.known[word] = ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start (one entry
        more than texts).  A null text counts as empty."""
        if self.pattern is None or any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            parts = [self._direct(t or "") + self.end for t in texts.to_pylist()]
            return np.frombuffer(b"".join(parts), np.uint32), np.cumsum([0, *(len(p) // 4 for p in parts)])
        words, codes, starts = word_dictionary(pc.ascii_lower(texts))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        spelled = [ids if ids is not None else self._learn(word) for word, ids in zip(words, map(self.known.get, words), strict=True)]
        spelled.append(self.end)
        store = np.frombuffer(b"".join(spelled), np.uint32)
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled)) // 4
        codes = np.insert(codes, starts[1:], len(words))
        counts = sizes[codes]
        ends = np.cumsum(counts)
        first = (np.cumsum(sizes) - sizes)[codes] - (ends - counts)
        ids = store[np.repeat(first, counts) + np.arange(counts.sum())]
        text_ends = starts[1:] + np.arange(1, len(starts))
        return ids, np.concatenate([[0], ends[text_ends - 1]]).astype(np.int64)
