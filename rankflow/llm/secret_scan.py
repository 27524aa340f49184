"""Secrets in texts: known patterns, and strings that look like nothing around them.

A key or password is random, so it can't be compressed.  Names, paths and words
can: they repeat the text around them or common identifiers.  Each long string in
a sensitive context is therefore measured by the bytes it adds when the text
around it is compressed, with a dictionary of identifiers in place.
"""

from __future__ import annotations

import builtins
import keyword
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.texts import bounded_chunks

#: Kinds of secrets known by their form: a pattern, the group that holds the secret,
#: and its least length.  Shorter matches are dropped.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}

#: Words that make a context sensitive, and how far before a string they may stand.
SENSITIVE = "pass|pwd|secret|token|key|auth|cred|bearer|private|signature|session|cookie"
CONTEXT = 48
#: A string that may be a secret, and how much text on each side it is compressed with.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~!@#$%^&*-]{12,}")
SURROUNDINGS = 512
#: Least bytes per character that a secret adds.  In running text, 99% of random strings
#: add more than 0.8 and 95% of long words add less than 0.75.
NOVELTY = 0.75

_SENSITIVE = re.compile(SENSITIVE, re.ASCII | re.IGNORECASE)
#: Texts that match nothing here hold neither known patterns nor sensitive words.
_WORTH_A_LOOK = f"(?i:{SENSITIVE}|api_?key)|AKIA|[0-9a-f]{{32}}"


def identifier_dictionary() -> bytes:
    """Identifiers of Python and its standard library, the frequent kinds last, where
    they are cheapest to refer to."""
    modules = sorted(sys.stdlib_module_names)
    names = sorted({name for module in (builtins, re, sys, str, bytes, dict) for name in dir(module)})
    sensitive = SENSITIVE.split("|")
    joined = [f"{word}_{end}" for word in sensitive for end in ("id", "name", "file", "path", "value", "type", "list", "string")]
    return " ".join([*modules, *names, *keyword.kwlist, *joined]).encode()


class NoveltyMeter:
    """Marginal compressed size of strings in their surroundings."""

    def __init__(self, dictionary: bytes):
        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        level = zstandard.ZstdCompressionParameters.from_level(9, write_content_size=False, write_dict_id=False)
        self._compress = zstandard.ZstdCompressor(dict_data=primed, compression_params=level).compress

    def added_bytes(self, text: str, start: int, end: int) -> int:
        """Bytes that ``text[start:end]`` adds to the text around it.  Other copies of the
        string don't count as surroundings, so a secret that is repeated stays new."""
        string = text[start:end]
        around = text[max(start - SURROUNDINGS, 0) : start] + " " + text[end : end + SURROUNDINGS]
        around = around.replace(string, "").encode("utf-8", "replace")
        return len(self._compress(around + string.encode())) - len(self._compress(around))


def secret_spans(text: str, meter: NoveltyMeter) -> list[tuple[int, int, int, str]]:
    """(start, kind's place, end, kind) of all secrets of a text, in order."""
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(*m.span()[:1], place, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known = sorted((start, end) for start, _, end, _ in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][1] <= start:
            at += 1
        overlaps = at < len(known) and known[at][0] < end
        if not overlaps and _SENSITIVE.search(text, max(start - CONTEXT, 0), start):
            if meter.added_bytes(text, start, end) >= NOVELTY * (end - start):
                found.append((start, len(PATTERNS), end, "novel"))
    return sorted(found)


def find_secrets(docs: DataFrame, dictionary: bytes | None = None) -> DataFrame:
    """doc_id and ``secrets``, an array of (kind, start, end), for every row.

    Kinds are those of ``PATTERNS``, found wherever they match, and ``novel`` for other
    strings that stand in a sensitive context and don't compress.  Positions count code
    points, and ``end`` is exclusive.  ``dictionary`` holds identifiers that are no
    secrets; by default those of Python's standard library.

    Whole texts are read.  Null and empty texts have no secrets, rows that repeat are
    returned as often, and an empty table gives no rows; other columns are ignored.
    """
    dictionary = identifier_dictionary() if dictionary is None else dictionary

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter(dictionary)
        for chunk in bounded_chunks(batches):
            texts = chunk.column("text")
            looks = pc.fill_null(pc.match_substring_regex(texts, _WORTH_A_LOOK), False).to_pylist()
            found = [secret_spans(texts[i].as_py(), meter) if look else [] for i, look in enumerate(looks)]
            rows = [[{"kind": kind, "start": start, "end": end} for start, _, end, kind in spans] for spans in found]
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([chunk.column("doc_id"), pa.array(rows, kinds)], names=["doc_id", "secrets"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scan, schema)
