"""Names of people, written in different ways."""

from __future__ import annotations

import re
import unicodedata

#: Characters with the Unicode property White_Space.
_WHITE_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_RUN = re.compile(f"[{_WHITE_SPACE}]+")
_ENDS = re.compile(f"^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+\\Z")


def trimmed_name(part: str) -> str:
    return _ENDS.sub("", part)


def plain_name(part: str) -> str:
    """The name in lower case, without diacritics and with single spaces."""
    decomposed = unicodedata.normalize("NFD", part.lower())
    return _RUN.sub(" ", trimmed_name("".join(c for c in decomposed if unicodedata.category(c) != "Mn")))
