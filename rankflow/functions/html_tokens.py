"""Start tags of an HTML page, read the way the HTML standard's tokenizer
reads them, as a per-row helper for a pandas UDF.

Only what finding elements needs is modelled: tag and attribute names are
ASCII case-insensitive; attribute values may be double-, single- or
un-quoted; character references in values are decoded with the attribute
rules; comments, bogus comments, doctypes and the text of ``script``
(with its escaped and double-escaped states) and of the other
``TEXT_ONLY_ELEMENTS`` hold no elements, nor does anything after ``plaintext``;
a tag the document ends inside is dropped; of an attribute repeated in one tag
the first counts.  Scripting is off, so what stands in ``noscript`` is markup.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html.entities import html5 as _NAMED_REFS

_WS = "\t\n\f\r "
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Elements whose text the tokenizer reads as text, not markup.
TEXT_ONLY_ELEMENTS = ("script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes")

_TAG_NAME = re.compile(r"[^\t\n\f\r />]*")
_ATTR_NAME_REST = re.compile(r"[^\t\n\f\r />=]*")
_UNQUOTED_VALUE = re.compile(r"[^\t\n\f\r >]*")
_SKIP_WS = re.compile(r"[\t\n\f\r ]*")
_COMMENT_END = re.compile(r"--!?>")
_TEXT_END = {
    name: re.compile(r"</" + name + r"[\t\n\f\r />]", re.IGNORECASE) for name in TEXT_ONLY_ELEMENTS
}
_CHARREF = re.compile(r"&(#[xX][0-9A-Fa-f]+;?|#[0-9]+;?|[A-Za-z0-9]+;?)")

# Numeric references 0x80..0x9F name Windows-1252 characters (HTML standard,
# "numeric character reference end state" table).
_WINDOWS_1252 = {
    0x80: "€", 0x82: "‚", 0x83: "ƒ", 0x84: "„", 0x85: "…", 0x86: "†",
    0x87: "‡", 0x88: "ˆ", 0x89: "‰", 0x8A: "Š", 0x8B: "‹", 0x8C: "Œ",
    0x8E: "Ž", 0x91: "‘", 0x92: "’", 0x93: "“", 0x94: "”", 0x95: "•",
    0x96: "–", 0x97: "—", 0x98: "˜", 0x99: "™", 0x9A: "š", 0x9B: "›",
    0x9C: "œ", 0x9E: "ž", 0x9F: "Ÿ",
}


def _numeric_ref(body: str) -> str:
    digits = body[2:] if body[1] in "xX" else body[1:]
    digits = digits.rstrip(";").lstrip("0") or "0"
    if len(digits) > 8:
        return "�"
    num = int(digits, 16 if body[1] in "xX" else 10)
    if num == 0 or num > 0x10FFFF or 0xD800 <= num <= 0xDFFF:
        return "�"
    return _WINDOWS_1252.get(num, chr(num))


def decode_attribute_value(value: str) -> str:
    """Decodes character references as inside an attribute value.

    A named reference without ';' followed by '=' or a letter or digit is
    left as written (so query strings like ``?a=1&not=2`` survive).  U+0000
    becomes U+FFFD.
    """
    value = value.replace("\0", "\ufffd")
    if "&" not in value:
        return value
    out = []
    pos = 0
    for m in _CHARREF.finditer(value):
        if m.start() < pos:
            continue
        body = m.group(1)
        out.append(value[pos : m.start()])
        if body[0] == "#":
            out.append(_numeric_ref(body))
            pos = m.end()
            continue
        if body.endswith(";") and body in _NAMED_REFS:
            out.append(_NAMED_REFS[body])
            pos = m.end()
            continue
        name = body.rstrip(";")
        hit = next((k for k in range(len(name), 0, -1) if name[:k] in _NAMED_REFS), 0)
        if hit:
            after = m.start() + 1 + hit
            nxt = value[after] if after < len(value) else ""
            if nxt == "=" or (nxt.isascii() and nxt.isalnum()):
                out.append(value[m.start() : after])
            else:
                out.append(_NAMED_REFS[name[:hit]])
            pos = after
        else:
            out.append("&")
            pos = m.start() + 1
    out.append(value[pos:])
    return "".join(out)


def _parse_tag(html: str, p: int):
    """Parses a tag from its name's first character.  Returns
    (end, name, attrs) or None when the document ends inside the tag."""
    n = len(html)
    m = _TAG_NAME.match(html, p)
    name = m.group().translate(_ASCII_LOWER)
    p = m.end()
    attrs: dict[str, str] = {}
    while True:
        p = _SKIP_WS.match(html, p).end()
        if p >= n:
            return None
        c = html[p]
        if c == ">":
            return p + 1, name, attrs
        if c == "/":
            p += 1
            continue
        m = _ATTR_NAME_REST.match(html, p + 1)
        aname = (c + m.group()).translate(_ASCII_LOWER)
        p = _SKIP_WS.match(html, m.end()).end()
        if p >= n:
            return None
        value = ""
        if html[p] == "=":
            p = _SKIP_WS.match(html, p + 1).end()
            if p >= n:
                return None
            q = html[p]
            if q in "\"'":
                e = html.find(q, p + 1)
                if e < 0:
                    return None
                value = decode_attribute_value(html[p + 1 : e])
                p = e + 1
            elif q != ">":
                m = _UNQUOTED_VALUE.match(html, p)
                value = decode_attribute_value(m.group())
                p = m.end()
        if aname not in attrs:
            attrs[aname] = value


_SCRIPT_MARKS = re.compile(r"(<!--)|(-->)|(</script[\t\n\f\r />])|(<script[\t\n\f\r />])", re.IGNORECASE)
_DASHES_CLOSE = re.compile(r"-*>")


def _script_end(html: str, p: int) -> int:
    """Position of the end tag that closes a script whose text starts at
    ``p``, or -1 when the document ends first.

    Follows the standard's script data states: ``<!--`` enters the escaped
    state (left again by ``-->``); there, ``<script`` enters the double
    escaped state, in which ``</script`` only returns to the escaped state.
    """
    state = "data"
    pos = p
    while True:
        m = _SCRIPT_MARKS.search(html, pos)
        if m is None:
            return -1
        opener, closer, end_tag, start_tag = m.groups()
        pos = m.end()
        if state == "data":
            if end_tag:
                return m.start()
            if opener:
                close = _DASHES_CLOSE.match(html, pos)
                if close:
                    pos = close.end()
                else:
                    state = "escaped"
            else:
                pos = m.start() + 1
        elif state == "escaped":
            if closer:
                state = "data"
            elif end_tag:
                return m.start()
            elif start_tag:
                state = "double"
                pos = m.end() - 1
            else:
                pos = m.start() + 1
        else:
            if closer:
                state = "data"
            elif end_tag:
                state = "escaped"
                pos = m.end() - 1
            else:
                pos = m.start() + 1


def start_tags(html: str | None, wanted: dict[str, str]) -> list[tuple[str, int, str | None]]:
    """(tag, pos, value) for each start tag named in ``wanted`` (tag ->
    attribute), in document order; ``pos`` counts tags of that name from 0 and
    ``value`` is the attribute's value, or None when the tag lacks it."""
    return [(name, pos, attrs.get(wanted[name])) for name, pos, attrs in start_tags_with_attributes(html, wanted)]


def start_tags_with_attributes(html: str | None, wanted: Container[str]) -> list[tuple[str, int, dict[str, str]]]:
    """(tag, pos, attributes) for each start tag whose name is ``wanted``."""
    out: list[tuple[str, int, dict[str, str]]] = []
    if not html:
        return out
    counts: Counter[str] = Counter()
    n = len(html)
    i = 0
    while True:
        lt = html.find("<", i)
        if lt < 0 or lt + 1 >= n:
            break
        j = lt + 1
        c = html[j]
        if c == "!":
            if html.startswith("--", j + 1):
                k = j + 3
                if html.startswith(">", k):
                    i = k + 1
                    continue
                if html.startswith("->", k):
                    i = k + 2
                    continue
                m = _COMMENT_END.search(html, k)
                if m is None:
                    break
                i = m.end()
                continue
            gt = html.find(">", j + 1)
            if gt < 0:
                break
            i = gt + 1
            continue
        if c == "/":
            c2 = html[j + 1] if j + 1 < n else ""
            if c2.isascii() and c2.isalpha():
                res = _parse_tag(html, j + 1)
                if res is None:
                    break
                i = res[0]
                continue
            if c2 == ">":
                i = j + 2
                continue
            if c2 == "":
                break
            gt = html.find(">", j + 1)
            if gt < 0:
                break
            i = gt + 1
            continue
        if c == "?":
            gt = html.find(">", j)
            if gt < 0:
                break
            i = gt + 1
            continue
        if c.isascii() and c.isalpha():
            res = _parse_tag(html, j)
            if res is None:
                break
            end, name, attrs = res
            if name in wanted:
                out.append((name, counts[name], attrs))
                counts[name] += 1
            if name == "plaintext":
                break
            if name == "script":
                stop = _script_end(html, end)
                if stop < 0:
                    break
                i = stop
                continue
            if name in _TEXT_END:
                m = _TEXT_END[name].search(html, end)
                if m is None:
                    break
                i = m.start()
                continue
            i = end
            continue
        i = j
    return out
