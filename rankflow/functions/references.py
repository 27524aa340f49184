"""References between web pages, resolved as RFC 3986, section 5, says."""

from __future__ import annotations

import re

#: Splits any text into scheme, authority, path, query and fragment (appendix B).
_PARTS = re.compile(r"(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.DOTALL)
#: What HTML counts as white space around an address.
WHITE_SPACE = " \t\n\f\r"


def without_dot_segments(path: str) -> str:
    """The path without its ``.`` and ``..`` segments."""
    rooted = path.startswith("/")
    kept: list[str] = []
    segments = path[rooted:].split("/")
    for place, segment in enumerate(segments):
        last = place == len(segments) - 1
        if segment == "..":
            if kept:
                kept.pop()
        elif segment != ".":
            kept.append(segment)
            continue
        if last and (rooted or kept):
            kept.append("")
    return "/" * rooted + "/".join(kept)


def resolve(base: str, reference: str) -> str:
    """The address that ``reference`` names on the page ``base`` (strict, scheme in lower case)."""
    scheme, authority, path, query, fragment = _PARTS.fullmatch(reference).groups()
    if scheme is None:
        scheme, base_authority, base_path, base_query, _ = _PARTS.fullmatch(base).groups()
        if authority is None:
            authority = base_authority
            if not path:
                path, query = base_path, base_query if query is None else query
            else:
                if not path.startswith("/"):
                    rootless = authority is not None and not base_path
                    path = "/" + path if rootless else base_path[: base_path.rfind("/") + 1] + path
                path = without_dot_segments(path)
        else:
            path = without_dot_segments(path)
    else:
        path = without_dot_segments(path)
    return "".join(
        [
            "" if scheme is None else scheme.lower() + ":",
            "" if authority is None else "//" + authority,
            path,
            "" if query is None else "?" + query,
            "" if fragment is None else "#" + fragment,
        ]
    )


def web_address(base: str, reference: str | None) -> str | None:
    """The http or https address that a reference leads to, white space around it
    aside; None if it is missing, empty or leads elsewhere."""
    trimmed = (reference or "").strip(WHITE_SPACE)
    if not trimmed:
        return None
    address = resolve(base, trimmed)
    return address if address.startswith(("http://", "https://")) else None
