"""The start-tag tokenizer on hand-made markup (made up for the test)."""

import pyarrow as pa
import pytest

from rankflow.functions.html_tokens import decode_attribute_value, start_tags
from rankflow.operators import elements

W = {"img": "src", "a": "href"}

CASES = [
    ('<IMG SRC="https://cdn.example.com/a?w=1&amp;h=2">', [("img", 0, "https://cdn.example.com/a?w=1&h=2")]),
    ("<img src='x'><img src=y/z><img data-src=q><img src=''>",
     [("img", 0, "x"), ("img", 1, "y/z"), ("img", 2, None), ("img", 3, "")]),
    ("<a>no</a><a href=#top>t</a><a href>e</a>", [("a", 0, None), ("a", 1, "#top"), ("a", 2, "")]),
    ('<!-- <img src="h"> --><script>var a="<img src=s>";</script><img src=after>', [("img", 0, "after")]),
    ("<title><img src=t></title><textarea><a href=x></textarea><style><img src=st></style><img src=ok>",
     [("img", 0, "ok")]),
    ('<script>x="</scriptx><img src=in>"</SCRIPT ><img src=out>', [("img", 0, "out")]),
    ('<img src="a" SRC="b">', [("img", 0, "a")]),
    ("<img src=c", []),
    ('<img src="never closed>', []),
    ("<!--><img src=1><!---><img src=2><!----><img src=3><!-- a --!><img src=4>",
     [("img", 0, "1"), ("img", 1, "2"), ("img", 2, "3"), ("img", 3, "4")]),
    ("<!-- unterminated <img src=x>", []),
    ('</a title=">"><img src=E>', [("img", 0, "E")]),
    ('<img/src=slash><img\nsrc\n=\n"nl"><img src = " sp ">', [("img", 0, "slash"), ("img", 1, "nl"), ("img", 2, " sp ")]),
    ("<!DOCTYPE html><img src=d><?xml x><img src=p></ img><img src=q>",
     [("img", 0, "d"), ("img", 1, "p"), ("img", 2, "q")]),
    ("< img src=no><imgx src=no><img>", [("img", 0, None)]),
    ("<script><!--<script>x='</script>'<img src=a>--></script><img src=b>", [("img", 0, "b")]),
    ("<script><!-- a </script><img src=c>", [("img", 0, "c")]),
    ("<script><!--> </script><img src=d>", [("img", 0, "d")]),
    ("<script><!---> </script><img src=e>", [("img", 0, "e")]),
    ("<script><!--<script></script><img src=no> --></script><img src=f>", [("img", 0, "f")]),
    ("<script><!--<scriptx></script><img src=g>", [("img", 0, "g")]),
    ("<script>a<!b</script><img src=h>", [("img", 0, "h")]),
    ("<script><!--<script>never closed", []),
    ("<xmp><img src=no></xmp><iframe><img src=no></iframe ><noembed><a href=no></noembed><NOFRAMES><img src=no></noframes><img src=i>",
     [("img", 0, "i")]),
    ("<noscript><img src=j></noscript>", [("img", 0, "j")]),
    ("<img src=k><plaintext><img src=no></plaintext><img src=no>", [("img", 0, "k")]),
    ("<img src='a\0b'><img src=\0>", [("img", 0, "a\ufffdb"), ("img", 1, "\ufffd")]),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize("html,want", CASES)
def test_start_tags(html, want):
    assert start_tags(html, W) == want


@pytest.mark.parametrize(
    "raw,want",
    [
        ("?a=1&not=2&amp;b&copy x", "?a=1&not=2&b© x"),
        ("x&lt&gt;", "x<>"),
        ("&ampx", "&ampx"),
        ("&notin;", "∉"),
        ("&notit;", "&notit;"),
        ("&#128;&#x41;&#0;&#xD800;", "€A��"),
        ("&#x;&#;&foo;", "&#x;&#;&foo;"),
        ("&amp", "&"),
    ],
)
def test_attribute_references(raw, want):
    assert decode_attribute_value(raw) == want


@pytest.mark.parametrize("raw, want", [("&#0000000065;", "A"), ("&#x000000041;", "A"), ("&ampé", "&é"), ("&#000;", "\ufffd"), ("&amp1", "&amp1")])
def test_zero_padded_and_unfinished_references(raw, want):
    assert decode_attribute_value(raw) == want


def test_elements_of_few_pages_are_held_at_a_time():
    # Made-up pages, all in one batch.
    pages = pa.record_batch([pa.array(range(1_000)), pa.array(["<a href=x></a>" * 5] * 1_000)], names=["page_id", "html"])
    kinds = [pa.string(), pa.int32(), pa.string()]
    found = list(elements.parsed([pages], lambda html: start_tags(html, W), ["page_id", "tag", "pos", "value"], kinds))
    assert max(batch.num_rows for batch in found) == 5 * elements.PAGES_AT_A_TIME
    rows = [tuple(row.values()) for batch in found for row in batch.to_pylist()]
    assert rows == [(page, "a", pos, "x") for page in range(1_000) for pos in range(5)]
