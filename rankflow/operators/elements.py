"""Element extraction from a table of pages.

The HTML tokenizer is Python, so pages cross to Python as Arrow batches and their
elements come back as Arrow rows.  A batch is parsed a few pages at a time, so a task
holds the elements of those alone, however many pages a batch has.  Callers pass
the tags they want so nothing else is materialised, and should join or
filter down to the pages they need before calling it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.functions.html_tokens import start_tags, start_tags_with_attributes

IMAGES_AND_LINKS = {"img": "src", "a": "href"}
#: Pages whose elements are held at a time.
PAGES_AT_A_TIME = 64


def _parse_pages(pages: DataFrame, html_col: str, keep: list[str], parse: Callable[[str | None], Iterable[tuple]], found: T.StructType) -> DataFrame:
    """The ``keep`` columns and the ``found`` columns, one row per tuple that ``parse`` makes
    of a page."""
    rows = pages.select(*keep, F.col(html_col).alias("_html"))
    types = [{T.IntegerType(): pa.int32(), T.StringType(): pa.string()}[field.dataType] for field in found]
    names = [*keep, *found.names]

    return rows.mapInArrow(lambda batches: parsed(batches, parse, names, types), T.StructType(rows.schema.fields[:-1] + found.fields))


def parsed(batches: Iterable[pa.RecordBatch], parse: Callable[[str | None], Iterable[tuple]], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows of pages, their markup last, as rows of what ``parse`` finds in them; ``types``
    are those of a found tuple.  No batch holds more than ``PAGES_AT_A_TIME`` pages' rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_A_TIME):
            *kept, markup = batch.slice(at, PAGES_AT_A_TIME).columns
            tags = [(row, *tag) for row, html in enumerate(markup.to_pylist()) for tag in parse(html)]
            if tags:
                row, *values = zip(*tags, strict=True)
                row = pa.array(row, pa.int32())
                yield pa.record_batch([c.take(row) for c in kept] + [pa.array(v, t) for v, t in zip(values, types, strict=True)], names=names)


def extract_attributes(pages: DataFrame, wanted: dict[str, str] = IMAGES_AND_LINKS, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """One row per wanted start tag: the ``keep`` columns (default ``url``),
    ``tag``, ``pos`` (0-based among the page's tags of that name) and
    ``value`` (the wanted attribute, null when absent).  Null or empty html
    gives no rows."""
    wanted = dict(wanted)
    found = T.StructType().add("tag", T.StringType()).add("pos", T.IntegerType()).add("value", T.StringType())
    return _parse_pages(pages, html_col, keep or ["url"], lambda html: start_tags(html, wanted), found)


def extract_tags(pages: DataFrame, tag: str, attributes: list[str], keep: list[str]) -> DataFrame:
    """One row per start tag named ``tag``: the ``keep`` columns, ``pos`` and one
    column per attribute (null when absent), all read in one parse of the page."""
    attributes = list(attributes)
    found = T.StructType().add("pos", T.IntegerType())
    for name in attributes:
        found = found.add(name, T.StringType())
    parse = lambda html: ((p, *(a.get(name) for name in attributes)) for _, p, a in start_tags_with_attributes(html, [tag]))
    return _parse_pages(pages, "html", keep, parse, found)
