"""Price candidates of an HTML page, found in one lenient pass over its markup.

This is the one piece of per-row Python in the price job: markup cannot be followed by
regular expressions or Spark's XPath functions (which reject unclosed tags), so each page
is parsed with the standard library's ``html.parser`` inside an Arrow-batched pandas UDF.
Only the candidate texts leave Python; cleaning them and choosing a strategy are Spark
expressions (see :mod:`tablework.plans.prices`).

Reading rules: elements are taken in start-tag order; an element's text is its descendant
text nodes, each stripped of surrounding white space, joined with nothing between;
comments and the contents of script and style are neither text nor markup; an end tag
closes the most recent open element of its name (and everything opened inside it), an end
tag with no open element of its name is ignored, and an element never closed ends where
its parent ends.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content (HTML void elements).
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is raw text, not markup and not page text.
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])

# Strategy one: a span with a generated class, else a div whose class names priceValue.
SPAN_CLASS = re.compile(r"sc-.*\/sc-.*\.sc-.*-0.*")
DIV_CLASS = re.compile(r"priceValue")
# Strategy two: meta tags, in order of preference.
META_PROPERTY = ("property", "og:price:amount")
META_NAME = ("name", "twitter:data1")
# Strategy three: an element whose whole text is a dollar amount.
DOLLAR_TEXT = re.compile(r"\$[0-9,.]+")
TEXT_TAGS = frozenset(["span", "div", "p"])

# The parser travels with the UDF, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATE_TYPE = T.StructType(
    [
        T.StructField("selector_text", T.StringType()),
        T.StructField("meta_text", T.StringType()),
        T.StructField("dollar_texts", T.ArrayType(T.StringType())),
    ]
)


class _Element:
    __slots__ = ("tag", "attrs", "start", "end")

    def __init__(self, tag: str, attrs: dict, start: int):
        self.tag = tag
        self.attrs = attrs
        self.start = start
        self.end = -1


class _PageReader(HTMLParser):
    """Collects elements with the span of text nodes they enclose, and meta tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.node: list[str] = []
        self.elements: list[_Element] = []
        self.metas: list[dict] = []
        self.open: list[_Element] = []
        self.raw_depth = 0

    def end_text(self, *_):
        """A text node ends at the next tag or comment, however many parts it came in."""
        s = "".join(self.node).strip()
        self.node = []
        if s:
            self.texts.append(s)

    handle_comment = handle_decl = handle_pi = end_text

    def handle_starttag(self, tag, attrs):
        self.end_text()
        values = {}
        for key, value in attrs:
            values[key] = value
        if tag == "meta":
            self.metas.append(values)
        if tag in VOID_ELEMENTS:
            return
        el = _Element(tag, values, len(self.texts))
        self.elements.append(el)
        self.open.append(el)
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.end_text()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                for el in self.open[i:]:
                    el.end = len(self.texts)
                    if el.tag in RAW_TEXT_ELEMENTS:
                        self.raw_depth -= 1
                del self.open[i:]
                return

    def handle_data(self, data):
        if not self.raw_depth:
            self.node.append(data)

    def finish(self):
        self.close()
        self.end_text()
        for el in self.open:
            el.end = len(self.texts)
        self.open = []

    def text(self, el: _Element) -> str:
        return "".join(self.texts[el.start : el.end])


def _class_tokens(el: _Element) -> list[str]:
    value = el.attrs.get("class")
    return value.split() if value else []


def page_candidates(html: str | None) -> tuple[str | None, str | None, list[str]] | None:
    """``(selector_text, meta_text, dollar_texts)`` of one page; None for a NULL page."""
    if html is None:
        return None
    reader = _PageReader()
    reader.feed(html)
    reader.finish()

    chosen = None
    for el in reader.elements:
        if el.tag == "span" and any(SPAN_CLASS.search(t) for t in _class_tokens(el)):
            chosen = el
            break
    if chosen is None:
        for el in reader.elements:
            if el.tag == "div" and any(DIV_CLASS.search(t) for t in _class_tokens(el)):
                chosen = el
                break
    selector_text = reader.text(chosen) if chosen is not None else None

    meta_text = None
    for attr, wanted in (META_PROPERTY, META_NAME):
        found = next((m for m in reader.metas if m.get(attr) == wanted), None)
        if found is not None:
            meta_text = found.get("content")
            break

    dollars = []
    for el in reader.elements:
        if el.tag in TEXT_TAGS:
            t = reader.text(el)
            if DOLLAR_TEXT.fullmatch(t):
                dollars.append(t)
    return selector_text, meta_text, dollars


@F.pandas_udf(CANDIDATE_TYPE)
def _candidates_udf(html: pd.Series) -> pd.DataFrame:
    rows = [page_candidates(h) for h in html]
    sel = [r[0] if r else None for r in rows]
    meta = [r[1] if r else None for r in rows]
    dollars = [r[2] if r else None for r in rows]
    return pd.DataFrame({"selector_text": sel, "meta_text": meta, "dollar_texts": dollars})


def price_candidates(html: Column) -> Column:
    """Column expression: the candidate struct of each page's markup (NULL for NULL)."""
    return F.when(html.isNotNull(), _candidates_udf(html))
