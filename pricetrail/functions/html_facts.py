"""Per-page HTML reading: one landed page in, one row of raw facts out.

This module runs inside Spark's Python workers (through ``mapInArrow``).  It
only depends on the standard library and pyarrow and is shipped to executors
by value, so workers need no installed copy of the package.

It builds a small element tree (void elements, stray end tags and unclosed tags
are tolerated the way a forgiving tree builder does).  Ordinary markup is cut
into tags by one regular expression; a page with anything else in it goes
through the standard library's ``html.parser``, which gives the same tree but
takes several times as long.  Depending on the requested kinds, it reads:

* ``title``   - text of the first ``title`` element;
* ``pager``   - the page count attribute of the first pager input;
* ``offers``  - every offer block whose class matches exactly, with its raw
  attributes, in document order;
* ``listing`` - every span of the first listing area inside the page's first
  ``div``, with its text, id attribute, marker and review flags;
* ``tds``     - every table cell, with what a set page declares in it.

Everything is emitted as raw text plus positions.  Cleaning, casting,
ranking and joining happen afterwards in Spark expressions.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))

#: What they hold may be read by rules of its own, so ordinary markup has only text in them.
TEXT_ONLY_ELEMENTS = RAW_TEXT_ELEMENTS | {"title", "textarea"}

ALL_KINDS = ("title", "pager", "offers", "listing", "tds")

_NAME = r"[a-zA-Z][-a-zA-Z0-9_:]*+"
_ATTRIBUTE = re.compile(rf'[ \t\r\n]++({_NAME})(?:="([^"]*+)")?+')
#: Some text and what ends it: an end tag, a start tag, a comment or doctype, the page's end, or a "<" of another kind.
_PIECE = re.compile(
    r"([^<]*+)(?:<(?:/([a-zA-Z][-a-zA-Z0-9]*+)"
    rf'|([a-zA-Z][-a-zA-Z0-9]*+)((?:[ \t\r\n]++{_NAME}(?:="[^"]*+")?+)*+)[ \t\r\n]*+(/?)'
    r"|!--(?!-?>)(?:[^-]|-(?!-))*+--|!(?:doctype|DOCTYPE)[^>]*+)>|\Z|(<))"
)


class Element:
    __slots__ = ("tag", "_attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self._attrs = attrs
        self.children = []

    @property
    def attrs(self):
        """The attributes by name; their source is read when first asked for."""
        if isinstance(self._attrs, str):
            self._attrs = {k.lower(): unescape(v) for k, v in _ATTRIBUTE.findall(self._attrs)}
        return self._attrs

    def classes(self):
        value = self.attrs.get("class")
        if value is None:
            return None
        return value.split()

    def iter(self):
        """Descendant elements in document order (the element itself excluded)."""
        stack = self.children[::-1]
        while stack:
            child = stack.pop()
            if isinstance(child, Element):
                yield child
                stack += child.children[::-1]

    def strings(self):
        """Descendant text nodes in document order."""
        stack = self.children[::-1]
        while stack:
            child = stack.pop()
            if isinstance(child, Element):
                stack += child.children[::-1]
            else:
                yield child

    def text(self):
        return "".join(self.strings())

    def find(self, tag, predicate=None):
        for el in self.iter():
            if el.tag == tag and (predicate is None or predicate(el)):
                return el
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack = [self.root]

    @staticmethod
    def _attrs(pairs):
        # A repeated attribute keeps its last value; a bare attribute is "".
        return {k: ("" if v is None else v) for k, v in pairs}

    def handle_starttag(self, tag, attrs):
        el = Element(tag, self._attrs(attrs))
        self.stack[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, self._attrs(attrs)))

    def handle_endtag(self, tag):
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                del stack[i:]
                return

    def handle_data(self, data):
        top = self.stack[-1]
        if top.tag not in RAW_TEXT_ELEMENTS:
            top.children.append(data)


def _ordinary_tree(html: str) -> Element | None:
    """The tree of a page of ordinary markup, None for any other page."""
    root = top = Element("[document]", {})
    stack = [root]
    text_only = None
    for text, end, tag, attrs, closed, other in _PIECE.findall(html):
        if other or (text_only and end.lower() != text_only):
            return None
        text_only = None
        if text and top.tag not in RAW_TEXT_ELEMENTS:
            top.children.append(unescape(text) if "&" in text else text)
        if tag:
            tag = tag.lower()
            el = Element(tag, attrs)
            top.children.append(el)
            if not closed and tag not in VOID_ELEMENTS:
                stack.append(el)
                top = el
                if tag in TEXT_ONLY_ELEMENTS:
                    text_only = tag
        elif end:
            end = end.lower()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == end:
                    del stack[i:]
                    top = stack[-1]
                    break
    return root


def build_tree(html: str) -> Element:
    root = _ordinary_tree(html)
    if root is not None:
        return root
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _has_class(el, token):
    cls = el.classes()
    return cls is not None and token in cls


def read_title(root):
    el = root.find("title")
    return None if el is None else el.text()


def read_pager(root, prof):
    el = root.find("input", lambda e: _has_class(e, prof["pager_class"]))
    if el is None:
        return False, None
    return True, el.attrs.get(prof["pager_attr"])


def read_offers(root, prof):
    wanted = prof["offer_class"]
    out = []
    pos = 0
    for el in root.iter():
        if el.tag != "div":
            continue
        cls = el.classes()
        if cls is None or " ".join(cls) != wanted:
            continue
        pos += 1
        a = el.attrs
        out.append(
            {
                "offer_pos": pos,
                "raw_name": a.get(prof["attr_name"]),
                "price_raw": a.get(prof["attr_price"]),
                "part_id": a.get(prof["attr_product_id"]),
                "brand": a.get(prof["attr_brand"]),
                "category": a.get(prof["attr_category"]),
                "shop_name": a.get(prof["attr_shop_url"]),
                "shop_id": a.get(prof["attr_shop_id"]),
            }
        )
    return out


def read_listing(root, prof):
    first_div = root.find("div")
    if first_div is None:
        return False, []
    area = first_div.find("div", lambda e: _has_class(e, prof["listing_class"]))
    if area is None:
        return False, []
    marker = prof["marker_text"]
    review = prof["review_class"]
    pid_attr = prof["tile_pid_attr"]
    out = []
    pos = 0
    for el in area.iter():
        if el.tag != "span":
            continue
        pos += 1
        review_span = el.find("span", lambda e: _has_class(e, review))
        review_title = None
        if review_span is not None:
            link = review_span.find("a")
            if link is not None:
                review_title = link.attrs.get("title")
        out.append(
            {
                "span_pos": pos,
                "text": el.text(),
                "data_pid": el.attrs.get(pid_attr),
                "is_marker": any(s == marker for s in el.strings()),
                "has_review": review_span is not None,
                "review_title": review_title,
            }
        )
    return True, out


def read_tds(root):
    out = []
    pos = 0
    for td in root.iter():
        if td.tag != "td":
            continue
        pos += 1
        inp = td.find("input")
        row = {
            "cell_pos": pos,
            "has_input": inp is not None,
            "img_alt": None,
            "input_value": None,
            "basket": None,
            "pid": None,
            "brand": None,
            "category": None,
            "spans": None,
        }
        if inp is not None:
            img = td.find("img", lambda e: "alt" in e.attrs)
            row["img_alt"] = None if img is None else img.attrs["alt"]
            row["input_value"] = inp.attrs.get("value")
        else:
            cls = td.classes()
            row["basket"] = cls[0] if cls else None
            link = td.find("a")
            if link is not None:
                row["pid"] = link.attrs.get("data-productid")
                row["brand"] = link.attrs.get("data-brand")
                row["category"] = link.attrs.get("data-gacategoryname")
            spans = []
            for span in td.iter():
                if span.tag == "span":
                    scls = span.classes()
                    spans.append({"k": scls[0] if scls else None, "v": span.text()})
            row["spans"] = spans
        out.append(row)
    return out


OFFER_TYPE = pa.struct(
    [
        ("offer_pos", pa.int32()),
        ("raw_name", pa.string()),
        ("price_raw", pa.string()),
        ("part_id", pa.string()),
        ("brand", pa.string()),
        ("category", pa.string()),
        ("shop_name", pa.string()),
        ("shop_id", pa.string()),
    ]
)
SPAN_TYPE = pa.struct(
    [
        ("span_pos", pa.int32()),
        ("text", pa.string()),
        ("data_pid", pa.string()),
        ("is_marker", pa.bool_()),
        ("has_review", pa.bool_()),
        ("review_title", pa.string()),
    ]
)
FIELD_TYPE = pa.struct([("k", pa.string()), ("v", pa.string())])
TD_TYPE = pa.struct(
    [
        ("cell_pos", pa.int32()),
        ("has_input", pa.bool_()),
        ("img_alt", pa.string()),
        ("input_value", pa.string()),
        ("basket", pa.string()),
        ("pid", pa.string()),
        ("brand", pa.string()),
        ("category", pa.string()),
        ("spans", pa.list_(FIELD_TYPE)),
    ]
)

_KIND_FIELDS = {
    "title": [("has_title", pa.bool_()), ("raw_title", pa.string())],
    "pager": [("has_pager", pa.bool_()), ("page_count_raw", pa.string())],
    "offers": [("offers", pa.list_(OFFER_TYPE))],
    "listing": [("has_listing", pa.bool_()), ("spans", pa.list_(SPAN_TYPE))],
    "tds": [("tds", pa.list_(TD_TYPE))],
}


def arrow_schema(kinds) -> pa.Schema:
    fields = [("page_id", pa.int64()), ("parse_error", pa.string())]
    for kind in ALL_KINDS:
        if kind in kinds:
            fields.extend(_KIND_FIELDS[kind])
    return pa.schema(fields)


def page_facts(page_id, html, kinds, prof) -> dict:
    row = {"page_id": page_id, "parse_error": None}
    try:
        root = build_tree(html)
        if "title" in kinds:
            title = read_title(root)
            row["has_title"] = title is not None
            row["raw_title"] = title
        if "pager" in kinds:
            row["has_pager"], row["page_count_raw"] = read_pager(root, prof)
        if "offers" in kinds:
            row["offers"] = read_offers(root, prof)
        if "listing" in kinds:
            row["has_listing"], row["spans"] = read_listing(root, prof)
        if "tds" in kinds:
            row["tds"] = read_tds(root)
    except Exception as exc:  # a page that cannot be read is reported, not fatal
        row = {"page_id": page_id, "parse_error": f"unreadable html: {type(exc).__name__}"}
    return row


#: Pages read at a time: a page's facts take many times its own size until they are an Arrow batch.
PORTION = 128


def parse_batches(batches, kinds, prof):
    """``mapInArrow`` body: batches of (page_id, html) to batches of page facts.

    Rows sharing a ``page_id`` are copies of one fetch, so a task parses each
    page once, however many copies of it its partition holds; copies in other
    tasks are merged after the parse.  The set of seen ids holds one integer
    per page of the partition.
    """
    schema = arrow_schema(kinds)
    seen = set()
    for batch in batches:
        for start in range(0, batch.num_rows, PORTION):
            portion = batch.slice(start, PORTION)
            rows = []
            for i, h in zip(portion.column("page_id").to_pylist(), portion.column("html")):
                if i in seen:
                    continue
                seen.add(i)
                rows.append(page_facts(i, h.as_py() or "", kinds, prof))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
