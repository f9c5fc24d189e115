"""The per-page reader on hand-made pages, including malformed markup."""

from __future__ import annotations

from dataclasses import asdict

import pyarrow as pa

from pricetrail.functions import html_facts as hf
from pricetrail.profile import DEFAULT_PROFILE

from pages import OFFER_CLASS, category_page, offer_div, product_page, set_cell, set_page, set_row, tile

PROF = asdict(DEFAULT_PROFILE)


def facts(body, kinds=hf.ALL_KINDS):
    return hf.page_facts(1, body, kinds, PROF)


def test_offers_in_document_order_with_raw_attributes():
    body = product_page(
        offer_div("7", "red &amp; widget", "20", "a.example"),
        offer_div("7", "red widget", "10", "b.example"),
    )
    f = facts(body)
    assert [o["offer_pos"] for o in f["offers"]] == [1, 2]
    assert f["offers"][0]["price_raw"] == "20"
    assert f["offers"][0]["raw_name"] == "7/red &amp; widget"
    assert f["offers"][1]["shop_name"] == "b.example"


def test_offer_class_must_match_exactly_in_order():
    reordered = " ".join(reversed(OFFER_CLASS.split()))
    body = product_page(
        offer_div("1", "x", "1", "a", cls=reordered),
        offer_div("1", "x", "1", "a", cls=OFFER_CLASS + " extra"),
        offer_div("1", "x", "2", "b"),
    )
    f = facts(body)
    assert len(f["offers"]) == 1 and f["offers"][0]["price_raw"] == "2"


def test_missing_attribute_is_none():
    f = facts(product_page(offer_div("1", "x", "1", "a", drop=("data-price",))))
    assert f["offers"][0]["price_raw"] is None


def test_title_entities_and_absence():
    assert facts("<html><head><title>A &amp; B - x</title></head></html>")["raw_title"] == "A & B - x"
    f = facts("<html><body>no title</body></html>")
    assert f["raw_title"] is None and f["has_title"] is False


def test_listing_spans_marker_and_review():
    body = category_page([tile("Opinie X", "11", "1 299,99")], page_count="3")
    f = facts(body)
    assert f["has_pager"] and f["page_count_raw"] == "3"
    spans = f["spans"]
    assert spans[0]["is_marker"] and spans[0]["span_pos"] == 1
    assert spans[1]["has_review"] and spans[1]["review_title"] == "Opinie o Opinie X"
    # The review span itself holds no nested review span.
    assert not spans[2]["has_review"]
    assert spans[1 + 7]["data_pid"] == "11"
    assert spans[1 + 11]["text"] == "1 299,99"


def test_listing_needs_main_content_inside_first_div():
    body = "<html><body><div>a</div><div class='main-content'><span>x</span></div></body></html>"
    f = facts(body)
    assert f["has_listing"] is False and f["spans"] == []


def test_unclosed_and_stray_tags_are_tolerated():
    body = "<html><body><div><p>open <b>bold</div></i><div class='main-content'><span>a<span>b</span></div>"
    f = facts(body)
    assert f["parse_error"] is None


def test_set_tds():
    body = set_page(
        [
            set_row("Part A 1", 1, [set_cell("basket_0", 1, "s.example", "1 299", ",99"), set_cell("basket_1", 1, None, None, None)]),
        ]
    )
    tds = facts(body)["tds"]
    assert tds[0]["has_input"] and tds[0]["img_alt"] == "Part A 1" and tds[0]["input_value"] == '"1"'
    assert tds[1]["basket"] == "basket_0" and tds[1]["pid"] == '"1"' and tds[1]["brand"] == '"B"'
    keys = [s["k"] for s in tds[1]["spans"]]
    assert keys == ["offer-shop-domain", "price-format", "price", "value", "penny"]
    assert tds[1]["spans"][2]["v"] == "1 299,99"
    assert tds[2]["spans"] == []


def test_cell_without_class():
    body = set_page([set_row("P 1", 1, [set_cell("b", 1, "s", "1", ",00", cls=False)])])
    assert facts(body)["tds"][1]["basket"] is None


def outline(el):
    return el.tag, el.attrs, [c if isinstance(c, str) else outline(c) for c in el.children]


def parser_outline(body):
    builder = hf._TreeBuilder()
    builder.feed(body)
    builder.close()
    return outline(builder.root)


def test_ordinary_pages_need_no_general_parser(monkeypatch):
    page = '<!DOCTYPE html><!-- a - b --><P Class="x &lt;" hidden>1 &lt; 2<br/>x</i></P><script>{"a":"&amp;"}</script>'
    page += product_page(offer_div("7", "a &amp; b", "10", "a.example"))
    expected = parser_outline(page)
    monkeypatch.setattr(hf, "_TreeBuilder", None)
    assert outline(hf.build_tree(page)) == expected


def test_markup_of_any_kind_gives_the_general_parsers_tree():
    # Made up for the test: a page with pieces of markup, whole and broken, at many places.
    page = '<div class="a"><p>x &amp; y<br><span title="q">z</span></p></div>'
    pieces = ["<", ">", '"', "&", "/", "<!--", "-->", "<!-->", "<b", "<b/ >", "</ b>", "</p x>", "<script>", "</script>", "<title>", " a=b", "='c'", "<?x", "\xa0"]
    for piece in pieces:
        for at in range(len(page) + 1):
            body = page[:at] + piece + page[at:]
            assert outline(hf.build_tree(body)) == parser_outline(body), body


def test_only_requested_kinds_are_emitted():
    f = facts(product_page(offer_div("1", "x", "1", "a")), kinds=("offers",))
    assert set(f) == {"page_id", "parse_error", "offers"}


def test_copies_of_a_page_are_parsed_once_per_task():
    import pyarrow as pa

    page = product_page(offer_div("7", "widget", "10", "a.example"))
    schema = pa.schema([("page_id", pa.int64()), ("html", pa.string())])
    batches = [
        pa.RecordBatch.from_pylist([{"page_id": 1, "html": page}, {"page_id": 1, "html": page}], schema=schema),
        pa.RecordBatch.from_pylist([{"page_id": 2, "html": None}, {"page_id": 1, "html": page}], schema=schema),
        pa.RecordBatch.from_pylist([{"page_id": 2, "html": None}], schema=schema),
    ]
    out = [r for b in hf.parse_batches(iter(batches), ("offers",), PROF) for r in b.to_pylist()]
    assert [r["page_id"] for r in out] == [1, 2]
    assert [o["shop_name"] for o in out[0]["offers"]] == ["a.example"]
    assert out[1]["offers"] == []


def test_facts_leave_in_small_batches():
    n = 3 * hf.PORTION + 1
    pages = pa.RecordBatch.from_pydict({"page_id": [*range(n), 0], "html": ["<title>x</title>"] * n + [None]})
    found = list(hf.parse_batches([pages], ["title"], PROF))
    assert [b.num_rows for b in found] == [hf.PORTION] * 3 + [1]
    assert [i for b in found for i in b.column("page_id").to_pylist()] == list(range(n))
