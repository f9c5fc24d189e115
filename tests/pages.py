"""Small page builders for tests.  All shops, names and prices are made up."""

from __future__ import annotations

import datetime as dt
import html

OFFER_CLASS = "product-offer__container clickable-offer js_offer-container-click js_product-offer"


def offer_div(pid, name, price, shop, shop_id="1", brand="B", category="C", cls=OFFER_CLASS, drop=()):
    attrs = {
        "data-gaproductname": f"{pid}/{name}",
        "data-price": price,
        "data-productid": pid,
        "data-brand": brand,
        "data-gacategoryname": category,
        "data-shopurl": shop,
        "data-shop": shop_id,
    }
    parts = [f'class="{cls}"'] + [
        f'{k}="{html.escape(str(v))}"' for k, v in attrs.items() if k not in drop and v is not None
    ]
    return f"<div {' '.join(parts)}><span>{shop}</span></div>"


def product_page(*offers, title="Produkt - Porownaj"):
    return f"<html><head><title>{title}</title></head><body><div>{''.join(offers)}</div></body></html>"


def tile(name, pid, price, review=True):
    review_span = (
        f'<span><span class="prod-review__qo"><a title="Opinie o {html.escape(name)}">5</a></span></span>'
        if review
        else "<span></span><span></span>"
    )
    # With a review: the outer span counts 0, its inner review span 1, then
    # fillers up to the id at 7 and the price at 11.
    fillers = "".join("<span>x</span>" for _ in range(5))
    return (
        f"<div class='tile'>{review_span}{fillers}<span data-pid=\"{pid}\"></span>"
        f"<span>a</span><span></span><span>od</span><span>{price}</span></div>"
    )


def category_page(tiles, page_count="1", title="Karty - Porownaj", marker=True, before=""):
    pager = f'<input class="js_pagination-top-input" data-pagecount="{page_count}">' if page_count is not None else ""
    mark = "<span>Więcej produktów</span>" if marker else ""
    return (
        f"<html><head><title>{title}</title></head><body><div>{pager}"
        f"<div class=\"main-content\">{before}{mark}{''.join(tiles)}</div></div></body></html>"
    )


def set_cell(basket, pid, shop, value, penny, cls=True, brand="B", category="C"):
    attr = f'class="{basket} cell"' if cls else ""
    if shop is None:
        return f"<td {attr}></td>"
    return (
        f'<td {attr}><a data-productid="&quot;{pid}&quot;" data-brand="&quot;{brand}&quot;" '
        f'data-gacategoryname="&quot;{category}&quot;">kup</a>'
        f'<span class="offer-shop-domain">{shop}</span><span class="price-format">'
        f'<span class="price"><span class="value">{value}</span><span class="penny">{penny}</span>'
        f"</span> zł</span></td>"
    )


def set_row(name, pid, cells):
    return f'<tr><td><input value="&quot;{pid}&quot;"><img alt="{name}"></td>{"".join(cells)}</tr>'


def set_page(rows, title="Zestaw A - Porownaj"):
    return f"<html><head><title>{title}</title></head><body><table>{''.join(rows)}</table></body></html>"


T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def page_row(snapshot_id, page_id, url, body, status=200, seconds=0):
    return (snapshot_id, page_id, url, status, body, T0 + dt.timedelta(seconds=seconds))


PAGES_DDL = (
    "snapshot_id string, page_id bigint, url string, http_status int, html string, fetched_at timestamp_ntz"
)
