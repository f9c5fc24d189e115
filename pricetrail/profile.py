"""Site profile: every selector, marker, offset and URL pattern the jobs rely on.

The values describe the markup of the price-comparison site whose pages are
collected.  Keeping them in one frozen object lets a team point the jobs at a
re-skinned site by building another profile instead of editing job code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteProfile:
    # Class attribute of one offer block on a product page; it must match
    # exactly, with the tokens in this order.
    offer_class: str = (
        "product-offer__container clickable-offer js_offer-container-click js_product-offer"
    )
    # Offer attributes: product name, price, product id, brand, category,
    # shop host and shop id.
    attr_name: str = "data-gaproductname"
    attr_price: str = "data-price"
    attr_product_id: str = "data-productid"
    attr_brand: str = "data-brand"
    attr_category: str = "data-gacategoryname"
    attr_shop_url: str = "data-shopurl"
    attr_shop_id: str = "data-shop"

    # Category pages: pager input, listing area, marker text, review span.
    pager_class: str = "js_pagination-top-input"
    pager_attr: str = "data-pagecount"
    listing_class: str = "main-content"
    marker_text: str = "Więcej produktów"
    review_class: str = "prod-review__qo"
    tile_pid_attr: str = "data-pid"
    # Offsets, counted in spans after the review span, of the id and price.
    tile_id_offset: int = 7
    tile_price_offset: int = 11
    # Review link titles read "Opinie o {name}"; the name is the last piece.
    review_separator: str = " o "

    # Set pages: span classes holding a cell's shop and price parts.
    set_price_key: str = "price"
    set_shop_key: str = "offer-shop-domain"
    set_format_key: str = "price-format"
    set_value_key: str = "value"
    set_penny_key: str = "penny"

    # URL patterns.
    product_suffix: str = ";0280-0.htm"
    category_page_suffix: str = ";0020-30-0-0-{i}.htm"
    category_page_regex: str = r";0020-30-0-0-[0-9]+\.htm$"
    set_path_prefix: str = "/zestaw/"
    # Titles name a category or set before the first hyphen.
    title_separator: str = "-"


DEFAULT_PROFILE = SiteProfile()
