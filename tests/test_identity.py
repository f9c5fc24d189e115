"""Product identity clusters against a union-find over the same made-up links."""

from __future__ import annotations

import random

from pricetrail.plans.reports import identity_clusters


def union_find_clusters(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for pid, name in pairs:
        find(pid)
        if name is None:
            continue
        if name in by_name:
            a, b = find(pid), find(by_name[name])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_name[name] = pid
    members = {}
    for pid in parent:
        members.setdefault(find(pid), []).append(pid)
    out = {}
    for group in members.values():
        label = min(group)
        for pid in group:
            out[pid] = (label, len(group))
    return out


def test_clusters_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(f"{rng.randint(1, 40):03d}", f"n{rng.randint(1, 30)}") for _ in range(60)]
    # A chain a-b-c-... through distinct names, so labels travel several rounds.
    chain = [f"{100 + i}" for i in range(8)]
    for i in range(len(chain) - 1):
        pairs += [(chain[i], f"link{i}"), (chain[i + 1], f"link{i}")]
    pairs += [("999", None), ("999", "alone")]
    df = spark.createDataFrame(pairs, "part_id string, name string")
    got = {r.part_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got == union_find_clusters(pairs)


def test_name_collisions_on_product_pages(spark):
    from pricetrail.plans.prices import name_collisions
    from pricetrail.plans.reports import first_offers_of_product_pages

    from pages import PAGES_DDL, offer_div, page_row, product_page

    # Made-up pages: ids 1 and 2 share a name, id 3 has its own, and id 4
    # repeats the shared name only on a page whose first offer is incomplete.
    u = "https://porownaj.example/{};0280-0.htm"
    rows = [
        page_row("2026_03_02_00_00_00", 1, u.format(1), product_page(offer_div("1", "Dysk X", "10", "a"))),
        page_row("2026_03_02_00_00_00", 2, u.format(2), product_page(offer_div("2", "Dysk X", "11", "a"))),
        page_row("2026_03_02_00_00_00", 3, u.format(3), product_page(offer_div("3", "Dysk Y", "12", "a"))),
        page_row(
            "2026_03_02_00_00_00",
            4,
            u.format(4),
            product_page(offer_div("4", "Dysk X", "13", "a", drop=("data-brand",))),
        ),
    ]
    pages = spark.createDataFrame(rows, PAGES_DDL)
    out = [(r.name, r.n_ids, list(r.ids)) for r in name_collisions(first_offers_of_product_pages(pages)).collect()]
    assert out == [("Dysk X", 2, ["1", "2"])]
