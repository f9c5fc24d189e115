"""Fewest shops that together offer every product of a build.

This is the minimum set cover problem: products are the elements, each shop
covers the products it offers.  It is NP-hard in general, but one build is a
short list (a PC build holds a handful to a few dozen products) and each
product page lists a bounded number of shops, so an exact search per build
is cheap.  Spark groups the distinct (run, build, product, shop) pairs by
(run, build); each group is solved in a pandas function.  A group is one
build's offers in one run, so its size is bounded by the build's length
times the offers on a page and does not grow with the page table.

The search is exact, with no cap on shops or products:

1. shops whose product set is contained in another shop's are dropped
   (any cover using one can use the other instead);
2. a greedy cover gives the first upper bound;
3. depth-first search branches on the uncovered product with the fewest
   shops, trying shops that cover the most uncovered products first, and
   prunes a branch when the chosen shops plus a lower bound (uncovered
   products divided by the most any shop still covers) cannot beat the
   best cover found.

Ties between covers of the same size go to the first found in this fixed
order (shops and products sorted by name), so results are deterministic.
"""

from __future__ import annotations

import pandas as pd

COVER_DDL = (
    "snapshot_id string, basket_name string, n_coverable bigint, min_shops int, "
    "shops array<string>"
)


def _bit_count(x: int) -> int:
    return bin(x).count("1")


def min_set_cover(sets: dict[str, int], universe: int) -> list[str]:
    """Names of a smallest family of ``sets`` (name -> bit mask) whose union is ``universe``.

    Every bit of ``universe`` must be in some set.  Returns the names sorted.
    """
    if universe == 0:
        return []
    names = sorted(sets)
    masks = {n: sets[n] & universe for n in names}
    # Drop empty and dominated sets; of equal sets the first name stays.
    kept = []
    for n in names:
        m = masks[n]
        if m == 0:
            continue
        dominated = False
        for o in names:
            if o == n:
                continue
            mo = masks[o]
            if (m | mo) == mo and (mo != m or o < n):
                dominated = True
                break
        if not dominated:
            kept.append(n)
    names = kept

    # Which sets cover each element.
    covers: dict[int, list[str]] = {}
    bit = 0
    u = universe
    while u:
        if u & 1:
            covers[bit] = [n for n in names if (masks[n] >> bit) & 1]
        u >>= 1
        bit += 1

    # Greedy upper bound.
    greedy: list[str] = []
    left = universe
    while left:
        best = max(names, key=lambda n: (_bit_count(masks[n] & left), -names.index(n)))
        greedy.append(best)
        left &= ~masks[best]
    best_cover = list(greedy)

    def lower_bound(left: int) -> int:
        widest = max(_bit_count(masks[n] & left) for n in names)
        need = _bit_count(left)
        return -(-need // widest)

    def search(left: int, chosen: list[str]) -> None:
        nonlocal best_cover
        if left == 0:
            if len(chosen) < len(best_cover):
                best_cover = list(chosen)
            return
        if len(chosen) + lower_bound(left) >= len(best_cover):
            return
        # Branch on the uncovered element with the fewest covering sets.
        elems = [b for b in covers if (left >> b) & 1]
        pivot = min(elems, key=lambda b: (len(covers[b]), b))
        options = sorted(covers[pivot], key=lambda n: (-_bit_count(masks[n] & left), n))
        for n in options:
            chosen.append(n)
            search(left & ~masks[n], chosen)
            chosen.pop()

    search(universe, [])
    return sorted(best_cover)


def solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """One (run, build) group of (product, shop) pairs to its smallest shop cover."""
    products = sorted(pdf["product"].unique())
    bit_of = {p: i for i, p in enumerate(products)}
    sets: dict[str, int] = {}
    for product, shop in zip(pdf["product"], pdf["shop_name"]):
        sets[shop] = sets.get(shop, 0) | (1 << bit_of[product])
    universe = (1 << len(products)) - 1
    shops = min_set_cover(sets, universe)
    return pd.DataFrame(
        {
            "snapshot_id": [pdf["snapshot_id"].iloc[0]],
            "basket_name": [pdf["basket_name"].iloc[0]],
            "n_coverable": [len(products)],
            "min_shops": [len(shops)],
            "shops": [shops],
        }
    )
