"""Page parsing as a Spark job: landed bodies to one row of raw facts per page.

The only Python in the hot path.  Bodies are dealt out to the tasks by
``page_id``, as a landed file may hold a million pages that only one task can
read, and parsing takes far longer than moving them.  They go to the workers
as Arrow batches (``mapInArrow``), each page is parsed once for all requested
kinds, and the nested result is de-duplicated by ``page_id`` so copies of a
fetch count once.  The de-duplication shuffles parsed facts, which are far
smaller than the bodies, and leaves the rows hash-partitioned by ``page_id``
for the per-page steps that follow.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions import html_facts
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile
from pricetrail.session import kept

# Ship the reader by value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(html_facts)

_OFFER = (
    "struct<offer_pos:int,raw_name:string,price_raw:string,part_id:string,brand:string,"
    "category:string,shop_name:string,shop_id:string>"
)
_SPAN = (
    "struct<span_pos:int,text:string,data_pid:string,is_marker:boolean,"
    "has_review:boolean,review_title:string>"
)
_TD = (
    "struct<cell_pos:int,has_input:boolean,img_alt:string,input_value:string,basket:string,"
    "pid:string,brand:string,category:string,spans:array<struct<k:string,v:string>>>"
)
_KIND_DDL = {
    "title": "has_title boolean, raw_title string",
    "pager": "has_pager boolean, page_count_raw string",
    "offers": f"offers array<{_OFFER}>",
    "listing": f"has_listing boolean, spans array<{_SPAN}>",
    "tds": f"tds array<{_TD}>",
}


#: The filter of wanted pages has 64 times as many bits: at most a few MB, whatever the tables' size.
FILTER_WORDS = 1 << 18


def _place(page_id: str) -> tuple[Column, Column]:
    """The word of the filter that speaks for a page, and the page's bit in it."""
    spread = F.xxhash64(page_id)
    return F.pmod(spread, F.lit(FILTER_WORDS)), F.expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64({page_id}), 58)))")


def wanted_bodies(bodies: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bodies whose page_id is in ``wanted``, and perhaps a few more.

    A Bloom filter with one hash function: pages set bits in at most
    ``FILTER_WORDS`` words, which every task gets.  Its size is fixed, so the
    plan is the same for any number of pages; if very many are wanted, more
    others pass, and the caller's exact join removes them.
    """
    word, bit = _place("page_id")
    words = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    passes = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return bodies.join(F.broadcast(words), passes, "left_semi")


def facts_ddl(kinds) -> str:
    parts = ["page_id bigint", "parse_error string"]
    parts += [_KIND_DDL[k] for k in html_facts.ALL_KINDS if k in kinds]
    return ", ".join(parts)


def parse_pages(
    bodies: DataFrame,
    kinds,
    profile: SiteProfile = DEFAULT_PROFILE,
    persist: bool = True,
    only: DataFrame | None = None,
) -> DataFrame:
    """Parse (page_id, html) rows; one row per distinct page_id.

    With ``only``, facts are kept for its page ids alone.  A filter of fixed
    size drops nearly all other pages where the scan reads them; the exact
    join comes after the parse.
    ``kinds`` picks what to read: title, pager, offers, listing, tds.
    The result feeds several branches of a job, so it is persisted
    (memory, spilling to disk) to parse every page once; lost partitions
    are recomputed from lineage.
    """
    kinds = tuple(k for k in html_facts.ALL_KINDS if k in set(kinds))
    prof = asdict(profile)

    def run(batches):
        return html_facts.parse_batches(batches, kinds, prof)

    bodies = bodies.select("page_id", "html")
    if only is not None:
        bodies = wanted_bodies(bodies, only)
    # Partitions of even size, however many pages there are and however they are filed.
    facts = bodies.hint("rebalance", "page_id").mapInArrow(run, facts_ddl(kinds))
    if only is not None:
        facts = facts.join(only.select("page_id"), "page_id", "left_semi")
    # Copies of one fetch are identical; keep one parsed row per page.
    facts = facts.groupBy("page_id").agg(
        *[F.first(c).alias(c) for c in facts.columns if c != "page_id"]
    )
    if persist:
        facts = kept(facts)
    return facts
