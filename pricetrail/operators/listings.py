"""Category listing pages: page plan, listing spans, marker cut and tile reading.

Spans of a page stay in one array on the page's facts row, so "after the
first marker" and "7 / 11 spans later" are array expressions evaluated in
place - a page never has to be gathered by a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.columns import review_name, strict_bigint
from pricetrail.profile import DEFAULT_PROFILE, SiteProfile


def page_count(facts: DataFrame) -> Column:
    """The declared page count as an int, null when absent, non-numeric or out of range."""
    n = strict_bigint(F.col("page_count_raw"))
    return F.when(F.col("has_pager") & n.between(1, 2147483647), n.cast("int"))


def page_plan(seed_rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Rows with ``seed_url`` and ``n_pages`` (>= 1) to one row per planned page.

    Page 0 is the seed itself; page i is the seed plus the page suffix.
    """
    prefix, _, suffix = profile.category_page_suffix.partition("{i}")
    return seed_rows.withColumn(
        "page_no", F.explode(F.sequence(F.lit(0), F.col("n_pages") - 1))
    ).withColumn(
        "url",
        F.when(F.col("page_no") == 0, F.col("seed_url")).otherwise(
            F.concat(F.col("seed_url"), F.lit(prefix), F.col("page_no").cast("string"), F.lit(suffix))
        ),
    )


def listing_span_rows(facts: DataFrame) -> DataFrame:
    """One row per span of each page's listing area, in document order."""
    s = facts.filter(F.col("has_listing")).select("page_id", F.explode("spans").alias("s"))
    return s.select("page_id", "s.*")


def _staged(facts: DataFrame) -> DataFrame:
    """Per page: the first marker's position and the span count, computed once."""
    marker = F.get(F.filter("spans", lambda s: s["is_marker"]), 0)["span_pos"]
    return facts.select(
        "page_id",
        "parse_error",
        "has_listing",
        marker.alias("marker_pos"),
        F.coalesce(F.size("spans"), F.lit(0)).alias("n_spans"),
        "spans",
    )


def _marker_error() -> Column:
    # Span positions run 1..n_spans, so the spans after the marker number
    # n_spans - marker_pos.
    return (
        F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
        .when(~F.coalesce(F.col("has_listing"), F.lit(False)), F.lit("no listing area"))
        .when(F.col("marker_pos").isNull(), F.lit("no marker"))
        .when(F.col("n_spans") <= F.col("marker_pos"), F.lit("marker is the last span"))
    )


def marker_errors(facts: DataFrame) -> DataFrame:
    """Pages whose listing cannot be read past a marker: (page_id, reason)."""
    return (
        _staged(facts)
        .select("page_id", _marker_error().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def after_marker_spans(facts: DataFrame) -> DataFrame:
    """Listing spans after each page's first marker (pages with a usable marker only)."""
    staged = _staged(facts).withColumn("_err", _marker_error()).filter(F.col("_err").isNull())
    spans = staged.select("page_id", "marker_pos", F.explode("spans").alias("s"))
    return spans.filter(F.col("s.span_pos") > F.col("marker_pos")).select(
        "page_id",
        "s.span_pos",
        "s.text",
        "s.data_pid",
        "s.has_review",
        "s.review_title",
    )


def _tile_rows(facts: DataFrame, profile: SiteProfile) -> DataFrame:
    """Review spans with the id and price text found 7 and 11 kept spans later.

    ``lead`` over each page's kept spans; parsed facts are already
    partitioned by page_id, so the window adds a sort but no shuffle.
    """
    kept = after_marker_spans(facts)
    w = Window.partitionBy("page_id").orderBy("span_pos")
    return (
        kept.withColumn("part_id", F.lead("data_pid", profile.tile_id_offset).over(w))
        .withColumn("price_text", F.lead("text", profile.tile_price_offset).over(w))
        .withColumn(
            "complete", F.lead("span_pos", profile.tile_price_offset).over(w).isNotNull()
        )
        .filter(F.col("has_review"))
        .select(
            "page_id",
            "span_pos",
            review_name(F.col("review_title"), profile).alias("name"),
            "part_id",
            "price_text",
            "complete",
        )
    )


def listing_errors(facts: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every listing page that is rejected, with why: marker problems or a cut-off tile."""
    cut = (
        _tile_rows(facts, profile)
        .filter(~F.col("complete"))
        .select("page_id", F.lit("cut-off tile").alias("reason"))
        .distinct()
    )
    return marker_errors(facts).unionByName(cut)


def listing_tiles(facts: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Product tiles (page_id, span_pos, name, part_id, price_text) of readable pages.

    A tile starts at each span holding a review span: the name comes from the
    review link title, the id from the span 7 later and the price text from
    the span 11 later, counted among the spans after the marker.  A page whose
    tile runs off the end is rejected as a whole.
    """
    tiles = _tile_rows(facts, profile)
    cut = tiles.filter(~F.col("complete")).select("page_id")
    return tiles.join(cut, "page_id", "left_anti").drop("complete")
