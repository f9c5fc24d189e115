"""Resolving web-archive revisits that say "not modified".

A revisit record (status 304) has no body: it stands for an earlier full
response (status 200) of the same page.  Pages are matched by canonical URL.
Each revisit takes the latest earlier response, is checked against its
validators, and gets that response's headers, updated by those that a 304 may
change.

Nulls: a record without URL or time resolves to nothing; null headers are
none.  Among responses of the same time the one with the larger id is later.
Repeated records each give a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer may bring up to date.
UPDATED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Scheme, ``www.``, default port, fragment and tracking parameters don't tell pages apart."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    url = F.regexp_replace(url, r"(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?", "")
    url = F.regexp_replace(url, r"[?&]+$", "")
    host = F.lower(F.regexp_extract(url, r"^(?i:https?://)?(?i:www\.)?([^/?]*)", 1))
    rest = F.regexp_replace(url, r"^(?i:https?://)?[^/?]*", "")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), F.when(rest == "", "/").otherwise(rest))


def _lower_names(headers: Column) -> Column:
    """The headers by lower-case name; of names that then agree, the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    value = lambda name: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == name), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, value))


def resolved_revisits(records: DataFrame) -> DataFrame:
    """The response that each revisit stands for.

    ``records`` has record_id, url, captured_at, status and headers (a map).
    Returns per revisit record_id, page (canonical URL), captured_at,
    refers_to (the response's record_id), verdict and headers.  Verdicts:
    ``confirmed`` by an equal ETag or, without one, an equal Last-Modified;
    ``unchecked`` if the revisit names neither; ``changed`` if they differ;
    ``no response`` if there is no earlier one.  refers_to and headers are
    null for the last two.
    """
    records = records.filter(F.col("status").isin(200, 304)).select(
        "record_id",
        canonical_url(F.col("url")).alias("page"),
        "captured_at",
        (F.col("status") == 304).alias("revisit"),
        _lower_names(F.col("headers")).alias("own"),
    )
    # A page may hold much of the archive, so it is searched day by day; a day
    # begins with the last response of the days before.
    records = records.withColumn("day", F.to_date("captured_at"))
    response = F.when(~F.col("revisit"), F.struct("captured_at", "record_id", "own"))
    order = F.struct("captured_at", "record_id")
    days = records.filter(F.col("page").isNotNull() & F.col("day").isNotNull()).groupBy("page", "day")
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.agg(F.max_by(response, F.when(~F.col("revisit"), order)).alias("last")).select(
        "page", "day", F.last("last", ignorenulls=True).over(before).alias("carried")
    )
    earlier = (
        Window.partitionBy("page", "day")
        .orderBy("captured_at", "revisit", "record_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    found = records.withColumn("today", F.last(response, ignorenulls=True).over(earlier)).filter("revisit")
    found = found.join(days, ["page", "day"], "left").withColumn("response", F.coalesce("today", "carried"))

    own, kept = F.col("own"), F.col("response.own")
    same = lambda name: F.coalesce(own[name] == kept[name], F.lit(False))
    verdict = (
        F.when(F.col("response").isNull() | F.col("page").isNull() | F.col("day").isNull(), "no response")
        .when(own["etag"].isNotNull(), F.when(same("etag"), "confirmed").otherwise("changed"))
        .when(own["last-modified"].isNotNull(), F.when(same("last-modified"), "confirmed").otherwise("changed"))
        .otherwise("unchecked")
    )
    found = found.withColumn("verdict", verdict)
    stands = F.col("verdict").isin("confirmed", "unchecked")
    fresh = F.map_filter(own, lambda name, _: name.isin(*UPDATED))
    merged = F.map_concat(F.map_filter(kept, lambda name, _: ~F.map_contains_key(fresh, name)), fresh)
    return found.select(
        "record_id",
        "page",
        "captured_at",
        F.when(stands, F.col("response.record_id")).alias("refers_to"),
        "verdict",
        F.when(stands, merged).alias("headers"),
    )
