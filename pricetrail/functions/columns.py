"""Scalar rules as Spark column expressions (JVM-side, inside whole-stage codegen).

Every text rule the jobs share lives here: price parsing, URL validity,
product-name and title cleanup, quote stripping and strict integer ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.profile import DEFAULT_PROFILE, SiteProfile

PRICE_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
CHANGE_TYPE = "decimal(13,2)"

# Leading/trailing white space in the Unicode sense (tabs, newlines and
# no-break spaces included), which plain trim() leaves in place.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain decimal number: optional sign, digits with an optional fraction.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_STRICT_INT = r"^[+-]?[0-9]+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_price(c: Column) -> Column:
    """Price text to decimal(12,2), or null when it does not parse.

    Trim, delete ASCII spaces, turn commas into dots, then require a plain
    decimal number.  The cast rounds half up; values that do not fit
    decimal(12,2) become null.  '1 299,99' -> 1299.99, '1,299' -> 1.30,
    while '1.299,99', '99,99 zł', 'nan', '1e3' and '' give null.
    """
    s = F.translate(F.replace(strip_space(c.cast("string")), F.lit(" "), F.lit("")), ",", ".")
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast(PRICE_TYPE))


def product_name(raw: Column) -> Column:
    """A name holding '/' becomes its second segment: 'a/b/c' -> 'b', 'a/' -> ''."""
    return F.coalesce(F.get(F.split(raw, "/"), 1), raw)


def title_label(raw_title: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Text before the first separator, stripped: 'Wi-Fi - Shop' -> 'Wi'."""
    return strip_space(F.substring_index(raw_title, profile.title_separator, 1))


def review_name(title: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Last piece after splitting on the review separator: 'Opinie o X o Y' -> 'Y'."""
    return F.element_at(F.split(title, profile.review_separator), -1)


def unquote(c: Column) -> Column:
    return F.replace(c, F.lit('"'), F.lit(""))


def strict_bigint(c: Column) -> Column:
    """Integer text (surrounding white space allowed) to bigint, else null."""
    s = strip_space(c)
    return F.when(s.rlike(_STRICT_INT), s.try_cast("bigint"))


def is_valid_url(url: Column) -> Column:
    """An http(s) scheme and a dotted host; null and malformed entries are invalid."""
    scheme = F.lower(F.try_parse_url(url, F.lit("PROTOCOL")))
    host = F.try_parse_url(url, F.lit("HOST"))
    ok = scheme.isin("http", "https") & host.rlike(r"^[^.\s]+(\.[^.\s]+)+$")
    return F.coalesce(ok, F.lit(False))


_STAMP = r"^([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})$"


def run_start(snapshot_id: Column) -> Column:
    """The run start time encoded in a 'YYYY_MM_DD_HH_MM_SS' stamp, or null
    when the stamp is malformed or names no real time (no time zone involved)."""
    parts = [F.regexp_extract(snapshot_id, _STAMP, i).cast("int") for i in range(1, 7)]
    return F.when(snapshot_id.rlike(_STAMP), F.try_make_timestamp_ntz(*parts))


def snapshot_stamp_of(ts: Column) -> Column:
    """Format a run time as a snapshot stamp."""
    return F.date_format(ts, "yyyy_MM_dd_HH_mm_ss")


def is_product_url(url: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    return url.endswith(profile.product_suffix)


def is_set_url(url: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    path = F.try_parse_url(url, F.lit("PATH"))
    return F.coalesce(path.startswith(profile.set_path_prefix), F.lit(False))
