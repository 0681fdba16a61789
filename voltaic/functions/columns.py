"""Column -> Column functions built from Spark built-ins only.

Everything here stays inside whole-stage code generation; none of it is a
Python UDF.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

from voltaic.schema import (
    EARTH_RADIUS_KM,
    POSTCODE_DISTRICT_PATTERN,
    SPEED_TIERS,
    TOP_SPEED_TIER,
    UNKNOWN_STATUS,
)

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def speed_category(kw: Column | str) -> Column:
    """Speed tier of a power in kW.  NULL power fails every bound and is Ultra-Rapid."""
    kw = _col(kw)
    expr = None
    for bound, name in SPEED_TIERS:
        cond = kw <= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(TOP_SPEED_TIER))


def is_free(cost: Column | str) -> Column:
    """True when the lower-cased price text contains 'free' or is exactly '0'; never NULL."""
    cost = _col(cost)
    return F.when(F.lower(cost).contains("free") | (cost == F.lit("0")), F.lit(True)).otherwise(F.lit(False))


def postcode_district(postcode: Column | str) -> Column:
    """Outward code at the start of a postcode; case-sensitive, untrimmed, NULL on no match."""
    return F.nullif(F.regexp_extract(_col(postcode), POSTCODE_DISTRICT_PATTERN, 1), F.lit(""))


def default_status(status: Column | str) -> Column:
    """Status text with NULL read as 'Unknown'."""
    return F.coalesce(_col(status), F.lit(UNKNOWN_STATUS))


def round_to_long(x: Column | str) -> Column:
    """Round half away from zero, then convert to bigint (230.5 -> 231, -2.5 -> -3)."""
    return F.round(_col(x), 0).cast("bigint")


def flag_to_int(flag: Column | str) -> Column:
    """1 for true, 0 for false or NULL."""
    return F.when(_col(flag), F.lit(1)).otherwise(F.lit(0))


def parse_instant(text: Column | str, what: str = "timestamp text") -> Column:
    """ISO-8601 text to an instant.

    The text must start with a full date.  A trailing ``Z`` or numeric offset of
    hours or hours and minutes and fractional seconds are honoured; text
    without a zone is read as UTC so the result never depends on the
    session time zone.  NULL stays NULL; any other text that does not parse
    fails the query.
    """
    text = _col(text)
    trimmed = F.trim(text)
    has_zone = trimmed.rlike(r"[T ]\d{1,2}:.*(Z|z|[+-]\d{2}(:?\d{2})?)$")
    hours_only = trimmed.rlike(r"[T ]\d{1,2}:.*[+-]\d{2}$")
    date_only = trimmed.rlike(r"^\d{4}-\d{2}-\d{2}$")
    zoned = F.when(date_only, F.concat(trimmed, F.lit("T00:00:00Z"))).when(hours_only, F.concat(trimmed, F.lit(":00"))).when(has_zone, trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    parsed = F.when(trimmed.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(zoned))
    return F.when(text.isNull(), F.lit(None).cast("timestamp")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text))
    ).otherwise(parsed)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """floor((end - start) in days) as bigint."""
    delta = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(delta / F.lit(MICROS_PER_DAY)).cast("bigint")


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km.  NULL in any coordinate gives NULL (never a clamped value)."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # least() skips NULL, so clamp only a known value; a NULL coordinate stays NULL.
    clamped = F.when(a.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.lit(1.0), a))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(clamped))


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; chord lengths between such points grow with great-circle distance."""
    phi, lmb = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)
