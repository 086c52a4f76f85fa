"""Scalar column expressions.

Every function here takes and returns a ``Column`` built from
``pyspark.sql.functions``, so the work stays in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO local date-time with an optional offset ('Z' or +HH:MM) and an
# optional bracketed zone after the offset.  Group 1 is the wall-clock part
# that is kept; the offset and zone are dropped.
LOCAL_TIME_PATTERN = (
    r"^(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?)"
    r"(?:(?:Z|[+-]\d\d:\d\d)(?:\[[^\]]+\])?)?$"
)

# Characters a URL path segment keeps as they are, besides letters, digits
# and '-._*' (which url_encode already leaves alone).
_SEGMENT_KEEP = "~!$&'()+,;=:@/"


def local_timestamp(c: Column) -> Column:
    """Parse an ISO date-time to TIMESTAMP_NTZ keeping the wall clock; NULL if unreadable."""
    wall = F.regexp_extract(c, LOCAL_TIME_PATTERN, 1)
    with_seconds = F.when(F.length(wall) == 16, F.concat(wall, F.lit(":00"))).otherwise(wall)
    # Cast straight to the zoneless type: a detour over TIMESTAMP would shift hours that a time zone skips.
    return F.when(wall != "", with_seconds.try_cast("timestamp_ntz"))


def truncated_hour(c: Column) -> Column:
    """The full hour of a TIMESTAMP_NTZ, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def java_trim(c: Column) -> Column:
    """Trim every character up to U+0020 at both ends (Spark's trim only strips spaces)."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def strip_one(c: Column, prefix: str) -> Column:
    """Remove exactly one leading ``prefix`` character; repeats stay."""
    return F.when(c.startswith(prefix), F.substring(c, 2, 1 << 30)).otherwise(c)


def strict_int(c: Column) -> Column:
    """A signed decimal that fits 32 bits, else NULL; no spaces or fractions allowed."""
    return _strict(c, "int")


def _strict(c: Column, type_name: str) -> Column:
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast(type_name))


def strict_long(c: Column) -> Column:
    """A signed decimal that fits 64 bits, else NULL."""
    return _strict(c, "bigint")


def normalize_url(c: Column) -> Column:
    """Rebuild a URL as slash-joined, percent-encoded path segments plus one trailing slash.

    Trailing empty segments are dropped first.  Each segment is encoded as
    UTF-8 with upper-case hex; space becomes %20 and '?', '#', '%' are
    encoded, so the step is not idempotent and is applied once.
    """
    encoded = F.url_encode(F.regexp_replace(c, "/+$", ""))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    for ch in _SEGMENT_KEEP:
        encoded = F.replace(encoded, F.lit("%%%02X" % ord(ch)), F.lit(ch))
    return F.concat(encoded, F.lit("/"))
