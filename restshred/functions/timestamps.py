"""Zoned ISO-8601 timestamp recognition and conversion to UTC instants.

A value matches when it is exactly ``YYYY-MM-DDThh:mm:ss``, an optional fraction
(``.`` and digits), then ``Z`` or ``+hh:mm`` / ``-hh:mm``; the year is 1000-9999,
the day must exist (leap years included), hours 00-23, minutes and seconds 00-59.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a zoned timestamp; the calendar day is checked separately.
ZONED_TIMESTAMP_PATTERN = (
    r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def is_zoned_timestamp(c: Column) -> Column:
    day_ok = F.try_to_timestamp(F.substring(c, 1, 10), F.lit("yyyy-MM-dd")).isNotNull()
    return F.coalesce(c.rlike(ZONED_TIMESTAMP_PATTERN) & day_ok, F.lit(False))


def to_utc_instant(c: Column) -> Column:
    """The UTC instant of a matching value (fraction cut to microseconds), else NULL."""
    local = F.try_to_timestamp(F.substring(c, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    frac = F.regexp_extract(c, r"^.{19}\.([0-9]+)", 1)
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(F.substring(frac, 1, 6), 6, "0").cast("long"))
    zone = F.regexp_extract(c, r"(Z|[+-][0-9]{2}:[0-9]{2})\z", 1)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = F.when(zone == "Z", F.lit(0)).otherwise(
        sign * (F.substring(zone, 2, 2).cast("long") * 60 + F.substring(zone, 5, 2).cast("long"))
    )
    instant = F.timestamp_micros(F.unix_micros(local) + micros - offset_min * F.lit(60_000_000))
    return F.when(is_zoned_timestamp(c), instant)


def to_utc_instant_sql(c: str) -> str:
    """SQL text of ``to_utc_instant`` for a string expression ``c`` (one parse, no Column calls)."""
    pattern = ZONED_TIMESTAMP_PATTERN.replace("\\", "\\\\")
    matches = (
        f"coalesce(({c}) RLIKE '{pattern}' AND try_to_timestamp(substring({c}, 1, 10), 'yyyy-MM-dd') IS NOT NULL, false)"
    )
    local = f"try_to_timestamp(substring({c}, 1, 19), 'yyyy-MM-dd\\'T\\'HH:mm:ss')"
    frac = f"regexp_extract({c}, '^.{{19}}\\\\.([0-9]+)', 1)"
    micros = f"CASE WHEN {frac} = '' THEN 0 ELSE CAST(rpad(substring({frac}, 1, 6), 6, '0') AS BIGINT) END"
    zone = f"regexp_extract({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1)"
    offset = (
        f"CASE WHEN {zone} = 'Z' THEN 0 ELSE (CASE WHEN substring({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substring({zone}, 2, 2) AS BIGINT) * 60 + CAST(substring({zone}, 5, 2) AS BIGINT)) END"
    )
    return f"CASE WHEN {matches} THEN timestamp_micros(unix_micros({local}) + {micros} - ({offset}) * 60000000) END"
