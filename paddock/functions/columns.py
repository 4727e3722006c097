"""Column expressions shared by the loads and reports.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of times in the source data.
CLOCK_TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"  # race start, HH:mm:ss
LAP_TIME_PATTERN = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"  # m:ss.fff
SECONDS_PATTERN = r"^([0-9]+)\.([0-9]{3})$"  # s.fff

EARTH_RADIUS_KM = 6371.0


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_spaced(a, b) -> Column:
    """``a || ' ' || b``; null when either side is null (unlike ``concat_ws``)."""
    return F.concat(col_or_name(a), F.lit(" "), col_or_name(b))


def full_name(name_struct="name") -> Column:
    """Forename, one space, surname, exactly as stored; null if either is null."""
    s = col_or_name(name_struct)
    return concat_spaced(s.getField("forename"), s.getField("surname"))


def race_timestamp(date="date", time="time") -> Column:
    """Race start: date and ``HH:mm:ss`` text read together in the session zone.

    Null when the time is null, ``\\N``, empty, not exactly ``HH:mm:ss`` or not a
    valid clock time; a bad value never fails the load.
    """
    t = col_or_name(time)
    text = F.concat(F.date_format(col_or_name(date), "yyyy-MM-dd"), F.lit(" "), t)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(t.rlike(CLOCK_TIME_PATTERN), parsed)


def lap_time_ms(text) -> Column:
    """``m:ss.fff`` to milliseconds as bigint; anything else gives null."""
    t = col_or_name(text)
    minutes, seconds, millis = (_group(t, LAP_TIME_PATTERN, i) for i in (1, 2, 3))
    return F.when(t.rlike(LAP_TIME_PATTERN), (minutes * 60 + seconds) * 1000 + millis)


def duration_ms(text) -> Column:
    """Pit stop duration, ``s.fff`` or ``m:ss.fff``, to milliseconds; else null."""
    t = col_or_name(text)
    short = _group(t, SECONDS_PATTERN, 1) * 1000 + _group(t, SECONDS_PATTERN, 2)
    return F.when(t.rlike(SECONDS_PATTERN), short).otherwise(lap_time_ms(t))


def _group(text: Column, pattern: str, index: int) -> Column:
    # try_cast: a digit run too long for bigint gives null instead of failing.
    return F.regexp_extract(text, pattern, index).try_cast("bigint")


def normalized_points(position="position", places: int = 10) -> Column:
    """Era-neutral score of a finish: ``places + 1 - position`` (10 down to 1)."""
    return F.lit(places + 1) - col_or_name(position)


def points_or_zero(points="points") -> Column:
    return F.coalesce(col_or_name(points).cast("double"), F.lit(0.0))


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    la1, lo1 = F.radians(col_or_name(lat1)), F.radians(col_or_name(lng1))
    la2, lo2 = F.radians(col_or_name(lat2)), F.radians(col_or_name(lng2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """camelCase to snake_case: ``raceId`` to ``race_id``; ``q1`` stays ``q1``."""
    return _CAMEL_BOUNDARY.sub(r"_\1", name).lower()


def snake_case_names(names) -> list[str]:
    """Snake-case a list of column names, refusing two that would collide."""
    out = [snake_case(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return out


def snake_case_columns(df):
    """Rename every top-level column of ``df`` to snake_case."""
    return df.toDF(*snake_case_names(df.columns))
