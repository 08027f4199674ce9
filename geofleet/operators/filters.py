"""Query-time filters of the map: time range, viewport, field predicates, free text.

Every filter is a plain ``where`` on built-in expressions, so Catalyst pushes the
ranges down to the Parquet scan (``PushedFilters``) and, on a table partitioned
by ``day``, prunes whole partitions.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geofleet.functions.geo import in_box
from geofleet.functions.text import match_any_token
from geofleet.functions.time import utc_date

Bounds = tuple  # (west, south, east, north)


def ts_literal(value) -> Column | None:
    """A UTC timestamp literal from 'YYYY-MM-DD HH:MM:SS' text or a datetime.

    Text without a zone and naive datetimes are read as UTC.
    """
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    text = str(value).strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        text += "T00:00:00"
    if not re.search(r"(Z|[+-]\d{2}:\d{2})$", text):
        text += "Z"
    return F.lit(text).cast("timestamp")


def time_condition(start=None, end=None, time_col: str = "event_time") -> Column:
    """event_time in [start, end], both ends included; a null bound is open.

    A null time gives null, which a filter drops; kept unwrapped so the range
    reaches the Parquet scan.
    """
    t = F.col(time_col)
    conds = []
    if start is not None:
        conds.append(t >= ts_literal(start))
    if end is not None:
        conds.append(t <= ts_literal(end))
    if not conds:
        return F.lit(True)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def in_time_range(df: DataFrame, start=None, end=None, time_col: str = "event_time") -> DataFrame:
    """Rows with the time in [start, end]; with both bounds null every row is kept.

    On a stored table partitioned by ``day`` the matching day predicate is added,
    so the scan reads only the days in range.
    """
    if start is None and end is None:
        return df
    out = df.where(time_condition(start, end, time_col))
    if "day" in df.columns:
        if start is not None:
            out = out.where(F.col("day") >= utc_date(ts_literal(start)))
        if end is not None:
            out = out.where(F.col("day") <= utc_date(ts_literal(end)))
    return out


def in_viewport(df: DataFrame, bounds: Bounds, point: str = "geolocation") -> DataFrame:
    """Rows whose point lies in the box (west, south, east, north), edges included.

    West greater than east crosses the antimeridian; null points and NaN never pass.
    """
    west, south, east, north = bounds
    return df.where(in_box(point, west, south, east, north))


def keyword_is(field: str, value) -> Column:
    """Exact keyword equality; case and white space matter."""
    return F.col(field) == F.lit(value)


def in_range(field: str, low=None, high=None) -> Column:
    """A numeric range, ends included; holds only for non-null values inside it."""
    c = F.col(field)
    cond = c.isNotNull() & ~F.isnan(c.cast("double"))
    if low is not None:
        cond = cond & (c >= F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return cond


def exists(field: str) -> Column:
    """The field has a value."""
    return F.col(field).isNotNull()


def holds(p: Column) -> Column:
    """A predicate as two-valued logic: unknown counts as not holding."""
    return F.coalesce(p, F.lit(False))


def negate(p: Column) -> Column:
    """Search-style NOT: keeps every row where p does not hold, null fields included."""
    return ~holds(p)


def all_of(*ps: Column) -> Column:
    """Every predicate holds. Unknown terms make the whole unknown (a filter drops it,
    ``negate`` keeps it), which is the same as treating each as not holding."""
    out = ps[0]
    for p in ps[1:]:
        out = out & p
    return out


def any_of(*ps: Column) -> Column:
    """Some predicate holds."""
    out = ps[0]
    for p in ps[1:]:
        out = out | p
    return out


def where_fields(df: DataFrame, predicate: Column | None) -> DataFrame:
    """Rows for which the field predicate holds (unknown counts as not holding).

    The predicate is passed as it is, so plain comparisons reach the Parquet scan.
    """
    return df if predicate is None else df.where(predicate)


def match_text(df: DataFrame, column: str, query: str | None) -> DataFrame:
    """Rows whose text column shares a token with the query, compared in lower case.

    A query without tokens keeps every row.
    """
    return df.where(match_any_token(column, query))


def in_view(df: DataFrame, start=None, end=None, bounds: Bounds | None = None, predicate=None, query=None) -> DataFrame:
    """The map's combined filter: time range, viewport, field predicate and search text."""
    out = in_time_range(df, start, end)
    if start is not None or end is not None:
        out = out.where(F.col("event_time").isNotNull())
    if bounds is not None:
        out = in_viewport(out, bounds)
    out = where_fields(out, predicate)
    if query is not None:
        out = match_text(out, "sensor_name", query)
    return out
