"""Column helpers shared by every operator.

All helpers return Spark ``Column`` expressions built from built-in functions, so they
stay inside whole-stage code generation. Days and time buckets are computed from the
epoch in UTC, independently of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Feed actions that count as activity, after trimming and lower-casing.
FEED_ACTIONS = ("view", "like")

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- literals

def to_utc_datetime(value: str | dt.date | dt.datetime) -> dt.datetime:
    """Parse an ISO date or time (UTC unless it carries an offset)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def to_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return to_utc_datetime(value).date()
    if isinstance(value, dt.date):
        return value
    return to_utc_datetime(value).date()


def epoch_micros(value: str | dt.date | dt.datetime) -> int:
    delta = to_utc_datetime(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(value: str | dt.date | dt.datetime) -> Column:
    """An exact UTC timestamp literal. It folds to a constant, so filters on it reach the scan."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def date_lit(value: str | dt.date | dt.datetime) -> Column:
    return F.lit(to_date(value))


def ts_between_days(ts: str | Column, start, end) -> Column:
    """``ts`` falls on a UTC day from ``start`` to ``end``, both inclusive.

    Written as a half-open range on the raw timestamp so Parquet row groups are pruned.
    """
    t = col(ts)
    end_next = to_date(end) + dt.timedelta(days=1)
    return (t >= ts_lit(to_date(start))) & (t < ts_lit(end_next))


# ---------------------------------------------------------------- calendar

def _floor_micros(ts: str | Column, step: int) -> Column:
    micros = F.unix_micros(col(ts))
    return micros - F.pmod(micros, F.lit(step))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date((_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def monday(day: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(col(day), "week")


def month_start(day: str | Column) -> Column:
    return F.trunc(col(day), "month")


def bucket_start(ts: str | Column, minutes: int = 15) -> Column:
    """Start of the UTC ``minutes`` bucket holding ``ts`` (aligned to the epoch, hence to the hour)."""
    return F.timestamp_micros(_floor_micros(ts, minutes * MICROS_PER_MINUTE))


def hour_minute(ts: str | Column) -> Column:
    """``HH:mm`` of a timestamp in UTC."""
    minute_of_day = (F.pmod(F.unix_micros(col(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_MINUTE)).cast("int")
    return F.format_string("%02d:%02d", (minute_of_day / 60).cast("int"), F.pmod(minute_of_day, F.lit(60)))


def utc_minute_key(ts: str | Column) -> Column:
    """``yyyyMMddHHmm`` of a timestamp in UTC, whatever the session time zone: a stable partition key."""
    return F.concat(F.date_format(utc_day(ts), "yyyyMMdd"), F.regexp_replace(hour_minute(ts), ":", ""))


# ---------------------------------------------------------------- arithmetic

def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in floating point; NULL when ``den`` is zero or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals sending ties to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def percent(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """``100 * num / den`` rounded half-even; NULL when ``den`` is zero."""
    return round_half_even(F.try_divide(F.lit(100.0) * col(num).cast("double"), col(den).cast("double")), digits)


def truncated_percent(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den`` truncated toward zero to a whole number."""
    return F.try_divide(F.lit(100.0) * col(num).cast("double"), col(den).cast("double")).cast("long")


# ---------------------------------------------------------------- the logs

def normalized_action(c: str | Column = "action") -> Column:
    """The action as the engine understands it: trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


def is_counted_action(c: str | Column = "action") -> Column:
    """True for views and likes, whatever their case or surrounding spaces."""
    return normalized_action(c).isin(*FEED_ACTIONS)


def null_safe_join_keys(left, right, keys: list[str]) -> Column:
    """Equality on ``keys`` that treats two NULLs as equal (NULL is a segment of its own)."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond
