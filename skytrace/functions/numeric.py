"""Numeric helpers: guarded logs and ratios, heading encoding, time literals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clipped_log1p(x: Column | str) -> Column:
    """ln(1 + max(x, 0)); null stays null (unlike ``greatest``, which drops nulls)."""
    c = _col(x)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double"))))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, or 0 when either is null or the divisor is 0."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def heading_radians(track: Column | str) -> Column:
    """Track in radians with a null track taken as 0 degrees."""
    return F.radians(F.coalesce(_col(track).cast("double"), F.lit(0.0)))


def heading_sin(track: Column | str) -> Column:
    return F.sin(heading_radians(track))


def heading_cos(track: Column | str) -> Column:
    return F.cos(heading_radians(track))


def utc_hour_of_epoch(seconds: Column | str) -> Column:
    """Start of the UTC hour of epoch seconds, whatever the session time zone."""
    c = _col(seconds)
    return F.timestamp_seconds(c - F.pmod(c, F.lit(3600)))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(3_600_000_000)))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (BIGINT) to a UTC timestamp."""
    return F.timestamp_seconds(_col(seconds))


def to_micros(value) -> int:
    """A clock value (datetime, ISO text or epoch microseconds) as epoch microseconds."""
    if value is None:
        raise ValueError("clock value is required")
    if isinstance(value, (int,)):
        return int(value)
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    raise TypeError(f"unsupported clock value {value!r}")


def micros_literal(micros: int) -> Column:
    """A timestamp literal from epoch microseconds; folds to a constant, so a comparison
    against a bare column still reaches the Parquet scan as a pushed filter."""
    return F.timestamp_micros(F.lit(int(micros)))


def round_half_away(x: Column | str, digits: int) -> Column:
    """Decimal rounding, ties away from zero (Spark ``round`` is HALF_UP on the decimal value)."""
    return F.round(_col(x), digits)


def row_id(*names: str) -> Column:
    """A row's id from its key columns, so that writing the row again gives the same id.

    A marker for each null keeps keys apart that differ only in which column is null.
    """
    return F.xxhash64(*[x for c in names for x in (F.col(c), F.col(c).isNull())])
