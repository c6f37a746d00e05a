"""Column expressions for the store's per-row rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schema import ALLOWED_GENDERS

MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def clamp_date(c: Column | str, as_of) -> Column:
    """Pull a date after ``as_of`` back to ``as_of``; NULL stays NULL.

    Deliberately not ``least``: that skips NULLs and would turn a missing
    date into ``as_of``.
    """
    c = F.col(c) if isinstance(c, str) else c
    day = as_date(as_of)
    return F.when(c > day, day).otherwise(c)


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, trailing spaces not counted.

    This is how the store's database measures ``nvarchar`` text: characters
    outside the basic plane take two units.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (F.octet_length(F.encode(F.rtrim(c), "UTF-16LE")) / 2).cast("int")


def status_key(c: Column | str) -> Column:
    """Status trimmed and lower-cased, for comparisons."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def status_label(c: Column | str) -> Column:
    """Status trimmed, with a capital first letter and the rest lower case."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def gender_allowed(c: Column | str) -> Column:
    """True for NULL or an allowed gender, ignoring case and trailing spaces."""
    c = F.col(c) if isinstance(c, str) else c
    allowed = [g.lower() for g in ALLOWED_GENDERS]
    return c.isNull() | F.lower(F.rtrim(c)).isin(allowed)


def promo_price(price: Column, pct: Column, amount: Column) -> Column:
    """List price after one promotion.

    A positive percentage applies first, with the discount truncated toward
    zero (999 at 15% costs 850); otherwise a positive fixed amount; otherwise
    the list price. The two never stack, and the result is floored at 0.
    Integer arithmetic throughout, so money never passes through floating
    point.
    """
    raw = (F.when(pct > 0, price - int_div(price * pct, 100))
           .when(amount > 0, price - amount)
           .otherwise(price))
    return F.when(raw < 0, F.lit(0).cast("long")).otherwise(raw)


def int_div(num: Column, den) -> Column:
    """Integer division truncating toward zero, as SQL ``div`` does."""
    return F.call_function("div", num, den if isinstance(den, Column) else F.lit(den))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))
