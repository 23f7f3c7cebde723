"""Normalisation of the service's labels: plans, prices, devices, countries, currencies, genres.

Raw feeds carry stray case and padding (`` premium ``, ``BASIC``, ``tv``). These builders turn them into
the canonical labels as JVM-side expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical plans with their monthly price in SGD; any other plan is priced 0.
PLAN_PRICES_SGD = {"Premium": "12.90", "Basic": "8.90", "Free": "0.00"}
PAYING_PLANS = ("Basic", "Premium")

# Devices and countries the ingestion accepts, in the spelling the feed must use.
ALLOWED_DEVICES = ("Mobile", "TV", "Tablet", "Web")
ALLOWED_COUNTRIES = ("SG", "MY", "ID", "PH", "TH", "VN", "IN")

# Currencies the order and subscription feeds may carry.
ALLOWED_CURRENCIES = ("SGD", "MYR", "IDR", "PHP", "THB", "VND", "INR")

# Subtitle languages version 2 of the event contract allows.
ALLOWED_SUBTITLES = ("en", "ms", "id", "tl", "th", "vi", "hi", "ta")

# Completion states version 2 of the event contract allows.
COMPLETION_STATES = ("not_started", "in_progress", "completed")

MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalised(c: str | Column) -> Column:
    """Trim, then upper-case the first character and lower-case the rest (`` premium `` -> ``Premium``)."""
    t = F.trim(_col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def plan_label(c: str | Column) -> Column:
    """The normalised plan label; NULL stays NULL."""
    return capitalised(c)


def plan_key(c: str | Column) -> Column:
    """Plan trimmed and lower-cased, for case-insensitive comparison."""
    return F.lower(F.trim(_col(c)))


def plan_price(c: str | Column) -> Column:
    """Monthly price of a normalised plan label: Premium 12.90, Basic 8.90, anything else 0."""
    label = _col(c)
    return (
        F.when(label == "Premium", F.lit(PLAN_PRICES_SGD["Premium"]).cast(MONEY))
        .when(label == "Basic", F.lit(PLAN_PRICES_SGD["Basic"]).cast(MONEY))
        .otherwise(F.lit("0.00").cast(MONEY))
    )


def price_of_raw_plan(c: str | Column) -> Column:
    """Monthly price of a raw plan value, compared after trimming and ignoring case."""
    return plan_price(plan_label(c))


def country_code(c: str | Column) -> Column:
    """Country trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def allowed_country(c: str | Column) -> Column:
    """Country trimmed and upper-cased, NULL unless one of the served markets."""
    code = country_code(c)
    return F.when(code.isin(*ALLOWED_COUNTRIES), code)


def device_label(c: str | Column) -> Column:
    """Device matched to Mobile, TV, Tablet or Web ignoring case and padding, else NULL."""
    key = F.lower(F.trim(_col(c)))
    out = F.lit(None).cast("string")
    for name in reversed(ALLOWED_DEVICES):
        out = F.when(key == name.lower(), F.lit(name)).otherwise(out)
    return out


def currency_code(c: str | Column) -> Column:
    return F.upper(F.trim(_col(c)))


def genre_label(c: str | Column) -> Column:
    return capitalised(c)


def session_bucket(minutes: str | Column) -> Column:
    """Session length bucket: short under 30 minutes, medium 30 to 89, long from 90; NULL stays NULL."""
    m = _col(minutes)
    return F.when(m < 30, "short").when(m < 90, "medium").when(m >= 90, "long")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp on the UTC clock (the session time zone is pinned to UTC)."""
    return F.to_date(_col(ts))


def completed_flag(completed: str | Column, status: str | Column) -> Column:
    """Completion across contract versions: ``completed`` when set, else ``completed_status = 'completed'``."""
    return F.coalesce(_col(completed), _col(status) == F.lit("completed"))
