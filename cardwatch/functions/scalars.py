"""Column functions shared by the jobs.

All of them are built from Spark's native expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
FALSE_POSITIVE_COST = 5.0  # dollars charged for reviewing one false alarm
MICROS = 1_000_000
HOUR_US = 3_600 * MICROS
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no zone shift)."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), col(ts).cast("timestamp_ntz"))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 as a double, zone-less."""
    return epoch_micros(ts) / F.lit(float(MICROS))


def from_epoch_micros(us: str | Column) -> Column:
    """Inverse of :func:`epoch_micros`: a ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", col(us), _epoch_ntz())


def from_epoch_seconds(s: str | Column) -> Column:
    return from_epoch_micros(F.round(col(s) * F.lit(float(MICROS))).cast("long"))


def log1p(x: str | Column) -> Column:
    return F.log1p(col(x))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    lat1, lon1, lat2, lon2 = (col(c) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def age_in_years(on_date, dob) -> Column:
    """Whole years from ``dob`` to ``on_date``; a 29 February birthday is reached on 1 March."""
    on_date, dob = col(on_date), col(dob)
    before_birthday = (F.month(on_date) < F.month(dob)) | (
        (F.month(on_date) == F.month(dob)) & (F.dayofmonth(on_date) < F.dayofmonth(dob))
    )
    return F.year(on_date) - F.year(dob) - before_birthday.cast("int")


def iso_day_of_week(ts) -> Column:
    """ISO weekday, Monday 1 .. Sunday 7."""
    return F.weekday(col(ts)) + 1


def is_night(hour) -> Column:
    """1 from 22:00 to 05:59, else 0."""
    h = col(hour)
    return ((h >= 22) | (h < 6)).cast("int")


def ratio_or_zero(num, den) -> Column:
    """num / den, 0.0 when the denominator is 0 (operating-point convention)."""
    num, den = col(num), col(den)
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def ratio_or_null(num, den) -> Column:
    """num / den, NULL when the denominator is 0 or NULL (rate convention)."""
    num, den = col(num), col(den)
    return F.when(den != 0, num.cast("double") / den)


def f1_score(tp, fp, fn) -> Column:
    """2 tp / (2 tp + fp + fn), 0 when tp = 0."""
    tp, fp, fn = col(tp), col(fp), col(fn)
    return F.when(tp > 0, (2.0 * tp) / (2.0 * tp + fp + fn)).otherwise(F.lit(0.0))


def wilson_bounds(successes, trials, z: float = 1.96) -> tuple[Column, Column]:
    """95 % Wilson score interval of successes / trials, clamped to [0, 1]; NULL when trials is 0."""
    s, n = col(successes).cast("double"), col(trials).cast("double")
    p = s / n
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n
    centre = (p + F.lit(z2) / (2 * n)) / denom
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n)) / denom
    lo = F.when(n > 0, F.greatest(F.lit(0.0), centre - half))
    hi = F.when(n > 0, F.least(F.lit(1.0), centre + half))
    return lo, hi


def sigmoid(x) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(x)))


def logit(p, eps: float = 1e-6) -> Column:
    """ln(p / (1 - p)) with p clamped to [eps, 1 - eps]."""
    q = F.least(F.greatest(col(p), F.lit(eps)), F.lit(1.0 - eps))
    return F.log(q / (F.lit(1.0) - q))


def month_key(ts) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(col(ts), "yyyy-MM")


def source_of(file_name) -> Column:
    """'train' for lines of a train file, else 'test'."""
    return F.when(col(file_name).startswith("train"), F.lit("train")).otherwise(F.lit("test"))


def masked_card(cc_num) -> Column:
    """Review-screen label of a card: only its last four digits."""
    last4 = F.substring(col(cc_num).cast("string"), -4, 4)
    return F.concat(F.lit("card ending "), last4)
