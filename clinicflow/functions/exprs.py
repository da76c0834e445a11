"""Column expressions shared by the operators. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appointment states that mean the patient was seen.
ATTENDED = ("compareceu", "realizado")
# Appointment states still waiting for an outcome.
OPEN_STATES = ("agendado", "aguardando", "em_atendimento")
# The three shifts of a day's blocks.
SHIFTS = ("manha", "tarde", "cirurgico")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(a: str | Column, b: str | Column) -> Column:
    """Whole percentage of a over b, rounded half up in doubles; 0 when b is not positive."""
    a, b = col(a), col(b)
    return F.when(b > 0, F.floor(a.cast("double") / b * 100 + 0.5)).otherwise(F.lit(0)).cast("int")


def round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5))


def live_js(status: str | Column = "status") -> Column:
    """Not cancelled, where a NULL status is live (the dashboards' rule)."""
    return ~col(status).eqNullSafe("cancelado")


def live_sql(status: str | Column = "status") -> Column:
    """Not cancelled, where a NULL status is not counted (the database views' rule)."""
    return F.coalesce(col(status) != F.lit("cancelado"), F.lit(False))


def attended(status: str | Column = "status") -> Column:
    return F.coalesce(col(status).isin(*ATTENDED), F.lit(False))


def is_(c: str | Column, value) -> Column:
    """Exact comparison that is false, never NULL, on a NULL column."""
    return col(c).eqNullSafe(value)


def plain(c: str | Column) -> Column:
    """A free-text state without regard to case and outer white space."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def digits(c: str | Column) -> Column:
    """Keep only the digits of a text."""
    return F.regexp_replace(col(c), r"[^0-9]", "")


def in_period(c: str | Column, start: dt.date | None, end: dt.date | None) -> Column:
    """Inclusive date range; an open bound does not restrict."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col(c) >= F.lit(start))
    if end is not None:
        cond = cond & (col(c) <= F.lit(end))
    return cond


def week_monday(c: str | Column) -> Column:
    return F.date_trunc("week", col(c)).cast("date")


def working_days(start: dt.date, end: dt.date, include_saturday: bool) -> int:
    """Monday to Friday in the inclusive period, plus Saturdays when asked; holidays are not removed."""
    n = 0
    day = start
    while day <= end:
        wd = day.weekday()
        if wd < 5 or (include_saturday and wd == 5):
            n += 1
        day += dt.timedelta(days=1)
    return n


def sql_date(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def sql_ts(t: dt.datetime) -> str:
    return f"TIMESTAMP '{t.isoformat(sep=' ')}'"
