"""Code mapping, key offsets and calendar expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_key(c: Column | str, offset: int | Column) -> Column:
    """Move an id into its own range by adding an offset, in 64-bit arithmetic."""
    return _col(c).cast("long") + offset


def band(c: Column | str, bounds: Sequence[tuple[int, int]], default: int) -> Column:
    """Searched CASE: the value of the first ``(upper_bound, value)`` with ``c <= bound``.

    NULL input falls through to ``default``.
    """
    expr = None
    for bound, value in bounds:
        cond = _col(c) <= bound
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("long")


def recode(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Simple CASE: map codes to values, with a default for everything else (NULL too)."""
    expr = None
    for key, value in mapping.items():
        cond = _col(c) == key
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def keep_if(c: Column | str, cond: Column) -> Column:
    """The value when ``cond`` holds, else NULL."""
    return F.when(cond, _col(c))


def add_days(c: Column | str, days: int) -> Column:
    """A timestamp plus whole days, keeping the time of day (``date_add`` would drop it)."""
    return _col(c) + F.make_dt_interval(F.lit(days))


def quarter_of(c: Column | str) -> Column:
    """Calendar quarter 1-4, equal to ceil(month / 3)."""
    return F.quarter(_col(c)).cast("long")


def date_parts(c: Column | str, names: Sequence[str] = ("year", "month", "day", "quarter")) -> list[Column]:
    """Year, month, day and quarter of a timestamp as 64-bit integers."""
    exprs = [
        F.year(_col(c)).cast("long"),
        F.month(_col(c)).cast("long"),
        F.dayofmonth(_col(c)).cast("long"),
        quarter_of(c),
    ]
    return [e.alias(n) for e, n in zip(exprs, names)]


def cycle(i: Column | str, n: Column | int, base: int) -> Column:
    """``(i - 1) mod n + base``; a modulus of 0 leaves ``i - 1`` unchanged."""
    i = _col(i)
    n = F.lit(n) if isinstance(n, int) else n
    return F.when(n == 0, i - 1).otherwise(F.pmod(i - 1, n)) + base
