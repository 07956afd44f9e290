"""Column expressions with exact numeric semantics.

Spark runs with ANSI arithmetic, so divisions below never divide by zero:
they either guard the denominator or use ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num, den, scale: int) -> Column:
    """``num / den`` rounded to ``scale`` decimals, halves away from zero.

    Both inputs must be integral.  The quotient is formed in integer
    arithmetic, so no binary floating-point error can move a half.  The
    result is a double; it is null when either input is null or ``den`` is 0.
    """
    n = _col(num).cast("decimal(30,0)")
    d = _col(den).cast("decimal(30,0)")
    factor = 10**scale
    rounded = _intdiv(F.abs(n) * F.lit(2 * factor) + F.abs(d), F.abs(d) * F.lit(2))
    signed = rounded * F.signum(n) * F.signum(d)
    return F.when(d != 0, (signed / F.lit(factor)).cast("double"))


def round_decimal(value, scale: int, work_scale: int = 18) -> Column:
    """Round a number to ``scale`` decimals, halves away from zero.

    The value is converted to an exact decimal first (a double becomes the
    decimal of its shortest text form), and decimal rounding is HALF_UP.
    """
    v = _col(value).cast(f"decimal(38,{work_scale})")
    return F.round(v, scale).cast("double")


def exact_div(num, den, scale: int = 18) -> Column:
    """``num / den`` in decimal arithmetic for an integral ``den`` (null when
    ``den`` is 0 or null)."""
    n = _col(num).cast(f"decimal(38,{scale})")
    d = _col(den).cast("decimal(38,0)")
    return F.try_divide(n, d)


def int_percent(part, whole) -> Column:
    """``100 * part / whole`` in integer arithmetic, truncated toward zero."""
    p = _col(part).cast("bigint")
    w = _col(whole).cast("bigint")
    return F.when(w != 0, _intdiv(p * F.lit(100), w)).cast("bigint")


def _intdiv(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``), exact."""
    return (F.abs(a) - F.abs(a) % F.abs(b)) / F.abs(b) * F.signum(a) * F.signum(b)


def completed_years(start, as_of) -> Column:
    """Whole years from ``start`` to ``as_of``.

    A year completes on the anniversary; a 29 February start completes it on
    1 March in years without that day.  Null when ``start`` is null.
    """
    s = _col(start)
    a = _col(as_of)
    years = F.year(a) - F.year(s)
    # The anniversary in the as-of year: same month and day, with 29 Feb
    # moved to 1 Mar when the as-of year has no 29 Feb.
    before = (F.month(a) < F.month(s)) | (
        (F.month(a) == F.month(s)) & (F.dayofmonth(a) < F.dayofmonth(s))
    )
    return F.when(s.isNotNull(), (years - F.when(before, 1).otherwise(0)).cast("int"))


def gain_or_loss(value) -> Column:
    """'gain' for values above zero, 'loss' otherwise (zero is a loss)."""
    return F.when(_col(value) > 0, F.lit("gain")).otherwise(F.lit("loss"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal values; keeps one copy of each key."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, nk in renamed.items():
        r = r.withColumnRenamed(k, nk)
    cond = None
    for k, nk in renamed.items():
        c = left[k].eqNullSafe(r[nk])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti") else out.drop(*renamed.values())
