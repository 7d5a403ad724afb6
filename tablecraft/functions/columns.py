"""Small column helpers used across the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c) -> Column:
    """Trimmed, lower-cased text: the form in which free-text codes such as `' REFUND '` are compared."""
    return F.lower(F.trim(_col(c)))


def strip_ws(c) -> Column:
    """Removes leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def round_half_up(c, scale: int = 2) -> Column:
    """Rounds half away from zero at `scale` places and returns a double.

    The value goes through a decimal first so that 0.125 becomes 0.13 regardless of how the
    double happens to be stored.
    """
    return F.round(_col(c).cast("decimal(38,12)"), scale).cast("double")


def ratio_half_up(num, den, scale: int = 2) -> Column:
    """num / den rounded half up to `scale` places, for non-negative whole numbers; NULL when den is 0.

    Computed in integer arithmetic, floor((2 * num * 10^scale + den) / (2 * den)) / 10^scale, so no
    intermediate rounding can move a value across a rounding boundary.
    """
    n = _col(num).cast("bigint")
    d = _col(den).cast("bigint")
    p = 10**scale
    q = F.lit(2) * n * F.lit(p) + d
    two_d = F.lit(2) * d
    whole = (q - F.pmod(q, two_d)) / two_d
    return F.when(d != 0, whole / F.lit(float(p)))


def micros_between(start, end) -> Column:
    """Whole microseconds from `start` to `end`; works on TIMESTAMP_NTZ columns."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def minutes_between(start, end) -> Column:
    """Whole elapsed minutes from `start` to `end`, rounded down (20 seconds across a minute boundary is 0)."""
    return F.floor(micros_between(start, end) / F.lit(60_000_000)).cast("bigint")
