"""Parsing of free-text dates.

Spark's date parser accepts month names in any case, so a pattern guard is applied first wherever
a format demands a particular spelling (for instance `Mar`, not `MAR`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.columns import _col, strip_ws

# Text shapes of the accepted date formats, keyed by Spark datetime pattern.
DATE_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd-MM-yyyy": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$",
    "dd-MMM-yyyy": r"^[0-9]{2}-[A-Z][a-z]{2}-[0-9]{4}$",
}


def parse_strict_date(c, fmt: str) -> Column:
    """Parses text in exactly one datetime pattern; any other shape or an impossible date gives NULL."""
    c = _col(c)
    shape = DATE_SHAPES.get(fmt)
    parsed = F.try_to_date(c, fmt)
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed)


def parse_date_formats(c, formats=("yyyy-MM-dd", "dd-MM-yyyy", "dd-MMM-yyyy"), trim: bool = True) -> Column:
    """First successful parse among `formats`, after trimming white space; NULL when none applies."""
    c = strip_ws(c) if trim else _col(c)
    return F.coalesce(*[parse_strict_date(c, f) for f in formats])
