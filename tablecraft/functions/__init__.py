"""Column expressions shared by operators and jobs. Everything here is a built-in Spark expression."""

from tablecraft.functions.columns import (
    norm_text,
    round_half_up,
    ratio_half_up,
    strip_ws,
    minutes_between,
    micros_between,
)
from tablecraft.functions.dates import parse_date_formats, parse_strict_date
from tablecraft.functions.text import (
    mask_email,
    mask_phone,
    reverse_words,
    char_frequency,
    exactly_one_at,
)

__all__ = [
    "norm_text",
    "round_half_up",
    "ratio_half_up",
    "strip_ws",
    "minutes_between",
    "micros_between",
    "parse_date_formats",
    "parse_strict_date",
    "mask_email",
    "mask_phone",
    "reverse_words",
    "char_frequency",
    "exactly_one_at",
]
