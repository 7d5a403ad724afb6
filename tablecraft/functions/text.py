"""Text expressions: contact masking, word reversal, character counts, email validity."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.columns import _col


def exactly_one_at(email) -> Column:
    """True when the text holds exactly one '@' (nothing else is checked); NULL stays NULL."""
    return F.regexp_count(_col(email), F.lit("@")) == 1


def mask_email(email, stars: int = 10) -> Column:
    """Masks an email's local part: first char, `stars` asterisks, then its last two chars.

    A one-char local part ends in '**', a two-char one in '*' and its last char. The domain
    (everything after the first '@') is kept. No '@' or NULL gives NULL.
    """
    e = _col(email)
    at = F.instr(e, "@")
    local = F.substring_index(e, "@", 1)
    domain = e.substr(at + 1, F.length(e))
    n = F.length(local)
    tail = (
        F.when(n == 1, F.lit("**"))
        .when(n == 2, F.concat(F.lit("*"), F.right(local, F.lit(1))))
        .otherwise(F.right(local, F.lit(2)))
    )
    masked = F.concat(F.left(local, F.lit(1)), F.lit("*" * stars), tail, F.lit("@"), domain)
    return F.when(at > 0, masked)


def mask_phone(phone, head: int = 2, stars: int = 5, tail: int = 3) -> Column:
    """Keeps the first `head` and last `tail` characters of a phone number with `stars` asterisks between."""
    p = _col(phone)
    return F.concat(F.left(p, F.lit(head)), F.lit("*" * stars), F.right(p, F.lit(tail)))


def reverse_words(text, sep: str = " ") -> Column:
    """Reverses the characters of every `sep`-separated piece; piece order and repeated separators stay."""
    pieces = F.split(_col(text), _regex_literal(sep), -1)
    return F.array_join(F.transform(pieces, lambda w: F.reverse(w)), sep)


def char_frequency(text) -> Column:
    """Distinct characters in code-point order, each followed by its count: 'banana' -> 'a3b1n2'."""
    chars = F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)
    distinct_sorted = F.array_sort(F.array_distinct(chars))
    return F.array_join(
        F.transform(
            distinct_sorted,
            lambda ch: F.concat(ch, F.size(F.filter(chars, lambda x: x == ch)).cast("string")),
        ),
        "",
    )


def _regex_literal(s: str) -> str:
    return re.escape(s)
