"""Statistics of whole texts that quality rules and classifiers judge by, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tablecraft.llm.words import BLANK, BY_BYTE, BYTE_CODES, Words, mix, range_hash


def _bytes_in(low: str, *more: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for span in (low, *more):
        table[ord(span[0]) : ord(span[-1]) + 1] = True
    return table


UPPER, LETTER, DIGIT = _bytes_in("AZ"), _bytes_in("AZ", "az"), _bytes_in("09")
SYMBOL = _bytes_in(*"#*$%&|<>")
PUNCTUATION = _bytes_in("!/", ":@", "[`", "{~")
NOT_ASCII = np.arange(256) >= 192  # the first byte of a longer code point
CODE_POINT = (np.arange(256) & 0xC0) != 0x80


def count_bytes(words: Words, table: np.ndarray) -> np.ndarray:
    """How many bytes of each text the table marks."""
    total = np.zeros(len(words.data) + 1, dtype=np.int64)
    np.cumsum(table[words.data], out=total[1:])
    return np.diff(total[words.offsets])


def sum_by_text(words: Words, marked: np.ndarray) -> np.ndarray:
    """How many words of each text are marked."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return np.diff(total[words.first])


def n_words(words: Words) -> np.ndarray:
    return words.counts.astype(np.int64)


def word_chars(words: Words) -> np.ndarray:
    """Code points inside words."""
    return count_bytes(words, CODE_POINT & ~BLANK)


def n_symbols(words: Words) -> np.ndarray:
    return count_bytes(words, SYMBOL)


def lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every line that holds a word."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.concatenate([words.offsets[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(words.counts)), np.searchsorted(words.offsets, breaks, "right") - 1])
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    end = words.offsets[text + 1].copy()
    same = text[1:] == text[:-1]
    end[:-1][same] = start[1:][same] - 1
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[filled], end[filled], text[filled]
    return text, range_hash(BYTE_CODES[words.data], start, end, BY_BYTE)


def n_lines(words: Words) -> np.ndarray:
    return np.bincount(lines(words)[0], minlength=len(words.counts)).astype(np.int64)


def _in_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def n_dup_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    text, hashes = lines(words)
    first = np.unique(_in_text(text, hashes), return_index=True)[1]
    repeated = np.ones(len(text), dtype=bool)
    repeated[first] = False
    return np.bincount(text[repeated], minlength=len(words.counts)).astype(np.int64)


def n_repeat_words(words: Words, size: int = 8) -> np.ndarray:
    """Words that lie in a window of `size` words found twice or more in their text."""
    start, hashes = words.windows(size)
    keys = _in_text(words.text[start], hashes)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words.counts), dtype=np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return sum_by_text(words, covered(start[twice[at] == keys], size, len(words)))


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Marks the positions inside any of the windows of `size` that begin at `starts`."""
    change = np.bincount(starts, minlength=total + size + 1) - np.concatenate(
        [np.zeros(size, np.int64), np.bincount(starts, minlength=total + 1)]
    )[: max(total + size + 1, 0)]
    return np.cumsum(change[:total]) > 0


def fresh_words(words: Words, span: int = 50) -> np.ndarray:
    """Words that did not occur among the `span` words before them in their text.

    Their share tells a varied text from a repetitive one alike at every length.
    """
    keys = _in_text(words.text, words.hashes)
    order = np.argsort(keys, kind="stable")
    repeated = (keys[order[1:]] == keys[order[:-1]]) & (np.diff(order) <= span)
    fresh = np.ones(len(words), dtype=bool)
    fresh[order[1:][repeated]] = False
    return sum_by_text(words, fresh)


def per(part: Callable[[Words], np.ndarray], whole: Callable[[Words], np.ndarray]) -> Callable[[Words], np.ndarray]:
    """The ratio of two statistics; 0 where the second is 0."""
    return lambda words: part(words) / np.maximum(whole(words), 1)


def bytes_of_class(table: np.ndarray) -> Callable[[Words], np.ndarray]:
    return lambda words: count_bytes(words, table)


#: Shares and means that describe how a text is written and not what it is about.
FEATURES: dict[str, Callable[[Words], np.ndarray]] = {
    "words": n_words,
    "word_length": per(word_chars, n_words),
    "symbols_per_word": per(n_symbols, n_words),
    "punctuation_per_word": per(bytes_of_class(PUNCTUATION), n_words),
    "upper_share": per(bytes_of_class(UPPER), bytes_of_class(LETTER)),
    "digit_share": per(bytes_of_class(DIGIT), word_chars),
    "other_script_share": per(bytes_of_class(NOT_ASCII), word_chars),
    "words_per_line": per(n_words, n_lines),
    "duplicate_line_share": per(n_dup_lines, n_lines),
    "repeated_word_share": per(n_repeat_words, n_words),
    "fresh_word_share": per(fresh_words, n_words),
}
