"""Numbers that describe a text: its size, symbols, repetition and typography."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.tables import map_texts
from cartwheel.llm.words import NOT_SPACE, find_words, runs

#: Words of the windows by which repetition is measured.
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares and means, 0 for a text without words.
RATIOS = ["word_length", "symbol_share", "upper_share", "digit_share", "mark_share", "repeat_share",
          "echo_share", "loose_mark_share", "line_words", "dup_line_share"]


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOL = _bytes("#*$%&|<>")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _bytes("0123456789")
_MARK = _bytes("!?.,;:'\"()[]{}/\\_=+~^@-") | _SYMBOL
_LINE = np.ones(256, bool)
_LINE[10] = False
_FIRST_BYTE = np.ones(256, bool)  # of a code point
_FIRST_BYTE[0x80:0xC0] = False


def _sums(values: np.ndarray, edge: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[edge])


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key comes earlier."""
    _, first = np.unique(keys, return_index=True)
    seen = np.ones(len(keys), bool)
    seen[first] = False
    return seen


def measure(texts: pa.Array) -> dict[str, pa.Array]:
    words = find_words(texts, NOT_SPACE, fold=False)
    data, edge, first, owner = words.data, words.edge, words.first, words.owner
    salt = np.arange(len(texts), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    lines = find_words(texts, _LINE, fold=False)
    ink = np.zeros(len(data) + 1, np.int32)
    np.cumsum(NOT_SPACE[data], out=ink[1:])
    full = ink[lines.end] > ink[lines.start]
    n_lines = np.bincount(lines.owner[full], minlength=len(texts))
    again = _seen_before(lines.hash[full] ^ salt[lines.owner[full]])
    dup_lines = np.bincount(lines.owner[full][again], minlength=len(texts))

    at, _, grams = runs(words, WINDOW, short=False)
    _, group, size = np.unique(grams ^ salt[owner[at]], return_inverse=True, return_counts=True)
    repeated = at[size[group] > 1]
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + WINDOW, -1)
    repeat_words = _sums(np.cumsum(cover[:-1]) > 0, first)

    n = words.counts
    chars = _sums(NOT_SPACE[data] & _FIRST_BYTE[data], edge)
    symbols = _sums(_SYMBOL[data], edge)
    echo = np.append(False, (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1]))[:len(owner)]
    loose = (words.end - words.start == 1) & _MARK[data[words.start]]
    counts = [n, chars, symbols, dup_lines, repeat_words]
    some, inked = np.maximum(n, 1), np.maximum(chars, 1)
    ratios = [chars / some, symbols / inked, _sums(_UPPER[data], edge) / inked, _sums(_DIGIT[data], edge) / inked,
              _sums(_MARK[data], edge) / inked, repeat_words / some, _sums(echo, first) / some,
              _sums(loose, first) / some, n / np.maximum(n_lines, 1), dup_lines / np.maximum(n_lines, 1)]
    return ({k: pa.array(v.astype(np.int64)) for k, v in zip(COUNTS, counts, strict=True)}
            | {k: pa.array(v.astype(np.float64)) for k, v in zip(RATIOS, ratios, strict=True)})


def text_statistics(docs: DataFrame, keep: list[str] | None = None, text_column: str = "text") -> DataFrame:
    """Add the counts and ratios above to each row; a NULL text has no words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the
    text, ``n_repeat_words`` the words inside five-word windows that occur twice
    or more.  Case counts in both.
    """
    schema = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in RATIOS])
    return map_texts(docs, measure, schema, keep, text_column)
