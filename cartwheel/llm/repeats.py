"""Stretches of a text that repeat themselves, found by longest common extensions.

A stretch repeats with period ``q`` where each word equals the one ``q`` words on.  For
every period a grid of positions is tried, spaced so that no long enough
repetition slips between two of them.  From a grid position on, the
longest common extension of the text and itself, ``q`` words on, gives the end of
the repetition, and a binary search over extensions its beginning.

Extensions are looked up.  Only suffixes that start at positions of a
difference cover are sorted: for any two positions there is a shift of less than
``PERIOD`` words that takes both to the cover.  So a few words are compared, then
a range minimum over the common prefixes of neighbours in the sorted suffixes
gives the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.tables import map_texts
from cartwheel.llm.words import Words, find_words, ramp

#: A difference cover: every number modulo ``PERIOD`` is the difference of two members.
COVER, PERIOD = (0, 1, 3, 9), 13
#: Grid positions that are tried at once.
BLOCK = 1 << 20

_MEMBER = np.zeros(PERIOD, bool)
_MEMBER[list(COVER)] = True
#: ``_SHIFT[i, j]``: the least number of words that takes positions i and j (modulo PERIOD) to the cover.
_SHIFT = np.array([[next(h for h in range(PERIOD) if _MEMBER[(i + h) % PERIOD] and _MEMBER[(j + h) % PERIOD])
                    for j in range(PERIOD)] for i in range(PERIOD)])


class Extensions:
    """Longest common extensions of the words of a batch, always within one text."""

    def __init__(self, word: np.ndarray, first: np.ndarray):
        self.word = np.unique(word, return_inverse=True)[1].astype(np.int64) + 1 if len(word) else word
        self.first = first
        self.stop = np.repeat(first[1:], np.diff(first))
        at = np.flatnonzero(_MEMBER[np.arange(len(word)) % PERIOD])
        self.place = np.full(len(word), -1)
        self._levels: list[np.ndarray] = []
        order = self._sort(at)
        self.place[at[order]] = np.arange(len(at))
        self._minima = self._sparse_table(self._neighbours(at[order]))

    def _word(self, at: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The word at each position, 0 beyond the end of its text."""
        return np.where(at < stop, self.word[np.minimum(at, len(self.word) - 1)], 0)

    def _sort(self, at: np.ndarray) -> np.ndarray:
        """Sort the suffixes from ``at`` on, text by text, by doubling what has been compared."""
        if not len(at):
            return at
        stop = self.stop[at]
        keys = [self._word(at + k, stop) for k in range(PERIOD)]
        order = np.lexsort([*keys[::-1], stop])
        new = np.diff(stop[order]) != 0
        for key in keys:
            new |= np.diff(key[order]) != 0
        span = PERIOD
        while True:
            rank = np.empty(len(at), np.int64)
            rank[order] = np.append(0, np.cumsum(new))
            level = np.zeros(len(self.word), np.int32)
            level[at] = rank + 1
            self._levels.append(level)
            # only suffixes that are still equal are sorted again, by what follows
            tied = np.flatnonzero(np.append(False, ~new) | np.append(~new, False))
            if not len(tied):
                return order
            group = order[tied]
            after = at[group] + span
            following = np.where(after < stop[group], level[np.minimum(after, len(self.word) - 1)], 0)
            resorted = np.lexsort([following, rank[group]])
            order[tied] = group[resorted]
            following = following[resorted]
            split = (np.diff(tied) == 1) & (np.diff(following) != 0)
            new[tied[:-1][split]] = True
            span *= 2

    def _neighbours(self, sorted_at: np.ndarray) -> np.ndarray:
        """Words that each sorted suffix shares with the next one, 0 across texts."""
        a, b = sorted_at[:-1].copy(), sorted_at[1:].copy()
        stop = self.stop[sorted_at]
        same = stop[:-1] == stop[1:]
        stop = stop[:-1]
        length = np.zeros(len(a), np.int64)
        last = len(self.word) - 1
        for k in range(len(self._levels) - 1, -1, -1):
            level, inside = self._levels[k], same & (a < stop) & (b < stop)
            equal = inside & (level[np.minimum(a, last)] == level[np.minimum(b, last)])
            step = np.where(equal, PERIOD << k, 0)
            a, b, length = a + step, b + step, length + step
        return np.where(same, length + self._compare(a, b, stop, np.full(len(a), PERIOD)), 0)

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        table = [values.astype(np.int32)]
        while len(table[-1]) > 1 << (len(table) - 1):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def _compare(self, a: np.ndarray, b: np.ndarray, stop: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next ``most`` words are equal, word by word."""
        length = np.zeros(len(a), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            x, y = a[going] + length[going], b[going] + length[going]
            word = self._word(x, stop[going])
            going = going[(word == self._word(y, stop[going])) & (word > 0)]
            length[going] += 1
            going = going[length[going] < most[going]]
        return length

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that the suffixes from ``a`` and ``b`` on share; a < b lie in the same text."""
        stop = self.stop[a]
        shift = _SHIFT[a % PERIOD, b % PERIOD]
        length = self._compare(a, b, stop, shift)
        on = np.flatnonzero((length == shift) & (b + shift < stop))
        x, y = self.place[a[on] + shift[on]], self.place[b[on] + shift[on]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        depth = np.frexp(high - low)[1] - 1
        for k in np.unique(depth).tolist():
            these = np.flatnonzero(depth == k)
            table = self._minima[k]
            length[on[these]] += np.minimum(table[low[these]], table[high[these] - (1 << k)])
        return length


def _grid(sizes: np.ndarray, times: int, spacing: int):
    """Blocks of (text, period, position): every ``spacing`` periods, for periods that fit ``times`` over."""
    longest = int(sizes.max(initial=0)) // times
    blocks, held = [], 0
    for period in range(1, longest + 1):
        texts = np.flatnonzero(sizes >= times * period)
        steps = (sizes[texts] - period - 1) // (spacing * period) + 1
        blocks.append((np.repeat(texts, steps), np.full(int(steps.sum()), period), ramp(steps) * spacing * period))
        held += len(blocks[-1][0])
        if held >= BLOCK or period == longest:
            yield tuple(np.concatenate(parts) for parts in zip(*blocks, strict=True))
            blocks, held = [], 0


def find_runs(words: Words, times: int = 4, least: int = 6) -> np.ndarray:
    """All runs of a batch: a row each of text, start, length and period, in this order.

    A run is a stretch of words with smallest period q, at least ``times`` * q and ``least``
    words long, that can't be extended on either side; start counts from the
    text's first word.
    """
    first = words.first[:-1]
    spacing, found, lookup = times - 1, [], None
    for text, period, at in _grid(words.counts, times, spacing):
        a = first[text] + at
        same = np.flatnonzero(words.hash[a] == words.hash[a + period])
        if not len(same):
            continue
        lookup = lookup or Extensions(words.hash, words.first)
        text, period, a = text[same], period[same], a[same]
        end = a + lookup.common(a, a + period)
        # the beginning: the first position whose extension still reaches this one
        low, high = np.maximum(first[text], a - spacing * period), a.copy()
        while len(going := np.flatnonzero(low < high)):
            middle = (low[going] + high[going]) >> 1
            reaches = lookup.common(middle, middle + period[going]) >= a[going] - middle
            high[going[reaches]] = middle[reaches]
            low[going[~reaches]] = middle[~reaches] + 1
        length = end + period - low
        # what began before the previous grid position was found there
        new = (low > a - spacing * period) & (length >= np.maximum(least, times * period))
        found.append(np.stack([text, low - first[text], length, period], 1)[new])
    if not found:
        return np.zeros((0, 4), int)
    runs = np.concatenate(found)
    # a run of period q also repeats with 2q, 3q, ...; the smallest one counts
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, np.any(np.diff(runs[:, :3], axis=0) != 0, axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _without(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts with one period left of each run, words joined by single spaces."""
    change = np.zeros(len(words.hash) + 1, int)
    start = words.first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    owner = words.owner[kept]
    last = np.append(owner[1:] != owner[:-1], True)[:len(kept)]
    # each word is copied with the byte after it, which becomes the space
    step = np.zeros(len(words.data) + 2, np.int8)
    step[words.start[kept]] += 1
    step[words.end[kept] + ~last] -= 1
    copied = np.cumsum(step[:-2], dtype=np.int8) > 0
    data = words.data.copy()
    data[words.end[kept[~last]]] = 0x20
    edge = np.append(0, np.cumsum(copied))[words.edge]
    return pa.LargeStringArray.from_buffers(len(words.edge) - 1, pa.py_buffer(edge.astype(np.int64)),
                                            pa.py_buffer(data[copied])).cast(pa.string())


_RUNS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _measure(times: int, least: int):
    def run(texts: pa.Array) -> dict[str, pa.Array]:
        words = find_words(texts, fold=False)
        runs = find_runs(words, times, least)
        edge = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(_RUNS))
        return {"n_words": pa.array(words.counts, pa.int64()),
                "runs": pa.ListArray.from_arrays(pa.array(edge, pa.int32()), rows),
                "collapsed": _without(words, runs)}
    return run


def repeated_runs(docs: DataFrame, times: int = 4, least: int = 6, keep: list[str] | None = None,
                  text_column: str = "text") -> DataFrame:
    """Add to each row the runs of its text and the text without their repetitions.

    ``n_words``: words between ASCII white space.  ``runs``: for each stretch of
    words that repeats itself ``times`` times or more and has ``least`` words or more,
    its ``start`` (words from 0), ``length`` and smallest ``period``, by start, then period.
    ``collapsed``: the words that lie in no run behind its first period, joined by spaces.
    ``times`` is 2 or more.

    NULL, empty and blank texts have no runs and an empty ``collapsed``.  Rows stay as they are, repeated
    ones too; of columns with clashing names the new ones remain.
    """
    return map_texts(docs, _measure(times, least),
                     "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
                     keep, text_column)
