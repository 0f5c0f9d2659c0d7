"""Words of whole Arrow batches of text as numpy arrays, without a Python loop per word.

Texts are handled as UTF-8 bytes: every separator used here is ASCII, so bytes
and code points split words alike.  A word's 64-bit hash depends on its bytes
alone (A-Z folded to a-z), never on the machine or the run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: An odd base has an inverse modulo 2**64, so prefix sums give any word's hash.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: Lower case for A-Z, every other byte as it is.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLDED_VALUES = _BYTE_VALUES[_FOLD]

#: Bytes that belong to words split at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 9, 10, 11, 12, 13]] = False

#: Bytes of words made of letters and digits; bytes from 0x80 on count as letters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 20), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a sequence from that of its beginning and that of its next word."""
    return mix(left * np.uint64(_BASE) + np.uint64(0x632BE59BD9B4E019) + right)


@dataclass
class Words:
    """All words of a batch in order: where they lie in ``data``, their hash and their text.

    ``first[i]:first[i + 1]`` are the words of text i, ``edge[i]:edge[i + 1]`` its bytes.
    """

    data: np.ndarray
    edge: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """For each word the position of its text in the batch."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each one's edges in them; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    edge = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[edge[0]:edge[-1]] if body else np.zeros(0, np.uint8)
    return data, edge - edge[0]


def find_words(texts: pa.Array, member: np.ndarray = NOT_SPACE, hashed: bool = True,
               fold: bool = True) -> Words:
    """Split texts into the longest runs of ``member`` bytes; words never span two texts.

    With ``fold``, words that differ only in the case of A-Z have the same hash.
    """
    data, edge = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    opens = inside[1:] & ~inside[:-1]
    shuts = inside[:-1] & ~inside[1:]
    # a text that ends in a word may be followed by one that starts with a word
    cuts = edge[(edge > 0) & (edge < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    opens[joined] = shuts[joined] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(shuts)
    first = np.searchsorted(start, edge)
    values = np.zeros(len(start), np.uint64)
    if hashed and len(start):
        byte = _FOLDED_VALUES if fold else _BYTE_VALUES
        # hashes in pieces, so that helper arrays stay small beside the texts
        pieces = np.searchsorted(start, np.arange(0, len(data), 1 << 20))
        pieces = np.unique(np.append(pieces, len(start)))
        for a, b in zip(pieces[:-1], pieces[1:], strict=True):
            low, high = start[a], end[b - 1]
            total = np.zeros(high - low + 1, np.uint64)
            np.cumsum(byte[data[low:high]] * _power("up", high - low), out=total[1:])
            values[a:b] = ((total[end[a:b] - low] - total[start[a:b] - low])
                           * _power("down", high - low)[start[a:b] - low])
        values = mix(values + (end - start).astype(np.uint64))
    return Words(data, edge, start, end, values, first)


def runs(words: Words, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` consecutive words of a text: its first word, length and hash.

    With ``short``, a text of fewer words (but not none) is one run of its own length.
    """
    n = words.counts
    whole = np.maximum(n - size + 1, 0)
    at = np.repeat(words.first[:-1], whole) + _ramp(whole)
    value = np.full(len(at), size, np.uint64)
    for k in range(size):
        value = chain(value, words.hash[at + k])
    length = np.full(len(at), size)
    if short:
        less = np.flatnonzero((n > 0) & (n < size))
        extra = n[less].astype(np.uint64)
        for k in range(size - 1):
            held = n[less] > k
            extra[held] = chain(extra[held], words.hash[words.first[less[held]] + k])
        at = np.append(at, words.first[less])
        value, length = np.append(value, extra), np.append(length, n[less])
        order = np.argsort(at, kind="stable")
        at, value, length = at[order], value[order], length[order]
    return at, length, value


def _ramp(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. count - 1 for each count, end to end."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


ramp = _ramp
