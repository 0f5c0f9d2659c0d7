"""Secrets in texts, also those wrapped in URL escapes, Unicode escapes, base64 and compression.

A worklist starts with the text itself.  Each layer is scanned, everything in it
that decodes becomes a layer of its own, and this goes on until no new layer
turns up; layers seen before are not taken again, so texts that decode to
themselves end.  Every layer knows for each of its characters which characters
of the original text it came from, so that findings at any depth give a span
there.

Only texts with a trace of a secret or an encoding reach the worklist; the traces
are searched in the bytes of many texts at once.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.tables import map_texts
from cartwheel.llm.words import _FOLD, find_words, text_bytes

#: Kinds in order of report, each with its pattern, the group that is measured and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
_ORDER = {kind: k for k, kind in enumerate(KINDS)}
_TRACES = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key", b"akia", b"\\u", b"\\x"]
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")
_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}(?:%[0-9A-Fa-f]{2})*|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Characters of encoded runs of any kind.
_ENCODED = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\"
#: Readable UTF-8 inside decoded bytes, from the length of the shortest secret on.
_READABLE = re.compile(
    rb"(?:[\t\n\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
    rb"|\xed[\x80-\x9f][\x80-\xbf]|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2}){12,}")
#: How gzip and zlib streams start.
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: Characters of an unpacked stream that are scanned at once, and how far neighbours overlap.
_CHUNK, _OVERLAP = 1 << 20, 1 << 12


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_HEX_BYTES = _table(b"0123456789abcdef")
_BASE64_BYTES = _table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")


def scan(text: str) -> Iterator[tuple[int, int, str]]:
    """Leftmost matches of each kind that are long enough, as ``(start, end, kind)``."""
    for kind, (pattern, group, least) in KINDS.items():
        # runs of hex digits shorter than the least length are skipped by the engine
        for match in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(match[group]) >= least:
                yield *match.span(), kind


def _unescape(text: str, low: list[int], high: list[int]) -> Iterator[tuple[str, list[int], list[int]]]:
    """The text with its URL and Unicode escapes replaced, if it has any."""
    out, a, b, end = [], [], [], 0
    for match in _ESCAPE.finditer(text):
        run = match[0]
        if run[0] == "%":
            plain = bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
        elif run[1] == "u":
            plain = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")
        else:
            plain = bytes.fromhex(run.replace("\\x", "")).decode("utf-8", "replace")
        start, stop = match.span()
        out += [text[end:start], plain]
        a += low[end:start]
        b += high[end:start]
        step = len(run) / max(1, len(plain))
        a += [low[start + int(k * step)] for k in range(len(plain))]
        b += [high[min(stop, start + int((k + 1) * step + 0.999)) - 1] for k in range(len(plain))]
        end = stop
    if end:
        yield "".join([*out, text[end:]]), a + low[end:], b + high[end:]


def _unpack(data: bytes) -> Iterator[str]:
    """The text of a zlib or gzip stream in overlapping chunks; nothing if it is neither.

    An encoded run that a chunk's end cuts is also in the next chunk, from its first
    character on, so some chunk holds it whole.
    """
    reader, held, due = zlib.decompressobj(47), [], False
    try:
        while data and not reader.eof:
            part = reader.decompress(data, _CHUNK)
            data = reader.unconsumed_tail
            if part:
                held.append(part.decode("utf-8", "replace"))
                tail = len(held[-1]) - len(held[-1].rstrip(_ENCODED))
                due = tail == len(held[-1])
                if not due:
                    text = "".join(held)
                    yield text
                    held = [text[-max(tail, _OVERLAP):]]
            elif not data:
                break
    except zlib.error:
        pass
    if due:
        yield "".join(held)


def _decode_runs(text: str, low: list[int], high: list[int]) -> Iterator[tuple[str, list[int], list[int]]]:
    """What each base64 run holds: readable text, or a compressed stream of it.

    A run may start with something else, such as the path of a URL.  Groups of four
    characters decode by themselves, so the four alignments of a run cover every
    part of it, wherever that starts.
    """
    for match in _BASE64.finditer(text):
        run = match[0].rstrip("=").replace("-", "+").replace("_", "/")
        for shift in range(4):
            part = run[shift:len(run) - ((len(run) - shift) % 4 == 1)]
            data, start = base64.b64decode(part + "=" * (-len(part) % 4)), match.start() + shift
            for packed in _PACKED.finditer(data):
                if packed.start() % 3 == 0:
                    first = low[start + packed.start() * 4 // 3]
                    for inner in _unpack(data[packed.start():]):
                        yield inner, [first] * len(inner), [high[match.end() - 1]] * len(inner)
            for found in _READABLE.finditer(data):
                plain = found[0].decode("utf-8")
                at = (found.start() + np.cumsum([0] + [len(c.encode()) for c in plain])).tolist()
                yield (plain, [low[start + i * 4 // 3] for i in at[:-1]],
                       [high[min(start + (i * 4 + 2) // 3, start + len(part)) - 1] for i in at[1:]])


def find_secrets(text: str) -> tuple[list[tuple[int, int, str]], set[tuple[int, int, str]]]:
    """Spans found in the text itself, and those at any depth of decoding, both in its code points."""
    base = list(scan(text))
    found = set(base)
    worklist = [(text, list(range(len(text))), list(range(1, len(text) + 1)))]
    seen = {text}
    while worklist:
        layer, low, high = worklist.pop()
        if layer is not text:
            found.update((min(low[a:b]), max(high[a:b]), kind) for a, b, kind in scan(layer))
        for decode in (_unescape, _decode_runs):
            for inner in decode(layer, low, high):
                if inner[0] and inner[0] not in seen:
                    seen.add(inner[0])
                    worklist.append(inner)
    return base, found


def _joined(spans) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], _ORDER[s[2]], s[1])))


def suspects(texts: pa.Array) -> np.ndarray:
    """Positions of the texts that hold a trace of a secret or of an encoding."""
    data, edge = text_bytes(texts)
    places = []
    folded = _FOLD[data].tobytes()
    for trace in _TRACES:
        at = folded.find(trace)
        while at >= 0:
            # the rest of this text needs no further look
            text = int(np.searchsorted(edge, at, side="right"))
            places.append(text - 1)
            at = folded.find(trace, int(edge[text])) if text < len(edge) else -1
    for table, least in ((_HEX_BYTES, 24), (_BASE64_BYTES, 16)):
        run = find_words(texts, table, hashed=False)
        long = run.start[run.end - run.start >= least]
        places += (np.searchsorted(edge, long, side="right") - 1).tolist()
    percent = np.flatnonzero(data[:-2] == 0x25) if len(data) > 2 else np.zeros(0, int)
    hexes = _table(b"0123456789abcdefABCDEF")
    percent = percent[hexes[data[percent + 1]] & hexes[data[percent + 2]]]
    places += (np.searchsorted(edge, percent, side="right") - 1).tolist()
    return np.unique(np.array(places, int))


def _measure(texts: pa.Array) -> dict[str, pa.Array]:
    none = hashlib.sha256(b"").hexdigest()
    counts = np.zeros((len(KINDS), len(texts)), np.int64)
    digests, spans = [none] * len(texts), [""] * len(texts)
    for i in suspects(texts).tolist():
        base, found = find_secrets(texts[i].as_py() or "")
        for _, _, kind in base:
            counts[_ORDER[kind], i] += 1
        if found:
            digests[i], spans[i] = hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(found)
    return {f"n_{kind}": pa.array(counts[k]) for kind, k in _ORDER.items()} | {
        "base_sha256": pa.array(digests, pa.string()), "spans": pa.array(spans, pa.string())}


def secret_spans(docs: DataFrame, keep: list[str] | None = None, text_column: str = "text") -> DataFrame:
    """Add to each row the secrets of its text.

    ``n_assign, n_access, n_hex`` count plain findings of each kind, and
    ``base_sha256`` is the hash of their spans.  ``spans`` lists all findings,
    also those inside encoded parts, as ``kind:start:end`` in code points (end
    exclusive) by start and kind; a finding in an encoded part spans the encoded
    characters.  A NULL or empty text has none.
    """
    return map_texts(docs, _measure, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
                     keep, text_column)


def _mask(texts: pa.Array) -> dict[str, pa.Array]:
    hit = suspects(texts).tolist()
    if not hit:
        return {"text": texts}
    out = texts.to_pylist()
    for i in hit:
        if out[i] is None:
            continue
        text, parts, end = out[i], [], 0
        for a, b, kind in sorted(find_secrets(text)[1]):
            if b > end:
                # a finding that overlaps the one before only lengthens its mask
                parts += [text[end:a], f"<{kind}>"] if a >= end else []
                end = b
        out[i] = "".join([*parts, text[end:]])
    return {"text": pa.array(out, texts.type)}


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret of ``text`` replaced by its kind in angle brackets; no row goes."""
    masked = map_texts(docs, _mask, "text string")
    return masked.select(*[f"`{c}`" for c in docs.columns])
