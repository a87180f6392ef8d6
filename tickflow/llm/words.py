"""Words, and hashes of runs of words, of many texts at once.

The texts of an Arrow batch lie one after another in a single buffer, so
splitting and hashing are a few numpy passes over that buffer, whatever the
number or length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled in one go; a longer text is handled alone.
SLICE_BYTES = 1 << 18
#: Bytes that each text counts besides its own, so that a slice of short texts stays small too.
TEXT_BYTES = 1 << 11


def _keep(separators: bytes, lower: bool) -> bytes:
    kept = bytes(0 if b in separators else b for b in range(256))
    return bytes(kept[b + 32] if lower and 65 <= b <= 90 else kept[b] for b in range(256))


#: Words end at white space only and keep their case and punctuation.
PLAIN = _keep(b"\x00 \t\n\x0b\x0c\r", lower=False)
#: Words are runs of a-z, digits and non-ASCII characters; A-Z count as a-z.
FOLDED = _keep(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), lower=True)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= SLICE_BYTES:
            _powers[int(base)] = have
    return have[:n]


@dataclass
class Words:
    """The words of some texts: ``doc`` is the text a word is in, ``first`` each text's first word."""

    data: bytes
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of ``size`` consecutive words of one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        out = self.hash[:n].copy()
        for k in range(1, size):
            out *= _STEP
            out += self.hash[k : k + n]
        at = np.flatnonzero(self.doc[:n] == self.doc[size - 1 :])
        return at, mix(out[at])


def split(texts: pa.Array | pa.ChunkedArray, kind: bytes) -> Words:
    """The words of ``texts`` (null: none), by one of the tables above."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, raw = texts.buffers()
    bounds = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8)
    data = b"" if raw is None else raw.to_pybytes()[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    # NUL is no separator of plain words; it takes the place of a byte that UTF-8 never holds
    held = data.replace(b"\0", b"\xff") if kind is PLAIN else data
    codes = np.frombuffer(held.translate(kind), np.uint8)
    kept = np.zeros(len(codes) + 2, bool)
    kept[1:-1] = codes != 0
    full = bounds[:-1][np.diff(bounds) > 0]
    opens = kept[1:-1] & ~kept[:-2]
    opens[full] = kept[1:-1][full]
    closes = kept[1:-1] & ~kept[2:]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    closes[last] = kept[1:-1][last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_STEP, len(codes)), out=total[1:])
    hashes = mix((total[end] - total[start]) * _power(_BACK, len(codes))[start] if len(start) else np.empty(0, np.uint64))
    doc = np.searchsorted(bounds, start, "right") - 1
    return Words(data, doc, start, end, hashes, np.searchsorted(doc, np.arange(len(texts) + 1)))


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """``batch`` in runs of rows that hold about ``size`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes + TEXT_BYTES, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
