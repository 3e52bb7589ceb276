"""Words of whole Arrow batches of texts, found and hashed with numpy.

A word is a longest run of characters other than space and U+0009..U+000D. All
of these are single bytes in UTF-8, so words are found on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Keeps the first n bytes of a little-endian eight-byte load.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a batch: ``data[starts[i]:ends[i]]``; text ``t`` has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word, equal for equal words."""
        sizes = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        loads = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        out = mix((loads[self.starts] & _KEEP[np.minimum(sizes, 8)]) + _STEP * sizes.astype(np.uint64))
        rest, at = np.flatnonzero((sizes > 8) & (sizes <= _LONG_WORD)), 8
        while len(rest):
            part = loads[self.starts[rest] + at] & _KEEP[np.minimum(sizes[rest] - at, 8)]
            out[rest] = mix(out[rest] * _STEP + part)
            at += 8
            rest = rest[sizes[rest] > at]
        for i in np.flatnonzero(sizes > _LONG_WORD):
            digest = blake2b(self.data[self.starts[i] : self.ends[i]].data, digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array, null as empty, and where each text starts (and the last ends)."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    places = np.frombuffer(places, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[places[0] : places[-1]] if data else np.zeros(0, np.uint8)
    return data, places - places[0]


def portions(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """Slices of about ``size`` bytes, or of one longer text, so that work on a batch needs little memory."""
    _, places = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(places, places[at] + size, "right")) - 1)
        yield texts[at:to]
        at = to


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text of the batch; ``lower`` turns A-Z into a-z first."""
    data, places = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = ~inside[:-1] | ~inside[1:]
    cut[places] = True
    starts = np.flatnonzero(inside & cut[:-1])
    ends = np.flatnonzero(inside & cut[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, places))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive word hashes; the whole sequence as one if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out = out * _STEP + words[k : len(words) - size + 1 + k]
    return mix(out + np.uint64(size))
