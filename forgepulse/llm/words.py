"""Vectorised hashing of the words of many texts at once.

An Arrow string array is one byte buffer plus offsets, so the words of a whole
batch are found and hashed with a few numpy passes over that buffer, without
creating a Python string per word. Work runs over slices of the buffer that end
between words, which bounds memory for texts of any length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE = 1 << 18
BASE = 0x9E3779B97F4A7C15  # odd, so every power has an inverse modulo 2**64
WRAP = (1 << 64) - 1

#: The six ASCII white-space characters.
SPACES = b" \t\n\x0b\x0c\r"


def byte_table(separators: bytes = SPACES, lower: bool = True) -> np.ndarray:
    """A 256-entry map from a byte to the value hashed for it; 0 separates."""
    table = np.arange(256, dtype=np.uint16) + 1
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of letters, digits and non-ASCII characters.
WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Words are anything between white space.
TOKENS = byte_table()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins (one more entry than
    texts). A null text is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return table(BASE), table(pow(BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _slice_end(data: np.ndarray, cut: np.ndarray, table: np.ndarray, at: int) -> int:
    """The end of the slice that begins at ``at``: its last gap between words."""
    size = SLICE
    while at + size < len(data):
        gaps = np.flatnonzero((table[data[at + 1 : at + size]] == 0) | cut[at + 1 : at + size])
        if len(gaps):
            return at + 1 + int(gaps[-1])
        size *= 2
    return len(data)


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and each text's first word index
    (one more entry than texts). A word never spans two texts."""
    hashes, starts = find_words(data, offsets, table)
    return hashes, np.searchsorted(starts, offsets)


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each begins."""
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    at = 0
    while at < len(data):
        end = _slice_end(data, cut, table, at)
        values = table[data[at:end]]
        inside = values != 0
        joined = inside[1:] & inside[:-1] & ~cut[at + 1 : end]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~joined
        last[:-1] &= ~joined
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _powers(1 << max(18, (end - at - 1).bit_length()))
        total = np.zeros(end - at + 1, np.uint64)
        np.cumsum(values * power[: end - at], out=total[1:])
        hashes.append(mix((total[stops] - total[starts]) * inverse[starts]))
        begins.append(starts + at)
        at = end
    return np.concatenate(hashes), np.concatenate(begins)
