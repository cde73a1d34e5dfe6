"""Word positions and rolling word hashes of many texts at once.

The texts of an Arrow batch lie one after the other in a single byte buffer, so word boundaries and
hashes are found for the whole batch with a few array operations instead of a loop over words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words when only white space does: space, and tab to carriage return.
SPACE_SEPARATED = np.ones(256, bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_rng = np.random.Generator(np.random.PCG64(20_240_607))
#: One random number for each byte value; A-Z share those of a-z, which folds their case.
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch in order: hash, and for text i the range first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words, and whether a run stays within one text."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, bool)
        out = np.zeros(n, np.uint64)
        for j in range(k):
            out = out * _GRAM_BASE + self.hashes[j : j + n]
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        return mix(out), text[:n] == text[k - 1 :]


def batch_words(texts: pa.Array, is_word_byte: np.ndarray = SPACE_SEPARATED) -> Words:
    """Words of all texts, A-Z read as a-z; a null text has none."""
    texts = texts.cast(pa.large_binary())
    count = len(texts)
    if count == 0:
        return Words(np.empty(0, np.uint64), np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + count + 1]
    start, end = int(offsets[0]), int(offsets[-1])
    if end == start:
        return Words(np.empty(0, np.uint64), np.zeros(count + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[start:end]
    offsets = offsets - start
    inside = is_word_byte[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]  # a text ends a word, whatever follows
    begins[bounds] = inside[bounds]
    ends[bounds - 1] = inside[bounds - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.zeros(len(begins), np.uint64)
    lengths = ends - begins
    left = np.arange(len(begins))
    for j in range(int(lengths.max(initial=0))):
        if len(left) < 64 and j > 64:  # a few very long words: finish them one by one
            for i in left:
                hashes[i] = _long_word(hashes[i], data[begins[i] + j : ends[i]])
            break
        hashes[left] = hashes[left] * _BASE + _BYTE_CODES[data[begins[left] + j]]
        left = left[lengths[left] > j + 1]
    return Words(mix(hashes), np.searchsorted(begins, offsets))


def _long_word(start: np.uint64, data: np.ndarray) -> np.uint64:
    """The same hash as byte by byte, through blocks of powers."""
    start = np.array([start])
    for at in range(0, len(data), 4096):
        block = _BYTE_CODES[data[at : at + 4096]]
        powers = np.multiply.accumulate(np.full(len(block) + 1, _BASE)) * _INVERSE
        start = start * powers[-1:] + (block * powers[-2::-1]).sum()
    return start[0]


#: The number that undoes a multiplication by _BASE.
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
