"""Words and word shingles of whole batches of texts, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words and shingles are
named by 64-bit hashes computed for all texts of a batch at once, so nothing
loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # text processed at once; a longer text is a chunk of its own

_SEED = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_NO_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
_BYTE_VALUES[_SEPARATOR] = 0
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)


class Words(NamedTuple):
    """Words of a chunk of texts, in order; ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray  # byte offset in the chunk
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string array (null: empty) into runs of texts of about ``chunk_bytes``.

    Yields (first text, end text, UTF-8 bytes of the run, byte offset of each text and of the end).
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def power_table(length: int) -> np.ndarray:
    """Powers of the hash base up to ``length``."""
    global _powers
    if len(_powers) < length:
        grown = np.full(max(length, 64), _BASE, np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def word_bounds(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of each run of bytes that are not separators; texts end runs, too."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separator[data]
    starting = inside[1:-1] & ~inside[:-2]
    ending = inside[1:-1] & ~inside[2:]
    bounds = offsets[(offsets > 0) & (offsets < n)]
    starting[bounds] = inside[1:-1][bounds]
    ending[bounds - 1] = inside[1:-1][bounds - 1]
    return np.flatnonzero(starting), np.flatnonzero(ending) + 1


def split_letters(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters, for use with ``prefix_hashes``; their own hashes are not computed."""
    starts, ends = word_bounds(data, offsets, _NO_LETTER)
    return Words(np.zeros(0, np.uint64), starts, ends, np.searchsorted(starts, offsets))


def prefix_hashes(data: np.ndarray, words: Words, size: int) -> np.ndarray:
    """A hash of each word's first ``size`` bytes, ``A-Z`` as ``a-z``; it also depends on ``size``."""
    lengths = np.minimum(words.ends - words.starts, size)
    ends = np.cumsum(lengths)
    if not len(lengths):
        return np.zeros(0, np.uint64)
    place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
    values = _LOWER_VALUES[data[np.repeat(words.starts, lengths) + place]] * power_table(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, ends - lengths) + np.uint64(size))


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """The words of a chunk of texts; texts end words even without white space between them.

    With ``lower``, ``A-Z`` count as ``a-z``.
    """
    n = len(data)
    starts, ends = word_bounds(data, offsets, _SEPARATOR)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, np.zeros(len(offsets), np.int64))
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    spans = np.diff(starts, append=n)
    place = np.arange(starts[0], n) - np.repeat(starts, spans)
    values = values[starts[0] :] * power_table(int(spans.max()))[place]
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and where each text's runs begin.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    counts = np.diff(words.first)
    n = len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    rolled = np.zeros(n, np.uint64)
    factors = np.multiply.accumulate(np.full(size, _SHINGLE_BASE))
    short = (counts > 0) & (counts < size)
    for k in range(size):
        rolled += padded[k : k + n] * factors[k]
    keep = np.ones(n, bool)
    past = words.first[1:][counts > 0]
    for k in range(1, size):
        keep[np.maximum(past - k, 0)] = False
    for i in np.flatnonzero(short):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        whole = (own * factors[: len(own)]).sum() ^ np.uint64(len(own))
        keep[words.first[i] : words.first[i + 1]] = False
        keep[words.first[i]] = True
        rolled[words.first[i]] = whole
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mix(rolled[keep]), kept[words.first]
