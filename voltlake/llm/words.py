"""Words and word n-grams of whole Arrow batches of texts, as 64-bit hashes.

A word is a maximal run of characters other than space and the control
characters tab to carriage return.  Everything here works on the UTF-8 bytes of
many texts at once with numpy, so a task hashes tens of megabytes a second.
Equal words always hash alike; different ones collide with a chance of about
2**-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd multipliers (the first has an inverse modulo 2**64, which the running
# sums need; the others are the usual 64-bit finaliser constants).
BASE = 0x9E3779B97F4A7C15
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
# Texts are worked on in slices of about this many bytes, to bound memory and
# keep the arrays in the processor's cache.
SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_NOT_LETTER = np.ones(256, dtype=bool)
_IS_NOT_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * MIX_1
    h = (h ^ (h >> np.uint64(27))) * MIX_2
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of BASE and of its inverse, grown on demand and kept per process."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + (1 << 17))
            cls.up, cls.down = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; ``first`` holds, for
    each text and one past the last, the index of its first word.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, one past the last, their bytes, offsets into them) per slice.

    A NULL text counts as empty.  A text longer than the limit is a slice alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if len(buffers) > 2 and buffers[2] else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any byte range."""
    up, _ = _Powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data.astype(np.uint64) * up[: len(data)] + up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges; equal bytes hash alike wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _Powers.get(len(sums))[1][starts])


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, separators: np.ndarray = _IS_SPACE) -> Words:
    """Find and hash the words of concatenated texts; no word spans two texts."""
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    starts_here[cuts] = inside[cuts + 1]
    ends_here[cuts - 1] = inside[cuts]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    first = np.searchsorted(starts, offsets)
    hashes = span_hashes(running_hash(_LOWER[data] if lower else data), starts, ends)
    return Words(data, offsets, starts, ends, first, hashes)


def letter_word_features(data: np.ndarray, offsets: np.ndarray, heads: tuple[int, ...] = (4, 5, 6)) -> tuple[np.ndarray, np.ndarray, Words]:
    """(text, hash) of every lower-cased run of letters and of its first few bytes.

    Bytes beyond ASCII count as letters.  A beginning only counts for longer words,
    and hashes differently from a whole word of the same letters.
    """
    words = split_words(data, offsets, separators=_IS_NOT_LETTER)
    sums, text = running_hash(_LOWER[data]), words.text_of_word()
    texts, hashes = [text], [words.hashes]
    for k in heads:
        longer = np.flatnonzero(words.ends - words.starts > k)
        texts.append(text[longer])
        hashes.append(span_hashes(sums, words.starts[longer], words.starts[longer] + k) ^ np.uint64(BASE))
    return np.concatenate(texts), np.concatenate(hashes), words


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every n-word window that lies within one text."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = words.hashes[:count].copy()
    for k in range(1, n):
        h = mix(h * np.uint64(BASE)) + words.hashes[k : k + count]
    text = words.text_of_word()
    whole = text[:count] == text[n - 1 :]
    return text[:count][whole], mix(h[whole])


def distinct_per_text(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs without repeats, ordered by text and then hash."""
    if not len(text):
        return text, hashes
    order = np.lexsort((hashes, text)) if len(text) > 0 else text
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]
