"""Words and word windows of whole Arrow text columns as NumPy arrays.

A text column is taken apart in chunks of about a megabyte, so a task's memory
does not follow its partition.  Words are hashed to 64 bits: equal words have
equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = (1 << 9) - 1
_LONG_WORD = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1

ASCII_SPACES = bytes([0x20, *range(0x09, 0x0E)])
ASCII_NON_ALNUM = bytes(b for b in range(0x80) if not chr(b).isalnum())


class Splitter(NamedTuple):
    """Which bytes belong to words, and what each byte counts as."""

    in_word: np.ndarray
    folded: np.ndarray


def splitter(separators: bytes, lower: bool) -> Splitter:
    """Separators must be ASCII, so that UTF-8 texts split the same by bytes as by characters."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    folded = np.arange(256, dtype=np.uint8)
    if lower:
        folded[ord("A") : ord("Z") + 1] += 32
    return Splitter(in_word, folded)


class Chunk(NamedTuple):
    """Some consecutive rows of a column: their bytes and where each row begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte bounds of every word of a chunk; ``rows`` gives each row's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    step, done = base, 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(step)
        done, step = done + more, step * step % 2**64
    return out


_POWER = _powers(_BASE, CHUNK_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), CHUNK_BYTES + 1)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def text_chunks(column: pa.Array) -> Iterator[Chunk]:
    """The rows of a string column in order; null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), row + CHUNK_ROWS, n)
        yield Chunk(row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def find_words(chunk: Chunk, by: Splitter) -> Words:
    data, offsets = chunk.data, chunk.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    inside = by.in_word[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[filled] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[np.append(filled[1:], len(data)) - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def hash_words(chunk: Chunk, words: Words, by: Splitter) -> np.ndarray:
    """A 64-bit hash of each word's folded bytes."""
    out = np.empty(len(words.starts), np.uint64)
    i = 0
    while i < len(out):
        base = words.starts[i]
        j = int(np.searchsorted(words.ends, base + CHUNK_BYTES, "right"))
        if j <= i:
            j = i + 1
            out[i] = 0
        else:
            part = by.folded[chunk.data[base : words.ends[j - 1]]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE[part] * _POWER[: len(part)], out=sums[1:])
            a, b = words.starts[i:j] - base, words.ends[i:j] - base
            out[i:j] = (sums[b] - sums[a]) * _INVERSE[a]
        i = j
    for k in np.flatnonzero(words.ends - words.starts > _LONG_WORD):
        word = by.folded[chunk.data[words.starts[k] : words.ends[k]]]
        out[k] = int.from_bytes(blake2b(word.tobytes(), digest_size=8).digest(), "little")
    return mix(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, in order; runs do not stop at row ends."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total)


def window_starts(rows: np.ndarray, size: int) -> np.ndarray:
    """First words of all runs of ``size`` words that lie inside one row."""
    ok = np.zeros(max(int(rows[-1]), 0) + 1, np.int32)
    counts = np.maximum(np.diff(rows) - size + 1, 0)
    some = counts > 0
    np.add.at(ok, rows[:-1][some], 1)
    np.add.at(ok, (rows[:-1] + counts)[some], -1)
    return np.flatnonzero(np.cumsum(ok)[:-1])


def covered(n_words: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Which of ``n_words`` words lie in any of the given runs."""
    marks = np.zeros(n_words + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + lengths, -1)
    return np.cumsum(marks[:-1]) > 0


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of values from ``starts`` up to ``ends``, whatever its length."""
    n = len(hashes)
    power, inverse = _POWER, _INVERSE
    if n > CHUNK_BYTES:
        power, inverse = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * power[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
