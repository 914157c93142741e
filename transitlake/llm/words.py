"""Word and shingle hashes of whole texts, computed on the text's bytes.

Words are the runs between ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return), with A-Z lower-cased.  Working on bytes is
safe for UTF-8: no byte of a longer character is ASCII.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from transitlake.llm.tables import text_runs

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 2**62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
_known_powers: dict[np.uint64, np.ndarray] = {}

RUN_BYTES = 2 << 20
"""Text hashed at once."""


class Words(NamedTuple):
    """Hashes of all words of a run of texts; text i has words
    ``first[i]`` to ``first[i + 1]``.  ``last_byte`` is each word's last byte."""

    hashes: np.ndarray
    first: np.ndarray
    last_byte: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and each text's offset (nulls are empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(base: np.uint64, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next call."""
    if len(_known_powers.get(base, ())) < length:
        powers = np.full(max(length, RUN_BYTES + 1), base)
        powers[0] = 1
        _known_powers[base] = np.multiply.accumulate(powers)
    return _known_powers[base][:length]


def hash_words(texts: pa.Array) -> Words:
    """A 64-bit hash of every word: a polynomial over its bytes, read off running sums."""
    data, offsets = text_bytes(texts)
    found, words = [(np.zeros(0, np.uint64), np.zeros(0, np.uint8))], 0
    first = np.zeros(len(offsets), np.int64)
    for start, end in text_runs(offsets, RUN_BYTES):
        begin = offsets[start]
        hashes, last_byte, starts = _hash_run(data[begin:offsets[end]], offsets[start:end + 1] - begin)
        first[start:end + 1] = words + np.searchsorted(starts, offsets[start:end + 1] - begin)
        found.append((hashes, last_byte))
        words += len(hashes)
    hashes, last_byte = map(np.concatenate, zip(*found, strict=True))
    return Words(hashes, first, last_byte)


def _hash_run(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, last byte and start of each word."""
    if not len(data):
        return np.zeros(0, np.uint64), data, np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # texts touch without white space between
    starts[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_STEP, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_STEP_INVERSE, len(data))[starts]
    return mixed(hashes + (ends - starts).astype(np.uint64)), data[ends - 1], starts


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's set of distinct five-word shingles as sorted hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none."""
    words = hash_words(texts)
    n = len(words.hashes)
    runs = np.zeros(max(n, 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        runs[:n - k] += words.hashes[k:] * _PLACE[k] if n > k else np.uint64(0)
    runs = mixed(runs)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            short = (words.hashes[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64)
            sets.append(mixed(np.array([short + np.uint64(b - a)], np.uint64)))
        else:
            sets.append(runs[:0])
    return sets
