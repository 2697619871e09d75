"""Hashed word shingles of whole texts, computed for a batch of texts at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z are lower-cased first. A text's set
holds the distinct windows of ``width`` words; a text with fewer words has one
shingle, its whole word sequence; a text without words has none.

Every word gets a 64-bit hash from prefix sums over the batch's bytes, and
every window a 64-bit hash from the hashes of its words, so the work is a few
array passes over the bytes and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Multipliers of the 64-bit finalizer and of the two polynomial hashes (odd, so that they can be inverted).
_MIX_A, _MIX_B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

_BLOCK = 1 << 17  # bytes hashed at once, each with several 64-bit values; a longer text is a block of its own


def mix(values: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    out = values ^ (values >> np.uint64(33))
    out = out * _MIX_A
    out ^= out >> np.uint64(33)
    out = out * _MIX_B
    return out ^ (out >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(0x51))
_POWERS = _powers(_BYTE_BASE, _BLOCK + 1)
_INVERSES = _powers(pow(_BYTE_BASE, -1, 1 << 64), _BLOCK + 1)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    if not texts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    power, inverse = _POWERS, _INVERSES
    if len(raw) >= len(power):
        power = _powers(_BYTE_BASE, len(raw) + 1)
        inverse = _powers(pow(_BYTE_BASE, -1, 1 << 64), len(raw) + 1)
    space = _SPACE[raw]
    before = np.empty(len(raw), dtype=bool)
    before[0], before[1:] = True, space[:-1]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(space & ~before)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * power[: len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return hashes, counts


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` consecutive words; all the words as one window if there are fewer."""
    size = min(width, len(words))
    if size == 0:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    weight = 1
    for k in range(size):
        total += words[k : len(words) - size + 1 + k] * np.uint64(weight)
        weight = weight * _WORD_BASE & 0xFFFFFFFFFFFFFFFF
    return mix(total)


def shingle_sets(texts: Sequence[bytes | str | None], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a null text counts as empty."""
    out: list[np.ndarray] = []
    block: list[bytes] = []
    size = 0

    def flush() -> None:
        hashes, counts = word_hashes(block)
        at = 0
        for count in counts:
            found = windows(hashes[at : at + count], width)
            found.sort()
            if len(found) > 1:
                found = found[np.concatenate(([True], found[1:] != found[:-1]))]
            out.append(found)
            at += count
        block.clear()

    for text in texts:
        data = b"" if text is None else text.encode() if isinstance(text, str) else bytes(text)
        if block and size + len(data) >= _BLOCK:
            flush()
            size = 0
        block.append(data)
        size += len(data) + 1
    if block:
        flush()
    return out
