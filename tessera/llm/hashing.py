"""Vectorised hashes over the UTF-8 bytes of one text.

Every function takes whole texts and runs a fixed number of numpy passes over
them, so the cost per byte does not depend on how many words or chunks a text
holds. Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_POWERS: dict[str, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# A random number for each byte value; with upper-case ASCII read as lower case.
BYTE_KEYS = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
LOWER_KEYS = BYTE_KEYS[_LOWERED]
# The bytes between words: space and the control characters 9 to 13.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def utf8(text: str | None) -> np.ndarray:
    """The text's bytes; null reads as empty."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _POWERS or len(_POWERS["up"]) <= n:
        size = max(1 << 16, 2 * n)
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray = BYTE_KEYS) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(keys[data] * up[: len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z lower-cased.

    A text with fewer words is one run of them all; one without words has none.
    """
    data = utf8(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    hashes = span_hashes(data, starts, ends, LOWER_KEYS)
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        runs = mix64(runs * np.uint64(_MULTIPLIER) + hashes[i : i + len(runs)])
    return np.unique(runs)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 32-bit gear hash at every byte: a rolling hash of the last 32 bytes."""
    rolled = BYTE_KEYS[data].astype(np.uint32)
    for step in (1, 2, 4, 8, 16):
        shifted = rolled[:-step] << np.uint32(step)
        rolled = rolled.copy()
        rolled[step:] += shifted
    return rolled


def chunk_ends(data: np.ndarray, least: int, normal: int, most: int) -> np.ndarray:
    """Ends of the content-defined chunks of a text.

    A chunk ends where the gear hash meets a condition: a strict one up to
    ``normal`` bytes, a loose one beyond (normalised chunking), at ``most``
    bytes in any case and never before ``least``. Text before or after a
    change therefore keeps its chunks.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    bits = normal.bit_length() - 1
    rolled = gear_hashes(data)
    loose = np.flatnonzero(rolled >> np.uint32(32 - (bits - 2)) == 0)
    strict = (loose[rolled[loose] >> np.uint32(32 - (bits + 2)) == 0] + 1).tolist()
    loose = (loose + 1).tolist()
    strict.append(len(data) + most)
    loose.append(len(data) + most)
    ends, at, i, j, n = [], 0, 0, 0, len(data)
    while at < n:
        while strict[i] < at + least:
            i += 1
        end = strict[i]
        if end > at + normal:
            while loose[j] <= at + normal:
                j += 1
            end = min(loose[j], at + most)
        at = min(end, n)
        ends.append(at)
    return np.array(ends, dtype=np.int64)
