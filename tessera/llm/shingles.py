"""Sets of word shingles as sorted 64-bit hashes, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
_CODES = np.random.default_rng(71).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_WEIGHTS = np.random.default_rng(72).integers(1, 1 << 63, 64, dtype=np.uint64) | _U(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every input bit moves every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


#: A plain dictionary, which is sent to workers along with the functions that use it.
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """At least ``size`` powers of ``base``, kept for later batches."""
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        out = np.full(1 << size.bit_length(), base, _U)
        out[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(out)
    return known


def rolling_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any slice follows: (sums[end] - sums[start]) * shift[start]."""
    size = max(len(codes), 1)
    sums = np.zeros(len(codes) + 1, _U)
    np.cumsum(codes * _powers(_BASE, size)[: len(codes)], out=sums[1:])
    return sums, _powers(pow(_BASE, -1, 1 << 64), size)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    Capitals A-Z count as small letters. Words are runs of characters other than
    space and the controls from tab to carriage return. A text with fewer words
    has its whole sequence as its one shingle; one without words has none.
    """
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)
    space = _SPACES[joined]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    sums, shift = rolling_sums(_CODES[joined])
    hashes = mixed((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(_U))
    # Documents begin where the texts were joined.
    borders = np.searchsorted(starts, np.cumsum([0] + [len(c) + 1 for c in coded]))
    runs = np.zeros(max(0, len(hashes) - words + 1), _U)
    for k in range(words):
        runs += hashes[k : k + len(runs)] * _WEIGHTS[k]
    runs = mixed(runs)
    out = []
    for first, last in zip(borders[:-1].tolist(), borders[1:].tolist()):
        n = last - first
        if n >= words:
            own = np.sort(runs[first : last - words + 1])
            out.append(own[np.flatnonzero(np.diff(own, prepend=~own[:1]))])
        elif n:
            whole = (hashes[first:last] * _WEIGHTS[32 : 32 + n]).sum(dtype=_U, keepdims=True)
            out.append(mixed(whole + _U(n)))
        else:
            out.append(np.empty(0, _U))
    return out
