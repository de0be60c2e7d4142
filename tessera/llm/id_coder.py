"""An adaptive range coder for token ids, run over many blocks in step.

Every block starts from an empty model, so each can be decoded alone. Three
predictions meet at each id: the id that last followed the two ids before it
(order 2), the one that last followed the id before it (order 1), and the
counts of the block's ids so far (order 0). Their shares of the coding range
are mixed by how often each was right after the same outcome one id earlier.
Ids that no model knows are coded plainly.

The work for one id is small, so it is done with arrays that hold one element
per block: all blocks of a batch move one id ahead together.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 8192
ID_LIMIT = 1 << 16
_U = np.uint64
_LOW = _U(1 << 32)
_SLOTS = 1024  # small enough for the processor's cache
_STEP, _FULL = 24, 4000
_FIRST_EPOCH = 64
_NEW = 3  # the outcome of an id that no model knew


def _epochs(length: int) -> list[int]:
    """When the order-0 counts are taken anew: at 64 ids, 128, 256 and so on."""
    out, at = [], _FIRST_EPOCH
    while at < length:
        out.append(at)
        at *= 2
    return out


def _running(lengths: np.ndarray) -> list[int]:
    """How many of the blocks, longest first, still have an id at each place."""
    return (len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")).tolist()


class _Mixer:
    """Predictions of order 1 and 2 and the mixing weights, for many blocks at once."""

    def __init__(self, blocks: int):
        self.after1 = np.zeros(blocks * _SLOTS, np.uint16)
        self.after2 = np.zeros(blocks * _SLOTS, np.uint16)
        # Weights of the four outcomes, for each outcome of the id before.
        self.weights = np.repeat(np.array([[8], [8], [16], [32]], np.int32), blocks * 4, axis=1)
        self.base = np.arange(blocks, dtype=np.int32)
        self.before1 = np.zeros(blocks, np.int32)
        self.before2 = np.zeros(blocks, np.int32)
        self.outcome = np.full(blocks, _NEW, np.int32)

    def predict(self, n: int, counted: bool):
        """For the first ``n`` blocks: both predicted ids, and the ends of the outcomes' shares."""
        base = self.base[:n]
        mixed = self.before1[:n] * np.int32(16193)
        self.slot1 = base * _SLOTS + ((mixed >> 5) & (_SLOTS - 1))
        self.slot2 = base * _SLOTS + (((mixed + self.before2[:n] * np.int32(10007)) >> 4) & (_SLOTS - 1))
        id1, id2 = self.after1[self.slot1], self.after2[self.slot2]
        self.row = base * 4 + self.outcome[:n]
        w2, w1, w0, new = self.weights
        end2 = w2[self.row]
        end1 = end2 + w1[self.row] * (id1 != id2)
        end0 = end1 + w0[self.row] if counted else end1
        return id1, id2, end2, end1, end0, end0 + new[self.row]

    def learn(self, n: int, ids: np.ndarray, outcome: np.ndarray) -> None:
        self.after1[self.slot1] = ids
        self.after2[self.slot2] = ids
        self.before2[:n] = self.before1[:n]
        self.before1[:n] = ids
        self.outcome[:n] = outcome
        raised = self.weights[outcome, self.row] + _STEP
        self.weights[outcome, self.row] = raised
        if raised.max() > _FULL:
            rows = self.row[raised > _FULL]
            self.weights[:, rows] = (self.weights[:, rows] >> 1) + 1


def _order(lengths: list[int]) -> np.ndarray:
    """Longest first, so that the blocks still running are always the first ones."""
    return np.argsort(-np.asarray(lengths), kind="stable")


def _counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted ids of each row, and where the run of equal ids around each place starts and how long it is."""
    ordered = np.sort(ids, axis=1)
    rows, n = ordered.shape
    edge = np.ones((rows, n + 1), bool)
    edge[:, 1:n] = ordered[:, 1:] != ordered[:, :-1]
    place = np.arange(n, dtype=np.int32)
    start = np.maximum.accumulate(np.where(edge[:, :n], place, 0), axis=1)
    stop = np.minimum.accumulate(np.where(edge[:, 1:], place + 1, n)[:, ::-1], axis=1)[:, ::-1]
    return ordered, start, stop - start


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block's ids (below 65,536; at least one) as bytes of a range code."""
    order = _order([len(b) for b in blocks])
    lengths = np.array([len(blocks[i]) for i in order])
    longest = int(lengths[0])
    ids = np.zeros((len(blocks), longest), np.int32)
    start0, count0 = np.zeros_like(ids), np.zeros_like(ids)
    table = np.full(ID_LIMIT, -1, np.int32)
    for row, i in enumerate(order):
        ids[row, : len(blocks[i])] = blocks[i]
    for epoch in _epochs(longest):
        rows = int((lengths > epoch).sum())
        ordered, start, count = _counts(ids[:rows, :epoch])
        for row in range(rows):
            table[ordered[row]] = start[row]
            ahead = slice(epoch, min(2 * epoch, longest))
            place = table[ids[row, ahead]]
            start0[row, ahead] = place
            count0[row, ahead] = np.where(place >= 0, count[row, place], 0)
            table[ordered[row]] = -1

    # From here on one line holds the next id of every block.
    ids, start0, count0 = (np.ascontiguousarray(x.T) for x in (ids, start0, count0))
    mixer = _Mixer(len(blocks))
    low, span = np.zeros(len(blocks), _U), np.full(len(blocks), (1 << 48) - 1, _U)
    digits = np.zeros((2 * longest + 3, len(blocks)), np.uint32)
    written = np.zeros(len(blocks), np.int64)

    def put(n, start, share, total):
        part = span[:n] // total
        low[:n] += part * start.astype(_U)
        now = part * share.astype(_U)
        short = np.flatnonzero(now < _LOW)
        moved = low[short]
        digits[written[short], short] = moved >> _U(32)
        written[short] += 1
        low[short] = (moved & _U(0xFFFFFFFF)) << _U(16)
        now[short] <<= _U(16)
        span[:n] = now

    epoch = 0
    running = _running(lengths)
    for at in range(longest):
        n = running[at]
        if at == _FIRST_EPOCH or epoch and at == 2 * epoch:
            epoch = at
        now, known = ids[at, :n], count0[at, :n]
        id1, id2, end2, end1, end0, total = mixer.predict(n, epoch > 0)
        is2, is1, is0 = now == id2, now == id1, known > 0
        outcome = np.where(is2, 0, np.where(is1, 1, np.where(is0, 2, _NEW)))
        start = np.where(is2, 0, np.where(is1, end2, np.where(is0, end1, end0)))
        end = np.where(is2, end2, np.where(is1, end1, np.where(is0, end0, total)))
        put(n, start, end - start, total.astype(_U))
        # A known prediction needs no more: a range of one place. Counts and new ids say which one.
        if (more := outcome >= 2).any():
            fresh = outcome == _NEW
            put(
                n,
                np.where(fresh, now, start0[at, :n]) * more,
                np.where(more & ~fresh, known, 1),
                np.where(fresh, ID_LIMIT, np.where(more, max(epoch, 1), 1)).astype(_U),
            )
        mixer.learn(n, now, outcome)

    out: list[bytes] = [b""] * len(blocks)
    for row, i in enumerate(order):
        w, rest = int(written[row]), int(low[row])
        line = digits[: w + 3, row].astype(np.int64)
        line[w:] = rest >> 32, rest >> 16 & 0xFFFF, rest & 0xFFFF
        while (carry := line >> 16).any():
            line &= 0xFFFF
            line[:-1] += carry[1:]
        out[i] = line.astype("<u2").tobytes()
    return out


def decode_blocks(coded: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    """The ids of blocks that ``encode_blocks`` made, given each block's number of ids."""
    order = _order(lengths)
    size = np.asarray(lengths)[order]
    longest = int(size[0])
    digits = np.zeros((max(map(len, coded)) // 2 + 2, len(coded)), _U)
    for row, i in enumerate(order):
        digits[: len(coded[i]) // 2, row] = np.frombuffer(coded[i], "<u2")
    code = digits[0] << _U(32) | digits[1] << _U(16) | digits[2]
    span = np.full(len(coded), (1 << 48) - 1, _U)
    read = np.full(len(coded), 3, np.int64)
    ids = np.zeros((longest, len(coded)), np.int32)
    mixer = _Mixer(len(coded))

    def place(n, total):
        part = span[:n] // total
        return part, np.minimum(code[:n] // part, total - _U(1)).astype(np.int32)

    def take(n, part, start, share):
        code[:n] -= part * start.astype(_U)
        now = part * share.astype(_U)
        short = np.flatnonzero(now < _LOW)
        code[short] = code[short] << _U(16) | digits[read[short], short]
        read[short] += 1
        now[short] <<= _U(16)
        span[:n] = now

    epoch = 0
    running = _running(size)
    for at in range(longest):
        n = running[at]
        if at == _FIRST_EPOCH or epoch and at == 2 * epoch:
            epoch = at
            ordered, start, count = (x.astype(np.int64) for x in _counts(ids[:at, :n].T.astype(np.uint16)))
            counts = (ordered << 32 | start << 16 | count).ravel()
            line = np.arange(n, dtype=np.int32) * at
        id1, id2, end2, end1, end0, total = mixer.predict(n, epoch > 0)
        part, found = place(n, total.astype(_U))
        is2, is1, is0 = found < end2, found < end1, found < end0
        outcome = _NEW - is0 - is1.astype(np.int32) - is2
        start = np.where(is2, 0, np.where(is1, end2, np.where(is0, end1, end0)))
        end = np.where(is2, end2, np.where(is1, end1, np.where(is0, end0, total)))
        take(n, part, start, end - start)
        now = np.where(is2, id2, id1)
        if (more := outcome >= 2).any():
            fresh = outcome == _NEW
            part, found = place(n, np.where(fresh, ID_LIMIT, np.where(more, max(epoch, 1), 1)).astype(_U))
            start, share, now = found * more, 1, np.where(fresh, found, now)
            if epoch:
                counted = more & ~fresh
                entry = counts[line[:n] + found * counted]
                start = np.where(counted, entry >> 16 & 0xFFFF, start)
                share = np.where(counted, entry & 0xFFFF, 1)
                now = np.where(counted, entry >> 32, now)
            take(n, part, start, np.asarray(share))
        ids[at, :n] = now
        mixer.learn(n, now, outcome)
    ids = np.ascontiguousarray(ids.T)
    out: list[np.ndarray] = [np.empty(0, np.uint16)] * len(coded)
    for row, i in enumerate(order):
        out[i] = ids[row, : size[row]].astype(np.uint16)
    return out


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4"))
