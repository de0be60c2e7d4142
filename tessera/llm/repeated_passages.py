"""Removal of passages that stand elsewhere too, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts at
another place of the corpus. Repeats are found with a Burrows-Wheeler
transform: strings that occur are extended backwards, breadth first, which
yields the common prefixes of neighbouring suffixes in increasing order; it
stops at ``length``, and suffixes without a value by then are repeated.

One transform of a whole corpus would be a single task, so the text is cut
first. Every string of ``length`` bytes has an anchor, the part of it with the
smallest hash. Equal strings have equal anchors, so strings are only compared
with those of the same anchor, and texts whose anchors are all unique are
never sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import mixed, rolling_sums
from tessera.llm.tokens import text_batches
from tessera.session import durable

_U = np.uint64
_ANCHOR = 32
_BYTE_CODES = np.random.default_rng(73).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_BITS = _U(28)
#: Bytes of segments that one transform covers; a single anchor's segments stay together.
TRANSFORM_BYTES = 1_000_000


def anchored_segments(texts: list[str | None], length: int) -> dict[str, np.ndarray]:
    """Runs of starting places whose strings share an anchor.

    ``text`` numbers the texts; strings start from ``first`` to ``last`` (bytes);
    ``anchor`` and ``segment`` are hashes of the anchor and of all bytes from
    ``first`` to the end of the string at ``last``.
    """
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    begins = np.cumsum([0] + [len(c) for c in coded])
    joined = np.frombuffer(b"".join(coded), np.uint8)
    if len(joined) < length:
        return {k: np.empty(0, np.int64) for k in ("text", "first", "last", "anchor", "segment")}
    sums, shift = rolling_sums(_BYTE_CODES[joined])
    n = len(joined) - _ANCHOR + 1
    grams = (sums[_ANCHOR:] - sums[:n]) * shift[:n]
    grams ^= grams >> _U(32)
    grams *= _U(0xBF58476D1CE4E5B9)
    # The place in the low bits makes the first of equal anchors the smallest.
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=_U)
    wide, width = length - _ANCHOR + 1, 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wide:
        least = np.minimum(least[: len(least) - (wide - width)], least[wide - width :])
    place = (least & _U((1 << 28) - 1)).astype(np.int64)
    # Strings that would run over the end of their text do not count.
    whole = np.zeros(len(place) + 1, np.int32)
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if end - begin >= length:
            whole[begin] += 1
            whole[end - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(whole[:-1]))
    place = place[starts]
    new = np.flatnonzero(np.diff(place, prepend=-1))
    first, anchor = starts[new], place[new]
    last = starts[np.append(new[1:], len(starts)) - 1] if len(starts) else first
    ends = last + length
    segment = mixed((sums[ends] - sums[first]) * shift[first] + (ends - first).astype(_U))
    text = np.searchsorted(begins, first, "right") - 1
    return {
        "text": text,
        "first": first - begins[text],
        "last": last - begins[text],
        "anchor": mixed(grams[anchor]).view(np.int64),
        "segment": segment.view(np.int64),
    }


def _suffix_order(codes: np.ndarray, left: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` codes; each ends where ``left`` (codes to its end) says."""
    n = len(codes)
    key = np.zeros(n, np.int64)
    for k in range(7):
        ahead = np.zeros(n, np.int64)
        ahead[: n - k] = codes[k:]
        key = key * 257 + np.where(left > k, ahead, 0)
    known = 7
    while True:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        if known >= depth or rank[order[-1]] == n:
            return order
        ahead = np.zeros(n, np.int64)
        ahead[: n - known] = rank[known:]
        key = rank * (n + 1) + np.where(left > known, ahead, 0)
        known *= 2


def repeated_starts(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment, whether the string of ``length`` bytes at each place also starts elsewhere.

    Elsewhere is any other place of any segment. Only places that have a whole string are told.
    """
    sizes = np.array([len(s) for s in segments])
    # Codes are bytes plus one; 0 ends a segment.
    codes = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes + 1) - 1
    codes[ends] = 0
    n = len(codes)
    left = np.repeat(ends, sizes + 1) - np.arange(n)
    order = _suffix_order(codes, left, length)
    before = codes[order - 1]
    # The first suffix of a segment has nothing before it (order - 1 is the end of the segment before).
    by_code = np.argsort(before, kind="stable")
    # Where the suffix goes that is longer by the code before it.
    longer = np.empty(n, np.int64)
    longer[by_code] = np.arange(n)
    same = before[by_code[1:]] == before[by_code[:-1]]
    following, previous = np.full(n, n, np.int64), np.full(n, -1, np.int64)
    following[by_code[:-1][same]] = by_code[1:][same]
    previous[by_code[1:][same]] = by_code[:-1][same]

    # Level 1: one interval of suffixes for each first code. The border behind an interval gets its value once.
    counts = np.bincount(codes)
    last = np.cumsum(counts[counts > 0]) - 1
    first = np.append(0, last[:-1] + 1)
    short = np.zeros(n + 1, bool)
    short[last + 1] = True
    for _ in range(1, length):
        if not len(first):
            break
        width = last - first + 1
        inside = np.repeat(first - np.append(0, np.cumsum(width)[:-1]), width) + np.arange(width.sum())
        extends = before[inside] > 0
        low, high = np.repeat(first, width)[extends], np.repeat(last, width)[extends]
        inside = inside[extends]
        # Of the suffixes with one code before them, the outer ones bound the longer string's interval.
        new_first = np.sort(longer[inside[previous[inside] < low]])
        new_last = np.sort(longer[inside[following[inside] > high]])
        fresh = ~short[new_last + 1]
        first, last = new_first[fresh], new_last[fresh]
        short[last + 1] = True
    again = np.empty(n, bool)
    again[order] = ~short[:-1] | ~short[1:]
    begins = ends - sizes
    return [again[b : b + max(0, s - length + 1)] for b, s in zip(begins.tolist(), sizes.tolist())]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[0::2], edges[1::2] - 1


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, keep_text: bool = False
) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts anywhere else; one row per row of ``docs``.

    Texts are UTF-8 bytes, and strings never cross documents. What is repeated
    is judged on the input, so all copies of a passage go. Columns: the key,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` of the remaining bytes, and with ``keep_text`` the
    ``kept_text`` (bytes that are cut inside a character are replaced).

    A null text counts as an empty one. Equal and null keys are separate
    documents. Other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(0).to_numpy()
            for start, part in text_batches(batch.column(1), 2_000_000):
                found = anchored_segments(part, length)
                arrays = [found["anchor"], found["segment"], hashes[start + found["text"]], found["first"], found["last"]]
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in arrays], places)

    places = ["anchor", "segment", "text_hash", "first", "last"]
    found = texts.select("text_hash", "text").mapInArrow(cut, ", ".join(f"{p} long" for p in places)).repartition("anchor")
    often = (
        found.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("segment").alias("x"), F.max("segment").alias("y"))
        .where("n > 1")
        .select("anchor", (F.col("x") != F.col("y")).alias("differ"))
    )
    shared = durable(found.join(often, "anchor"))

    # Segments of one anchor that are all equal are repeated as a whole. Where they differ, their bytes tell.
    different = shared.where("differ").groupBy("anchor", "segment").agg(
        F.min(F.struct("text_hash", "first", "last")).alias("one"), F.count(F.lit(1)).alias("copies")
    )
    wanted = different.select("anchor", "segment", "copies", "one.*").groupBy("text_hash").agg(
        F.collect_list(F.struct("anchor", "segment", "copies", "first", "last")).alias("wanted")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, own in zip(batch.column(0), batch.column(1).to_pylist()):
                raw = value.as_py().encode("utf-8", "surrogatepass")
                rows += [(w["anchor"], w["segment"], w["copies"], raw[w["first"] : w["last"] + length]) for w in own]
                if len(rows) > 20_000:
                    yield segments(rows)
                    rows = []
            if rows:
                yield segments(rows)

    def segments(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["anchor", "segment", "copies", "bytes"])

    # A text that occurs more than once is opened once.
    opened = (
        texts.join(wanted.select("text_hash"), "text_hash", "left_semi")
        .groupBy("text_hash")
        .agg(F.max("text").alias("text"))
        .join(wanted, "text_hash")
        .select("text", "wanted")
        .mapInArrow(extract, "anchor long, segment long, copies long, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= TRANSFORM_BYTES and row[0] != held[-1][0]:
                    yield repeated(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield repeated(held)

    def repeated(rows: list[tuple]) -> pa.RecordBatch:
        out: list[tuple[int, int, int]] = []
        for (_, segment, copies, raw), again in zip(rows, repeated_starts([r[3] for r in rows], length)):
            if copies > 1:
                out.append((segment, 0, len(raw) - length))
            else:
                out += [(segment, int(a), int(b)) for a, b in zip(*_runs(again))]
        arrays = [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[], [], []])]
        return pa.RecordBatch.from_arrays(arrays, ["segment", "a", "b"])

    runs = opened.mapInArrow(compare, "segment long, a long, b long")
    marks = (
        shared.where("differ")
        .join(runs, "segment")
        .select("text_hash", (F.col("first") + F.col("a")).alias("first"), (F.col("first") + F.col("b")).alias("last"))
        .union(shared.where("not differ").select("text_hash", "first", "last"))
    )
    # Copies of a text have the same marks, so each is kept once.
    marks = marks.groupBy("text_hash").agg(F.collect_set(F.struct("first", "last")).alias("marks"))

    names = [key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    types = [pa.int64()] * 3 + [pa.string()] * 2

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, own in zip(batch.column(1), batch.column(2)):
                raw = (value.as_py() or "").encode("utf-8", "surrogatepass")
                kept, removed, spans, at = [], 0, 0, 0
                if own.is_valid:
                    first, last = own.values.flatten()
                    order = np.argsort(first.to_numpy(), kind="stable")
                    starts = first.to_numpy()[order]
                    ends = np.maximum.accumulate(last.to_numpy()[order] + length)
                    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
                    for a, b in zip(starts[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist()):
                        kept.append(raw[at:a])
                        removed, spans, at = removed + b - a, spans + 1, b
                rest = b"".join([*kept, raw[at:]])
                row = (len(raw), removed, spans, hashlib.sha256(rest).hexdigest())
                rows.append((*row, rest.decode("utf-8", "replace")) if keep_text else row)
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types[: 4 + keep_text]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names[: 5 + keep_text])

    kind = texts.schema["key"].dataType.simpleString()
    schema = f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return texts.join(marks, "text_hash", "left").select("key", "text", "marks").mapInArrow(
        remove, schema + ", kept_text string" * keep_text
    )
