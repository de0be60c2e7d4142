"""Packing of tokenized examples into training sequences under several limits at once.

Each example is a vector of demands: tokens, one segment, and loss-bearing
tokens (those a model is trained to produce). A sequence has a limit on each.
Sequences are filled by the dot-product rule of vector bin packing: of the
examples that still fit whole, the one whose demands point most in the
direction of the room that is left goes in next. When none fits whole, one is
cut, so that the sequence ends full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import CACHED_PIECES, WORDS, piece_tokenizer, read_definition, text_batches


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and the unused room it may keep before it is cut shorter."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096
    slack: int = 40

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class Packer:
    """Examples that wait to be packed; ``sequences`` takes full ones out."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self._clear(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))

    def _clear(self, key, start, end, loss_from):
        self.key, self.start, self.end, self.loss_from = key, start, end, loss_from

    def add(self, keys, lengths, loss_from) -> None:
        """Examples of ``lengths`` ids, which bear loss from position ``loss_from`` on."""
        new = (np.asarray(keys, np.int64), np.zeros(len(keys), np.int64), np.asarray(lengths, np.int64), np.asarray(loss_from, np.int64))
        self._clear(*(np.concatenate(x) for x in zip((self.key, self.start, self.end, self.loss_from), new)))

    def waiting(self) -> int:
        return int((self.end - self.start).sum())

    def sequences(self, reserve: int) -> Iterator[list[tuple[int, int, int]]]:
        """Sequences as lists of (key, start, length), until at most ``reserve`` tokens wait.

        A reserve keeps a choice of examples for the next sequences; 0 packs all.
        """
        left = self.waiting()
        while left > reserve:
            # What is left at the very end goes into sequences of a power of two, which need no padding.
            room = self.limits.tokens if left >= self.limits.tokens else 1 << (left.bit_length() - 1)
            pieces = self._fill(room)
            left -= sum(n for _, _, n in pieces)
            yield pieces
            live = self.start < self.end
            if live.sum() < 0.7 * len(live):
                self._clear(self.key[live], self.start[live], self.end[live], self.loss_from[live])
        live = self.start < self.end
        self._clear(self.key[live], self.start[live], self.end[live], self.loss_from[live])

    def _fill(self, size: int) -> list[tuple[int, int, int]]:
        most = self.limits
        room, segments, loss_room = size, most.segments, most.loss_tokens
        taken: list[tuple[int, int]] = []
        length = self.end - self.start
        while room and segments and loss_room:
            loss = np.minimum(length, np.maximum(self.end - np.maximum(self.start, self.loss_from), 0))
            score = length * (room / most.tokens**2) + loss * (loss_room / most.loss_tokens**2) + segments / most.segments**2
            whole = (length > 0) & (length <= room) & (loss <= loss_room)
            if segments == 1:  # the last segment has to take all that is left
                whole &= length == room
            if whole.any():
                i = int(np.argmax(np.where(whole, score, -1.0)))
                n = int(length[i])
            else:
                # A prefix of an example: what fits before its loss runs out of room.
                prefix = np.minimum(np.minimum(length, room), np.maximum(self.loss_from - self.start, 0) + loss_room)
                i = int(np.argmax(prefix))
                n = int(prefix[i])
                if n == 0:
                    break
            loss_room -= max(0, int(self.start[i]) + n - max(int(self.start[i]), int(self.loss_from[i])))
            taken.append((i, n))
            self.start[i] += n
            length[i] -= n
            room -= n
            segments -= 1
        used = size - room
        if used & (used - 1) and most.tokens - used > most.slack:
            # Limits left a gap: give back what is over a power of two, which needs no padding.
            over = used - (1 << (used.bit_length() - 1))
            while over:
                i, n = taken.pop()
                back = min(n, over)
                self.start[i] -= back
                over -= back
                if n > back:
                    taken.append((i, n - back))
        return self._pieces(taken)

    def _pieces(self, taken: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """Pieces in order; an example cut twice in one sequence gives one piece."""
        total: dict[int, int] = {}
        for i, n in taken:
            total[i] = total.get(i, 0) + n
        return [(int(self.key[i]), int(self.start[i]) - n, n) for i, n in total.items()]


#: Ids that are handed on together.
_IDS_AT_ONCE = 250_000
PIECE_COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    text: str = "text",
    prompt: str | None = None,
    key: str = "doc_id",
    kind: str = WORDS,
    limits: Limits = Limits(),
    pool_tokens: int = 2_000_000,
    keep_ids: bool = False,
    cached_pieces: int = CACHED_PIECES,
) -> DataFrame:
    """Pack tokenized examples into sequences; one row per piece of an example.

    An example is the ids of ``prompt`` (if given; they bear no loss), those of
    ``text``, and ``end_id``. Each task tokenizes its rows, keeps about
    ``pool_tokens`` ids waiting as a choice, and packs them without a shuffle,
    so neither a frequent key nor a long text gathers rows anywhere. It remembers
    the ids of ``cached_pieces`` pieces of text: fewer take less memory and more time.

    Columns: the key, then ``start`` and ``length`` of the piece among its
    example's ids, the ``ids_crc32`` of its ids as unsigned 32-bit numbers, the
    example's ``doc_tokens``, the ``sequence_id`` and the ``offset`` there, the
    piece's ``loss_tokens``, and with ``keep_ids`` the ``ids`` themselves.

    A null text or prompt counts as an empty one, so the example is at least
    its end id. Rows with equal or null keys are packed as separate examples.
    Other columns are ignored; an empty table gives no rows.
    """
    definition = read_definition(tokenizer_path)
    key_type = examples.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, {PIECE_COLUMNS}" + (", ids array<int>" if keep_ids else "")
    start_text = F.col(prompt) if prompt else F.lit(None).cast("string")
    columns = examples.select(F.col(key).alias("key"), F.col(text).alias("text"), start_text.alias("prompt"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(definition, kind, end_id, cached_pieces)
        packer, held, number = Packer(limits), {}, 0
        next_sequence = TaskContext.get().partitionId() << 33

        def full(reserve: int) -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            rows, size = [], 0
            for pieces in packer.sequences(reserve):
                offset = 0
                for k, start, length in pieces:
                    value, ids, loss_from = held[k]
                    part = ids[start : start + length].astype("<u4")
                    loss = max(0, start + length - max(start, loss_from))
                    row = (value, start, length, zlib.crc32(part), len(ids), next_sequence, offset, loss)
                    rows.append((*row, part.astype(np.int32)) if keep_ids else row)
                    offset += length
                next_sequence += 1
                size += offset
                if len(rows) >= 10_000 or keep_ids and size >= _IDS_AT_ONCE:
                    yield as_batch(rows)
                    rows, size = [], 0
            if rows:
                yield as_batch(rows)
            for k in held.keys() - set(packer.key.tolist()):
                del held[k]

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens", "ids"]
            columns = list(zip(*rows))
            arrays = [pa.array(columns[0], key_arrow), *(pa.array(c, pa.int64()) for c in columns[1:8])]
            if keep_ids:
                arrays.append(pa.array(columns[8], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(arrays, names[: len(arrays)])

        key_arrow = None
        for batch in batches:
            key_arrow = batch.column(0).type
            for first, texts in text_batches(batch.column(1)):
                prompts = batch.column(2).slice(first, len(texts)).to_pylist()
                coded = tokenizer.encode(texts)
                asked = tokenizer.encode(prompts) if any(prompts) else None
                lengths, loss_from, numbers = [], [], []
                for i, value in enumerate(batch.column(0).slice(first, len(texts)).to_pylist()):
                    before = asked[i][: -tokenizer.dtype.itemsize] if asked else b""
                    ids = np.frombuffer(before + coded[i], tokenizer.dtype)
                    held[number] = (value, ids, len(before) // tokenizer.dtype.itemsize)
                    numbers.append(number)
                    lengths.append(len(ids))
                    loss_from.append(held[number][2])
                    number += 1
                packer.add(numbers, lengths, loss_from)
                if packer.waiting() > pool_tokens:
                    yield from full(pool_tokens // 2)
        yield from full(0)

    return columns.mapInArrow(pack, schema)
