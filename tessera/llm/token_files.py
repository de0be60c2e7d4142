"""Token-id files: documents' ids in order, range-coded in blocks that can be read alone.

The files are a Parquet table, so they can lie wherever Spark can write. One
row is a chunk of whole documents:

    part, chunk      where the chunk stands; ascending order is document order
    start            ids of the part before this chunk
    doc_ids, sizes   the chunk's documents and how many ids each has
    lengths, crcs    ids of each block, and their CRC-32 as unsigned 32-bit numbers
    blocks           the range code of each block
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.id_coder import BLOCK_IDS, checksum, decode_blocks, encode_blocks
from tessera.llm.tokens import SPACED, piece_tokenizer, read_definition, text_batches

_FILE_SCHEMA = (
    "part int, chunk int, start long, doc_ids array<long>, sizes array<long>, "
    "lengths array<int>, crcs array<long>, blocks array<binary>"
)
_FILE_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("chunk", pa.int32()),
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("crcs", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.binary())),
    ]
)
_CHUNK_IDS = 1 << 18
#: Blocks coded in step; more of them use the processor better but take memory.
_BLOCKS_AT_ONCE = 640


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    kind: str = SPACED,
    key: str = "doc_id",
    text: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize whole texts, end each with ``end_id``, and write the ids in ascending order of ``key``.

    ``key`` is a whole number; null comes first, and rows with one key follow
    each other in any order. A null text counts as an empty one. Other columns
    are ignored. The tokenizer's ids have to be below 65,536.
    """
    definition = read_definition(tokenizer_path)
    # The row number splits the rows of a frequent key over several tasks.
    ordered = (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange("key", "row")
        .sortWithinPartitions("key", "row")
        .select("key", "text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(definition, kind, end_id)
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        coded: list[bytes] = []
        chunks: list[tuple[list, list, np.ndarray]] = []
        waiting = 0

        def close_chunk() -> None:
            ids = np.frombuffer(b"".join(coded), tokenizer.dtype)
            chunks.append((list(keys), [len(c) // tokenizer.dtype.itemsize for c in coded], ids))
            keys.clear()
            coded.clear()

        def write() -> pa.RecordBatch:
            nonlocal chunk, start
            split = [[ids[i : i + block_ids] for i in range(0, len(ids), block_ids)] for _, _, ids in chunks]
            flat = [b for blocks in split for b in blocks]
            codes = []
            for at in range(0, len(flat), _BLOCKS_AT_ONCE):
                codes += encode_blocks(flat[at : at + _BLOCKS_AT_ONCE])
            codes = iter(codes)
            rows = []
            for (own_keys, sizes, ids), blocks in zip(chunks, split):
                rows.append(
                    {
                        "part": part, "chunk": chunk, "start": start, "doc_ids": own_keys, "sizes": sizes,
                        "lengths": [len(b) for b in blocks], "crcs": [checksum(b) for b in blocks],
                        "blocks": [next(codes) for _ in blocks],
                    }
                )
                chunk += 1
                start += len(ids)
            chunks.clear()
            return pa.RecordBatch.from_pylist(rows, _FILE_ARROW)

        held = 0
        for batch in batches:
            for first, texts in text_batches(batch.column(1)):
                for k, ids in zip(batch.column(0).slice(first, len(texts)).to_pylist(), tokenizer.encode(texts)):
                    keys.append(k)
                    coded.append(ids)
                    held += len(ids) // tokenizer.dtype.itemsize
                    if held >= _CHUNK_IDS:
                        close_chunk()
                        waiting, held = waiting + held, 0
                    if waiting >= _BLOCKS_AT_ONCE * block_ids:
                        yield write()
                        waiting = 0
        if keys:
            close_chunk()
        if chunks:
            yield write()

    ordered.mapInArrow(encode, _FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """One row per document of the files at ``path``, after each block's checksum was compared.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers), and with
    ``keep_ids`` the ``ids``. A block that does not match its checksum stops the job.
    """
    stored = spark.read.schema(_FILE_SCHEMA).parquet(path)
    # One row per part, so the running total stays small whatever the files hold.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        stored.groupBy("part")
        .agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
        .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[dict] = []
            for i in range(batch.num_rows):
                rows += batch.slice(i, 1).to_pylist()
                if sum(len(r["blocks"]) for r in rows) >= _BLOCKS_AT_ONCE or i + 1 == batch.num_rows:
                    yield documents(rows)
                    rows = []

    def documents(rows: list[dict]) -> pa.RecordBatch:
        coded = [b for r in rows for b in r["blocks"]]
        lengths = [n for r in rows for n in r["lengths"]]
        blocks: list[np.ndarray] = []
        for at in range(0, len(coded), _BLOCKS_AT_ONCE):
            blocks += decode_blocks(coded[at : at + _BLOCKS_AT_ONCE], lengths[at : at + _BLOCKS_AT_ONCE])
        for block, crc in zip(blocks, (c for r in rows for c in r["crcs"])):
            if checksum(block) != crc:
                raise ValueError("a block of token ids does not match its checksum")
        out: dict[str, list] = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": [], "ids": []}
        taken = 0
        for r in rows:
            ids = np.concatenate(blocks[taken : taken + len(r["blocks"])])
            taken += len(r["blocks"])
            at = 0
            for doc, size in zip(r["doc_ids"], r["sizes"]):
                own = ids[at : at + size]
                out["doc_id"].append(doc)
                out["start"].append(r["part_start"] + r["start"] + at)
                out["n_tokens"].append(size)
                out["ids_crc32"].append(checksum(own))
                if keep_ids:
                    out["ids"].append(own.astype(np.int32))
                at += size
        types = [pa.int64()] * 4 + [pa.list_(pa.int32())] * keep_ids
        return pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in zip(out, types)], list(out)[: len(types)])

    return stored.join(F.broadcast(parts), "part").mapInArrow(decode, schema)
