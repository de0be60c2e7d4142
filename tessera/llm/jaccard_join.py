"""Exact Jaccard join of documents on word shingles, by grouped prefixes.

Two sets of a given similarity share a shingle among the first few of any
common order: their prefixes. Documents with equal sets form a class, and
classes with equal prefixes and sizes a group, so that prefixes are matched
once per group in the first pass. The second pass pairs classes directly. Texts
are compared where sizes and sketches leave a pair possible.

Only components are wanted, which saves most pairs of a large family of near
copies: the first pass compares each class with a few others that share a prefix
shingle, the second one only classes that are still apart.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import component_roots
from tessera.llm.shingles import mixed, shingle_sets
from tessera.llm.tokens import text_batches
from tessera.session import durable

#: Shingles that are put last in the common order because several documents have them. This only saves time.
MOST_COMMON = 1 << 19
#: Classes that each class is compared with before the exact search. This only saves time too.
PARTNERS = 4
#: Up to so many texts are picked by sending their hashes (some 30 bytes each) to all tasks; more by a shuffle.
MOST_SENT = 1_000_000
_SKETCH = [f"s{i}" for i in range(8)]


def _common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """The most frequent shingles, from counts of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        size = 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([*held.values(), np.empty(0, np.uint64)]), return_counts=True)
            often = n >= 2
            arrays = [pa.array(found[often].view(np.int64)), pa.array(n[often].astype(np.int64))]
            return pa.RecordBatch.from_arrays(arrays, ["shingle", "n"])

        for batch in batches:
            for _, part in text_batches(batch.column(0), 2_000_000):
                for own in shingle_sets(part, words):
                    if len(own):  # equal sets count once
                        held[int(own.sum(dtype=np.uint64))] = own
                size += sum(len(t or "") for t in part)
                if size > 24_000_000:
                    yield counted()
                    held, size = {}, 0
        yield counted()

    counts = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where("n >= 4").orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def _describe(texts: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: set size, class, prefix, and a sketch of its set.

    Bit i of the sketch tells whether an odd number of shingles fall into bin i.
    Each differing bit of two sketches stands for at least one shingle that only
    one of the two sets has.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_batches(batch.column(2), 2_000_000):
                sizes, classes, prefixes, sketches = [], [], [], []
                for own in shingle_sets(part, words):
                    n = len(own)
                    sizes.append(n)
                    if not n:
                        classes.append(None)
                        prefixes.append(None)
                        sketches.append(np.zeros(8, np.int64))
                        continue
                    classes.append(int(mixed(own.sum(dtype=np.uint64, keepdims=True) + np.uint64(n)).view(np.int64)[0]))
                    length = n - (percent * n + 99) // 100 + 1
                    place = np.minimum(np.searchsorted(common, own), max(len(common) - 1, 0))
                    frequent = common[place] == own if len(common) else np.zeros(n, bool)
                    prefix = np.concatenate([own[~frequent][:length], own[frequent]])[:length]
                    prefixes.append(np.sort(prefix).view(np.int64))
                    odd = (np.bincount((own & np.uint64(511)).astype(np.int64), minlength=512) & 1).astype(np.uint8)
                    sketches.append(np.packbits(odd).view(np.int64))
                arrays = [
                    batch.column(0).slice(first, len(part)),
                    batch.column(1).slice(first, len(part)),
                    pa.array(sizes, pa.int64()),
                    pa.array(classes, pa.int64()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    *(pa.array(s) for s in np.stack(sketches, axis=1)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "text_hash", "size", "class", "prefix", *_SKETCH])

    kind = texts.schema["key"].dataType.simpleString()
    sketch = ", ".join(f"{s} long" for s in _SKETCH)
    return texts.mapInArrow(describe, f"key {kind}, text_hash long, size long, class long, prefix array<long>, {sketch}")


def _sent(chosen: DataFrame) -> DataFrame:
    """Rows that name texts, written once; joins send them to where the texts lie unless they are too many."""
    chosen = durable(chosen)
    return F.broadcast(chosen) if chosen.count() <= MOST_SENT else chosen


def _texts_of(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """``class`` and ``text`` of the classes that ``pairs`` names, read where they lie.

    A row that the table repeats gives its text each time.
    """
    named = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    chosen = _sent(classes.join(named, "class", "left_semi").select("class", "one.*"))
    same = (texts["text_hash"] == chosen["text_hash"]) & texts["key"].eqNullSafe(chosen["key"])
    return texts.join(chosen, same).select("class", "text")


def _parities(own: np.ndarray) -> bytes:
    """A sketch like that of a document's description, with at least one bin per shingle."""
    bins = 1 << max(6, (len(own) - 1).bit_length())
    return np.packbits(np.bincount((own & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1 == 1).tobytes()


def _differing(a: bytes, b: bytes) -> int:
    """Bins with different parities; the longer sketch is folded to the size of the other."""
    a, b = sorted((np.unpackbits(np.frombuffer(x, np.uint8)) for x in (a, b)), key=len)
    return int((a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)))).sum())


def _likely(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs that sketches as large as their sets leave possible.

    Small sketches say nothing of long texts, and moving those for every pair costs most.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_batches(batch.column(1), 2_000_000):
                sets = shingle_sets(part, words)
                arrays = [
                    batch.column(0).slice(first, len(part)),
                    pa.array([len(own) for own in sets], pa.int64()),
                    pa.array([_parities(own) for own in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["class", "size", "bins"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second = (batch.column(i).to_pylist() for i in (2, 3, 4))
            keep = [(100 + percent) * _differing(a, b) <= (100 - percent) * size for size, a, b in zip(sizes, first, second)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sketches = durable(texts.mapInArrow(sketch, "class long, size long, bins binary").dropDuplicates(["class"]))
    a, b = (sketches.toDF(side, f"size_{side}", f"bins_{side}") for side in "ab")
    sizes = (F.col("size_a") + F.col("size_b")).alias("sizes")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", sizes, "bins_a", "bins_b")
    return durable(both.mapInArrow(compare, "a long, b long"))


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of classes (a, b) whose texts are similar enough."""
    pairs = durable(pairs)
    pairs = _likely(pairs, _texts_of(pairs, classes, texts), words, percent)
    texts = durable(_texts_of(pairs, classes, texts).dropDuplicates(["class"]))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: OrderedDict[int, np.ndarray] = OrderedDict()
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            keep = []
            for i, pair in enumerate(zip(a, b)):
                own = []
                for column, k in zip((2, 3), pair):
                    if k not in known:
                        (known[k],) = shingle_sets([batch.column(column)[i].as_py()], words)
                    known.move_to_end(k)
                    own.append(known[k])
                shared = len(np.intersect1d(*own, assume_unique=True))
                keep.append(100 * shared >= percent * (len(own[0]) + len(own[1]) - shared))
                while len(known) > 2000:
                    known.popitem(last=False)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("class").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("class").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(verify, "a long, b long")


def _rooted(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per row of ``docs``: ``key``, ``text_hash``, ``size`` of its set, and ``root``, which names its component.

    The root is null where the set is empty.
    """
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    common = _common_shingles(texts.select("text"), words)
    described = durable(_describe(texts, words, percent, common).withColumn("group", F.xxhash64("size", "prefix")))

    own = described.where("class is not null")
    one = F.min(F.struct("text_hash", "key")).alias("one")
    classes = durable(own.groupBy("class").agg(one, *(F.first(c).alias(c) for c in ("group", "size", *_SKETCH))))
    groups = own.groupBy("group").agg(F.first("prefix").alias("prefix"), F.min("class").alias("leader"), F.max("class").alias("last"))
    large = groups.where("leader != last").select("group", "leader")

    # Dealt out by shingle once, for the counts and for the join with them: no other table is as large.
    postings = groups.select("group", F.explode("prefix").alias("shingle")).repartition("shingle")
    parts = F.ceil(F.count(F.lit(1)) / PARTNERS).alias("parts")
    shared = postings.groupBy("shingle").agg(F.min("group").alias("x"), F.max("group").alias("y"), parts).where("x != y")
    postings = durable(postings.join(shared.select("shingle", "parts"), "shingle"))
    # The groups of a shingle are dealt into small parts, and each is paired with one group of its part.
    # So these pairs grow with the groups, however many share a shingle.
    dealt = postings.join(groups.select("group", "leader"), "group").select(
        "shingle", F.pmod(F.xxhash64("shingle", "group"), "parts").alias("part"), F.col("leader").alias("a")
    )
    met = dealt.join(dealt.groupBy("shingle", "part").agg(F.min("a").alias("b")), ["shingle", "part"]).select("a", "b")
    within = classes.join(large, "group").select("class", "leader")
    first_pairs = met.union(within).where("a != b").distinct()

    sketches = classes.select("class", "size", *_SKETCH)
    nth = F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64("a", "b")))
    few = _possible(first_pairs, sketches, percent).withColumn("nth", nth).where(F.col("nth") <= PARTNERS).select("a", "b")
    links = durable(_verified(few, classes, texts, words, percent))
    roots = component_roots(links)

    # Whatever is similar and still apart shares a prefix shingle, or is in one group.
    involved = postings.select("group").union(large.select("group")).distinct()
    members = (
        classes.join(involved, "group", "left_semi")
        .join(roots.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("root", F.coalesce("root", "class"))
    )
    placed = postings.select("shingle", "group").union(
        large.select(F.col("group").alias("shingle"), "group")
    ).join(members.select("group", "class", "root", "size", *_SKETCH), "group")
    apart = placed.groupBy("shingle").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("shingle")
    placed = durable(placed.drop("group").join(apart, "shingle", "left_semi"))
    a, b = (placed.select("shingle", *(F.col(c).alias(f"{side}_{c}") for c in placed.columns[1:])) for side in "ab")
    second_pairs = (
        a.join(b, (a["shingle"] == b["shingle"]) & (F.col("a_class") < F.col("b_class")) & (F.col("a_root") != F.col("b_root")) & _may_link(percent))
        .select(F.col("a_class").alias("a"), F.col("b_class").alias("b"))
        .distinct()
    )
    links = durable(links.union(_verified(second_pairs, classes, texts, words, percent)))

    roots = component_roots(links)
    return (
        described.select("key", "text_hash", "size", "class")
        .join(roots.withColumnRenamed("node", "class"), "class", "left")
        .select("key", "text_hash", "size", F.coalesce("root", "class").alias("root"))
    )


def jaccard_components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    One row per row of ``docs``: the key, ``n_shingles`` (size of its set of
    ``words``-word shingles) and ``component_id`` (the smallest key reachable by
    links, itself included). No link between different texts is lost: whether
    two documents end in one component is exact.

    Null texts and texts without words have an empty set and link with nothing.
    Equal rows link with each other. Null keys never name a component that has
    other keys. Other columns are ignored.
    """
    rooted = _rooted(docs, key, text, words, percent)
    least = rooted.where("root is not null").groupBy("root").agg(F.min("key").alias("least"))
    return rooted.join(least, "root", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("least", "key").alias("component_id")
    )


def _may_link(percent: int):
    """Whether sets of two sizes and sketches can be similar enough; never false for a pair that is."""
    sizes = (100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
    differing = sum((F.bit_count(F.col(f"a_{s}").bitwiseXOR(F.col(f"b_{s}"))) for s in _SKETCH), F.lit(0))
    # With d shingles in one set only, 100 * shared >= percent * union means (100 + percent) * d <= (100 - percent) * both sizes.
    return sizes & ((100 + percent) * differing <= (100 - percent) * (F.col("a_size") + F.col("b_size")))


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    for side in "ab":
        named = sketches.select(F.col("class").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in sketches.columns[1:]))
        pairs = pairs.join(named, side)
    return pairs.where(_may_link(percent)).select("a", "b")


def unique_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the one with the smallest key, with its own columns.

    Documents without words all stay. Of rows that agree in key and text, one
    stays; rows that share a key but not their text are told apart. A null key
    is the largest.
    """
    rooted = _rooted(docs, key, text, words, percent).where("root is not null")
    rows = rooted.groupBy("root", "key", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("key").isNull(), "key", "text_hash", "copies")).alias("first")
    chosen = durable(rows.groupBy("root").agg(first).select("first.key", "first.text_hash", "first.copies"))

    def picked(which: str) -> DataFrame:
        named = _sent(chosen.where(which).select(F.col("key").alias("_key"), F.col("text_hash").alias("_chosen")))
        return hashed.join(named, (F.col("_hash") == F.col("_chosen")) & F.col(key).eqNullSafe(F.col("_key")), "left_semi")

    # Texts are picked where they lie. Only those of repeated rows have to meet.
    hashed = docs.withColumn("_hash", F.xxhash64(text))
    kept = picked("copies = 1").unionByName(picked("copies > 1").dropDuplicates([key, "_hash"])).drop("_hash")
    has_words = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return kept.unionByName(docs.where(~has_words))
