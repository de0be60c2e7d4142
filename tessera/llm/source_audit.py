"""How the words of each source differ from those of the others in its language.

Most distinct words of a large collection are rare, and only words of several
documents tell sources apart. So words are counted by ever longer beginnings: one
whose documents are too few is dropped, and no longer word that starts with it is
ever counted. What is left after the last level are whole words with their counts.

All shares and divergences are whole numbers, so results are equal on every run.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import durable

#: Bytes of the first beginnings; each level doubles them.
FIRST_WIDTH = 8
#: Size of the filter that tells which beginnings are left: 2 ** 26 bits are 8 MB, however many there are.
FILTER_BITS = 26
#: Cells (sources x words) of one comparison of sources.
BLOCK_CELLS = 300_000
_SMALL = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _counted(docs: DataFrame, shorter: int, width: int, left: np.ndarray | None, least_docs: int) -> DataFrame:
    """Words of ``shorter`` + 1 to ``width`` bytes in enough documents; longer ones are cut to ``width`` + 1.

    Words whose first ``shorter`` + 1 bytes are not in the filter ``left`` don't count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            known: dict[bytes, _Known] = {}
            for (lang, source), (docs_with, times) in held.items():
                # Both met their words in the same order.
                columns = [pa.array(docs_with, pa.binary()), pa.array(docs_with.values(), pa.int64()), pa.array(times.values(), pa.int64())]
                names = [pa.repeat(pa.scalar(name, pa.binary()), len(times)) for name in (lang, source)]
                found = pa.RecordBatch.from_arrays(names + columns, ["lang", "source", "word", "docs", "times"])
                if left is not None:
                    own = known.setdefault(lang, _Known(left, lang))
                    found = found.filter(pa.array([own[word[: shorter + 1]] for word in docs_with], pa.bool_()))
                yield found

        size = 0
        for batch in batches:
            names = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            # Source by source, as counts of one source stay in the processor's cache.
            for i in sorted(range(len(names)), key=names.__getitem__):
                text = batch.column(2)[i].as_py().translate(_SMALL)
                words = [w[: width + 1] for w in text.split() if len(w) > shorter]
                if not words:
                    continue
                docs_with, times = held.setdefault(names[i], (Counter(), Counter()))
                before = len(times)
                docs_with.update(iter(dict.fromkeys(words)))
                times.update(words)
                size += (len(times) - before) * (200 + width)
                if size > 150_000_000:
                    yield from counted()
                    held.clear()
                    size = 0
        yield from counted()

    # Beginnings are counted for the whole language.
    source = F.when(F.length("word") <= width, F.col("source")).alias("source")
    found = docs.mapInArrow(count, "lang binary, source binary, word binary, docs long, times long")
    # One shuffle by word serves both the sums by source and those of the language.
    hashed = found.select(F.xxhash64("lang", "word").alias("hash"), "lang", source, "word", "docs", "times").repartition("hash")
    by_source = hashed.groupBy("hash", "lang", "word", "source").agg(F.sum("docs").alias("docs"), F.sum("times").alias("times"))
    word = Window.partitionBy("hash", "lang", "word")
    in_lang = by_source.select(
        "lang", "source", "word", "times",
        F.sum("times").over(word).alias("lang_times"),
        F.sum("docs").over(word).alias("docs"),
        F.min("source").over(word).eqNullSafe(F.col("source")).alias("first"),
    )
    return in_lang.where(F.col("docs") >= least_docs).drop("docs")


def _filter_of(beginnings: DataFrame) -> np.ndarray | None:
    """One bit per place that a beginning falls on; None without beginnings. At most 2 ** FILTER_BITS / 32 rows are collected."""
    place = F.crc32(F.concat("lang", F.lit(b" "), "word")).bitwiseAND((1 << FILTER_BITS) - 1)
    bits = beginnings.select(F.shiftright(place, 5).alias("at"), F.expr("1L") * F.pow(F.lit(2), place.bitwiseAND(31)).cast("long"))
    packed = bits.toDF("at", "bit").groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    if not len(packed):
        return None
    out = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    out[packed["at"].to_numpy()] = packed["bits"].to_numpy().astype(np.uint32)
    return out


class _Known(dict):
    """Whether beginnings of one language are in the filter; each is looked up once."""

    def __init__(self, packed: np.ndarray, lang: bytes):
        self._packed, self._lang = packed, lang

    def __missing__(self, beginning: bytes) -> bool:
        place = zlib.crc32(beginning, zlib.crc32(self._lang + b" ")) & ((1 << FILTER_BITS) - 1)
        found = self[beginning] = bool(self._packed[place >> 5] >> (place & 31) & 1)
        return found


def common_words(docs: DataFrame, least_docs: int = 3) -> DataFrame:
    """Words in at least ``least_docs`` documents of their language, by language and source.

    ``docs`` has the binary columns ``lang``, ``source`` and ``text``, none of them null.
    Columns: ``lang``, ``source``, ``word`` (binary), ``times`` (occurrences in the
    source), ``lang_times`` (in the language) and ``first`` (on one row per word of a language).
    """
    shorter, width, left, whole = 0, FIRST_WIDTH, None, None
    while True:
        level = durable(_counted(docs, shorter, width, left, least_docs))
        words = level.where(F.length("word") <= width)
        whole = whole.union(words) if whole else words
        left = _filter_of(level.where(F.length("word") > width))
        if left is None:
            return whole
        shorter, width = width, 2 * width


def _shares(times: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10 ** 9 * times / total), three digits at a time so that nothing overflows."""
    share, rest = np.zeros_like(times), times
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def _compare(words: pd.DataFrame, sources: pd.DataFrame, top_words: int) -> pd.DataFrame:
    """Divergences of a block's own sources from all others, and their words furthest above the language's share."""
    names = pd.Index(sources["source"])
    codes, known = pd.factorize(words["word"])
    times = np.zeros((len(names), len(known)), np.int64)
    times[names.get_indexer(words["source"]), codes] = words["times"]
    in_lang = np.zeros(len(known), np.int64)
    in_lang[codes] = words["lang_times"]
    kept = sources["words"].to_numpy()
    total = np.maximum(sources["total"].to_numpy() + kept, 1)
    shares = _shares(times + 1, total[:, None])
    usual = _shares(in_lang + 1, np.maximum(sources["lang_total"].to_numpy()[:1] + kept[:1], 1))
    out = []
    for i in np.flatnonzero(sources["own"].to_numpy() == sources["owner"].to_numpy()):
        off = shares[i] - shares
        pairs = pd.DataFrame({"item": names, "value": (off * off // shares).sum(axis=1)}).drop(i)
        more = np.flatnonzero((times[i] > 0) & (shares[i] > usual))
        off = (shares[i] - usual)[more]
        terms = pd.DataFrame({"item": known[more], "value": off * off // usual[more]})
        if len(terms) > top_words:
            terms = terms[terms["value"] >= terms["value"].nlargest(top_words).iloc[-1]]
        out.append(pd.concat([pairs.assign(part="pair"), terms.assign(part="term")]).assign(source=names[i]))
    found = pd.concat(out) if out else pd.DataFrame({"item": [], "value": [], "part": [], "source": []})
    return found.assign(lang=sources["lang"].iloc[0])


def _compared(words: DataFrame, totals: DataFrame, top_words: int) -> DataFrame:
    """Both parts of the audit. Words are dealt into blocks, and so are the sources that a task answers for."""
    sizes = totals.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"), F.max("words").alias("words")).select(
        "lang",
        F.ceil(F.greatest(F.lit(1), F.col("sources") * F.col("words") / BLOCK_CELLS)).alias("blocks"),
        F.ceil(F.col("sources") / 500).alias("owners"),
    )
    owner = F.explode(F.sequence(F.lit(0), F.col("owners") - 1)).alias("owner")
    placed = words.join(sizes, "lang").select(
        "lang", F.pmod(F.xxhash64("word"), "blocks").alias("block"), owner, "source", "word", "times", "lang_times"
    )
    everyone = (
        totals.join(sizes.drop("words"), "lang")
        .withColumn("own", F.pmod(F.xxhash64("source"), "owners"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("lang", "block", owner, "own", "source", "total", "lang_total", "words")
    )
    by = ["lang", "block", "owner"]
    parts = placed.groupBy(*by).cogroup(everyone.groupBy(*by)).applyInPandas(
        lambda words, sources: _compare(words, sources, top_words),
        "lang binary, source binary, part string, item binary, value long",
    )
    # A word is in one block; a pair of sources has a sum in each.
    return parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_docs: int = 3,
    top_words: int = 200,
) -> DataFrame:
    """Which sources of a language differ most from each other, and by which words each stands out.

    Words are runs of ASCII letters and all characters beyond ASCII, with A-Z as
    small letters. A language keeps the words of at least ``least_docs`` of its
    documents. A word's share p in a source is its smoothed part of all kept
    words there, in billionths; its divergence from a share q is (p - q)^2 / q.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` (from 1 per
    source and part, by falling value, then item). In part ``pair``, each other
    source of the language with the divergence from it, summed over all kept
    words. In part ``term``, the ``top_words`` words whose share in the source
    most exceeds that in its language.

    Null texts, languages and sources count as empty ones. Every row is a document, also
    a repeated one. Sources without words are compared like all others. Other columns are
    ignored.
    """
    as_bytes = [F.coalesce(F.col(c), F.lit("")).cast("binary").alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))]
    docs = docs.select(*as_bytes)
    words = common_words(docs, least_docs)

    in_source = words.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    in_lang = words.groupBy("lang").agg(F.sum("times").alias("lang_total"), F.count_if("first").alias("words"))
    totals = durable(
        docs.select("lang", "source").distinct()
        .join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left")
        .fillna(0, ["total", "lang_total", "words"])
    )
    nth = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = _compared(words, totals, top_words).select("*", nth).where((F.col("part") == "pair") | (F.col("rank") <= top_words))
    names = {"lang": lang, "source": source, "part": "part", "item": "item"}
    return ranked.select(*(F.col(c).cast("string").alias(name) for c, name in names.items()), "value", "rank")
