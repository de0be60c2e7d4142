"""Mixing of sources to target weights by Pareto order sampling.

Each source gets a target number of words. Documents are first taken in
whole copies that are certain; the rest of the target is a sample without
replacement. For that, every document draws a fixed random number, whose odds
are divided by the document's odds of inclusion, and those with the smallest
ranks are taken until the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.positions import with_global_position
from tessera.session import durable

WHITE_SPACE = " \t\n\x0b\x0c\r"
_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the controls from tab to carriage return; 0 for null."""
    words = F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " ")
    return F.coalesce(F.size(F.array_remove(words, "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_copies: int) -> DataFrame:
    """Targets of sources, from rows of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn. They
    share ``share`` of all sizes by weight; a target stops at ``most_copies``
    times its source's size, and the excess is shared again by weight.
    """
    named = with_global_position(sizes, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    table = durable(named.select("source", "source_size", weight.alias("weight")))
    most = F.col("source_size") * F.lit(float(most_copies))
    whole = table.agg(F.sum("source_size")).first()[0] or 0
    # All sources below their limit get the same amount per unit of weight. It
    # only rises as more sources reach their limit, so the search ends.
    per_weight, capped = 0.0, -1
    while True:
        full = most <= F.col("weight") * F.lit(per_weight)
        n, fixed, free = table.agg(
            F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == capped or not free:
            break
        per_weight, capped = (whole * share - (fixed or 0.0)) / free, n
    return table.select("source", "source_size", F.least(most, F.col("weight") * F.lit(per_weight)).alias("target"))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    share: float = 1.0,
    most_copies: int = 3,
    short_words: int = 50,
    seed: int = 17,
) -> DataFrame:
    """How often each document goes into the mix: one row per row of ``docs``.

    Columns: the key, ``text_hash`` (with the key and source it tells rows
    apart), the source, ``size`` in words, ``source_size``, ``target`` of the
    source, ``copies``, and ``taken`` (``copies`` times ``size``). Documents of
    fewer than ``short_words`` words have half the odds of the others in the
    sampled part.

    The random numbers come from the seed and the row's own values, so reruns
    agree under any partitioning. A null text has no words; null is a source of
    its own; documents without words get the certain copies alone. Rows that
    agree in key, text and source tie, and any of them may be taken. The last
    place of each source goes to the document that brings it nearest its target.
    """
    light = durable(
        docs.select(
            F.col(key).alias("key"),
            F.col(source).alias("source"),
            F.xxhash64(F.col(text)).alias("text_hash"),
            word_count(F.col(text)).alias("size"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    targets = source_targets(
        light.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("certain", F.floor(rate)).withColumn(
        "rest", F.col("target") - F.col("certain") * F.col("source_size")
    )
    # 53 bits of a hash as a number between 0 and 1, never either of them.
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "text_hash", "source"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    odds = F.when(F.col("size") < short_words, 0.5).otherwise(1.0)
    rank = draw / (1 - draw) / odds
    ranked = (
        light.join(targets, light["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("rank", rank)
        # Equal shares of the ranks fall into each bin, and bins are in rank order.
        .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * _BINS))
    )

    # Words per source and bin find the bin where the target is reached. Only its rows need an exact order.
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    so_far = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
    last = bins.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
    last = last.select(F.col("source").alias("last_source"), F.col("bin").alias("last_bin"), "before")
    placed = ranked.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left").drop("last_source")
    at_edge = F.col("bin") == F.col("last_bin")
    in_order = Window.partitionBy("source").orderBy("rank", "key", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    edge = placed.where(at_edge).withColumn("reached", F.col("before") + F.sum("size").over(in_order))
    edge = edge.withColumn("sampled", F.col("reached") <= F.col("rest")).drop("reached")
    # A source without a last bin takes all (its rest is its whole size) or has no words.
    others = placed.where(~F.coalesce(at_edge, F.lit(False))).withColumn(
        "sampled", F.coalesce(F.col("bin") < F.col("last_bin"), F.col("rest") >= F.col("source_size")) & (F.col("rest") > 0)
    )
    sampled = durable(edge.unionByName(others))

    # The gap that is left is smaller than one document: one more may close it.
    gaps = sampled.groupBy("source").agg(
        (F.first("rest") - F.sum(F.when(F.col("sampled"), F.col("size")).otherwise(0))).alias("gap")
    )
    gaps = gaps.where("gap > 0").select(F.col("source").alias("gap_source"), "gap")
    off = F.abs(F.col("size") - F.col("gap"))
    closest = (
        sampled.where(~F.col("sampled") & (F.col("size") > 0))
        .join(gaps, F.col("source").eqNullSafe(F.col("gap_source")))
        .where(off < F.col("gap"))
        .groupBy("gap_source")
        .agg(F.min(F.struct(off.alias("off"), "rank", "row")).alias("one"))
        .select(F.col("one.row").alias("row"), F.lit(1).alias("last_place"))
    )
    copies = F.col("certain") + F.col("sampled").cast("long") + F.coalesce("last_place", F.lit(0))
    return (
        sampled.join(closest, "row", "left")
        .withColumn("copies", copies)
        .select(
            F.col("key").alias(key),
            "text_hash",
            F.col("source").alias(source),
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    copies = mix_sources(docs, key=key, text=text, source=source, **settings)
    # Rows that agree in key, source and text share their copies out: the first rows get one more.
    groups = (
        copies.groupBy(F.col(key).alias("_key"), F.col(source).alias("_source"), F.col("text_hash").alias("_hash"))
        .agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
        .where("_copies > 0")
    )
    same = (
        F.col(key).eqNullSafe(F.col("_key"))
        & F.col(source).eqNullSafe(F.col("_source"))
        & (F.xxhash64(F.col(text)) == F.col("_hash"))
    )
    joined = docs.join(groups, same)
    alone = joined.where("_rows = 1").withColumn("_own", F.col("_copies"))
    order = Window.partitionBy("_key", "_source", "_hash").orderBy(F.lit(1))
    shared = joined.where("_rows > 1").withColumn("_own", F.floor(F.col("_copies") / F.col("_rows")) + (
        F.row_number().over(order) <= F.col("_copies") % F.col("_rows")
    ).cast("long"))
    both = alone.unionByName(shared).where("_own > 0")
    return both.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_own")))).select(*docs.columns)
