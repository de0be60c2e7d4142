"""How far each post reached, against what its channel typically got before."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import log_target
from tessera.operators.positions import with_global_position
from tessera.session import durable

#: Posts of one channel that one task goes through. A channel of n posts has (n / CHUNK) squared cells.
CHUNK = 50_000
MEDIANS = "channel_id long, date timestamp_ntz, num_history long, typical_log_views double"


def score_reach(posts: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Each post's log views less the exact median of all earlier posts of its channel.

    ``posts`` has ``id, channel_id, date, views``; repeats count once, and posts
    without usable views not at all. Posts of one instant have the same history.

    A channel's posts are dealt into chunks by time, so a huge channel is
    spread over many tasks. While a chunk of m posts is added, the median moves
    by at most m places: its task needs only the earlier posts that lie so near
    to the median at its start (:func:`_near_medians`).
    """
    usable = posts.select("id", "channel_id", "date", log_target("views").alias("value")).where("value is not null")
    placed = with_global_position(usable.distinct(), ["channel_id", "date", "id"], "at")
    channels = placed.groupBy("channel_id").agg(F.min("at").alias("_first"), F.count(F.lit(1)).alias("n"))
    own = placed.join(channels, "channel_id").withColumn("chunk", F.floor((F.col("at") - F.col("_first")) / chunk))
    near = _near_medians(own.where(F.col("n") > chunk), chunk)
    rows = own.select("channel_id", "chunk", "date", "value", F.lit(None).cast("long").alias("below")).unionByName(near)

    def medians(group: pd.DataFrame) -> pd.DataFrame:
        return running_medians(group, int(group["chunk"].iloc[0]) * chunk)

    found = rows.groupBy("channel_id", "chunk").applyInPandas(medians, MEDIANS)
    # An instant may go on in the next chunk; its history ends where it begins.
    history = found.groupBy("channel_id", "date").agg(F.min(F.struct("num_history", "typical_log_views")).alias("h"))
    return placed.join(history, ["channel_id", "date"]).select(
        "id", "channel_id", "h.num_history", "h.typical_log_views", (F.col("value") - F.col("h.typical_log_views")).alias("lift")
    )


def _near_medians(posts: DataFrame, chunk: int) -> DataFrame:
    """For each chunk but a channel's first, the earlier posts around their median.

    Posts are also dealt into bands of ``chunk`` posts by value. Counts per band
    and chunk tell which bands hold the places up to ``chunk`` away from the
    median. ``below`` is the number of earlier posts in all lower bands.
    """
    ranked = with_global_position(posts.select("id", "channel_id", "chunk", "value", "n"), ["channel_id", "value", "id"], "rank")
    first = ranked.groupBy("channel_id").agg(F.min("rank").alias("_first"))
    banded = durable(ranked.join(first, "channel_id").withColumn("band", F.floor((F.col("rank") - F.col("_first")) / chunk)))
    counts = banded.groupBy("channel_id", "band", "chunk").agg(F.count(F.lit(1)).alias("posts"))
    last = F.floor((F.col("n") - 1) / chunk)
    bands = banded.select("channel_id", "n").distinct().select("channel_id", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("band"))
    grid = bands.select("channel_id", "band", F.explode(F.sequence(F.lit(0), "last")).alias("chunk"))
    earlier = Window.partitionBy("channel_id", "band").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy("channel_id", "chunk").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        grid.join(counts, ["channel_id", "band", "chunk"], "left")
        .withColumn("before", F.coalesce(F.sum("posts").over(earlier), F.lit(0)))
        .withColumn("below", F.coalesce(F.sum("before").over(lower), F.lit(0)))
    )
    middle = F.col("chunk") * chunk / 2
    near = (F.col("below") <= middle + chunk) & (F.col("below") + F.col("before") >= middle - chunk) & (F.col("before") > 0)
    needed = cells.where(near).select("channel_id", "band", F.col("chunk").alias("later"), "below")
    return banded.join(needed, ["channel_id", "band"]).where("chunk < later").select(
        "channel_id", F.col("later").alias("chunk"), F.lit(None).cast("timestamp_ntz").alias("date"), "value", "below"
    )


def running_medians(rows: pd.DataFrame, earlier: int) -> pd.DataFrame:
    """Per instant, the number of posts before it and the median of their values.

    Rows without a date are those of the ``earlier`` posts that lie around the median.
    """
    known = rows["date"].isna()
    values = np.sort(rows.loc[known, "value"].to_numpy())
    unseen = int(rows.loc[known, "below"].min()) if len(values) else 0
    half = (earlier + 1) // 2
    # The lower half, greatest value first, and the upper half; the lower one has the odd post.
    low, high = (-values[: half - unseen][::-1]).tolist(), values[half - unseen :].tolist()
    own = rows[~known].sort_values("date")
    dates, added = own["date"].to_numpy(), own["value"].tolist()
    starts = np.flatnonzero(np.append(True, dates[1:] != dates[:-1])).tolist()
    count, medians = earlier, []
    for start, end in zip(starts, [*starts[1:], len(added)]):
        median = None if not count else -low[0] if count % 2 else (high[0] - low[0]) / 2
        medians.append((count, median))
        for value in added[start:end]:
            count += 1
            if count % 2:
                heapq.heappush(low, -heapq.heappushpop(high, value))
            else:
                heapq.heappush(high, -heapq.heappushpop(low, -value))
    found = pd.DataFrame(medians, columns=["num_history", "typical_log_views"])
    return found.assign(channel_id=rows["channel_id"].iloc[0], date=dates[starts])
