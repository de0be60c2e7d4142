"""Posts against their channel's earlier posts: equal to brute force, however a channel is cut."""

import datetime as dt
import math
import random
import statistics

import pytest

from tessera.plans.reach import score_reach

START = dt.datetime(2021, 3, 27, 23, 0)
SCHEMA = "id long, channel_id long, date timestamp_ntz, views long"


def brute_force(rows):
    usable = {r for r in rows if r[3] is not None and r[3] > -101}
    out = {}
    for i, channel, date, views in usable:
        before = [math.log(v + 101) for _, c, d, v in usable if c == channel and d < date]
        typical = statistics.median(before) if before else None
        out[i] = (channel, len(before), typical, None if typical is None else math.log(views + 101) - typical)
    return out


@pytest.mark.parametrize("chunk", [3, 16, 1000])
@pytest.mark.parametrize("trend", [0, 5])
def test_equals_brute_force(spark, chunk, trend):
    """Made-up posts: one channel has most of them, many share an instant, and views may rise with time."""
    rng = random.Random(chunk + trend)
    rows = []
    for i in range(250):
        minute = rng.choice([7, rng.randrange(120)])
        views = rng.choice([None, -101, 0, 0, rng.randrange(50) + trend * minute])
        rows.append((i, rng.choice([1, 1, 1, 2, i]), START + dt.timedelta(minutes=minute), views))
    found = score_reach(spark.createDataFrame(rows + rows[:40], SCHEMA), chunk).collect()
    want = brute_force(rows)
    assert len(found) == len(want)
    for r in found:
        assert tuple(r)[1:] == pytest.approx(want[r.id]), r


def test_no_posts(spark):
    assert score_reach(spark.createDataFrame([], SCHEMA)).count() == 0
