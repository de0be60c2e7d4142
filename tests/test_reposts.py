import datetime as dt
import random

import pytest

from tessera.plans import reposts

SCHEMA = "id long, channel_id long, date timestamp_ntz, text string, split string"
START = dt.datetime(2021, 3, 27, 23, 0)


def brute_force(rows):
    out = set()
    for i, channel, date, text, split in rows:
        if text:
            source = min((d, j, s, c) for j, c, d, t, s in rows if t == text)
            if source[3] != channel:
                out.add((i, split, channel, source[1], source[2], source[3], (date - source[0]) // dt.timedelta(seconds=1)))
    return out


@pytest.mark.parametrize("popular", [1000, 4])
def test_equals_brute_force(spark, monkeypatch, popular):
    """One made-up text is on half of all posts; dates are often equal and cross a change of clocks."""
    monkeypatch.setattr(reposts, "POPULAR", popular)
    rng = random.Random(3)
    texts = ["popular"] * 12 + ["Popular", "popular ", "é", "x", "y", "z", "own", None, ""]
    rows = []
    for i in range(300):
        text = rng.choice(texts)
        date = START + dt.timedelta(minutes=rng.randrange(300), microseconds=rng.choice([0, 999_999]))
        rows.append((i // 2, 5 if text == "own" else rng.randrange(8), date, text, ("test", "train")[i % 2]))
    found = [tuple(r) for r in reposts.trace_reposts(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows)
