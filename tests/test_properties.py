"""Properties that must hold whatever the partitioning or skew of the input."""

import datetime as dt

import numpy as np
import pandas as pd

from tessera.operators.positions import with_global_position
from tessera.plans import posts as plans
from tessera.sources.tables import SCHEMAS


def test_global_positions_are_a_dense_ranking(spark):
    rng = np.random.default_rng(1)
    # One label holds most rows, as a hot identity would.
    labels = np.where(rng.random(3000) < 0.7, 0, rng.integers(1, 50, 3000))
    df = spark.createDataFrame([(int(i), int(l)) for i, l in enumerate(labels)], "id long, label long")
    want = sorted(zip(labels.tolist(), range(3000)))
    for parts in (1, 7):
        got = with_global_position(df.repartition(parts), ["label", "id"], "pos").collect()
        ordered = sorted(got, key=lambda r: r.pos)
        assert [r.pos for r in ordered] == list(range(3000))
        assert [(r.label, r.id) for r in ordered] == want


def test_history_of_a_hot_channel_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    start = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(2000):
        channel = 7 if rng.random() < 0.8 else int(rng.integers(1, 5))
        # Whole minutes over ten days, so several posts share a timestamp.
        when = start + dt.timedelta(minutes=int(rng.integers(0, 14400)))
        rows.append((i, channel, when, None, 1))
    train = spark.createDataFrame(rows, SCHEMAS["posts_train"]).repartition(5)
    test = spark.createDataFrame([], SCHEMAS["posts_test"])
    got = plans.history_features(plans.tag_posts(train, test, ["id", "channel_id", "date"])).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "channel_id", "date", "text", "views"])
    pdf["day"] = pdf["date"].dt.normalize()
    pdf = pdf.sort_values(["channel_id", "day", "date", "id"])
    pdf["running"] = pdf.groupby("channel_id").cumcount() + 1
    pdf["in_day"] = pdf.groupby(["channel_id", "day"]).cumcount() + 1
    pdf["days"] = (pdf["day"] - pdf.groupby("channel_id")["day"].transform("min")).dt.days
    pdf["rate"] = pdf["running"] / (pdf["days"] + 1)
    merged = got.merge(pdf, on="id")
    assert len(merged) == 2000
    assert (merged["days_since_first_post"] == merged["days"]).all()
    assert (merged["post_row_number_over_day"] == merged["in_day"]).all()
    assert np.allclose(merged["avg_num_posts_per_day"], merged["rate"])


def test_spread_only_widens_narrow_inputs(spark):
    from tessera.operators.relational import spread

    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(6)
    assert spread(wide, 4) is wide
    assert sorted(r.id for r in spread(narrow, 4).collect()) == list(range(100))


def test_rating_parser_matches_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    from tessera.functions.columns import parse_decimal, parse_int

    rng = np.random.default_rng(4)
    samples = ["10.0", " 7.25 ", "\t3\t", "7,5", "n/a", "", "1e1", "-", "12k", "99.96", "+4.45", ".5", "5."]
    for _ in range(300):
        whole = str(int(rng.integers(0, 120)))
        frac = "".join(str(d) for d in rng.integers(0, 10, int(rng.integers(0, 4))))
        samples.append(whole + ("." + frac if frac or rng.random() < 0.2 else ""))
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {r.s: (r.d, r.i) for r in df.select("s", parse_decimal("s").alias("d"), parse_int("s").alias("i")).collect()}

    def expect_decimal(text):
        t = text.strip()
        if not t or not all(ch.isdigit() or ch in "+-." for ch in t) or t in {"+", "-", "."}:
            return None
        try:
            value = Decimal(t).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return value if abs(value) < 100 else None

    def expect_int(text):
        t = text.strip()
        body = t[1:] if t[:1] in "+-" else t
        return int(t) if body.isdigit() else None

    for text, (d, i) in got.items():
        assert d == expect_decimal(text), text
        assert i == expect_int(text), text
