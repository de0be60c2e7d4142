"""Channel-post jobs: reference SQL, worked examples and the ridge closed form."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.jobs import posts as jobs
from tessera.plans import posts as plans
from tessera.plans.sql import reference_sql
from tessera.sources.tables import SCHEMAS
from tests.oracle import assert_same, sql_rows

SQL_BACKED = [
    "post_history_features",
    "channel_daily_post_counts",
    "post_channel_features",
    "post_training_targets",
    "duplicate_post_report",
    "posts_without_channel",
    "channel_weekly_activity",
    "channel_growth_features",
    "trace_reposts",
    "score_post_reach",
    "describe_channels",
]


@pytest.mark.parametrize("name", SQL_BACKED)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, reference_sql(name))


def _posts(spark):
    # Posts, texts and channels below are made up for the test.
    t = dt.datetime
    train = spark.createDataFrame(
        [
            (1, 1, t(2021, 1, 1, 9), "see http://a", 0),
            (3, 1, t(2021, 1, 4, 8), None, 899),
            (4, 2, t(2021, 1, 2, 10), "HTTP я", 5),
            (5, 3, t(2021, 1, 2, 11), "hi", None),
            # Same channel and timestamp as post 8 (an album); the smaller id comes first.
            (9, 1, t(2021, 1, 4, 8), "b", 1),
            (9, 1, t(2021, 1, 4, 8), "b", 1),
        ],
        SCHEMAS["posts_train"],
    )
    test = spark.createDataFrame(
        [(2, 1, t(2021, 1, 1, 18), ""), (8, 1, t(2021, 1, 4, 8), "x")],
        SCHEMAS["posts_test"],
    )
    channels = spark.createDataFrame(
        [(1, "a", None, None, 0, 30, 10), (2, "b", None, None, 1, 5, 0)], SCHEMAS["channels"]
    )
    return train, test, channels


def test_history_worked_example(spark):
    train, test, _ = _posts(spark)
    rows = plans.history_features(plans.tag_posts(train, test, ["id", "channel_id", "date"])).collect()
    got = {r.id: (r.days_since_first_post, r.avg_num_posts_per_day, r.post_row_number_over_day) for r in rows}
    assert got[1] == (0, 1.0, 1)
    assert got[2] == (0, 2.0, 2)
    assert got[3] == (3, 0.75, 1)
    assert got[8] == (3, 1.0, 2)
    assert got[9] == (3, 1.25, 3)
    assert got[4] == (0, 1.0, 1)
    assert len(rows) == 7


def test_channel_features_worked_example(spark):
    train, test, channels = _posts(spark)
    keys = plans.tag_posts(train, test, ["id", "channel_id"])
    got = {r.id: tuple(r)[3:] for r in plans.channel_features(keys, channels).collect()}
    assert got[1] == (0, 30, 10, 3.0)
    assert got[4] == (1, 5, 0, 0.0)
    assert got[5] == (0, 0, 0, 0.0)


def test_link_length_and_missing_text(spark, data_root):
    train, test, _ = _posts(spark)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    model = plans.learn_languages(docs)
    got = {r.id: (r.post_lang, r.post_w_link, r.post_length) for r in
           plans.text_features(plans.tag_posts(train, test, ["id", "text"]), model).collect()}
    assert got[1][1:] == (1, 12)
    assert got[2] == ("nan", 0, 0)
    assert got[3] == ("nan", 0, 0)
    assert got[4][1:] == (0, 6)
    assert got[1][0] in model.languages


def test_text_flags_match_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    df = jobs.post_text_features(spark, data_dir).select("id", "split", "post_w_link", "post_length")
    sql = """
      SELECT id, split, post_w_link, post_length FROM (
        SELECT DISTINCT id, 'train' AS split, coalesce(contains(text, 'http'), false)::INTEGER AS post_w_link,
          coalesce(length(text), 0)::INTEGER AS post_length FROM posts_train
        UNION ALL
        SELECT DISTINCT id, 'test', coalesce(contains(text, 'http'), false)::INTEGER,
          coalesce(length(text), 0)::INTEGER FROM posts_test)
    """
    assert_same(df, data_dir, sql)


def test_language_detection_learns_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_in, held_out = docs.randomSplit([0.8, 0.2], seed=7)
    model = plans.learn_languages(held_in)
    scored = plans.detect_language(held_out, model, "text", "guess")
    acc = scored.agg(F.avg((F.col("guess") == F.col("lang")).cast("double"))).first()[0]
    assert acc > 0.9


def test_ridge_matches_closed_form(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    _, encoded, train_rows, model = jobs._fit(spark, data_dir)
    pdf = train_rows.select(*plans.FEATURES, "transformed_views").toPandas()
    x = pdf[list(plans.FEATURES)].to_numpy(float)
    y = pdf["transformed_views"].to_numpy()
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ yc)
    b = y.mean() - x.mean(0) @ w
    np.testing.assert_allclose(model.coefficients.toArray(), w, rtol=1e-6)
    assert abs(model.intercept - b) <= 1e-6 * abs(b)
    metrics = plans.regression_metrics(model.transform(train_rows)).first()
    assert metrics.rmse >= metrics.mae
    assert abs(metrics.rmse ** 2 - metrics.mse) < 1e-9


def test_predictions_cover_every_test_post(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    folder = os.path.join(scratch, "views")
    pred = jobs.predict_post_views(spark, data_dir, folder=folder)
    metrics = tuple(spark.read.parquet(f"{folder}/metrics").first())
    assert metrics == pytest.approx(tuple(jobs.views_fit_metrics(spark, data_dir).first()))
    assert spark.read.parquet(f"{folder}/predictions").exceptAll(pred).count() == 0
    _, rows = sql_rows(data_dir, "SELECT count(DISTINCT id) FROM posts_test")
    assert pred.count() == rows[0][0] == pred.select("id").distinct().count()
    assert pred.where(F.col("views").isNull()).count() == 0


def test_feature_table_laws_on_odd_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    table = jobs.post_feature_table(spark, data_dir)
    _, rows = sql_rows(data_dir, """
        SELECT (SELECT count(DISTINCT id) FROM posts_train) + (SELECT count(DISTINCT id) FROM posts_test)""")
    assert table.count() == rows[0][0] == table.select("id", "split").distinct().count()
    assert table.where((F.col("split") == "test") & F.col("transformed_views").isNotNull()).count() == 0
    nulls = table.select([F.count_if(F.col(c).isNull()).alias(c) for c in plans.FEATURES]).first()
    assert all(v == 0 for v in nulls)
