"""Streaming jobs end equal to the batch jobs, across restarts, late rows and repeats."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.jobs import posts as batch_jobs
from tessera.jobs import streaming as jobs
from tessera.sources.tables import SCHEMAS
from tessera.streaming import posts as streams


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_stream_jobs_equal_batch_jobs(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    assert _rows(jobs.stream_channel_daily_post_counts(spark, data_dir)) == _rows(
        batch_jobs.channel_daily_post_counts(spark, data_dir))
    got = jobs.stream_post_history_features(spark, data_dir)
    want = batch_jobs.post_history_features(spark, data_dir)
    assert _rows(got) == _rows(want)


def test_restart_with_late_rows_and_repeats(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    train = spark.read.schema(SCHEMAS["posts_train"]).parquet(os.path.join(src, "posts_train.parquet"))
    test = spark.read.schema(SCHEMAS["posts_test"]).parquet(os.path.join(src, "posts_test.parquet"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    train_dir, test_dir = os.path.join(root, "train"), os.path.join(root, "test")
    # Newer half first; older (late) rows and repeats of earlier rows arrive after a restart.
    cut = train.agg(F.expr("percentile_approx(unix_micros(cast(date as timestamp)), 0.5)")).first()[0]
    newer = train.where(F.expr(f"unix_micros(cast(date as timestamp)) >= {cut}"))
    older = train.where(F.expr(f"unix_micros(cast(date as timestamp)) < {cut}"))
    newer.write.parquet(os.path.join(train_dir, "part1"))
    test.write.parquet(os.path.join(test_dir, "part1"))

    def run(kind):
        tr = streams.post_stream(spark, os.path.join(train_dir, "*"), "posts_train", "train", 1)
        te = streams.post_stream(spark, os.path.join(test_dir, "*"), "posts_test", "test", 1)
        posts = streams.distinct_posts(tr, te)
        out = os.path.join(root, kind)
        if kind == "counts":
            q = streams.start_daily_counts(posts, out, os.path.join(root, "ck-" + kind))
        else:
            q = streams.start_history_features(posts, out, os.path.join(root, "seen"), os.path.join(root, "ck-" + kind), 8)
        q.awaitTermination()
        return out

    run("counts")
    run("history")
    older.write.parquet(os.path.join(train_dir, "part2"))
    newer.limit(20).write.parquet(os.path.join(train_dir, "part3"))
    counts = run("counts")
    history = run("history")
    assert _rows(streams.read_daily_counts(spark, counts)) == _rows(
        batch_jobs.channel_daily_post_counts(spark, src))
    assert _rows(streams.read_history_features(spark, history)) == _rows(
        batch_jobs.post_history_features(spark, src))


def test_jobs_go_on_in_their_folder(spark, sf_small):
    """A job that is called again reads only the files added since, older posts and repeats among them."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    posts = {n: spark.read.schema(SCHEMAS[n]).parquet(os.path.join(sf_small, f"{n}.parquet")) for n in ("posts_train", "posts_test")}
    kinds = ("stream_channel_daily_post_counts", "stream_post_history_features")
    for part in ("id % 3 <> 0", "id % 3 <> 1"):
        for name, table in posts.items():
            table.where(part).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
        for kind in kinds:
            state = os.path.join(root, "state", kind)
            kept = getattr(jobs, kind)(spark, root, folder=state)
            assert _rows(kept) == _rows(getattr(batch_jobs, kind.removeprefix("stream_"))(spark, root))
    for kind in kinds:
        assert len([f for f in os.listdir(os.path.join(root, "state", kind, "checkpoint", "commits")) if f.isdigit()]) == 2
