"""Physical plans keep the properties the jobs rely on at scale."""

import os
import re

from pyspark.sql import functions as F

from tessera.jobs import catalog, posts
from tessera.operators.relational import top_k_per_group


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_rows_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    plan = _plan(top_k_per_group(df, ["g"], [F.col("v").desc()], 5))
    assert "WindowGroupLimit" in plan
    before_exchange = plan.split("Exchange")[-1]
    assert "WindowGroupLimit" in before_exchange


def test_feature_table_runs_without_python_udfs(spark, data_root):
    df = posts._features(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_history_features_never_window_a_whole_channel(spark, data_root):
    plan = _plan(posts.post_history_features(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in plan
    # The per-post window is keyed by channel, day and hour.
    assert "hashpartitioning(channel_id" in plan


def test_person_stats_aggregate_partially_before_the_shuffle(spark, data_root):
    plan = _plan(catalog.person_credit_stats(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_count" in plan and "partial_max" in plan


def test_raw_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(posts.post_channel_features(spark, os.path.join(data_root, "sf0.001")))
    assert "text" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_person_stats_read_only_the_columns_they_need(spark, data_root):
    plan = _plan(catalog.person_credit_stats(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert "struct<tconst:string,ordering:string,nconst:string,category:string>" in schemas
    assert "struct<tconst:string,genres:string>" in schemas
