import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from tessera.session import durable


def _shuffle_files(spark) -> set[str]:
    local = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return {f for d in local.split(",") for f in glob.glob(f"{d}/**/blockmgr-*/*/shuffle_*.data", recursive=True)}


def test_durable_leaves_no_shuffle_files_and_no_setting(spark):
    def counts():
        return spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()

    before = _shuffle_files(spark)
    counts().collect()
    plain = _shuffle_files(spark)
    assert plain - before  # a plain query's files stay for later use

    settings = spark.sparkContext.getConf().getAll(), spark.sql("SET").collect()
    kept = durable(counts())
    assert settings == (spark.sparkContext.getConf().getAll(), spark.sql("SET").collect())
    for _ in range(100):  # they are removed in the background
        if not _shuffle_files(spark) - plain:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - plain
    assert {(r["k"], r["count"]) for r in kept.collect()} == {(k, 100) for k in range(10)}
