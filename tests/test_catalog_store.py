"""Bucketed catalogue tables: row counts, layout and shuffle-free joins."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.jobs import catalog as jobs
from tessera.plans import catalog as plans
from tessera.sources.catalog_store import publish


def test_build_film_catalog_counts_and_replaces(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = {r.table_name: r.num_rows for r in jobs.build_film_catalog(spark, data_dir, database="cat_test").collect()}
    again = {r.table_name: r.num_rows for r in jobs.build_film_catalog(spark, data_dir, database="cat_test").collect()}
    assert first == again
    lazy = plans.curate_catalog(jobs.raw_catalog(spark, data_dir))
    for table in plans.CURATED_TABLES:
        assert first[table] == lazy.table(table).count()
        assert spark.table(f"cat_test.{table}").count() == first[table]
    versions = [r.tableName for r in spark.sql("SHOW TABLES IN cat_test LIKE 'title_basics_*'").collect()]
    assert len(versions) == 2
    for version in versions:
        meta = spark.sql(f"DESCRIBE TABLE EXTENDED cat_test.{version}").where(F.col("col_name") == "Num Buckets").collect()
        assert meta[0]["data_type"] == "4"


def test_curated_tables_are_stored_whole(spark, sf_small):
    for table in plans.CURATED_TABLES:
        returned = getattr(jobs, f"curate_{table}")(spark, sf_small, database="cat_one")
        curated = getattr(plans, f"curate_{table}")(jobs.raw_catalog(spark, sf_small)[f"{table}_raw"])
        assert returned.columns == curated.columns
        assert returned.exceptAll(curated).count() == curated.exceptAll(spark.table(f"cat_one.{table}")).count() == 0


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark):
    rows = spark.createDataFrame([(1, ""), (2, "b")], "id long, kind string")
    first, _ = publish(rows, "versioned", "id", partition_by="kind", database="cat_versions")
    broken = rows.withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception, match="made up for the test"):
        publish(broken, "versioned", "id", partition_by="kind", database="cat_versions")
    assert sorted(map(tuple, spark.table("cat_versions.versioned").collect())) == [(1, ""), (2, "b")]
    publish(rows.where("id = 1"), "versioned", "id", partition_by="kind", database="cat_versions")
    assert spark.table("cat_versions.versioned").count() == 1
    assert first.count() == 2


def test_counting_titles_shuffles_only_counts(spark, sf_small):
    plan = jobs.genre_title_count(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "partial_count(1)" in plan


def test_stored_tables_answer_like_raw(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    jobs.build_film_catalog(spark, data_dir, database="cat_same")
    stored, curated = (jobs.load_catalog(spark, data_dir, database=d).title_basics for d in ("cat_same", None))
    columns = sorted(curated.columns)
    assert curated.where("genre = ''").count() > 0
    assert stored.select(columns).exceptAll(curated.select(columns)).count() == 0
    for name in ["genre_summary", "all_genre_summaries", "person_credit_stats", "all_director_collaborations", "catalog_dangling_references"]:
        stored = sorted(map(tuple, getattr(jobs, name)(spark, data_dir, database="cat_same").collect()), key=str)
        raw = sorted(map(tuple, getattr(jobs, name)(spark, data_dir).collect()), key=str)
        assert stored == raw, name


def test_bucket_join_needs_no_shuffle_and_prunes_partitions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    jobs.build_film_catalog(spark, data_dir, database="cat_plan")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cat = jobs.load_catalog(spark, data_dir, database="cat_plan")
        joined = cat.title_basics.where(F.col("genre") == "Comedy").join(cat.title_ratings, "tconst")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan
        assert "PartitionFilters: [(coalesce(genre" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_update_reaches_the_newer_dump_and_then_changes_nothing(spark, sf_small):
    newer = jobs.raw_catalog(spark, sf_small)
    older = {**newer, "title_crew_raw": newer["title_crew_raw"].withColumn("writers", F.lit(None).cast("string"))}
    older["title_ratings_raw"] = newer["title_ratings_raw"].limit(5).unionByName(newer["title_ratings_raw"])
    jobs.store_catalog(spark, older, "cat_update")
    ratings = spark.table("cat_update.title_ratings").count()
    first = {r.table_name: r for r in jobs.update_catalog(spark, newer, "cat_update").collect()}
    again = {r.table_name: r for r in jobs.update_catalog(spark, newer, "cat_update").collect()}
    curated = plans.curate_catalog(newer)
    for table in plans.CURATED_TABLES:
        stored, want = spark.table(f"cat_update.{table}"), curated.table(table)
        assert stored.exceptAll(want).count() == want.exceptAll(stored).count() == 0
        assert tuple(again[table])[1:] == (0, 0, want.count())
        # Each table is stored once, and once more if the newer dump changed it.
        versions = spark.sql(f"SHOW TABLES IN cat_update LIKE '{table}_*'").count()
        assert versions == 1 + (first[table].num_added + first[table].num_removed > 0)
    assert first["title_crew"].num_added > 0
    assert first["title_ratings"].num_rows == ratings + first["title_ratings"].num_added - first["title_ratings"].num_removed
