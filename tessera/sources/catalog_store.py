"""Bucketed, partitioned Parquet tables in the session catalog.

Bucketing both sides of a join on the same key into the same number of
buckets lets Spark join them without a shuffle; partitioning on a filter
column lets a scan skip whole directories. Bucket metadata lives in the
catalog, so bucketed tables are always read back with ``spark.table``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(database: str | None, table: str) -> str:
    return table if not database else f"`{database}`.`{table}`"


def ensure_database(spark: SparkSession, database: str | None) -> None:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def write_bucketed(
    df: DataFrame,
    table: str,
    key: str,
    buckets: int = 4,
    partition_by: str | Sequence[str] | None = None,
    database: str | None = None,
) -> str:
    """Replace ``table`` with ``df`` as Parquet hash-bucketed on ``key``.

    Rows are first hash-partitioned on the bucket key. Spark's bucket id is
    the same hash modulo the bucket count, so a write task holds rows of
    few buckets and writes few files; adaptive execution sizes the number of
    write tasks from the measured data, so a small table is written by a
    few tasks and a large one by many. Re-running replaces the table; it
    never appends.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    name = qualified(database, table)
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    clustered = df.repartition(F.col(key))
    writer = clustered.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.saveAsTable(name)
    return name


def publish(
    df: DataFrame,
    table: str,
    key: str,
    buckets: int = 4,
    partition_by: str | None = None,
    database: str | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Write a new version of ``table`` and show it under that name once it is complete.

    ``table`` is a view of the newest version. Until it is switched, and if the
    write fails, readers see the version before; those that already read one
    go on with it. Old versions stay until somebody drops them.

    Returns the published rows, with the columns of ``df``, and their statistics.
    """
    spark = df.sparkSession
    version = write_bucketed(df, f"{table}_{uuid.uuid4().hex[:12]}", key, buckets, partition_by, database)
    statistics = analyze_table(spark, version)
    # A folder's name can't tell an empty value from none, and partition columns are never NULL here.
    columns = (f"coalesce(`{c}`, '') AS `{c}`" if c == partition_by else f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, table)} AS SELECT {', '.join(columns)} FROM {version}")
    return spark.table(qualified(database, table)), statistics


def analyze_table(spark: SparkSession, name: str) -> dict[str, int]:
    """Record row count and size statistics for a table and return them."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    return table_statistics(spark, name)


def table_statistics(spark: SparkSession, name: str) -> dict[str, int]:
    """Row count and size in bytes as recorded in the catalog."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Statistics").collect()
    stats = {"num_rows": -1, "size_in_bytes": -1}
    if rows:
        text = rows[0]["data_type"]
        for part in text.split(","):
            part = part.strip()
            if part.endswith("rows"):
                stats["num_rows"] = int(part.split()[0])
            elif part.endswith("bytes"):
                stats["size_in_bytes"] = int(part.split()[0])
    return stats
