import os

import pytest
from pyspark.sql import functions as F

from tessera.jobs import catalog
from tessera.sources import exchange
from tessera.sources.tables import SCHEMAS, read_table

HARD = ["", None, " ", "\\N", "\\", "\\\\t", "a\tb", "a,b", '"q"', "'", "\r\n", "\n", "\x0b\x85 ", "é漢😀", "\\s\\t\\n", "N", "#x"]


def same(a, b):
    return a.schema == b.schema and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("sep", ["\t", ",", "|"])
def test_every_value_survives_text(spark, scratch, sep):
    rows = [(a, i if i % 3 else None, b) for i, a in enumerate(HARD) for b in HARD]
    df = spark.createDataFrame(rows + rows[:5], "first string, n long, last string")
    path = os.path.join(scratch, f"hard-{ord(sep)}")
    exchange.write_text_table(df, path, sep)
    assert same(exchange.read_text_table(spark, path, df.schema, sep), df)


def test_plain_dump_and_short_lines(spark, scratch):
    path = os.path.join(scratch, "plain.tsv")
    with open(path, "w") as f:
        f.write("tt1\t7.5\t10\ntt2\t\\N\n\n")
    rows = exchange.read_text_table(spark, path, SCHEMAS["title_ratings_raw"]).collect()
    assert [tuple(r) for r in rows] == [("tt1", "7.5", "10"), ("tt2", None, None), ("", None, None)]


def test_split_comes_from_the_name_of_the_list(spark, scratch):
    folder = os.path.join(scratch, "lists")
    df = spark.createDataFrame([("a,b.jpg", 1, "train"), (None, None, "val 2/é%20"), ("", 3, "train")], SCHEMAS["face_manifest"])
    exchange.write_image_lists(df, folder)
    with open(os.path.join(folder, "test.csv"), "w") as f:
        f.write("0001.jpg,7\n")
    more = spark.createDataFrame([("0001.jpg", 7, "test")], SCHEMAS["face_manifest"])
    assert same(exchange.read_image_lists(spark, folder), df.union(more))


def test_loaded_tables_equal_the_originals_and_feed_jobs(spark, sf_small, scratch):
    names = [*exchange.TEXT_TABLES, *exchange.ORC_TABLES, exchange.IMAGE_LIST]
    tables = {name: read_table(spark, sf_small, name) for name in names}
    source, loaded = os.path.join(scratch, "delivered"), os.path.join(scratch, "loaded")
    exchange.export_source_files(tables, source)
    report = exchange.import_source_files(spark, source, loaded).collect()
    for name, df in tables.items():
        assert same(read_table(spark, loaded, name), df), name
    texts = tables["posts_train"].agg(
        F.count("*"), F.count_if(F.isnull("text")), F.count_if(F.col("text") == ""), F.sum(F.length("text"))
    ).first()
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in report}
    assert found["posts_train", "text"] == tuple(texts)
    assert found["posts_train", "date"] == (texts[0], 0, 0, None)
    assert len(found) == len(report) == sum(len(df.columns) for df in tables.values())
    assert same(catalog.genre_title_counts(spark, loaded), catalog.genre_title_counts(spark, sf_small))
