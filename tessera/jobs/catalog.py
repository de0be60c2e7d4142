"""Film catalogue jobs bound to a folder of raw Parquet dumps.

Each job is ``(spark, data_dir, **parameters) -> DataFrame``. By default the
six raw dumps under ``data_dir`` are curated on the fly; pass ``database`` to
answer from the bucketed tables that :func:`build_film_catalog` wrote, which
is how a team would run the questions repeatedly at scale (curation once,
shuffle-free bucket joins afterwards).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import catalog as plans
from tessera.plans import collaboration, recommend
from tessera.session import durable
from tessera.sources.catalog_store import publish, qualified
from tessera.sources.tables import read_table

# Join key, bucket count and partition column of each curated table.
LAYOUT = {
    "title_basics": ("tconst", 4, "genre"),
    "title_ratings": ("tconst", 4, None),
    "title_crew": ("tconst", 4, None),
    "name_basics": ("nconst", 4, None),
    "title_akas": ("titleId", 4, None),
    "title_principals": ("tconst", 4, "category"),
}


def raw_catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in plans.RAW_TABLES}


def load_catalog(spark: SparkSession, data_dir: str, database: str | None = None) -> plans.FilmCatalog:
    """The catalogue to answer questions from: stored bucketed tables if ``database`` is given.

    Otherwise it is curated lazily, with the columns that questions read.
    """
    if database is None:
        raw = raw_catalog(spark, data_dir)
        return plans.curate_catalog({n: df.select(*plans.QUESTION_COLUMNS.get(n, df.columns)) for n, df in raw.items()})
    tables = {t: spark.table(qualified(database, t)) for t in plans.CURATED_TABLES}
    keys = read_table(spark, data_dir, "title_basics_raw").select("tconst")
    return plans.FilmCatalog(**tables, title_keys=keys)


def build_film_catalog(spark: SparkSession, data_dir: str, database: str = "film_catalog") -> DataFrame:
    """Curate the six raw dumps into bucketed Parquet tables and report row counts.

    Every table is hash-bucketed 4 ways on its join key; title_basics is
    partitioned by genre and title_principals by category. Statistics are
    recorded with ``ANALYZE TABLE`` so the optimizer can size joins, and the
    reported counts are those statistics. Re-running replaces the tables, each
    one when its new version is complete.
    """
    return store_catalog(spark, raw_catalog(spark, data_dir), database)


def store_catalog(spark: SparkSession, raw: dict[str, DataFrame], database: str) -> DataFrame:
    """Curate raw dumps, given by table name, into the tables of ``database`` and report row counts."""
    cat = plans.curate_catalog(raw)
    rows = [(table, publish(cat.table(table), table, *LAYOUT[table], database)[1]["num_rows"]) for table in plans.CURATED_TABLES]
    schema = T.StructType(
        [T.StructField("table_name", T.StringType(), False), T.StructField("num_rows", T.LongType(), False)]
    )
    return spark.createDataFrame(rows, schema)


def update_catalog(spark: SparkSession, raw: dict[str, DataFrame], database: str = "film_catalog") -> DataFrame:
    """Bring the stored catalogue up to newer raw dumps and report what that added and removed.

    Rows are compared whole, and copies are counted. Only a table with changes
    gets a new version, so readers and caches of the others aren't disturbed.
    """
    newer = plans.curate_catalog(raw)
    reports = []
    for table in plans.CURATED_TABLES:
        # The stored rows stay those of the old version when the name moves on to the new one.
        before, after = spark.table(qualified(database, table)), newer.table(table)
        changes = durable(plans.row_changes(before, after))
        report = changes.agg(
            F.lit(table).alias("table_name"),
            *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("num_added", "num_removed", "num_rows")),
        )
        if not changes.where("num_added + num_removed > 0").isEmpty():
            publish(after, table, *LAYOUT[table], database)
        reports.append(report)
    return reduce(DataFrame.unionByName, reports)


def _published(spark: SparkSession, data_dir: str, table: str, database: str) -> DataFrame:
    """Curate one raw dump, store it in its layout, and return the stored rows."""
    curated = getattr(plans, f"curate_{table}")(read_table(spark, data_dir, f"{table}_raw"))
    return publish(curated, table, *LAYOUT[table], database)[0]


def curate_title_basics(spark: SparkSession, data_dir: str, database: str = "film_catalog") -> DataFrame:
    """Titles by genre, stored as table ``title_basics``."""
    return _published(spark, data_dir, "title_basics", database)


def curate_title_ratings(spark: SparkSession, data_dir: str, database: str = "film_catalog") -> DataFrame:
    """Typed ratings, stored as table ``title_ratings``."""
    return _published(spark, data_dir, "title_ratings", database)


def curate_title_crew(spark: SparkSession, data_dir: str, database: str = "film_catalog") -> DataFrame:
    """Pairs of directors and writers per title, stored as table ``title_crew``."""
    return _published(spark, data_dir, "title_crew", database)


def curate_name_basics(spark: SparkSession, data_dir: str, database: str = "film_catalog") -> DataFrame:
    """People, stored as table ``name_basics``."""
    return _published(spark, data_dir, "name_basics", database)


def curate_title_akas(spark: SparkSession, data_dir: str, database: str = "film_catalog") -> DataFrame:
    """Regional titles, stored as table ``title_akas``."""
    return _published(spark, data_dir, "title_akas", database)


def curate_title_principals(spark: SparkSession, data_dir: str, database: str = "film_catalog") -> DataFrame:
    """Credits, stored as table ``title_principals``."""
    return _published(spark, data_dir, "title_principals", database)


def rating_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.rating_cast_rejects(read_table(spark, data_dir, "title_ratings_raw"))


def catalog_dangling_references(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    return plans.dangling_references(load_catalog(spark, data_dir, database))


def genre_title_count(spark: SparkSession, data_dir: str, genre: str = "Comedy", database: str | None = None) -> DataFrame:
    return plans.genre_title_count(load_catalog(spark, data_dir, database), genre)


def genre_title_counts(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    return plans.genre_title_counts(load_catalog(spark, data_dir, database))


def rated_genre_stats(
    spark: SparkSession, data_dir: str, genre: str = "Comedy", min_rating: float = 4, database: str | None = None
) -> DataFrame:
    return plans.rated_genre_stats(load_catalog(spark, data_dir, database), genre, min_rating)


def rated_genre_stats_by_genre(
    spark: SparkSession, data_dir: str, min_rating: float = 4, database: str | None = None
) -> DataFrame:
    return plans.rated_genre_stats_by_genre(load_catalog(spark, data_dir, database), min_rating)


def self_written_regional_titles(
    spark: SparkSession, data_dir: str, genre: str = "Comedy", region: str = "RU", database: str | None = None
) -> DataFrame:
    return plans.self_written_regional_titles(load_catalog(spark, data_dir, database), genre, region)


def genre_best_title(spark: SparkSession, data_dir: str, genre: str = "Comedy", database: str | None = None) -> DataFrame:
    return plans.genre_best_title(load_catalog(spark, data_dir, database), genre)


def top_rated_titles_per_genre(spark: SparkSession, data_dir: str, k: int = 10, database: str | None = None) -> DataFrame:
    return plans.top_rated_titles_per_genre(load_catalog(spark, data_dir, database), k)


def genre_summary(spark: SparkSession, data_dir: str, genre: str = "Comedy", database: str | None = None) -> DataFrame:
    return plans.genre_summary(load_catalog(spark, data_dir, database), genre)


def all_genre_summaries(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    return plans.all_genre_summaries(load_catalog(spark, data_dir, database))


def person_credit_stats(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    return plans.person_credit_stats(load_catalog(spark, data_dir, database))


def person_credit_stats_by_title(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    return plans.person_credit_stats_by_title(load_catalog(spark, data_dir, database))


def director_collaborations(
    spark: SparkSession, data_dir: str, director: str = "nm3000007", database: str | None = None
) -> DataFrame:
    return plans.director_collaborations(load_catalog(spark, data_dir, database), director)


def director_collaborations_by_title(
    spark: SparkSession, data_dir: str, director: str = "nm3000007", database: str | None = None
) -> DataFrame:
    return plans.director_collaborations_by_title(load_catalog(spark, data_dir, database), director)


def all_director_collaborations(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    return plans.all_director_collaborations(load_catalog(spark, data_dir, database))


def genre_rating_distribution(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    return plans.genre_rating_distribution(load_catalog(spark, data_dir, database))


def collaboration_distance(spark: SparkSession, data_dir: str, person: str = "nm3000007") -> DataFrame:
    """Steps of working together between one person and everybody who can be reached."""
    return collaboration.collaboration_distance(read_table(spark, data_dir, "title_principals_raw"), person)


def recommend_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every title, the titles most like it by the people who worked on them."""
    return recommend.similar_titles(read_table(spark, data_dir, "title_principals_raw"), k)
