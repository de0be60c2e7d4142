"""Film catalogue: curation of raw dumps and the questions asked of it.

Raw dumps arrive as all-string tables. :func:`curate_catalog` turns them into
six typed tables (lazily, as DataFrames); :mod:`tessera.sources.catalog_store`
writes them as bucketed Parquet so that later joins on the title key need no
shuffle. Every question below is a function of a :class:`FilmCatalog`, so it
runs the same on freshly curated DataFrames or on the stored tables.

Grain of the curated tables (one row per ...):

* ``title_basics``: title and genre token (partitioned by genre)
* ``title_ratings``: distinct raw rating row, typed
* ``title_crew``: title, director token and writer token
* ``name_basics``: person
* ``title_akas``: regional title
* ``title_principals``: credit (partitioned by category)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import parse_decimal, parse_int, weighted_mean, weighted_mean_of_sums
from tessera.operators.relational import distinct_rows, explode_delimited, explode_pairs, top_k_per_group

RAW_TABLES = (
    "title_basics_raw",
    "title_ratings_raw",
    "title_crew_raw",
    "name_basics_raw",
    "title_akas_raw",
    "title_principals_raw",
)
CURATED_TABLES = (
    "title_basics",
    "title_ratings",
    "title_crew",
    "name_basics",
    "title_akas",
    "title_principals",
)

# Raw columns that the questions below read, with the key that tells repeated rows from others.
# Repeated rows collapse on these only, so a question neither reads nor shuffles the wide rest.
QUESTION_COLUMNS = {
    "title_basics_raw": ("tconst", "primaryTitle", "genres"),
    "name_basics_raw": ("nconst", "primaryName"),
    "title_akas_raw": ("titleId", "ordering", "title", "region"),
    "title_principals_raw": ("tconst", "ordering", "nconst", "category"),
}

# Credit categories that count towards a person's record.
PERSON_CATEGORIES = ("director", "actress", "actor", "self")
# Credit categories of performers paired with a director.
PERFORMER_CATEGORIES = ("actress", "actor", "self")


@dataclass(frozen=True)
class FilmCatalog:
    """The six curated catalogue tables."""

    title_basics: DataFrame
    title_ratings: DataFrame
    title_crew: DataFrame
    name_basics: DataFrame
    title_akas: DataFrame
    title_principals: DataFrame
    # All title keys of the raw title dump, including titles whose genre list
    # is NULL (they have no title_basics row); used by the dangling-reference checks.
    title_keys: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


# ---------------------------------------------------------------------------
# Curation
# ---------------------------------------------------------------------------


def curate_title_basics(raw: DataFrame) -> DataFrame:
    """One row per title and token of its comma-separated genre list.

    Titles, crews and people have one raw row per key, so no shuffle looks for repeats.
    """
    return explode_delimited(raw.select("tconst", "primaryTitle", "genres"), "genres", "genre")


def curate_title_ratings(raw: DataFrame) -> DataFrame:
    """Ratings typed as ``decimal(3,1)`` and votes as int; bad text becomes NULL."""
    return distinct_rows(raw).select(
        "tconst",
        parse_decimal("averageRating", 3, 1).alias("averageRating"),
        parse_int("numVotes").alias("numVotes"),
    )


def curate_title_crew(raw: DataFrame) -> DataFrame:
    """One row per title, director token and writer token."""
    return explode_pairs(raw.select("tconst", "directors", "writers"), "directors", "writers", "director", "writer")


def curate_name_basics(raw: DataFrame) -> DataFrame:
    """People, copied unchanged."""
    return raw


def curate_title_akas(raw: DataFrame) -> DataFrame:
    """Regional titles, copied unchanged."""
    return distinct_rows(raw)


def curate_title_principals(raw: DataFrame) -> DataFrame:
    """Credits with ``ordering`` typed as int; ``job`` and ``characters`` may be left out of ``raw``."""
    optional = [c for c in ("job", "characters") if c in raw.columns]
    return distinct_rows(raw).select("tconst", parse_int("ordering").alias("ordering"), "nconst", "category", *optional)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many copies of rows were added, were removed and are there now, per part of the key space.

    Rows are equal if all their columns are, NULL being equal to NULL. They are
    told apart by a cryptographic hash, so that wide rows never travel.
    """
    names = before.columns
    row = F.sha2(F.to_json(F.struct(*names), {"ignoreNullFields": "false"}), 256).alias("row")
    sides = before.select(row, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(row, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    copies = sides.groupBy("row").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    gained = F.col("new") - F.col("old")
    return copies.groupBy(F.substring("row", 1, 2).alias("part")).agg(
        F.sum(F.greatest(gained, F.lit(0))).alias("num_added"),
        F.sum(F.greatest(-gained, F.lit(0))).alias("num_removed"),
        F.sum("new").alias("num_rows"),
    )


def curate_catalog(raw: dict[str, DataFrame]) -> FilmCatalog:
    """Lazily curate the six raw dumps (keyed by raw table name)."""
    return FilmCatalog(
        title_basics=curate_title_basics(raw["title_basics_raw"]),
        title_ratings=curate_title_ratings(raw["title_ratings_raw"]),
        title_crew=curate_title_crew(raw["title_crew_raw"]),
        name_basics=curate_name_basics(raw["name_basics_raw"]),
        title_akas=curate_title_akas(raw["title_akas_raw"]),
        title_principals=curate_title_principals(raw["title_principals_raw"]),
        title_keys=raw["title_basics_raw"].select("tconst"),
    )


def rating_cast_rejects(raw_ratings: DataFrame) -> DataFrame:
    """Raw rating rows whose rating or vote text does not convert.

    A NULL raw value is never a reject; ``reason`` is ``rating``, ``votes``
    or ``both``.
    """
    rows = distinct_rows(raw_ratings)
    bad_rating = F.col("averageRating").isNotNull() & parse_decimal("averageRating").isNull()
    bad_votes = F.col("numVotes").isNotNull() & parse_int("numVotes").isNull()
    return rows.select(
        "tconst",
        "averageRating",
        "numVotes",
        F.when(bad_rating & bad_votes, "both")
        .when(bad_rating, "rating")
        .when(bad_votes, "votes")
        .alias("reason"),
    ).where(F.col("reason").isNotNull())


def dangling_references(cat: FilmCatalog) -> DataFrame:
    """Count curated rows that point at titles or people missing from the dumps.

    One row per checked reference (seven), zero counts included. All
    references are stacked into one table and checked with two anti joins
    (against title keys and against people), then counted in one
    aggregation, so each key set is shuffled once however many columns
    refer to it.
    """
    titles = cat.title_keys if cat.title_keys is not None else cat.title_basics.select("tconst")
    titles = titles.select(F.col("tconst").alias("_key")).distinct()
    people = cat.name_basics.select(F.col("nconst").alias("_key")).distinct()
    checks = [
        ("title_ratings", "tconst", "title"),
        ("title_crew", "tconst", "title"),
        ("title_akas", "titleId", "title"),
        ("title_principals", "tconst", "title"),
        ("title_crew", "director", "person"),
        ("title_crew", "writer", "person"),
        ("title_principals", "nconst", "person"),
    ]

    def refs(target: str) -> DataFrame:
        parts = [
            cat.table(relation).select(
                F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), F.col(column).alias("_key")
            )
            for relation, column, kind in checks
            if kind == target
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.where(F.col("_key").isNotNull())

    missing = refs("title").join(titles, "_key", "left_anti").unionByName(
        refs("person").join(people, "_key", "left_anti")
    )
    counts = missing.groupBy("relation", "column_name").agg(
        F.count(F.lit(1)).alias("num_rows"), F.countDistinct("_key").alias("num_keys")
    )
    # The seven checks as a small fixed table, so references with nothing missing report zeros.
    listed = cat.title_basics.sparkSession.createDataFrame(
        [(r, c) for r, c, _ in checks], "relation string, column_name string"
    )
    return listed.join(counts, ["relation", "column_name"], "left").select(
        "relation",
        "column_name",
        F.coalesce("num_rows", F.lit(0)).cast("long").alias("num_rows"),
        F.coalesce("num_keys", F.lit(0)).cast("long").alias("num_keys"),
    )


# ---------------------------------------------------------------------------
# Genre questions
# ---------------------------------------------------------------------------


def _best_order() -> list[Column]:
    """Best rating first, then most votes, then smallest title key; NULLs last."""
    return [
        F.col("averageRating").desc_nulls_last(),
        F.col("numVotes").desc_nulls_last(),
        F.col("tconst").asc_nulls_last(),
    ]


def genre_title_count(cat: FilmCatalog, genre: str = "Comedy") -> DataFrame:
    """Number of title rows whose genre equals ``genre`` exactly; no row if none."""
    return (
        cat.title_basics.where(F.col("genre") == genre)
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("num_films"))
    )


def genre_title_counts(cat: FilmCatalog) -> DataFrame:
    """Number of title rows for every exact genre value."""
    return cat.title_basics.groupBy("genre").agg(F.count(F.lit(1)).alias("num_films"))


def _rated_stats(basics: DataFrame, ratings: DataFrame, min_rating: float) -> DataFrame:
    joined = basics.join(ratings, "tconst").where(F.col("averageRating") >= F.lit(min_rating))
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("num_films"),
        F.max("numVotes").alias("max_num_votes"),
    )


def rated_genre_stats(cat: FilmCatalog, genre: str = "Comedy", min_rating: float = 4) -> DataFrame:
    """Rated title rows of one genre at or above ``min_rating`` and their top vote count."""
    basics = cat.title_basics.where(F.col("genre") == genre)
    return _rated_stats(basics, cat.title_ratings, min_rating)


def rated_genre_stats_by_genre(cat: FilmCatalog, min_rating: float = 4) -> DataFrame:
    """:func:`rated_genre_stats` for every genre in one aggregation."""
    return _rated_stats(cat.title_basics, cat.title_ratings, min_rating)


def self_written_regional_titles(
    cat: FilmCatalog, genre: str = "Comedy", region: str = "RU"
) -> DataFrame:
    """Titles of a genre whose director also wrote them, with each regional title.

    One row per combination, no de-duplication. Filters sit next to their
    scans so Spark prunes the genre partition and pushes the region filter
    into the regional-title scan.
    """
    basics = cat.title_basics.where(F.col("genre") == genre).select("tconst", "genre", "primaryTitle")
    crew = cat.title_crew.where(F.col("director") == F.col("writer")).select("tconst", "director")
    names = cat.name_basics.select(F.col("nconst").alias("director"), "primaryName")
    akas = cat.title_akas.where(F.col("region") == region).select(
        F.col("titleId").alias("tconst"), "title"
    )
    return (
        basics.join(crew, "tconst")
        .join(names, "director")
        .join(akas, "tconst")
        .select("genre", "primaryName", "primaryTitle", "title")
    )


def _rated_pairs(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    return basics.join(ratings, "tconst").select(
        "genre", "tconst", "primaryTitle", "averageRating", "numVotes"
    )


def genre_best_title(cat: FilmCatalog, genre: str = "Comedy") -> DataFrame:
    """The single best rated title of one genre (ORDER BY ... LIMIT 1).

    Spark plans a top-1 without a full sort (``TakeOrderedAndProject``).
    """
    basics = cat.title_basics.where(F.col("genre") == genre)
    return _rated_pairs(basics, cat.title_ratings).orderBy(*_best_order()).limit(1)


def top_rated_titles_per_genre(cat: FilmCatalog, k: int = 10) -> DataFrame:
    """The ``k`` best rated titles of every genre with a 1-based rank."""
    pairs = _rated_pairs(cat.title_basics, cat.title_ratings)
    return top_k_per_group(pairs, ["genre"], _best_order(), k).select(
        "genre", F.col("rank").cast("int").alias("rank"), "tconst", "primaryTitle",
        "averageRating", "numVotes",
    )


def _genre_totals(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    joined = basics.join(ratings, "tconst", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("num_films"),
        weighted_mean("averageRating", "numVotes").alias("avg_weighted_rating"),
    )


def genre_summary(cat: FilmCatalog, genre: str = "Comedy") -> DataFrame:
    """All title rows of a genre, rated or not, their weighted rating and best title.

    No row when the genre has no rated title. The best title is a one-row
    result, so it is broadcast to the aggregate.
    """
    basics = cat.title_basics.where(F.col("genre") == genre)
    best = genre_best_title(cat, genre).select(
        "genre",
        F.col("primaryTitle").alias("best_film_title"),
        F.col("averageRating").alias("best_film_rating"),
    )
    return _genre_totals(basics, cat.title_ratings).join(F.broadcast(best), "genre").select(
        "genre", "num_films", "avg_weighted_rating", "best_film_title", "best_film_rating"
    )


def all_genre_summaries(cat: FilmCatalog) -> DataFrame:
    """:func:`genre_summary` for every genre at once."""
    best = top_rated_titles_per_genre(cat, 1).select(
        "genre",
        F.col("primaryTitle").alias("best_film_title"),
        F.col("averageRating").alias("best_film_rating"),
    )
    return _genre_totals(cat.title_basics, cat.title_ratings).join(best, "genre").select(
        "genre", "num_films", "avg_weighted_rating", "best_film_title", "best_film_rating"
    )


def genre_rating_distribution(cat: FilmCatalog) -> DataFrame:
    """Per genre and whole-number rating band, the title rows in it.

    Each title row of a genre is joined to its rating rows (left join); the
    band is ``floor(averageRating)`` (10.0 is band 10), and rows without a
    usable rating fall in a NULL band, so the bands of a genre add up to its
    joined row count.
    """
    joined = cat.title_basics.join(cat.title_ratings.select("tconst", "averageRating"), "tconst", "left")
    return joined.groupBy("genre", F.floor("averageRating").cast("int").alias("rating_band")).agg(
        F.count(F.lit(1)).alias("num_films")
    )


# ---------------------------------------------------------------------------
# People and collaborations
# ---------------------------------------------------------------------------


def _credits(cat: FilmCatalog, categories: Sequence[str]) -> DataFrame:
    return cat.title_principals.where(F.col("category").isin(*categories)).select("tconst", "nconst")


def person_credit_stats(cat: FilmCatalog) -> DataFrame:
    """Per person, over director and performer credits, counted per joined row.

    A credit repeats once per genre of its title and per rating row of it.
    Grouping by person uses a partial aggregate, so a person with a huge
    number of credits is pre-reduced inside every task.
    """
    joined = (
        cat.title_basics.select("tconst")
        .join(_credits(cat, PERSON_CATEGORIES), "tconst")
        .join(cat.title_ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
    )
    return joined.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("num_films"),
        F.max("numVotes").alias("max_votes"),
        weighted_mean("averageRating", "numVotes").alias("avg_weighted_rating"),
    )


def title_rating_sums(cat: FilmCatalog) -> DataFrame:
    """Per title: ``sum(rating * votes)``, ``sum(votes)`` and ``max(votes)`` over its rating rows."""
    return cat.title_ratings.groupBy("tconst").agg(
        F.sum(F.col("averageRating") * F.col("numVotes")).alias("rated_votes"),
        F.sum("numVotes").alias("votes"),
        F.max("numVotes").alias("max_votes"),
    )


def _titles(cat: FilmCatalog) -> DataFrame:
    """Title keys that have at least one title_basics row."""
    return cat.title_basics.select("tconst").distinct()


def _stats_by_title(pairs: DataFrame, keys: Sequence[str], sums: DataFrame) -> DataFrame:
    """Aggregate distinct (keys..., tconst) pairs with per-title rating sums."""
    return pairs.join(sums, "tconst", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_films"),
        F.max("max_votes").alias("max_votes"),
        weighted_mean_of_sums("rated_votes", "votes").alias("avg_weighted_rating"),
    )


def person_credit_stats_by_title(cat: FilmCatalog) -> DataFrame:
    """Per person, each qualifying credited title counted once."""
    pairs = _credits(cat, PERSON_CATEGORIES).join(_titles(cat), "tconst", "left_semi").distinct()
    return _stats_by_title(pairs, ["nconst"], title_rating_sums(cat))


def director_collaborations(cat: FilmCatalog, director: str = "nm3000007") -> DataFrame:
    """Performers in one director's titles, at joined-row grain.

    Groups by both people's names and overall stats; crew rows repeat per
    writer and multiply the pair's counts. The crew table is filtered to the
    director before any join, so only that director's titles are shuffled.
    """
    stats = person_credit_stats(cat)
    dir_stats = stats.select(
        F.col("nconst").alias("director"),
        F.col("num_films").alias("director_num_films"),
        F.col("avg_weighted_rating").alias("director_avg_rating"),
        F.col("max_votes").alias("director_max_votes"),
    )
    fav_stats = stats.select(
        F.col("nconst").alias("performer"),
        F.col("num_films").alias("fav_num_films"),
        F.col("avg_weighted_rating").alias("fav_avg_rating"),
        F.col("max_votes").alias("fav_max_votes"),
    )
    dir_names = cat.name_basics.select(F.col("nconst").alias("director"), F.col("primaryName").alias("director_name"))
    fav_names = cat.name_basics.select(F.col("nconst").alias("performer"), F.col("primaryName").alias("fav_name"))
    crew = cat.title_crew.where(F.col("director") == director).select("tconst", "director")
    performers = _credits(cat, PERFORMER_CATEGORIES).select("tconst", F.col("nconst").alias("performer"))
    joined = (
        cat.title_basics.select("tconst")
        .join(crew, "tconst")
        .join(cat.title_ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
        .join(dir_names, "director")
        .join(performers, "tconst")
        .join(fav_names, "performer")
        .join(dir_stats, "director")
        .join(fav_stats, "performer")
    )
    keys = [
        "director_name", "director_num_films", "director_avg_rating", "director_max_votes",
        "fav_name", "fav_num_films", "fav_avg_rating", "fav_max_votes",
    ]
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_films"),
        F.max("numVotes").alias("max_votes"),
        weighted_mean("averageRating", "numVotes").alias("avg_weighted_rating"),
    )


def _shared_titles(cat: FilmCatalog, director: str | None) -> DataFrame:
    """Distinct (director_nconst, fav_nconst, tconst) of titles shared by both."""
    crew = cat.title_crew.where(F.col("director").isNotNull())
    if director is not None:
        crew = crew.where(F.col("director") == director)
    crew = crew.select("tconst", F.col("director").alias("director_nconst")).distinct()
    performers = _credits(cat, PERFORMER_CATEGORIES).select("tconst", F.col("nconst").alias("fav_nconst")).distinct()
    return (
        crew.join(performers, "tconst")
        .join(_titles(cat), "tconst", "left_semi")
        .select("director_nconst", "fav_nconst", "tconst")
    )


def all_director_collaborations(cat: FilmCatalog) -> DataFrame:
    """Shared-title stats for every director and performer pair."""
    pairs = _shared_titles(cat, None)
    return _stats_by_title(pairs, ["director_nconst", "fav_nconst"], title_rating_sums(cat))


def director_collaborations_by_title(cat: FilmCatalog, director: str = "nm3000007") -> DataFrame:
    """Performers sharing titles with one director, each shared title counted once."""
    pairs = _stats_by_title(_shared_titles(cat, director), ["director_nconst", "fav_nconst"], title_rating_sums(cat))
    stats = person_credit_stats_by_title(cat)
    names = cat.name_basics.select("nconst", "primaryName")
    d_stats = stats.select(
        F.col("nconst").alias("director_nconst"),
        F.col("num_films").alias("director_num_films"),
        F.col("avg_weighted_rating").alias("director_avg_rating"),
        F.col("max_votes").alias("director_max_votes"),
    )
    f_stats = stats.select(
        F.col("nconst").alias("fav_nconst"),
        F.col("num_films").alias("fav_num_films"),
        F.col("avg_weighted_rating").alias("fav_avg_rating"),
        F.col("max_votes").alias("fav_max_votes"),
    )
    d_names = names.select(F.col("nconst").alias("director_nconst"), F.col("primaryName").alias("director_name"))
    f_names = names.select(F.col("nconst").alias("fav_nconst"), F.col("primaryName").alias("fav_name"))
    return (
        pairs.join(d_names, "director_nconst", "left")
        .join(f_names, "fav_nconst", "left")
        .join(d_stats, "director_nconst", "left")
        .join(f_stats, "fav_nconst", "left")
        .select(
            "director_nconst", "director_name", "director_num_films", "director_avg_rating",
            "director_max_votes", "fav_nconst", "fav_name", "fav_num_films", "fav_avg_rating",
            "fav_max_votes", "num_films", "max_votes", "avg_weighted_rating",
        )
    )
