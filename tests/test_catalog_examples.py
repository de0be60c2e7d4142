"""A hand-worked catalogue: five titles, three people (names and ids made up for the test)."""

import pytest

from tessera.plans import catalog as plans
from tessera.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def cat(spark):
    def raw(name, rows):
        cols = SCHEMAS[name].fieldNames()
        full = [tuple(r.get(c) for c in cols) for r in rows]
        return spark.createDataFrame(full, SCHEMAS[name])

    basics = raw("title_basics_raw", [
        {"tconst": "t1", "primaryTitle": "Alpha", "genres": "Comedy,Drama", "titleType": "movie", "isAdult": "0"},
        {"tconst": "t2", "primaryTitle": "Beta", "genres": "Comedy", "titleType": "movie", "isAdult": "0"},
        {"tconst": "t3", "primaryTitle": "Gamma", "genres": "Comedy", "titleType": "movie", "isAdult": "0"},
        {"tconst": "t4", "primaryTitle": "Delta", "genres": None, "titleType": "movie", "isAdult": "0"},
        {"tconst": "t5", "primaryTitle": "Omega", "genres": "Comedy", "titleType": "movie", "isAdult": "0"},
    ])
    ratings = raw("title_ratings_raw", [
        {"tconst": "t1", "averageRating": "8.0", "numVotes": "100"},
        {"tconst": "t2", "averageRating": "3.0", "numVotes": "300"},
        {"tconst": "t4", "averageRating": "9.0", "numVotes": "50"},
        {"tconst": "t5", "averageRating": "10.0", "numVotes": "100"},
        {"tconst": "t5", "averageRating": "10.0", "numVotes": "100"},
    ])
    crew = raw("title_crew_raw", [
        {"tconst": "t1", "directors": "n1", "writers": "n1,n2"},
        {"tconst": "t2", "directors": "n1,n2", "writers": "n2"},
        {"tconst": "t3", "directors": "n1", "writers": None},
        {"tconst": "t4", "directors": None, "writers": None},
    ])
    people = raw("name_basics_raw", [
        {"nconst": "n1", "primaryName": "Ann"}, {"nconst": "n2", "primaryName": "Bob"}, {"nconst": "n3", "primaryName": "Cy"},
    ])
    akas = raw("title_akas_raw", [
        {"titleId": "t1", "ordering": "1", "title": "A1", "region": "RU", "isOriginalTitle": "0"},
        {"titleId": "t1", "ordering": "2", "title": "A2", "region": "RU", "isOriginalTitle": "0"},
        {"titleId": "t2", "ordering": "1", "title": "B1", "region": "US", "isOriginalTitle": "0"},
    ])
    credits = raw("title_principals_raw", [
        {"tconst": "t1", "ordering": "1", "nconst": "n1", "category": "director"},
        {"tconst": "t1", "ordering": "2", "nconst": "n3", "category": "actor"},
        {"tconst": "t2", "ordering": "1", "nconst": "n1", "category": "director"},
        {"tconst": "t2", "ordering": "2", "nconst": "n3", "category": "actor"},
        {"tconst": "t2", "ordering": " 3", "nconst": "n2", "category": "writer"},
        {"tconst": "t3", "ordering": "1", "nconst": "n3", "category": "self"},
    ])
    return plans.curate_catalog({
        "title_basics_raw": basics, "title_ratings_raw": ratings, "title_crew_raw": crew,
        "name_basics_raw": people, "title_akas_raw": akas, "title_principals_raw": credits,
    })


def test_curation_grain(cat):
    assert cat.title_basics.count() == 5
    assert cat.title_crew.count() == 4
    assert cat.title_ratings.count() == 4
    assert {r.ordering for r in cat.title_principals.collect()} == {1, 2, 3}


def test_genre_questions(cat):
    assert plans.genre_title_count(cat).first().num_films == 4
    stats = plans.rated_genre_stats(cat).first()
    assert (stats.num_films, stats.max_num_votes) == (2, 100)
    regional = sorted(tuple(r) for r in plans.self_written_regional_titles(cat).collect())
    assert regional == [("Comedy", "Ann", "Alpha", "A1"), ("Comedy", "Ann", "Alpha", "A2")]
    summary = plans.genre_summary(cat).first()
    assert summary.num_films == 4
    assert summary.avg_weighted_rating == pytest.approx(5.4)
    assert (summary.best_film_title, float(summary.best_film_rating)) == ("Omega", 10.0)


def test_person_grains(cat):
    rows = {r.nconst: (r.num_films, r.max_votes, r.avg_weighted_rating) for r in plans.person_credit_stats(cat).collect()}
    assert rows["n1"] == (3, 300, pytest.approx(5.0))
    assert rows["n3"] == (4, 300, pytest.approx(5.0))
    by_title = {r.nconst: (r.num_films, r.max_votes, r.avg_weighted_rating)
                for r in plans.person_credit_stats_by_title(cat).collect()}
    assert by_title["n1"] == (2, 300, pytest.approx(4.25))
    assert by_title["n3"] == (3, 300, pytest.approx(4.25))


def test_collaborations(cat):
    pair = plans.director_collaborations(cat, "n1").collect()
    assert len(pair) == 1
    assert (pair[0].director_name, pair[0].fav_name) == ("Ann", "Cy")
    assert (pair[0].num_films, pair[0].max_votes) == (5, 300)
    assert pair[0].avg_weighted_rating == pytest.approx(5.857143, abs=1e-6)
    by_title = plans.director_collaborations_by_title(cat, "n1").collect()
    assert [(r.fav_nconst, r.num_films, r.max_votes) for r in by_title] == [("n3", 2, 300)]
    assert by_title[0].avg_weighted_rating == pytest.approx(4.25)
    everyone = {(r.director_nconst, r.fav_nconst): r.num_films for r in plans.all_director_collaborations(cat).collect()}
    assert everyone == {("n1", "n3"): 2, ("n2", "n3"): 1}
