from tessera.jobs import posts as jobs
from tessera.operators.language import LanguageModel, detect_language
from tessera.plans import posts as plans


def test_held_out_prose(spark, sf_mid, monkeypatch):
    rows = jobs.validate_language_detector(spark, sf_mid).collect()
    assert {r["lang"] for r in rows} == {"ru", "en", "uk"}
    assert sum(r["num_correct"] for r in rows) >= 0.9 * sum(r["num_texts"] for r in rows)

    def learn(samples):
        raise AssertionError("learned twice")

    monkeypatch.setattr(plans, "learn_languages", learn)
    assert jobs.post_language_detection(spark, sf_mid).where("post_lang not in ('ru', 'en', 'uk', 'nan')").count() == 0


def test_saved_detector_gives_the_same_answers(spark, scratch):
    # Made-up prose in two languages.
    samples = spark.createDataFrame([("the cat and the dog", "en"), ("кот и собака", "ru"), ("this is that", "en")], "text string, lang string")
    model = plans.learn_languages(samples)
    model.save(f"{scratch}/detector")
    texts = spark.createDataFrame([("THE DOG",), ("собака",), (None,), ("",)], "text string")
    found = [r["post_lang"] for r in detect_language(texts, LanguageModel.load(f"{scratch}/detector")).collect()]
    assert sorted(found) == ["en", "nan", "nan", "ru"]


def test_no_job_runs_before_languages_are_asked_for(spark):
    # Made-up prose in two languages.
    samples = spark.createDataFrame([("the cat and the dog", "en"), ("кот и собака", "ru")], "text string, lang string")
    model = plans.learn_languages(samples)
    group = "detection-planned"
    spark.sparkContext.setJobGroup(group, group)
    detect_language(samples.select("text").distinct(), model)
    jobs_run = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not list(jobs_run)
