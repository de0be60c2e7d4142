import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tessera.jobs import posts as jobs
from tessera.plans import posts, validation

NAMES = ["a", "b", "c"]


def made_rows(spark):
    """Features of very different sizes, one of them a near copy of another; some targets are 0."""
    rng = np.random.default_rng(9)
    x = rng.normal(size=(200, 3)) * [1, 1e6, 1] + [0, 5e7, 3]
    x[:, 2] = x[:, 0] + 1e-3 * x[:, 2]
    y = np.where(np.arange(200) % 50 == 0, 0.0, x @ [2, 1e-6, -1] + rng.normal(size=200))
    rows = [(i - 70, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, y double")


def test_each_fold_is_fitted_on_the_others(spark):
    rows = made_rows(spark)
    fold = F.pmod("id", F.lit(5))
    centre, sums = validation.fold_sums(rows, NAMES, "y", fold)
    assert set(sums) == set(range(5))
    assembled = VectorAssembler(inputCols=NAMES, outputCol="features").transform(rows)
    for number in sums:
        fitted = validation.fit_without(centre, sums, number, 1.0)
        usual = posts.fit_ridge(assembled.where(fold != number), 1.0, "y")
        assert fitted.coefficients == pytest.approx(usual.coefficients.toArray(), rel=1e-5)
        assert fitted.intercept == pytest.approx(usual.intercept, rel=1e-5)


def test_report_against_numpy(spark):
    predicted = validation.cross_validated(made_rows(spark), NAMES, "y")
    rows = np.array([tuple(r) for r in predicted.select("y", "mean", "ridge").collect()])
    report = {r["metric"]: r for r in validation.error_report(predicted, "y").collect()}
    used = rows[:, 0] != 0
    for column, name in ((1, "mean_error"), (2, "ridge_error")):
        e = rows[:, column] - rows[:, 0]
        share = e[used] / rows[used, 0]
        wanted = [abs(e).mean(), (e**2).mean(), (e**2).mean() ** 0.5, 100 * abs(share).mean(), 100 * (share**2).mean() ** 0.5]
        assert [report[m][name] for m in validation.METRICS] == pytest.approx(wanted)
    assert [report[m]["num_rows"] for m in validation.METRICS] == [200, 200, 200, 196, 196]


def test_rows_without_other_folds(spark):
    for rows in (made_rows(spark).where("id % 5 = 0"), made_rows(spark).limit(0)):
        report = validation.error_report(validation.cross_validated(rows, NAMES, "y"), "y").collect()
        assert [tuple(r)[1:] for r in report] == [(0, None, None)] * 5


def test_job(spark, sf_small):
    report = {r["metric"]: r for r in jobs.validate_views_model(spark, sf_small).collect()}
    assert list(report) == list(validation.METRICS)
    assert report["rmse"]["ridge_error"] < 1.5 * report["rmse"]["mean_error"]
