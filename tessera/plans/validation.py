"""How well the view regression predicts posts that it has not learned from.

A ridge fit needs only sums of products. One pass collects them for each fold;
those of all other folds are the total less the fold's own, so five models
cost one read of the data instead of five.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRICS = ("mean_absolute_error", "mean_squared_error", "rmse", "mape", "rmspe")


@dataclass(frozen=True)
class FoldModel:
    """A regression and the mean target, both learned without one fold."""

    coefficients: np.ndarray
    intercept: float
    mean: float


def fold_sums(rows: DataFrame, features: list[str], label: str, fold: Column) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """A centre for all columns, and per fold the sums of products of (1, features, label) around it.

    Products of centred columns keep their digits where raw ones, such as those of counts in the
    millions, would lose them in the subtraction.
    """
    columns = [*features, label]
    centre = np.array(rows.agg(*(F.avg(c) for c in columns)).first(), dtype=float)
    terms = [F.lit(1.0), *(F.col(c) - F.lit(float(m)) for c, m in zip(columns, centre))]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = rows.groupBy(fold.alias("fold")).agg(*(F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i, j in pairs))
    out = {}
    for row in sums.collect():
        out[row["fold"]] = products = np.zeros((len(terms), len(terms)))
        for (i, j), value in zip(pairs, row[1:]):
            products[i, j] = products[j, i] = value
    return centre, out


def fit_without(centre: np.ndarray, sums: dict[int, np.ndarray], fold: int, alpha: float) -> FoldModel | None:
    """The ridge fit on all other folds; None if they have no rows."""
    others = sum(own for other, own in sums.items() if other != fold)
    if isinstance(others, int):
        return None
    n = others[0, 0]
    means = others[0, 1:] / n
    spread = others[1:, 1:] - n * np.outer(means, means)
    coefficients = np.linalg.solve(spread[:-1, :-1] + alpha * np.eye(len(means) - 1), spread[:-1, -1])
    means = means + centre
    return FoldModel(coefficients, float(means[-1] - coefficients @ means[:-1]), float(means[-1]))


def cross_validated(rows: DataFrame, features: list[str], label: str, key: str = "id", folds: int = 5, alpha: float = 1.0) -> DataFrame:
    """``rows`` with ``ridge`` and ``mean``: predictions made without the row's own fold.

    The fold is the remainder of ``key``. Rows without other folds to learn from are left out.
    """
    if rows.isEmpty():
        return rows.withColumns({"ridge": F.lit(0.0), "mean": F.lit(0.0)})
    fold = F.pmod(F.col(key), F.lit(folds))
    centre, sums = fold_sums(rows, features, label, fold)
    ridge = mean = F.lit(None).cast("double")
    for number in sums:
        model = fit_without(centre, sums, number, alpha)
        if model:
            terms = (F.col(c) * F.lit(float(w)) for c, w in zip(features, model.coefficients))
            ridge = F.when(fold == number, reduce(Column.__add__, terms, F.lit(model.intercept))).otherwise(ridge)
            mean = F.when(fold == number, F.lit(model.mean)).otherwise(mean)
    return rows.withColumns({"ridge": ridge, "mean": mean}).where(F.col("ridge").isNotNull())


def error_report(predicted: DataFrame, label: str) -> DataFrame:
    """Errors of both predictions by metric. Rows with a target of 0 have no relative error."""
    y = F.col(label)

    def errors(prediction: str) -> Column:
        e = F.col(prediction) - y
        share = F.when(y != 0, e / y)
        squares, shares = F.avg(e * e), F.avg(share * share)
        return F.array(F.avg(F.abs(e)), squares, F.sqrt(squares), 100 * F.avg(F.abs(share)), 100 * F.sqrt(shares))

    whole, relative = F.count(F.lit(1)), F.count_if(y != 0)
    report = predicted.agg(
        F.array(whole, whole, whole, relative, relative).alias("rows"), errors("mean").alias("mean"), errors("ridge").alias("ridge")
    )
    names = F.array(*map(F.lit, METRICS))
    return report.select(F.inline(F.arrays_zip(names.alias("metric"), "rows", "mean", "ridge"))).toDF(
        "metric", "num_rows", "mean_error", "ridge_error"
    )
