"""Toxicity by a classifier chain over labelled categories.

One linear model per category, in a fixed order. Each model sees the words of
the text and the probabilities that the models before it gave. Those it is
trained with are out-of-fold: they come from models that did not see the row,
as will be the case for new texts.

The models are fitted on a bounded sample of labelled rows. Scoring runs over
the whole of every text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18


def text_features(text: Column) -> Column:
    """Hashed distinct lower-case words, and the beginnings of long ones, which related words share."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    begins = F.transform(F.filter(words, lambda w: F.length(w) > 6), lambda w: F.concat(F.lit("^"), F.substring(w, 1, 5)))
    hashed = F.transform(F.concat(words, begins), lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int"))
    return F.array_distinct(hashed)


def _sums(weights: np.ndarray, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's feature weights."""
    total = np.concatenate([[0.0], np.cumsum(weights[features])])
    return total[offsets[1:]] - total[offsets[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class LinearModel:
    """Weights of the hashed features, of the earlier categories' probabilities, and a constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float

    def probability(self, features: np.ndarray, offsets: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(_sums(self.words, features, offsets) + earlier @ self.earlier + self.constant)


def fit_linear(
    features: np.ndarray, offsets: np.ndarray, earlier: np.ndarray, labels: np.ndarray, penalty: float = 0.3, steps: int = 400
) -> LinearModel:
    """Logistic regression on features that are scaled by how much they tell on their own.

    A feature counts only if its share among positive rows differs from that
    among negative ones by at least two standard errors, in log odds.
    """
    words = np.zeros(FEATURES)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    constant = float(np.log(share / (1 - share)))
    if not len(labels) or labels.min() == labels.max():
        return LinearModel(words, np.zeros(earlier.shape[1]), constant)
    row = np.repeat(np.arange(len(labels)), np.diff(offsets))
    seen = np.bincount(features[labels[row] == 1], minlength=FEATURES), np.bincount(features[labels[row] == 0], minlength=FEATURES)
    good, bad = seen[0] + 0.5, seen[1] + 0.5
    tells = np.log(good / (labels.sum() + 1)) - np.log(bad / ((1 - labels).sum() + 1))
    tells[np.abs(tells) < 2 * np.sqrt(1 / good + 1 / bad)] = 0
    tells[seen[0] + seen[1] < 3] = 0
    used = tells[features] != 0
    known, column = np.unique(features[used], return_inverse=True)
    row, scale = row[used], tells[known]
    values = scale[column]
    # Accelerated gradient steps; the step size follows from the largest row.
    centred = earlier - earlier.mean(axis=0)
    reach = np.bincount(row, values**2, len(labels)) + (centred**2).sum(axis=1) + 1
    rate = 4 / (np.quantile(reach, 0.99) + 1e-9)
    n, extra = len(labels), earlier.shape[1]
    now = np.zeros(len(known) + extra + 1)
    now[-1] = constant
    ahead = now.copy()
    for step in range(steps):
        margin = np.bincount(row, values * ahead[column], n) + centred @ ahead[len(known) : len(known) + extra] + ahead[-1]
        error = _sigmoid(margin) - labels
        slope = np.concatenate([np.bincount(column, values * error[row], len(known)), error @ centred, [error.sum()]]) / n
        slope[:-1] += penalty / n * ahead[:-1]
        after = ahead - rate * slope
        ahead = after + step / (step + 3) * (after - now)
        now = after
    words[known] = now[: len(known)] * scale
    own = now[len(known) : len(known) + extra]
    return LinearModel(words, own, float(now[-1] - earlier.mean(axis=0) @ own))


@dataclass(frozen=True)
class ToxicityChain:
    """Categories in chain order with their models."""

    models: dict[str, LinearModel]

    def score(self, docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """The columns ``keep`` and a probability for each category, from whole texts. Null counts as empty.

        A probability takes the place of a kept column of its name.
        """
        models = self.models
        keep = [c for c in keep if c not in models]
        weights = docs.sparkSession.sparkContext.broadcast(models)  # of a fixed size

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch.column(len(keep))
                features, offsets = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                earlier = np.empty((batch.num_rows, 0))
                for model in weights.value.values():
                    found = model.probability(features, offsets, earlier)
                    earlier = np.column_stack([earlier, found])
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *(pa.array(c) for c in earlier.T)], names)

        names = [*keep, *models]
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema.fields]
        schema = ", ".join([*fields, *(f"`{c}` double" for c in models)])
        return docs.select(*keep, text_features(F.col(text)).alias("_features")).mapInArrow(score, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str = "text", most_rows: int = 12_000) -> DataFrame:
    """The rows that ``fit_chain`` would choose from ``docs`` joined with ``labels``.

    They are chosen by hashes and keys, so that only their texts are moved.
    """
    categories = [c for c in labels.columns if c != key]
    hashed = docs.select(key, F.xxhash64(text).alias("_hash")).join(labels, key)
    distinct = hashed.groupBy("_hash", *categories).agg(F.min(key).alias(key))
    chosen = distinct.orderBy("_hash", *categories).limit(most_rows)
    texts = docs.select(key, F.col(text), F.xxhash64(text).alias("_hash"))
    return texts.join(F.broadcast(chosen), [key, "_hash"]).drop("_hash")  # of a bounded size


def fit_chain(
    labelled: DataFrame, categories: Sequence[str], text: str = "text", most_rows: int = 12_000, folds: int = 3
) -> ToxicityChain:
    """Fit the chain on at most ``most_rows`` labelled rows, chosen by a hash of their text.

    Rows that agree in text and labels count once, so copies take no place of other texts.
    Each category is a column of 0 and 1. Rows where it is null do not train its
    model. A category whose labels are all equal gets about its share as a
    constant probability, and one without labels one half.
    """
    labels = (F.col(c).cast("double").alias(c) for c in categories)
    chosen = labelled.select(F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"), *labels)
    chosen = chosen.dropDuplicates(["_hash", *categories]).orderBy("_hash", *categories).limit(most_rows)
    rows = chosen.select("_hash", text_features(F.col("_text")).alias("_features"), *categories).toArrow()
    lists = rows["_features"].combine_chunks()
    features = lists.flatten().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
    # Equal texts are in one fold, so none of them is seen by the model that scores another.
    fold = rows["_hash"].to_numpy() % folds
    earlier = np.empty((len(rows), 0))

    def part(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.diff(offsets)
        return features[np.repeat(chosen, lengths)], np.concatenate([[0], np.cumsum(lengths[chosen])]), earlier[chosen]

    models = {}
    for category in categories:
        labels = rows[category].to_numpy()
        known = ~np.isnan(labels)
        models[category] = fit_linear(*part(known), labels[known])
        out_of_fold = np.zeros(len(rows))
        for k in range(folds):
            held = fold == k
            model = fit_linear(*part(known & ~held), labels[known & ~held])
            out_of_fold[held] = model.probability(*part(held))
        earlier = np.column_stack([earlier, out_of_fold])
    return ToxicityChain(models)
