"""Language detection from character n-gram profiles learned on labelled prose.

A multinomial naive Bayes model over hashed pairs of letters, fitted and
applied with Spark MLlib, so both training and scoring are distributed and
stay in the JVM (no Python UDF). The model size is fixed by its parameters
(``num_features`` x number of languages), never by the data volume, and
every letter of every text is scored. A few hundred short texts are enough to
learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import spread

# Code returned for NULL or empty text.
NO_TEXT = "nan"

#: Characters of a text in lower case, without links, and with one space for anything between letters.
_CHARS = (
    "split(regexp_replace(regexp_replace(lower(`{}`), '(?<!\\\\S)\\\\S*(http|t[.]me)\\\\S*', ' '), "
    "'[^\\\\p{{L}}]+', ' '), '')"
)


@dataclass
class LanguageModel:
    """A fitted feature pipeline and classifier, with the language codes it knows."""

    model: PipelineModel
    text_col: str = "text"

    @property
    def languages(self) -> list[str]:
        return list(self.model.stages[0].labels)

    def save(self, path: str) -> None:
        """Write the model to a new folder, from which :meth:`load` reads it in any session."""
        self.model.save(path)

    @classmethod
    def load(cls, path: str) -> LanguageModel:
        return cls(PipelineModel.load(path))


def _feature_stages(text_col: str, n: int, num_features: int) -> list:
    return [
        SQLTransformer(statement=f"SELECT *, {_CHARS.format(text_col)} AS _chars FROM __THIS__"),
        NGram(n=n, inputCol="_chars", outputCol="_grams"),
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=num_features),
    ]


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    n: int = 2,
    num_features: int = 1 << 14,
    smoothing: float = 0.02,
) -> LanguageModel:
    """Learn per-language profiles of letter pairs from ``docs(text, lang)``.

    ``smoothing`` is added to every feature's count. It has to stay small against the text of the
    rarest language, or that language loses to those with more text.
    """
    train = docs.where(F.col(text_col).isNotNull() & (F.length(text_col) > 0) & F.col(label_col).isNotNull())
    train = spread(train.select(text_col, label_col)).cache()
    stages = [StringIndexer(inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc")]
    stages += _feature_stages(text_col, n, num_features)
    stages.append(
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                   rawPredictionCol="_raw", probabilityCol="_prob", modelType="multinomial",
                   smoothing=smoothing)
    )
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    return LanguageModel(model, text_col)


def detect_language(
    df: DataFrame, model: LanguageModel, text_col: str = "text", output_col: str = "post_lang"
) -> DataFrame:
    """Add ``output_col``: the most likely language, or ``'nan'`` for NULL or empty text."""
    indexer = model.model.stages[0]
    stages = model.model.stages[1:]
    tmp = "_text_for_lang"
    scored = df.withColumn(tmp, F.coalesce(F.col(text_col), F.lit("")))
    # The same character tokens as the fitted pipeline's first stage, on NULL-free text.
    scored = scored.withColumn("_chars", F.expr(_CHARS.format(tmp)))
    for stage in stages[1:-1]:
        scored = stage.transform(scored)
    # Only the verdict is asked for, not the likelihood of every language.
    bayes = stages[-1].copy({stages[-1].rawPredictionCol: "", stages[-1].probabilityCol: ""})
    scored = bayes.transform(scored)
    scored = IndexToString(inputCol="_pred", outputCol="_lang", labels=indexer.labels).transform(scored)
    lang: Column = F.when(F.col(text_col).isNull() | (F.length(text_col) == 0), F.lit(NO_TEXT)).otherwise(F.col("_lang"))
    return scored.withColumn(output_col, lang).drop(tmp, "_chars", "_grams", "_features", "_pred", "_lang")
