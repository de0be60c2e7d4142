"""Channel-post jobs bound to a folder of Parquet tables.

Inputs: ``posts_train``, ``posts_test``, ``channels`` and, to learn the
languages of posts, ``language_samples``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.language import LanguageModel
from tessera.plans import posts as plans
from tessera.plans import reach, reposts, topics, validation
from tessera.session import durable, scratch_path
from tessera.sources.files import stored
from tessera.sources.tables import read_table


def _posts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "posts_train"), read_table(spark, data_dir, "posts_test")


#: Where this process saved the detector of each set of labelled prose.
_DETECTORS: dict[tuple, str] = {}


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """The language detector, learned once from the labelled prose and loaded by every later job.

    Prose that was written anew since is learned anew.
    """
    samples = read_table(spark, data_dir, "language_samples")
    state = samples.agg(F.max("_metadata.file_modification_time"), F.count(F.lit(1))).first()
    version = (spark.sparkContext.applicationId, data_dir, *state)
    if version not in _DETECTORS:
        path = scratch_path(spark, "language-detector")
        plans.learn_languages(samples.where("split = 'train'")).save(path)
        _DETECTORS[version] = path
    return LanguageModel.load(_DETECTORS[version])


def validate_language_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, how many held-out texts the detector of the post jobs names rightly."""
    held_out = read_table(spark, data_dir, "language_samples").where("split = 'val'")
    return plans.detection_report(held_out, language_model(spark, data_dir))


def post_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _posts(spark, data_dir)
    return plans.history_features(plans.tag_posts(train, test, ["id", "channel_id", "date"]))


def channel_daily_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _posts(spark, data_dir)
    return plans.daily_post_counts(plans.tag_posts(train, test, ["id", "channel_id", "date"]))


def post_channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _posts(spark, data_dir)
    keys = plans.tag_posts(train, test, ["id", "channel_id"])
    return plans.channel_features(keys, read_table(spark, data_dir, "channels"))


def post_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _posts(spark, data_dir)
    return plans.text_features(plans.tag_posts(train, test, ["id", "text"]), language_model(spark, data_dir))


def post_language_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: id, split and the detected language code."""
    return post_text_features(spark, data_dir).select("id", "split", "post_lang")


def post_training_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.training_targets(read_table(spark, data_dir, "posts_train"))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _posts(spark, data_dir)
    return plans.feature_table(train, test, read_table(spark, data_dir, "channels"), language_model(spark, data_dir))


def post_feature_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The ten features and the target of all posts, kept in ``folder`` (a new one by default)."""
    return stored(_features(spark, data_dir), folder or scratch_path(spark, "post-features"))


def duplicate_post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids that occur on more than one row of their table."""
    parts = []
    for name in ("posts_train", "posts_test"):
        df = read_table(spark, data_dir, name)
        # Copies of one full row collapse in a partial aggregate before any shuffle.
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            per_row.groupBy("id")
            .agg(F.sum("_copies").alias("num_rows"), F.count(F.lit(1)).alias("num_distinct"))
            .where(F.col("num_rows") > 1)
            .select(F.lit(name).alias("table_name"), "id", F.col("num_rows").cast("long"), "num_distinct")
        )
    return parts[0].unionByName(parts[1])


def posts_without_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _posts(spark, data_dir)
    keys = plans.tag_posts(train, test, ["id", "channel_id"])
    channels = read_table(spark, data_dir, "channels").select("channel_id")
    return (
        keys.join(channels, "channel_id", "left_anti")
        .groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("num_posts"))
    )


def _fit(spark: SparkSession, data_dir: str, alpha: float = 1.0):
    # Fitting reads the features several times; materialise them once.
    features = durable(_features(spark, data_dir))
    indexer = plans.fit_language_codes(features)
    encoded = plans.encode_features(features, indexer)
    train_rows = encoded.where((F.col("split") == "train") & F.col("transformed_views").isNotNull())
    model = plans.fit_ridge(train_rows, alpha)
    return indexer, encoded, train_rows, model


def post_language_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the languages detected in training posts (only their text is scored)."""
    train = read_table(spark, data_dir, "posts_train").select("id", "text").distinct().withColumn("split", F.lit("train"))
    langs = plans.text_features(train, language_model(spark, data_dir))
    return plans.language_codes(plans.fit_language_codes(langs), spark)


def fit_views_ridge(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    _, _, _, model = _fit(spark, data_dir, alpha)
    return plans.ridge_coefficients(model, spark)


def views_fit_metrics(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    _, _, train_rows, model = _fit(spark, data_dir, alpha)
    return plans.regression_metrics(model.transform(train_rows))


def predict_post_views(spark: SparkSession, data_dir: str, alpha: float = 1.0, folder: str | None = None) -> DataFrame:
    """Predicted log views, one row per distinct test post id.

    They are kept in ``<folder>/predictions``, and the errors of the same fit on the training
    posts in ``<folder>/metrics``; the folder is a new one by default.
    """
    _, encoded, train_rows, model = _fit(spark, data_dir, alpha)
    folder = folder or scratch_path(spark, "post-views")
    plans.regression_metrics(model.transform(train_rows)).write.parquet(f"{folder}/metrics")
    test = model.transform(encoded.where(F.col("split") == "test"))
    return stored(test.select("id", F.col("prediction").alias("views")), f"{folder}/predictions")


def channel_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per channel and week, with the mean log views of the week's training posts."""
    train, test = _posts(spark, data_dir)
    keys = plans.tag_posts(train, test, ["id", "channel_id", "date"])
    return plans.weekly_activity(keys, plans.training_targets(train))


def channel_growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activity of each channel and its change against the week before."""
    return plans.weekly_growth(channel_weekly_activity(spark, data_dir))


def trace_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose text another channel published first, with that post and the delay."""
    train, test = _posts(spark, data_dir)
    return reposts.trace_reposts(plans.tag_posts(train, test, ["id", "channel_id", "date", "text"]))


def score_post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log views of every post against the median of its channel's earlier posts."""
    return reach.score_reach(read_table(spark, data_dir, "posts_train"))


def describe_channels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that set each channel's posts apart from those of all others."""
    train, test = _posts(spark, data_dir)
    return topics.channel_words(plans.tag_posts(train, test, ["id", "channel_id", "text"]), k)


def validate_views_model(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Errors of the view regression, and of always predicting the mean, on posts they have not seen."""
    features = durable(_features(spark, data_dir))
    encoded = plans.encode_features(features, plans.fit_language_codes(features))
    rows = encoded.where((F.col("split") == "train") & F.col("transformed_views").isNotNull())
    predicted = validation.cross_validated(rows, list(plans.FEATURES), "transformed_views", alpha=alpha)
    return validation.error_report(predicted, "transformed_views")
