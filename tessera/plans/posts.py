"""Channel posts: history, metadata and text features, and a ridge model of log views.

Posts come in a training table (with ``views``) and a test table (without);
history features are computed over both together so that a channel's
history spans them. Everything stays distributed from scan to sink: only the
eleven regression coefficients ever reach the driver.

Skew: one channel may hold a large share of all posts. No step sorts a
whole channel in one task. Running counts come from per-(channel, day, hour)
post counts, which are at most 24 rows per channel and day whatever the
data volume; only posts of the same channel and hour share a window
partition.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import has_link, log_target, ratio, text_length
from tessera.operators.language import LanguageModel, detect_language, fit_language_model
from tessera.operators.relational import spread

FEATURES = (
    "days_since_first_post",
    "avg_num_posts_per_day",
    "post_row_number_over_day",
    "is_private",
    "post_count",
    "user_count",
    "users_activity",
    "post_lang",
    "post_w_link",
    "post_length",
)


def tag_posts(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct posts of both tables with a ``split`` tag, restricted to ``columns``.

    Exact repeats within a table collapse. Only the requested columns are
    de-duplicated (rows with equal ids are copies), so the long text column
    is shuffled only by jobs that need it.
    """
    cols = [c for c in columns if c != "split"]
    tr = train.select(*cols).distinct().withColumn("split", F.lit("train"))
    te = test.select(*cols).distinct().withColumn("split", F.lit("test"))
    return tr.unionByName(te)


def post_day(ts: str = "date"):
    """Calendar date of a timestamp as stored (timestamps carry no time zone)."""
    return F.to_date(F.col(ts))


def history_features(posts: DataFrame) -> DataFrame:
    """Channel age in days, running posts per day and position within the day.

    Each channel's posts are ordered by (day, timestamp, id). For a post,
    ``avg_num_posts_per_day`` is the number of the channel's posts up to and
    including it divided by (days since the channel's first day + 1), and
    ``post_row_number_over_day`` is its 1-based position among the channel's
    posts of the same day.

    Input columns: ``id, split, channel_id, date``.
    """
    p = posts.withColumn("day", post_day()).withColumn("hour", F.hour("date"))
    hourly = p.groupBy("channel_id", "day", "hour").agg(F.count(F.lit(1)).alias("n"))
    by_channel = Window.partitionBy("channel_id").orderBy("day", "hour")
    by_day = Window.partitionBy("channel_id", "day").orderBy("hour")
    earlier = (Window.unboundedPreceding, -1)
    hourly = hourly.select(
        "channel_id",
        "day",
        "hour",
        F.coalesce(F.sum("n").over(by_channel.rowsBetween(*earlier)), F.lit(0)).alias("before_hour"),
        F.coalesce(F.sum("n").over(by_day.rowsBetween(*earlier)), F.lit(0)).alias("before_hour_in_day"),
        F.min("day").over(Window.partitionBy("channel_id")).alias("first_day"),
    )
    in_hour = Window.partitionBy("channel_id", "day", "hour").orderBy("date", "id")
    joined = p.join(hourly, ["channel_id", "day", "hour"]).withColumn("_r", F.row_number().over(in_hour))
    days = F.datediff("day", "first_day")
    return joined.select(
        "id",
        "split",
        "channel_id",
        days.cast("int").alias("days_since_first_post"),
        ((F.col("before_hour") + F.col("_r")) / (days + 1)).cast("double").alias("avg_num_posts_per_day"),
        (F.col("before_hour_in_day") + F.col("_r")).cast("int").alias("post_row_number_over_day"),
    )


def daily_post_counts(posts: DataFrame) -> DataFrame:
    """Distinct posts per channel and calendar day (input: ``id, split, channel_id, date``)."""
    return posts.groupBy("channel_id", post_day().alias("day")).agg(F.count(F.lit(1)).alias("num_posts"))


def weekly_activity(posts: DataFrame, targets: DataFrame) -> DataFrame:
    """Per channel and week (Monday start): posts of both splits and mean log views of training posts.

    Input: ``posts(id, split, channel_id, date)`` and ``targets(id, transformed_views)``.
    """
    week = F.date_trunc("week", F.col("date")).cast("date")
    joined = posts.join(targets.select("id", F.lit("train").alias("split"), "transformed_views"), ["id", "split"], "left")
    return joined.groupBy("channel_id", week.alias("week")).agg(
        F.count(F.lit(1)).alias("num_posts"),
        F.avg("transformed_views").alias("mean_log_views"),
    )


def weekly_growth(weeks: DataFrame) -> DataFrame:
    """Rows of :func:`weekly_activity` with their change against the calendar week just before.

    A week without posts before counts as 0 posts, but a channel's first week has no change.
    """
    before = Window.partitionBy("channel_id").orderBy("week")
    follows = F.lag("week").over(before) == F.date_sub("week", 7)
    earlier = lambda column: F.when(follows, F.lag(column).over(before))
    return weeks.withColumns(
        {
            "posts_change": F.when(F.lag("week").over(before).isNotNull(), F.col("num_posts") - F.coalesce(earlier("num_posts"), F.lit(0))),
            "log_views_change": F.col("mean_log_views") - earlier("mean_log_views"),
        }
    )


def channel_features(posts: DataFrame, channels: DataFrame) -> DataFrame:
    """Attach channel metadata and the users' activity ratio; anything missing is 0.

    ``users_activity = post_count / user_count``. The channel table is a
    dimension: Spark broadcasts it when its measured size is small and
    otherwise shuffles both sides, splitting a hot channel with adaptive
    skew-join handling.
    """
    meta = channels.select("channel_id", "is_private", "post_count", "user_count")
    joined = posts.select("id", "split", "channel_id").join(meta, "channel_id", "left")
    return joined.select(
        "id",
        "split",
        "channel_id",
        F.coalesce(F.col("is_private").cast("int"), F.lit(0)).alias("is_private"),
        F.coalesce("post_count", F.lit(0).cast("long")).alias("post_count"),
        F.coalesce("user_count", F.lit(0).cast("long")).alias("user_count"),
        F.coalesce(ratio("post_count", "user_count"), F.lit(0.0)).alias("users_activity"),
    )


def text_features(posts: DataFrame, model: LanguageModel) -> DataFrame:
    """Detected language, link flag and length in characters (input: ``id, split, text``)."""
    with_lang = detect_language(posts.select("id", "split", "text"), model)
    return with_lang.select(
        "id",
        "split",
        "post_lang",
        has_link("text").alias("post_w_link"),
        text_length("text").alias("post_length"),
    )


def training_targets(train: DataFrame) -> DataFrame:
    """``transformed_views = ln(views + 101)`` for posts with a usable view count."""
    rows = train.select("id", "views").distinct()
    return rows.select("id", "views", log_target("views").alias("transformed_views")).where(
        F.col("transformed_views").isNotNull()
    )


def feature_table(train: DataFrame, test: DataFrame, channels: DataFrame, lang_model: LanguageModel) -> DataFrame:
    """The ten-feature table for both splits plus the training target.

    History features span both splits; the parts are joined on the post key
    ``(id, split)``, which all three share, so Spark can reuse one hash
    partitioning for the joins.
    """
    keys = tag_posts(train, test, ["id", "channel_id", "date"])
    history = history_features(keys)
    chan = channel_features(keys, channels).drop("channel_id")
    texts = text_features(tag_posts(train, test, ["id", "text"]), lang_model)
    target = training_targets(train).select("id", F.lit("train").alias("split"), "transformed_views")
    return (
        history.drop("channel_id")
        .join(chan, ["id", "split"])
        .join(texts, ["id", "split"])
        .join(target, ["id", "split"], "left")
        .select("id", "split", *FEATURES, "transformed_views")
    )


def fit_language_codes(features: DataFrame) -> StringIndexerModel:
    """Ordinal codes of the training posts' languages in ascending code-point order."""
    train = features.where(F.col("split") == "train")
    return StringIndexer(
        inputCol="post_lang", outputCol="post_lang_code", stringOrderType="alphabetAsc", handleInvalid="error"
    ).fit(train)


def language_codes(indexer: StringIndexerModel, spark) -> DataFrame:
    rows = [(lang, i) for i, lang in enumerate(indexer.labels)]
    schema = T.StructType([T.StructField("post_lang", T.StringType()), T.StructField("code", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def encode_features(features: DataFrame, indexer: StringIndexerModel) -> DataFrame:
    """Replace ``post_lang`` by its code and assemble the feature vector."""
    coded = indexer.transform(features).withColumn("post_lang", F.col("post_lang_code").cast("double")).drop(
        "post_lang_code"
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="error")
    return assembler.transform(coded)


def fit_ridge(rows: DataFrame, alpha: float = 1.0, label: str = "transformed_views") -> LinearRegressionModel:
    """Ridge regression with an unpenalised intercept on unscaled features.

    Minimises ``sum((y - b - w.x)^2) + alpha * |w|^2``. MLlib's normal-equation
    solver minimises ``1/(2n) sum(...)^2 + regParam / sd(y) / 2 * |w|^2``, so
    ``regParam = alpha * sd(y) / n`` gives the same solution. The fit is one
    distributed pass for the Gram matrix plus a small solve on the driver.
    """
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
    n, sd = stats["n"], stats["sd"]
    if not n:
        raise ValueError("no training rows with a target")
    # MLlib divides regParam by the label's standard deviation; undo that and the 1/(2n) scaling.
    reg = alpha * sd / n if sd else 0.0
    lr = LinearRegression(
        featuresCol="features", labelCol=label, predictionCol="prediction", solver="normal",
        regParam=reg, elasticNetParam=0.0, standardization=False, fitIntercept=True,
    )
    return lr.fit(rows)


def ridge_coefficients(model: LinearRegressionModel, spark) -> DataFrame:
    coefs = [float(c) for c in model.coefficients.toArray()]
    rows = list(zip(FEATURES, coefs)) + [("intercept", float(model.intercept))]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def regression_metrics(scored: DataFrame, label: str = "transformed_views", prediction: str = "prediction") -> DataFrame:
    """MAE, MSE, RMSE, MAPE and RMSPE on the log scale; rows with y = 0 skip the percentage errors."""
    e = F.col(prediction) - F.col(label)
    rel = F.when(F.col(label) != 0, e / F.col(label))
    agg = scored.agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(rel)).alias("_mape"),
        F.avg(rel * rel).alias("_mspe"),
    )
    return agg.select(
        "num_rows",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        (F.col("_mape") * 100).alias("mape"),
        (F.sqrt("_mspe") * 100).alias("rmspe"),
    )


def learn_languages(samples: DataFrame) -> LanguageModel:
    return fit_language_model(samples, "text", "lang")


def detection_report(samples: DataFrame, model: LanguageModel) -> DataFrame:
    """Per language, how many labelled texts there are and how many the model names rightly."""
    texts = samples.where(F.col("text") != "").select("lang", "text")
    return detect_language(spread(texts), model, output_col="found").groupBy("lang").agg(
        F.count(F.lit(1)).alias("num_texts"), F.count_if(F.col("found") == F.col("lang")).alias("num_correct")
    )
