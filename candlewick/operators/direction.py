"""Up/down prediction of the next bar of a price series.

A *bar series* holds one row per asset name and period: its close and the
trailing 24-hour volume quoted at that close. From each bar's past only,
``direction_features`` derives scale-free features (recent returns, gaps to
moving averages, volatility, relative strength, Bollinger position, volume
change) and the label ``rises``: whether the next bar of the same series
closes higher. ``fit_direction_model`` trains a logistic regression with
Spark MLlib, whose optimizer aggregates gradients across the cluster, and
``predict_direction`` scores any feature table with the fitted model.

The windows run per time block of a series, with a copy of the bars just
before each block, so no task holds a whole series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.feed import previous_values
from candlewick.operators.indicators import with_halo

#: Feature columns, in the order the model sees them.
FEATURES = ["intraday", "ret_1", "ret_2", "ret_3", "ma_gap_5", "ma_gap_20", "volatility_10",
            "rsi_14", "bollinger_20", "volume_change"]

SERIES_KEYS = ["grain", "name"]
#: Rows of history every feature window needs at most (the 20-bar windows).
HISTORY_ROWS = 20
#: Most bars of one series in one block of the feature windows.
MAX_BLOCK_ROWS = 4096


def _ratio_minus_one(num: Column, den: Column) -> Column:
    return F.try_divide(num, den) - F.lit(1.0)


def direction_features(bars: DataFrame, block_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """Features and label for every bar of
    ``(grain, name, period_start, period_end, close, volume)``.

    Bars with a null close or period are not part of a series. A bar's
    first features need one earlier bar; missing history (the first bars
    of a series) and undefined ratios count as neutral (0). ``rises`` is null
    for the last bar of a series, whose next close is not known yet.

    No window spans a whole series: each series is cut into time blocks of
    at most ``block_rows`` bars, every block gets a copy of the bars just
    before it (enough for the longest window), and the next close for the
    label comes from a blocked scan in reverse time order.
    """
    series = bars.where(F.col("close").isNotNull() & F.col("period_start").isNotNull())
    width = F.unix_micros("period_end") - F.unix_micros("period_start")
    keyed = series.select(
        F.struct(*SERIES_KEYS).alias("_series"), *SERIES_KEYS, "period_start", "close", "volume",
        F.floor(F.unix_micros("period_start") / (width * F.lit(block_rows))).alias("_block"))
    padded = with_halo(keyed, HISTORY_ROWS, group="_series", order="period_start")
    w = Window.partitionBy("_series", "_block").orderBy("period_start")

    def trailing(n: int) -> Window:
        return w.rowsBetween(-(n - 1), Window.currentRow)

    prev = [F.lag("close", k).over(w) for k in (1, 2, 3)]
    step = padded.select(
        "_series", "_block", "_halo", *SERIES_KEYS, "period_start", "close", "volume",
        _ratio_minus_one(F.col("close"), prev[0]).alias("ret_1"),
        _ratio_minus_one(prev[0], prev[1]).alias("ret_2"),
        _ratio_minus_one(prev[1], prev[2]).alias("ret_3"),
        _ratio_minus_one(F.col("close"), F.avg("close").over(trailing(5))).alias("ma_gap_5"),
        _ratio_minus_one(F.col("close"), F.avg("close").over(trailing(20))).alias("ma_gap_20"),
        F.try_divide(F.col("close") - F.avg("close").over(trailing(20)),
                     F.lit(2.0) * F.stddev_pop("close").over(trailing(20))).alias("bollinger_20"),
        F.log(F.try_divide(F.col("volume"), F.lag("volume").over(w))).alias("volume_change"))
    moves = step.select(
        "*",
        F.greatest(F.col("ret_1"), F.lit(0.0)).alias("_gain"),
        F.greatest(-F.col("ret_1"), F.lit(0.0)).alias("_loss"))
    gains = F.avg("_gain").over(trailing(14))
    losses = F.avg("_loss").over(trailing(14))
    rsi = F.when(gains + losses > 0, F.try_divide(gains, gains + losses) - F.lit(0.5))
    out = (moves.select(
        "*",
        F.stddev_pop("ret_1").over(trailing(10)).alias("volatility_10"),
        rsi.alias("rsi_14"),
        (F.col("grain") != F.lit("1 day")).cast("double").alias("intraday"))
        .where(~F.col("_halo")))
    backwards = (out.withColumnRenamed("_block", "_period_block")
                    .withColumn("_rev", -F.unix_micros("period_start")))
    labelled = previous_values(backwards, "_series", ["_rev"], ["close"],
                               -F.col("_period_block"), prefix="_next_")
    neutral = {c: F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in FEATURES}
    return (labelled.withColumn("rises", F.col("_next_close") > F.col("close"))
                    .withColumns(neutral)
                    .select(*SERIES_KEYS, "period_start", "close", *FEATURES, "rises"))


def time_cutoffs(features: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Per grain, the instant that splits its time span into train and test.

    One row per grain: the result is as small as the number of grains.
    """
    span = features.groupBy("grain").agg(F.min("period_start").alias("_lo"),
                                         F.max("period_start").alias("_hi"))
    lo, hi = F.unix_micros("_lo"), F.unix_micros("_hi")
    cut = lo + ((hi - lo) * F.lit(train_fraction)).cast("long")
    return span.select("grain", F.timestamp_micros(cut).alias("cutoff"))


def split_by_time(features: DataFrame, cutoffs: dict[str, dt.datetime]) -> DataFrame:
    """Add ``split``: ``train`` for bars before their grain's cutoff, else ``test``.

    Training rows come strictly before every test row of the same grain, so
    no test outcome leaks into the model.
    """
    cut = F.lit(None).cast("timestamp")
    for grain, instant in cutoffs.items():
        cut = F.when(F.col("grain") == F.lit(grain), F.lit(instant)).otherwise(cut)
    return features.withColumn(
        "split", F.when(F.col("period_start") < cut, F.lit("train")).otherwise(F.lit("test")))


def fit_direction_model(train: DataFrame, reg_param: float = 0.01,
                        max_iter: int = 100) -> PipelineModel:
    """Fit scaled logistic regression on rows with a known label."""
    labelled = train.where(F.col("rises").isNotNull()).withColumn(
        "label", F.col("rises").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter, probabilityCol="_probability",
                           rawPredictionCol="_raw_prediction", predictionCol="_prediction"),
    ])
    return pipeline.fit(labelled)


def predict_direction(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``probability_up`` and ``predicted_up`` to every row of ``features``."""
    scored = model.transform(features)
    return (scored
            .withColumn("probability_up", vector_to_array("_probability").getItem(1))
            .withColumn("predicted_up", F.col("_prediction") == F.lit(1.0))
            .drop("_raw", "_features", "_probability", "_raw_prediction", "_prediction"))


def direction_accuracy(predictions: DataFrame, split: str = "test") -> DataFrame:
    """Accuracy per grain on labelled rows of ``split``, beside the share that
    rose (what always answering "up" would score)."""
    rows = predictions.where((F.col("split") == F.lit(split)) & F.col("rises").isNotNull())
    return (rows.groupBy("grain")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.avg((F.col("predicted_up") == F.col("rises")).cast("double"))
                      .alias("accuracy"),
                     F.avg(F.col("rises").cast("double")).alias("share_up")))
