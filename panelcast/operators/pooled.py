"""One forecasting model learned from all series together.

A series of few events says little about its own future, but all series
together show how a recent level carries on. The model is linear and small:
its weights apply to any series, also to ones that it wasn't learned from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a forecast weighs: daily means of the last 4 and 12 weeks, both again in proportion to the
#: distance of the forecast day, and the mean of the same day of the week over 12 weeks.
FEATURES = ("level", "quarter", "level_drift", "quarter_drift", "weekday")
#: Days that the means cover; a span must not be shorter than the longer one.
LEVEL_DAYS, QUARTER_DAYS = 28, 84


def series_spans(daily: DataFrame, keys: Sequence[str], target: str, last: dt.date, periods: int = 90) -> DataFrame:
    """Each series cut into spans of ``periods`` days, span 0 ending on ``last``: keys, span, recent, days.

    ``recent`` holds the means at the end of the span, where missing and null
    days count as zero, and ``days`` the span's own (date, value) pairs. Later
    days than ``last`` are left out.
    """
    if periods < QUARTER_DAYS:
        raise ValueError(f"a span needs at least {QUARTER_DAYS} days")
    distance = F.datediff("date", F.lit(last))
    span = F.floor((distance + periods - 1) / periods).cast("int")
    value = F.coalesce(F.col(target), F.lit(0))

    def mean(days: int, step: int = 1, offset: int = 0):
        wanted = (F.col("_age") < days) & (F.col("_age") % step == offset)
        return F.sum(F.when(wanted, value).otherwise(0)) * step / days

    return (
        daily.where(F.col("date") <= F.lit(last))
        .withColumn("span", span)
        .withColumn("_age", F.col("span") * periods - distance)
        .groupBy(*keys, "span")
        .agg(
            F.struct(
                mean(LEVEL_DAYS).alias("level"),
                mean(QUARTER_DAYS).alias("quarter"),
                F.array(*[mean(QUARTER_DAYS, 7, k) for k in range(7)]).alias("weekdays"),
            ).alias("recent"),
            F.collect_list(F.struct("date", value.cast("double").alias("value"))).alias("days"),
        )
    )


def _with_features(rows: DataFrame, periods: int) -> DataFrame:
    """Adds the model's features to rows of ``recent`` and ``ahead``, the days from its end to the forecast day."""
    share = F.col("ahead") / periods
    return rows.withColumns(
        {
            "level": F.col("recent.level"),
            "quarter": F.col("recent.quarter"),
            "level_drift": F.col("recent.level") * share,
            "quarter_drift": F.col("recent.quarter") * share,
            "weekday": F.get("recent.weekdays", F.pmod(-F.col("ahead"), F.lit(7))),
        }
    )


def learn_weights(spans: DataFrame, keys: Sequence[str], last: dt.date, periods: int = 90) -> DataFrame:
    """The model as a table (feature, weight), by least squares over every series and span up to ``last``.

    Each day is learned from once, as a forecast from the end of the span
    before its own. Where no span has one before it, the forecast is the level
    of the last 4 weeks.
    """
    before = Window.partitionBy(*keys).orderBy("span").rangeBetween(-1, -1)
    pairs = spans.select("span", F.first("recent").over(before).alias("recent"), "days")
    # A series without recent events has only zeros to weigh, which teach nothing.
    rows = pairs.where("recent.quarter > 0").select("span", "recent", F.inline("days"))
    ahead = F.datediff("date", F.lit(last)) - (F.col("span") - 1) * periods
    rows = _with_features(rows.withColumn("ahead", ahead), periods)
    if rows.isEmpty():
        weights = [float(name == "level") for name in FEATURES]
    else:
        table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.select("value", *FEATURES))
        model = LinearRegression(labelCol="value", fitIntercept=False, solver="normal").fit(table)
        # Sums over many tasks differ in their last digits from run to run.
        weights = [round(float(w), 6) for w in model.coefficients]
    return spans.sparkSession.createDataFrame(list(zip(FEATURES, weights, strict=True)), "feature string, weight double")


def pooled_forecast(
    series: DataFrame, spans: DataFrame, weights: DataFrame, keys: Sequence[str], last: dt.date, periods: int = 90
) -> DataFrame:
    """keys, date, yhat for the ``periods`` days after ``last`` of every row of ``series`` (keys).

    A series without days in the last span is forecast as zero, and no
    forecast is negative.
    """
    weight = {row["feature"]: row["weight"] for row in weights.collect()}
    recent = series.join(spans.where("span = 0").select(*keys, "recent"), list(keys), "left")
    rows = _with_features(recent.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(periods)))), periods)
    yhat = sum((F.col(name) * weight[name] for name in FEATURES), F.lit(0.0))
    return rows.select(*keys, F.date_add(F.lit(last), F.col("ahead")).alias("date"), F.greatest(F.coalesce(yhat, F.lit(0.0)), F.lit(0.0)).alias("yhat"))
