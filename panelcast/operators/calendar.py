"""Forecast calendars and model features as Spark expressions.

These are the Spark-side twins of what the fit computes in NumPy: the same
Fourier terms, changepoint grid and scaling, so predictions can be made and
checked without Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import epoch_days, fourier_term_list, fourier_terms
from panelcast.operators.solver import WEEK, YEAR, ModelConfig


def future_calendar(history: DataFrame, keys: Sequence[str] = ("state",), periods: int = 90, date: str = "date") -> DataFrame:
    """Every observed date (is_future false) plus ``periods`` days after each series' last date."""
    observed = history.select(*keys, F.col(date).alias("date")).distinct().withColumn("is_future", F.lit(False))
    last = history.groupBy(*keys).agg(F.max(date).alias("_last"))
    future = last.select(
        *keys,
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))).alias("date"),
    ).withColumn("is_future", F.lit(True))
    if periods < 1:
        return observed
    return observed.unionByName(future)


def seasonal_columns(date: str = "date", config: ModelConfig = ModelConfig()) -> dict:
    """weekly and yearly Fourier arrays of a date column, keyed by output name."""
    day = epoch_days(date)
    return {
        "weekly": fourier_terms(day, WEEK, config.weekly_order),
        "yearly": fourier_terms(day, YEAR, config.yearly_order),
    }


def seasonal_term_lists(date: str = "date", config: ModelConfig = ModelConfig()) -> dict:
    """weekly and yearly Fourier terms of a date column as lists of scalar columns."""
    day = epoch_days(date)
    return {
        "weekly": fourier_term_list(day, WEEK, config.weekly_order),
        "yearly": fourier_term_list(day, YEAR, config.yearly_order),
    }


def seasonal_features(calendar: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """One row per distinct calendar date with its epoch day and Fourier terms."""
    dates = calendar.select("date").distinct()
    return dates.select("date", F.unix_date("date").alias("epoch_day"), *[c.alias(n) for n, c in seasonal_columns("date", config).items()])


def changepoint_grid(history: DataFrame, keys: Sequence[str] = ("state",), config: ModelConfig = ModelConfig()) -> DataFrame:
    """Candidate changepoint rows and dates per series, evenly over the first part of its rows."""
    w = Window.partitionBy(*keys).orderBy("date")
    ranked = history.select(*keys, "date").withColumn("_row", F.row_number().over(w) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )
    h = F.floor(F.col("_n") * F.lit(config.changepoint_range))
    s = F.least(F.lit(config.n_changepoints).cast("bigint"), h - 1)
    per_key = ranked.groupBy(*keys).agg(F.first("_n").alias("_n")).withColumn("_h", h).withColumn("_s", s)
    grid = per_key.where(F.col("_s") >= 1).select(
        *keys, "_h", "_s", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_s"))).alias("cp_index")
    ).withColumn("cp_row", F.bround((F.col("cp_index") * (F.col("_h") - 1)) / F.col("_s"), 0).cast("int"))
    return grid.join(ranked.select(*keys, F.col("_row").alias("cp_row"), F.col("date").alias("cp_date")), [*keys, "cp_row"]).select(
        *keys, F.col("cp_index").cast("int"), "cp_row", "cp_date"
    )


def scale_series(
    history: DataFrame,
    keys: Sequence[str] = ("state",),
    target: str = "deaths",
    regressors: Sequence[str] = ("cases",),
) -> DataFrame:
    """Per series: time span, target scale, and each regressor's mean, sd and whether it is standardized."""
    aggs = [
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.abs(F.col(target))).cast("double").alias("_absmax"),
    ]
    for r in regressors:
        aggs += [
            F.avg(r).alias(f"{r}_mean"),
            F.stddev_samp(r).alias(f"_{r}_sd"),
            F.min(F.col(r).isin(0, 1)).alias(f"_{r}_binary"),
        ]
    out = history.groupBy(*keys).agg(*aggs)
    cols = [*keys, "first_date", "last_date", "n_rows", F.when(F.col("_absmax") == 0, F.lit(1.0)).otherwise(F.col("_absmax")).alias("y_scale")]
    for r in regressors:
        sd = F.when(F.col("n_rows") >= 2, F.col(f"_{r}_sd"))
        standardized = ~(F.col(f"_{r}_binary") | sd.isNull() | (sd == 0))
        cols += [F.col(f"{r}_mean"), sd.alias(f"{r}_sd"), F.coalesce(standardized, F.lit(False)).alias(f"{r}_standardized")]
    return out.select(*cols)
