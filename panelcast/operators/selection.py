"""Choosing regressors and model settings per series by how well they would have forecast."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.backtest import HORIZON, backtest_forecasts, past_forecasts
from panelcast.operators.solver import ModelConfig
from panelcast.session import work_path

#: Model settings that may differ between series, and the columns that hold them.
SETTINGS = {"changepoint_prior_scale": "prior_scale", "multiplicative": "is_multiplicative"}


def held_out_errors(points: DataFrame, fold_table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, n_points, rmse: the root mean squared error over all folds of each series.

    ``points`` holds actual and yhat of the test rows that could be forecast.
    If some are missing because a fit failed, the error is null.
    """
    found = points.where(F.col("yhat").isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("_found"), F.sqrt(F.avg(F.pow(F.col("actual") - F.col("yhat"), F.lit(2.0)))).alias("_rmse")
    )
    wanted = fold_table.groupBy(*keys).agg(F.sum("test_rows").cast("long").alias("n_points"))
    complete = F.col("_found") == F.col("n_points")
    return wanted.join(found, list(keys), "left").select(*keys, "n_points", F.when(complete, F.col("_rmse")).alias("rmse"))


def _first_by(keys: Sequence[str], *order: Column) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1


def compare_regressor_sets(
    history: DataFrame,
    fold_table: DataFrame,
    keys: Sequence[str],
    target: str,
    sets: Mapping[str, Sequence[str]],
    config: ModelConfig = ModelConfig(),
    horizon: int = HORIZON,
    store: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """How much each set of regressors improves the forecasts: keys, regressor_set, n_points, rmse, gain, best.

    Every set is backtested as it would be used: test days see forecasts of
    the regressors, never their observed values. The first of ``sets`` is the
    baseline of ``gain``, the share of its error that a set takes away. ``best``
    marks the smallest error of a series, ties going to fewer regressors.
    """
    root = store or work_path(history.sparkSession, "regressor_sets")
    actual = history.select(*keys, "date", F.col(target).alias("actual"))
    scores = None
    for name, regressors in sets.items():
        predicted = past_forecasts(history, fold_table, keys, target, regressors, horizon, config, os.path.join(root, name), batches)
        errors = held_out_errors(predicted.join(actual, [*keys, "date"]), fold_table, keys)
        errors = errors.withColumns({"regressor_set": F.lit(name), "_size": F.lit(len(regressors))})
        scores = errors if scores is None else scores.unionByName(errors)
    first = F.max(F.when(F.col("regressor_set") == next(iter(sets)), F.col("rmse"))).over(Window.partitionBy(*keys))
    best = _first_by(keys, F.col("rmse").asc_nulls_last(), F.col("_size"), F.col("regressor_set")) & F.col("rmse").isNotNull()
    return scores.select(
        *keys, "regressor_set", "n_points", "rmse", F.when(first != 0, 1 - F.col("rmse") / first).alias("gain"), best.alias("best")
    )


def tune_settings(
    history: DataFrame,
    fold_table: DataFrame,
    keys: Sequence[str],
    target: str,
    regressors: Sequence[str],
    prior_scales: Sequence[float],
    config: ModelConfig = ModelConfig(),
    horizon: int = HORIZON,
    store: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Backtest error of every trend flexibility and seasonality mode: keys, prior_scale, is_multiplicative, n_points, rmse, chosen.

    ``prior_scale`` is the scale of the trend changes: the larger, the more
    the trend may bend. Exactly one candidate per series is ``chosen``: the one
    with the smallest error, then the larger scale, then the multiplicative
    mode. So a series without folds gets the most flexible trend.

    The settings are part of the fit's key, so all candidates, cutoffs and
    series are fitted side by side in one stage.
    """
    columns = list(SETTINGS.values())
    candidates = F.inline(F.array(*[F.struct(F.lit(float(p)).alias(columns[0]), F.lit(m).alias(columns[1])) for p in prior_scales for m in (True, False)]))
    own = [*keys, *columns]
    trials = fold_table.select("*", candidates)
    points = backtest_forecasts(
        history.select("*", candidates), trials, own, target, regressors, config, store, horizon, batches=batches, settings=SETTINGS
    )
    scored = history.select(*keys).distinct().select("*", candidates).join(held_out_errors(points, trials, own), own, "left")
    order = [F.col("rmse").asc_nulls_last(), F.desc(columns[0]), F.desc(columns[1])]
    return scored.select(*own, F.coalesce("n_points", F.lit(0)).alias("n_points"), "rmse", _first_by(keys, *order).alias("chosen"))


def calibrated_bands(
    predicted: DataFrame, history: DataFrame, keys: Sequence[str], target: str, width: float = 0.8, block: int = 30
) -> DataFrame:
    """Bands from how far earlier forecasts missed: keys, cutoff, date, horizon, actual, yhat, n_errors and bounds.

    ``predicted`` holds the forecasts of several cutoffs (see
    ``past_forecasts``). A forecast's band spans the middle ``width`` of the
    errors that forecasts of earlier cutoffs of its series made at a similar
    distance, in blocks of ``block`` days; the first cutoff has none to learn
    from. A series has few cutoffs, each of which meets only the later ones.
    """
    actual = history.select(*keys, "date", F.col(target).alias("actual"))
    points = predicted.drop("yhat_lower", "yhat_upper").join(actual, [*keys, "date"], "left")
    points = points.withColumn("_block", F.floor((F.col("horizon") - 1) / block))
    errors = points.select(*keys, "_block", F.col("cutoff").alias("_earlier"), (F.col("actual") - F.col("yhat")).alias("_error"))
    cutoffs = points.select(*keys, "cutoff", "_block").distinct()
    tail = (1 - width) / 2
    learned = (
        cutoffs.join(errors.where(F.col("_error").isNotNull()), [*keys, "_block"])
        .where(F.col("_earlier") < F.col("cutoff"))
        .groupBy(*keys, "cutoff", "_block")
        .agg(F.count("*").alias("n_errors"), F.percentile("_error", F.array(F.lit(tail), F.lit(1 - tail))).alias("_range"))
    )
    return points.join(learned, [*keys, "cutoff", "_block"], "left").select(
        *keys, "cutoff", "date", "horizon", "actual", "yhat", F.coalesce("n_errors", F.lit(0)).alias("n_errors"),
        (F.col("yhat") + F.get("_range", F.lit(0))).alias("yhat_lower"), (F.col("yhat") + F.get("_range", F.lit(1))).alias("yhat_upper"),
    )
