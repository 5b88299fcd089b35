"""Jobs that judge forecasts by backtests: which regressors help, which settings suit a state, how wide bands should be."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import backtest as bt
from panelcast.operators import selection
from panelcast.operators.analytics import attach_weather
from panelcast.operators.forecast import RESUMABLE_BATCHES
from panelcast.plans.forecast_jobs import CONFIG, PERIODS, STATE
from panelcast.plans.tables import CountyTables, WideSource
from panelcast.session import materialize, work_path

#: What a state's deaths forecast may be based on besides its own history.
REGRESSOR_SETS = {"none": [], "cases": ["cases"], "cases_weather": ["cases", "mean_temp_c", "relative_humidity"]}
#: Scales of the trend changes, from nearly straight to very flexible trends.
PRIOR_SCALES = (0.001, 0.01, 0.1, 0.5)


def _start(spark: SparkSession, history: DataFrame, out: str | None, name: str) -> tuple[str, int, DataFrame, DataFrame]:
    """Output folder, batches of fits, and the stored history and folds."""
    root = out or work_path(spark, name)
    history = materialize(history, os.path.join(root, "history"))
    return root, RESUMABLE_BATCHES if out else 1, history, materialize(bt.folds(history, STATE), os.path.join(root, "folds"))


def compare_regressor_sets(
    spark: SparkSession,
    folder: str,
    sets: Mapping[str, Sequence[str]] = REGRESSOR_SETS,
    out: str | None = None,
    sources: dict[str, WideSource] | None = None,
) -> DataFrame:
    """Backtest error of each state's deaths forecast without regressors, with cases, and with cases and weather.

    Models are kept under ``out``, so a run that was stopped goes on there.
    """
    tables = CountyTables(spark, folder, sources or {})
    root, batches, history, folds = _start(spark, attach_weather(tables.state_history(), tables.weather()), out, "regressor_sets")
    compared = selection.compare_regressor_sets(history, folds, STATE, "deaths", sets, CONFIG, store=root, batches=batches)
    return materialize(compared, os.path.join(root, "comparison"))


def tune_state_models(
    spark: SparkSession,
    folder: str,
    prior_scales: Sequence[float] = PRIOR_SCALES,
    out: str | None = None,
    sources: dict[str, WideSource] | None = None,
) -> DataFrame:
    """Backtest error of every trend flexibility and seasonality mode per state, and the choice.

    The chosen settings are stored under ``out``/settings, which
    ``forecast_deaths_with_regressors`` takes as its ``settings``.
    """
    history = CountyTables(spark, folder, sources or {}).state_history()
    root, batches, history, folds = _start(spark, history, out, "tuning")
    store = os.path.join(root, "models")
    tuned = selection.tune_settings(history, folds, STATE, "deaths", ["cases"], prior_scales, CONFIG, store=store, batches=batches)
    tuned = materialize(tuned, os.path.join(root, "candidates"))
    tuned.where("chosen").select(*STATE, *selection.SETTINGS.values()).write.mode("overwrite").parquet(os.path.join(root, "settings"))
    mode = F.when(F.col("is_multiplicative"), "multiplicative").otherwise("additive")
    return tuned.select(*STATE, "prior_scale", mode.alias("mode"), "n_points", "rmse", "chosen")


def calibrate_forecast_bands(
    spark: SparkSession, folder: str, out: str | None = None, sources: dict[str, WideSource] | None = None
) -> DataFrame:
    """Each state's deaths forecasts at past cutoffs and now, with 80% bands taken from the errors of earlier ones."""
    root, batches, history, folds = _start(spark, CountyTables(spark, folder, sources or {}).state_history(), out, "calibration")
    latest = history.where("deaths is not null").groupBy(*STATE).agg(F.max("date").alias("cutoff"))
    cutoffs = folds.select(*STATE, "cutoff").unionByName(latest)
    predicted = bt.past_forecasts(history, cutoffs, STATE, "deaths", ["cases"], PERIODS, CONFIG, root, batches)
    return selection.calibrated_bands(materialize(predicted, os.path.join(root, "forecasts")), history, STATE, "deaths")
