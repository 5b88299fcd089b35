"""Composed forecasts for any keyed daily panel: regressor cascade, target forecast, summaries.

Every fit goes through :func:`fit_or_resume`, which stores the model table
and, when the store already holds some series, fits only new and changed ones;
a stopped job resumes without refitting finished series, and every later step
reads stored models instead of re-running the pandas stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.calendar import future_calendar
from panelcast.operators.model import fit_models
from panelcast.operators.predict import predict_components, with_intervals
from panelcast.operators.solver import ModelConfig
from panelcast.session import is_written, materialize, work_path

FINGERPRINT = "fingerprint"
#: Parts in which a job that is meant to be resumed commits its fits.
RESUMABLE_BATCHES = 4
#: Series that one task fits. More series make more tasks, so that a task's memory doesn't grow with them.
SERIES_PER_TASK = 250


def series_fingerprints(
    df: DataFrame, keys: Sequence[str], date: str, target: str, regressors: Sequence[str], config: ModelConfig
) -> DataFrame:
    """(keys, fingerprint): changes with any row of the series, its regressors or the model settings."""
    row = F.xxhash64(F.col(date).cast("date"), *[F.col(c).cast("double") for c in (target, *regressors)])
    settings = F.lit(repr((list(regressors), config)))
    return df.groupBy(*keys).agg(
        F.xxhash64(settings, F.count(F.lit(1)), F.bit_xor(row), F.sum(F.shiftrightunsigned(row, 32))).alias(FINGERPRINT)
    )


def fit_or_resume(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    target: str,
    regressors: Sequence[str] = (),
    config: ModelConfig = ModelConfig(),
    store: str | None = None,
    batches: int = 1,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fit one model per key, writing the model table to ``store`` when given.

    Each stored model carries a fingerprint of the rows and settings it was
    fitted with. Keys whose fingerprint is in the store are not fitted again;
    new keys and changed series are. Fits are committed in ``batches`` parts
    by a hash of the key, so a stopped job loses at most one part.
    Without a store the result is the lazy fit, to be persisted by the caller.
    ``settings`` names key columns that hold model settings, see ``fit_models``.
    """
    if store is None:
        return fit_models(df, keys, date, target, regressors, config, settings=settings)
    spark, on = df.sparkSession, [*keys, FINGERPRINT]
    wanted = materialize(series_fingerprints(df, keys, date, target, regressors, config), work_path(spark, "fingerprints"))
    for batch in range(batches):
        todo = wanted.where(F.pmod(F.xxhash64(F.lit("batch"), *keys), F.lit(batches)) == batch)
        if is_written(spark, store):
            todo = materialize(todo.join(spark.read.parquet(store).select(*on), on, "left_anti"), work_path(spark, "to_fit"))
            if todo.isEmpty():
                continue
        rows = df.join(todo.select(*keys), list(keys), "left_semi")
        tasks = max(2 * spark.sparkContext.defaultParallelism, todo.count() // SERIES_PER_TASK)
        models = fit_models(rows, keys, date, target, regressors, config, tasks, settings)
        models.join(todo, list(keys)).write.mode("append").parquet(store)
    return spark.read.parquet(store).join(wanted, on, "left_semi").drop(FINGERPRINT)


def stack_regressors(history: DataFrame, keys: Sequence[str], regressors: Sequence[str]) -> DataFrame:
    """Long form (keys, regressor, date, value) of the regressor columns."""
    pairs = F.array(*[F.struct(F.lit(r).alias("regressor"), F.col(r).cast("double").alias("value")) for r in regressors])
    return history.select(*keys, "date", F.inline(pairs))


def forecast_univariate(
    history: DataFrame,
    keys: Sequence[str],
    target: str,
    periods: int = 90,
    config: ModelConfig = ModelConfig(),
    store: str | None = None,
    batches: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """(models, predictions): each series forecast from its own history, with bounds."""
    models = fit_or_resume(history, keys, "date", target, (), config, store, batches)
    calendar = future_calendar(history.where(F.col(target).isNotNull()), keys, periods)
    predicted = with_intervals(predict_components(calendar, models, keys, (), config), config)
    return models, predicted


def forecast_regressors(
    history: DataFrame,
    keys: Sequence[str],
    regressors: Sequence[str],
    periods: int = 90,
    config: ModelConfig = ModelConfig(),
    store: str | None = None,
    calendar: DataFrame | None = None,
    batches: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """(models, values): each regressor forecast on its own, spliced with its observed values.

    ``values`` has one row per key, regressor and calendar date; observed
    values win wherever they exist, forecasts fill the rest.
    """
    if not regressors:
        empty = history.limit(0).select(
            *keys, F.lit("").alias("regressor"), "date", F.lit(0.0).alias("value"), F.lit(True).alias("is_forecast")
        )
        return None, empty
    long = stack_regressors(history, keys, regressors)
    rkeys = [*keys, "regressor"]
    models = fit_or_resume(long, rkeys, "date", "value", (), config, store, batches)
    base = calendar if calendar is not None else future_calendar(history, keys, periods)
    spliced = splice_regressors(history, keys, regressors, base, models, config)
    pairs = [F.struct(F.lit(r).alias("regressor"), F.col(r).alias("value"), F.col(_guessed(r)).alias("is_forecast")) for r in regressors]
    return models, spliced.select(*keys, "date", F.inline(F.array(*pairs))).select(*rkeys, "date", "value", "is_forecast")


def _guessed(regressor: str) -> str:
    return f"_{regressor}_is_forecast"


def splice_regressors(
    history: DataFrame,
    keys: Sequence[str],
    regressors: Sequence[str],
    calendar: DataFrame,
    models: DataFrame,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """The calendar with a column per regressor: observed values, and forecasts of ``models`` where there are none.

    Calendar and history meet in one aggregate, and only days without a value
    are predicted. The rows are spread by number: they shrink so well in a
    shuffle that partitions merged by size take many times that in memory.
    """
    empty = [F.lit(None).cast("double").alias(r) for r in regressors]
    observed = history.select(*keys, "date", F.lit(None).cast("boolean").alias("is_future"), *[F.col(r).cast("double").alias(r) for r in regressors])
    both = calendar.select(*keys, "date", "is_future", *empty).unionByName(observed)
    partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = both.repartition(partitions, *keys).groupBy(*keys, "date").agg(
        F.max("is_future").alias("is_future"), *[F.first(r, ignorenulls=True).alias(r) for r in regressors]
    )
    days = days.where(F.col("is_future").isNotNull()).withColumns({_guessed(r): F.col(r).isNull() for r in regressors})
    missing = reduce(or_, [F.col(r).isNull() for r in regressors])
    filled = days.where(missing)
    for r in regressors:
        own = models.where(F.col("regressor") == r)
        predicted = predict_components(filled, own, keys, (), config, how="left")
        filled = predicted.withColumn(r, F.coalesce(r, "yhat")).select(days.columns)
    return days.where(~missing).unionByName(filled)


def regressor_calendar(values: DataFrame, keys: Sequence[str], regressors: Sequence[str]) -> DataFrame:
    """Wide (keys, date, one column per regressor) from the long regressor values."""
    return values.groupBy(*keys, "date").pivot("regressor", list(regressors)).agg(F.first("value"))


def forecast_with_regressors(
    history: DataFrame,
    keys: Sequence[str],
    target: str,
    regressors: Sequence[str],
    periods: int = 90,
    config: ModelConfig = ModelConfig(),
    stores: dict[str, str] | None = None,
    skip_incomplete: bool = False,
    batches: int = 1,
    settings: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Regressor forecasts, then the target fitted on observed regressors and predicted on the splice.

    A null regressor makes the series' fit fail, or, with ``skip_incomplete``,
    leaves its row out of all fits; the row is then predicted with the
    regressor's own model. ``settings`` gives model settings of the target that
    differ between series, each with the column of ``history`` that holds it.

    Returns the two model tables, the spliced regressor values and the
    target predictions with bounds (history and future rows).
    """
    stores = stores or {}
    fit_rows = history.where(F.col(target).isNotNull())
    calendar = future_calendar(fit_rows, keys, periods)
    observed = history
    if skip_incomplete:
        complete = reduce(and_, [F.col(r).isNotNull() for r in regressors], F.lit(True))
        observed = history.withColumns({c: F.when(complete, F.col(c)) for c in (target, *regressors)})
    reg_models, values = forecast_regressors(observed, keys, regressors, periods, config, stores.get("regressors"), calendar, batches)
    own = list((settings or {}).values())
    models = fit_or_resume(observed, [*keys, *own], "date", target, regressors, config, stores.get("target"), batches, settings).drop(*own)
    if regressors:
        cal = splice_regressors(observed, keys, regressors, calendar, reg_models, config).drop(*map(_guessed, regressors))
    else:
        cal = calendar
    predicted = with_intervals(predict_components(cal, models, keys, regressors, config), config)
    return {"regressor_models": reg_models, "regressor_values": values, "models": models, "predictions": predicted}


def forecast_scenarios(
    models: DataFrame,
    scenarios: DataFrame,
    keys: Sequence[str],
    regressors: Sequence[str],
    baseline: str,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """The target's forecast under each scenario's regressor values: keys, scenario, date, regressors, yhat, difference.

    ``scenarios`` holds keys, scenario, date and the regressors. All scenarios
    share each series' one model, and none affects another. ``difference`` is
    against the same day of the ``baseline`` scenario, null where that has no
    such day. Series whose fit failed have no rows.
    """
    columns = [*keys, "scenario", "date", *regressors]
    predicted = predict_components(scenarios.select(columns), models, keys, regressors, config).select(*columns, "yhat")
    expected = F.max(F.when(F.col("scenario") == baseline, F.col("yhat"))).over(Window.partitionBy(*keys, "date"))
    return predicted.withColumn("difference", F.col("yhat") - expected)


def model_status(models: DataFrame, keys: Sequence[str], reg_models: DataFrame | None = None) -> DataFrame:
    """Per key: 'ok', or the first failing reason of the target model or a regressor model."""
    status = models.select(*keys, F.col("status").alias("_target_status"))
    if reg_models is not None:
        bad = reg_models.where(F.col("status") != "ok").groupBy(*keys).agg(
            F.min(F.concat(F.lit("regressor "), F.col("regressor"), F.lit(": "), F.col("status"))).alias("_reg_status")
        )
        status = status.join(bad, list(keys), "left")
    else:
        status = status.withColumn("_reg_status", F.lit(None).cast("string"))
    return status.select(
        *keys,
        F.when(F.col("_target_status") != "ok", F.col("_target_status"))
        .when(F.col("_reg_status").isNotNull(), F.col("_reg_status"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )


def summarize_forecast(
    predictions: DataFrame,
    history: DataFrame,
    status: DataFrame,
    keys: Sequence[str],
    periods: int = 90,
    target: str = "deaths",
) -> DataFrame:
    """Per key: last history date, mean fitted value over its last ``periods`` history dates,
    mean over the forecast dates, their relative change (null when the past mean is 0), status."""
    hist = predictions.where(~F.col("is_future"))
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    tail = hist.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= periods)
    past = tail.groupBy(*keys).agg(F.avg("yhat").alias("past_mean"))
    future = predictions.where(F.col("is_future")).groupBy(*keys).agg(F.avg("yhat").alias("forecast_mean"))
    last = history.where(F.col(target).isNotNull()).groupBy(*keys).agg(F.max("date").alias("date"))
    out = status.join(last, list(keys), "left").join(past, list(keys), "left").join(future, list(keys), "left")
    ok = F.col("status") == "ok"
    past_mean = F.when(ok, F.col("past_mean"))
    forecast_mean = F.when(ok, F.col("forecast_mean"))
    return out.select(
        *keys,
        "date",
        past_mean.alias("past_mean"),
        forecast_mean.alias("forecast_mean"),
        F.when(ok & (F.col("past_mean") != 0), (F.col("forecast_mean") - F.col("past_mean")) / F.col("past_mean")).alias("mean_change"),
        "status",
    )
