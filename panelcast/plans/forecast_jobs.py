"""Forecasting jobs over the county tables: per-state and per-county models, forecasts and reports.

The state series is ``state_daily_history`` (target deaths, regressor
cases). Fitted model tables are written under the session's checkpoint
folder and read back, so each series is fitted once per role and every
report reuses the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import backtest as bt
from panelcast.operators import forecast as fc
from panelcast.operators import report
from panelcast.operators.calendar import changepoint_grid, future_calendar, scale_series, seasonal_features
from panelcast.operators.model import PUBLIC_MODEL_COLUMNS
from panelcast.operators.panel import long_counts, repair_cumulative
from panelcast.operators.pooled import learn_weights, pooled_forecast, series_spans
from panelcast.operators.reconcile import forecast_errors, reconcile
from panelcast.operators.selection import SETTINGS
from panelcast.operators.solver import ModelConfig
from panelcast.plans.tables import CountyTables, WideSource
from panelcast.session import materialize, work_path
from panelcast.sources import sinks

STATE = ["state"]
COUNTY = ["state", "county_fips_code"]
PERIODS = 90
CONFIG = ModelConfig()


def _history(spark: SparkSession, folder: str, bound: str | None = None) -> DataFrame:
    return materialize(CountyTables(spark, folder).state_history(bound), work_path(spark, "state_history"))


def _county_history(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(CountyTables(spark, folder).county_history(), work_path(spark, "county_history"))


def series_forecast(
    spark: SparkSession, history: DataFrame, keys: list[str], name: str, regressors=("cases",), skip_incomplete=False, settings=None
) -> dict:
    """Regressor and target fits for every series of ``keys``, stored, with predictions materialized."""
    stores = {"regressors": work_path(spark, f"{name}_regressor_models"), "target": work_path(spark, f"{name}_models")}
    out = fc.forecast_with_regressors(history, keys, "deaths", list(regressors), PERIODS, CONFIG, stores, skip_incomplete, settings=settings)
    out["predictions"] = materialize(out["predictions"], work_path(spark, f"{name}_predictions"))
    out["status"] = fc.model_status(out["models"], keys, out["regressor_models"])
    return out


def state_forecast(spark: SparkSession, history: DataFrame, name: str = "state_forecast", regressors=("cases",)) -> dict:
    """Regressor and target fits for every state, stored, with predictions materialized."""
    return series_forecast(spark, history, STATE, name, regressors)


# ---------------------------------------------------------------- model features


def future_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every state's history dates plus 90 future days."""
    return future_calendar(CountyTables(spark, folder).state_history(), STATE, PERIODS)


def seasonal_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and yearly Fourier terms of every forecast calendar date."""
    return seasonal_features(future_calendar(CountyTables(spark, folder).state_history(), STATE, PERIODS), CONFIG)


def changepoint_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate changepoint dates of each state series."""
    return changepoint_grid(CountyTables(spark, folder).state_history(), STATE, CONFIG)


def scale_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state time span, target scale and regressor standardization."""
    return scale_series(CountyTables(spark, folder).state_history(), STATE, "deaths", ["cases"])


def backtest_folds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-origin cutoffs of every state series."""
    return bt.folds(CountyTables(spark, folder).state_history(), STATE)


def linear_trend_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line in time plus a linear cases effect, per state."""
    return report.linear_trend(CountyTables(spark, folder).state_history(), STATE, "deaths", "cases")


def seasonal_naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next 90 days repeating the same weekday of each state's last observed week."""
    return report.seasonal_naive(CountyTables(spark, folder).state_history(), STATE, "deaths", PERIODS)


def naive_backtest_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Last-value forecast on the standard folds; rolling RMSE by horizon."""
    history = _history(spark, folder)
    errors = bt.naive_backtest(history, bt.folds(history, STATE), STATE, "deaths")
    return bt.rolling_rmse(errors, STATE)


# ---------------------------------------------------------------- fitted models


def fit_series_models(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One model row per state: deaths on trend, seasonality and cases.

    The model table is stored at ``out``. Jobs that take the same folder for
    their models, such as ``significant_changepoints`` and, as its "models",
    ``forecast_all_states``, reuse it without fitting again.
    """
    history = _history(spark, folder)
    models = fc.fit_or_resume(history, STATE, "date", "deaths", ["cases"], CONFIG, out or work_path(spark, "state_models"))
    return models.select(*STATE, *PUBLIC_MODEL_COLUMNS)


def predict_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's deaths forecast split into trend, weekly, yearly and regressor parts."""
    out = state_forecast(spark, _history(spark, folder))
    return out["predictions"].select("state", "date", "is_future", "trend", "weekly", "yearly", "extra", "yhat")


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """80% bounds of each state's deaths forecast."""
    out = state_forecast(spark, _history(spark, folder))
    return out["predictions"].select("state", "date", "yhat", "yhat_lower", "yhat_upper")


def forecast_regressors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's cases forecast on its own, spliced with observed cases."""
    history = _history(spark, folder)
    _, values = fc.forecast_regressors(history, STATE, ["cases"], PERIODS, CONFIG, work_path(spark, "regressor_models"))
    return values.select("state", "regressor", "date", "value", "is_forecast")


def forecast_deaths_with_regressors(spark: SparkSession, folder: str, settings: str | None = None) -> DataFrame:
    """Deaths forecast with observed cases in the past and forecast cases in the future.

    ``settings`` names a stored table of each state's own model settings, as
    ``tune_state_models`` chooses them; other states use the default ones.
    """
    history = _history(spark, folder)
    own = None
    fitted = history
    if settings:
        own = SETTINGS
        defaults = {column: F.coalesce(F.col(column), F.lit(getattr(CONFIG, name))) for name, column in own.items()}
        fitted = history.join(spark.read.parquet(settings), STATE, "left").withColumns(defaults)
    out = series_forecast(spark, fitted, STATE, "state_forecast", settings=own)
    return report.prediction_table(out["predictions"], history, STATE, "deaths")


def forecast_case_scenarios(
    spark: SparkSession,
    folder: str,
    scenarios: DataFrame | None = None,
    out: str | None = None,
    sources: dict[str, WideSource] | None = None,
) -> DataFrame:
    """Each state's deaths forecast for other future cases than expected: state, scenario, date, cases, yhat, difference.

    ``scenarios`` is the user's own table of scenario, state, date and cases.
    Without it, the expected cases are halved and doubled. The scenario
    'expected' is always there, and the differences are against it. Models are
    kept under ``out`` and fitted once for all scenarios.
    """
    root = out or work_path(spark, "scenarios")
    history = materialize(CountyTables(spark, folder, sources or {}).state_history(), f"{root}/history")
    ahead = future_calendar(history.where(F.col("deaths").isNotNull()), STATE, PERIODS).where("is_future")
    batches = fc.RESUMABLE_BATCHES if out else 1
    _, values = fc.forecast_regressors(history, STATE, ["cases"], PERIODS, CONFIG, f"{root}/regressor_models", ahead, batches)
    expected = materialize(values.select("state", "date", F.col("value").alias("cases")), f"{root}/expected_cases")
    factors = {"expected": 1.0} if scenarios is not None else {"halved": 0.5, "expected": 1.0, "doubled": 2.0}
    named = F.inline(F.array(*[F.struct(F.lit(n).alias("scenario"), (F.col("cases") * f).alias("cases")) for n, f in factors.items()]))
    table = expected.select("state", "date", named)
    if scenarios is not None:
        own = scenarios.where("scenario != 'expected'").withColumn("cases", F.col("cases").cast("double"))
        table = table.unionByName(own.select(table.columns))
    models = fc.fit_or_resume(history, STATE, "date", "deaths", ["cases"], CONFIG, f"{root}/models", batches)
    return fc.forecast_scenarios(models, table, STATE, ["cases"], "expected", CONFIG)


def significant_changepoints(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Changepoint dates where a state's fitted slope changes by at least 0.01; ``models`` is a stored model table."""
    history = _history(spark, folder)
    models = fc.fit_or_resume(history, STATE, "date", "deaths", ["cases"], CONFIG, models or work_path(spark, "state_models"))
    return report.significant_changepoints(models, STATE)


def forecast_one_state(spark: SparkSession, folder: str, state: str = "AL") -> DataFrame:
    """The whole forecast for one state, as its summary row."""
    history = materialize(CountyTables(spark, folder).state_history(state=state), work_path(spark, "one_state_history"))
    out = state_forecast(spark, history, "one_state")
    return fc.summarize_forecast(out["predictions"], history, out["status"], STATE, PERIODS)


def forecast_states_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths forecast with cases, temperature and humidity as regressors, per state.

    Days without weather take no part in the fits, but stay in the history
    that the summary is about.
    """
    from panelcast.operators.analytics import attach_weather

    t = CountyTables(spark, folder)
    regs = ["cases", "mean_temp_c", "relative_humidity"]
    history = materialize(attach_weather(t.state_history(), t.weather()), work_path(spark, "weather_history"))
    out = series_forecast(spark, history, STATE, "weather_forecast", regs, skip_incomplete=True)
    return fc.summarize_forecast(out["predictions"], history, out["status"], STATE, PERIODS)


# ---------------------------------------------------------------- backtests


def _state_backtest(spark: SparkSession, history: DataFrame, intervals: bool = False) -> DataFrame:
    folds = bt.folds(history, STATE)
    store = work_path(spark, "state_backtest_models")
    return materialize(
        bt.backtest_forecasts(history, folds, STATE, "deaths", ["cases"], CONFIG, store, intervals=intervals),
        work_path(spark, "state_backtest"),
    )


def backtest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's deaths model refitted at every cutoff, predicting the held-out days."""
    return _state_backtest(spark, _history(spark, folder))


def backtest_rolling_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest RMSE by horizon per state, smoothed over a tenth of the test points."""
    errors = _state_backtest(spark, _history(spark, folder)).withColumn("error", F.col("actual") - F.col("yhat"))
    return bt.rolling_rmse(errors, STATE)


def backtest_interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of held-out deaths inside each fold's 80% band, per state and 30-day horizon bucket."""
    backtest = _state_backtest(spark, _history(spark, folder), intervals=True)
    return bt.interval_coverage(backtest, STATE)


def error_chart_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every backtest point's absolute error with the rolling RMSE line, written by state."""
    backtest = _state_backtest(spark, _history(spark, folder))
    table = report.error_chart(backtest, STATE)
    return sinks.write_partitioned(table, out or work_path(spark, "error_charts"), STATE)


def model_vs_naive_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Model backtest RMSE against the last-value baseline, per state and horizon."""
    history = _history(spark, folder)
    model_errors = _state_backtest(spark, history).withColumn("error", F.col("actual") - F.col("yhat"))
    naive_errors = bt.naive_backtest(history, bt.folds(history, STATE), STATE, "deaths")
    return report.compare_rmse(bt.rolling_rmse(model_errors, STATE), bt.rolling_rmse(naive_errors, STATE), STATE)


# ---------------------------------------------------------------- reports and the full run


def forecast_chart_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each state's forecast chart data with changepoint marks and title, written by state."""
    history = _history(spark, folder)
    run = state_forecast(spark, history)
    summary = fc.summarize_forecast(run["predictions"], history, run["status"], STATE, PERIODS)
    table = report.forecast_chart(run["predictions"], history, run["models"], summary, STATE, "deaths", PERIODS)
    return sinks.write_partitioned(table, out or work_path(spark, "forecast_charts"), STATE)


def forecast_all_states(
    spark: SparkSession,
    folder: str,
    bound: str | None = None,
    out: str | None = None,
    sources: dict[str, WideSource] | None = None,
) -> DataFrame:
    """The full run: every state forecast, summarized, ranked and exported.

    ``sources`` names other places for the wide tables, such as JSON lines or
    warehouse tables, see ``CountyTables``.

    Writes, under ``out``: the summary rows as JSON lines, the one-row global
    summary, and the forecast and error chart tables partitioned by state.
    Model tables live under ``out`` too, so rerunning with the same ``out``
    after a stop reuses every model already fitted to the same rows.
    """
    root = out or work_path(spark, "forecast_run")
    history = materialize(CountyTables(spark, folder, sources or {}).state_history(bound), f"{root}/history")
    stores = {"regressors": f"{root}/regressor_models", "target": f"{root}/models"}
    batches = fc.RESUMABLE_BATCHES if out else 1
    run = fc.forecast_with_regressors(history, STATE, "deaths", ["cases"], PERIODS, CONFIG, stores, batches=batches)
    predictions = materialize(run["predictions"], f"{root}/predictions")
    status = fc.model_status(run["models"], STATE, run["regressor_models"])
    summary = materialize(fc.summarize_forecast(predictions, history, status, STATE, PERIODS), f"{root}/summary_table")
    ranked = report.rank_by_forecast(summary, STATE)
    sinks.write_json_lines(ranked, f"{root}/summary")
    sinks.write_json_lines(report.summarize_run(summary), f"{root}/run_summary")
    charts = report.forecast_chart(predictions, history, run["models"], summary, STATE, "deaths", PERIODS)
    sinks.write_partitioned(charts, f"{root}/forecast_charts", STATE)
    folds = bt.folds(history, STATE)
    backtest = materialize(
        bt.backtest_forecasts(history, folds, STATE, "deaths", ["cases"], CONFIG, f"{root}/backtest_models", batches=batches),
        f"{root}/backtest",
    )
    sinks.write_partitioned(report.error_chart(backtest, STATE), f"{root}/error_charts", STATE)
    return ranked


def summarize_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """One global row over the per-state forecast summaries."""
    history = _history(spark, folder)
    run = state_forecast(spark, history)
    summary = fc.summarize_forecast(run["predictions"], history, run["status"], STATE, PERIODS)
    return report.summarize_run(summary)


# ---------------------------------------------------------------- county grain


def county_forecast_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Forecast summary per county (target daily deaths, regressor daily cases), written by state."""
    history = _county_history(spark, folder)
    root = out or work_path(spark, "county_forecast")
    stores = {"regressors": f"{root}/regressor_models", "target": f"{root}/models"}
    batches = fc.RESUMABLE_BATCHES if out else 1
    run = fc.forecast_with_regressors(history, COUNTY, "deaths", ["cases"], PERIODS, CONFIG, stores, batches=batches)
    predictions = materialize(run["predictions"], f"{root}/predictions")
    status = fc.model_status(run["models"], COUNTY, run["regressor_models"])
    summary = fc.summarize_forecast(predictions, history, status, COUNTY, PERIODS)
    return sinks.write_partitioned(summary, f"{root}/summary", ["state"])


def top_county_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The 60 counties with the highest forecast daily deaths over the next 90 days, ranked."""
    return report.top_forecasts(county_forecast_summary(spark, folder), COUNTY, 60)


def county_forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per county: daily deaths forecast with 80% bounds, observed cases in the past and forecast cases after.

    The county grain of forecast_deaths_with_regressors: every county's cases
    are forecast on their own, deaths are fitted on observed cases and
    predicted on the splice. Both fit stages group by county, so a task holds
    one county's days at a time.
    """
    history = _county_history(spark, folder)
    run = series_forecast(spark, history, COUNTY, "county_intervals")
    return report.prediction_table(run["predictions"], history, COUNTY, "deaths")


def reconcile_county_forecasts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """State and county deaths forecasts, adjusted so that a state's counties add up to it on every future day.

    One row per series and day: level, state, county_fips_code, date, base (the
    series' own forecast), error_variance, adjusted. Written by state under
    ``out``; models are kept there, so a stopped run resumes.
    """
    tables = CountyTables(spark, folder)
    root, batches = out or work_path(spark, "reconciled"), fc.RESUMABLE_BATCHES if out else 1
    counties = materialize(tables.county_history(), f"{root}/county_history")
    states = materialize(counties.groupBy("state", "date").agg(*(F.sum(c).alias(c) for c in ("deaths", "cases"))), f"{root}/state_history")
    stores = {"regressors": f"{root}/regressor_models", "target": f"{root}/state_models"}
    run = fc.forecast_with_regressors(states, STATE, "deaths", ["cases"], PERIODS, CONFIG, stores, batches=batches)
    _, predicted = fc.forecast_univariate(counties, COUNTY, "deaths", PERIODS, CONFIG, f"{root}/county_models", batches)
    above = materialize(forecast_errors(run["predictions"], states, STATE, "deaths"), f"{root}/state_base")
    below = materialize(forecast_errors(predicted, counties, COUNTY, "deaths"), f"{root}/county_base")
    above, below = reconcile(above, below, STATE)
    columns = ["level", *COUNTY, "date", "base", "error_variance", "adjusted"]
    both = above.withColumns({"level": F.lit("state"), "county_fips_code": F.lit(None).cast("string")}).select(columns)
    both = both.unionByName(below.withColumn("level", F.lit("county")).select(columns))
    return sinks.write_partitioned(both, f"{root}/adjusted", STATE)


def forecast_univariate_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Every county's daily deaths forecast from its own history, with bounds."""
    history = _county_history(spark, folder)
    models, predicted = fc.forecast_univariate(history, COUNTY, "deaths", PERIODS, CONFIG, work_path(spark, "county_models"))
    return report.univariate_table(predicted, history, models, COUNTY, "deaths", PERIODS)


def county_backtest_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Univariate deaths backtest per county on the standard folds; rolling RMSE by horizon."""
    history = _county_history(spark, folder)
    folds = bt.folds(history, COUNTY)
    backtest = materialize(
        bt.backtest_forecasts(history, folds, COUNTY, "deaths", [], CONFIG, work_path(spark, "county_backtest_models")),
        work_path(spark, "county_backtest"),
    )
    return bt.rolling_rmse(backtest.withColumn("error", F.col("actual") - F.col("yhat")), COUNTY)


def forecast_counties_pooled(
    spark: SparkSession, folder: str, out: str | None = None, sources: dict[str, WideSource] | None = None
) -> DataFrame:
    """Every county's daily deaths from one model of all counties: the last 90 days as a check, and the next 90.

    The forecast of past days is made from earlier days alone, repaired
    without the later ones, so that its errors show what to expect of the
    other. Counties without any count of deaths are left out. ``out`` gets the
    repaired panel, the two models (feature, weight) and the forecasts by
    state; ``sources`` names other places for the wide tables, see
    ``CountyTables``.
    """
    t = CountyTables(spark, folder, sources or {})
    root = out or work_path(spark, "pooled_forecast")
    counts = long_counts(t.cases(), t.deaths())
    panel = materialize(repair_cumulative(counts), f"{root}/panel")
    counties = panel.where("deaths is not null").select(*COUNTY).distinct()
    last = panel.agg(F.max("date")).first()[0] or t.days()[-1]
    earlier = last - dt.timedelta(days=PERIODS)
    forecasts = {}
    for name, end, known in (
        ("check", earlier, repair_cumulative(counts.where(F.col("date") <= F.lit(earlier)))),
        ("future", last, panel),
    ):
        spans = materialize(series_spans(known, COUNTY, "daily_deaths", end, PERIODS), f"{root}/{name}_spans")
        weights = materialize(learn_weights(spans, COUNTY, end, PERIODS), f"{root}/{name}_model")
        forecasts[name] = pooled_forecast(counties, spans, weights, COUNTY, end, PERIODS)
    actual = panel.where(F.col("date") > F.lit(earlier)).select(*COUNTY, "date", F.col("daily_deaths").alias("actual"))
    past = forecasts["check"].join(actual, [*COUNTY, "date"]).select(*COUNTY, "date", F.lit(False).alias("is_future"), "actual", "yhat")
    future = forecasts["future"].select(
        *COUNTY, "date", F.lit(True).alias("is_future"), F.lit(None).cast("bigint").alias("actual"), "yhat"
    )
    return sinks.write_partitioned(past.union(future), f"{root}/forecasts", ["state"])
