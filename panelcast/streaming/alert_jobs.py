"""Streamed reports compared with a forecast that was made before them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.backtest import past_forecasts
from panelcast.operators.feed import REPORT_KEY
from panelcast.operators.panel import cumulative_to_daily, rollup_daily
from panelcast.plans.forecast_jobs import CONFIG, PERIODS, STATE
from panelcast.plans.tables import CountyTables
from panelcast.session import is_written, materialize, work_path
from panelcast.streaming.feed_jobs import LATEST_SCHEMA, drain, ingest_stream, merge_reports, report_stream
from panelcast.streaming.keyed_log import read_batch, read_current, write_batch

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("n_counties", T.LongType()),
        T.StructField("observed", T.LongType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("verdict", T.StringType()),
    ]
)


def earlier_forecast(history: DataFrame, periods: int = PERIODS, store: str | None = None) -> DataFrame:
    """Each state's deaths forecast as it was ``periods`` days before the end of its history: state, date, yhat and bounds.

    Later days don't reach it. States whose fit fails have no rows.
    """
    last = history.groupBy(*STATE).agg(F.max("date").alias("_last"))
    known = history.join(last, STATE).where(F.datediff("_last", "date") >= periods)
    cutoffs = known.groupBy(*STATE).agg(F.max("date").alias("cutoff"))
    made = past_forecasts(known, cutoffs, STATE, "deaths", ["cases"], periods, CONFIG, store)
    return made.where(F.col("yhat").isNotNull()).select(*STATE, "date", "yhat", "yhat_lower", "yhat_upper")


def judge_days(panel: DataFrame, reports: DataFrame, forecast: DataFrame) -> DataFrame:
    """One row per forecast day with reports: counties heard from, observed deaths, the forecast and the verdict.

    ``panel`` holds cumulative figures and ``reports`` the latest ones per
    county and day, which replace them. The verdict is 'above' or 'below'
    outside the forecast's band and 'within' inside it.
    """
    observed = rollup_daily(cumulative_to_daily(merge_reports(panel, reports))).select(*STATE, "date", F.col("deaths").alias("observed"))
    heard = reports.groupBy(*STATE, F.col("report_date").alias("date")).agg(F.count_distinct("county_fips_code").alias("n_counties"))
    above, below = F.col("observed") > F.col("yhat_upper"), F.col("observed") < F.col("yhat_lower")
    verdict = F.when(above, "above").when(below, "below").otherwise("within")
    days = forecast.join(heard, [*STATE, "date"]).join(observed, [*STATE, "date"])
    return days.withColumn("verdict", verdict).select(*VERDICT_SCHEMA.fieldNames())


def stream_forecast_alerts(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The verdict on every state day that the streamed reports tell about, against a forecast made 90 days earlier.

    The forecast is fitted once and stored under ``out`` with the days of the
    panel that it covers. Each micro-batch upserts its reports, then judges
    the days of the states it touched from the stored tables. So neither the
    order of reports nor batch boundaries matter, and a batch that is repeated
    after a stop replaces its own rows. ``out``/alerts holds the days outside
    the band as of each batch: a later correction also takes an alert back.
    """
    root = out or work_path(spark, "forecast_alerts")
    paths = {name: os.path.join(root, name) for name in ("forecast", "panel", "reports", "days", "alerts")}
    tables = CountyTables(spark, folder)
    if not is_written(spark, paths["panel"]):
        forecast = materialize(earlier_forecast(tables.state_history(), store=os.path.join(root, "models")), paths["forecast"])
        first = forecast.agg(F.min("date")).first()[0]
        # The day before the first one gives it something to subtract.
        days = [day for day in tables.days() if first and day >= first]
        materialize(tables.panel(last_days=len(days) + 1), paths["panel"])
    forecast, panel = spark.read.parquet(paths["forecast"]), spark.read.parquet(paths["panel"])

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df, paths["reports"], batch_id)
        touched = read_batch(spark, paths["reports"], LATEST_SCHEMA, batch_id).select(*STATE).distinct()
        reports = read_current(spark, paths["reports"], LATEST_SCHEMA, REPORT_KEY)
        own = [table.join(touched, STATE, "left_semi") for table in (panel, reports, forecast)]
        write_batch(judge_days(*own), paths["days"], batch_id)
        current = read_current(spark, paths["days"], VERDICT_SCHEMA, [*STATE, "date"])
        write_batch(current.where("verdict != 'within'"), paths["alerts"], batch_id)

    stream = report_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    drain(ingest_stream(stream), "update", os.path.join(root, "_checkpoint"), handle)
    return read_current(spark, paths["days"], VERDICT_SCHEMA, [*STATE, "date"])


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The state days outside their forecast's band, as of the last batch of ``stream_forecast_alerts``."""
    return read_current(spark, os.path.join(out, "alerts"), VERDICT_SCHEMA)
