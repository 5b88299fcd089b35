"""Laws of the stored tables, sources and forecasts that have no SQL statement."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.panel import join_measures
from panelcast.operators import forecast as fc
from panelcast.operators.panel import repair_cumulative
from panelcast.operators.predict import with_intervals
from panelcast.plans import forecast_jobs, panel_jobs
from panelcast.plans.tables import CASES, DEATHS, CountyTables, WideSource


@pytest.fixture(scope="module")
def history(spark):
    """Made-up weekly-patterned daily deaths of four states; cases lead them."""
    start = dt.date(2020, 1, 1)
    rows = [
        (f"S{s}", start + dt.timedelta(days=d), float((d * (s + 3) + d % 7 * 5) % 40 + d // 20), float(d % 7 * 30 + d))
        for s in range(4)
        for d in range(760)
    ]
    return spark.createDataFrame(rows, "state string, date date, deaths double, cases double").cache()


def _fitted(spark, store):
    return {r["state"]: r["n"] for r in spark.read.parquet(store).groupBy("state").agg(F.count("*").alias("n")).collect()}


def test_stored_models_are_reused_until_their_rows_or_settings_change(spark, history, scratch):
    store = os.path.join(scratch, "models")

    def fit(df, regressors=()):
        return fc.fit_or_resume(df, ["state"], "date", "deaths", regressors, store=store, batches=3)

    some = history.where("state < 'S2'")
    assert fit(some).count() == 2 and fit(some).count() == 2
    assert _fitted(spark, store) == {"S0": 1, "S1": 1}
    # A stopped run left two states; the rest is fitted now.
    assert fit(history).count() == 4
    assert _fitted(spark, store) == {"S0": 1, "S1": 1, "S2": 1, "S3": 1}
    # One state loses its last day, so only that state is fitted again.
    changed = history.where("state != 'S3' or date < '2022-01-29'")
    models = fit(changed)
    assert _fitted(spark, store) == {"S0": 1, "S1": 1, "S2": 1, "S3": 2}
    assert models.where("state = 'S3'").first()["last_date"] == dt.date(2022, 1, 28)
    assert {r["regressors"][0] for r in fit(history, ["cases"]).collect()} == {"cases"}
    assert sum(_fitted(spark, store).values()) == 9


def test_more_series_are_fitted_in_more_tasks(spark, scratch, monkeypatch):
    spread, fit_models = [], fc.fit_models

    def noted(df, keys, date, target, regressors, config, partitions=None, settings=None):
        spread.append(partitions)
        return fit_models(df, keys, date, target, regressors, config, partitions, settings)

    monkeypatch.setattr(fc, "fit_models", noted)
    few = 2 * spark.sparkContext.defaultParallelism
    short = spark.range(3 * few).select(F.col("id").alias("state"), F.lit(dt.date(2020, 1, 1)).alias("date"), F.lit(1.0).alias("deaths"))
    fc.fit_or_resume(short, ["state"], "date", "deaths", store=os.path.join(scratch, "few"))
    monkeypatch.setattr(fc, "SERIES_PER_TASK", 1)
    fc.fit_or_resume(short, ["state"], "date", "deaths", store=os.path.join(scratch, "many"))
    assert spread == [few, 3 * few]


def test_regressors_are_spliced_without_joining_days(history, scratch):
    stores = {"regressors": os.path.join(scratch, "regressors"), "target": os.path.join(scratch, "models")}
    run = fc.forecast_with_regressors(history, ["state"], "deaths", ["cases"], 90, stores=stores)
    plan = run["predictions"]._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not [line for line in joins if "date#" in line]


def test_days_without_weather_stay_in_the_history(spark, history):
    last = history.agg(F.max("date")).first()[0]
    gaps = history.withColumn("temp", F.when((F.col("state") != "S1") & (F.col("date") < last), F.dayofyear("date") % 30 + 0.5))
    run = fc.forecast_with_regressors(gaps, ["state"], "deaths", ["cases", "temp"], 90, skip_incomplete=True)
    status = fc.model_status(run["models"], ["state"], run["regressor_models"])
    rows = {r["state"]: r for r in fc.summarize_forecast(run["predictions"], gaps, status, ["state"]).collect()}
    assert {r["date"] for r in rows.values()} == {last} and len(rows) == 4
    assert rows["S1"]["status"] != "ok" and rows["S1"]["forecast_mean"] is None
    assert all(rows[s]["status"] == "ok" and rows[s]["past_mean"] is not None for s in ("S0", "S2", "S3"))


def test_no_regressors_give_an_empty_table_with_keys(history):
    _, values = fc.forecast_regressors(history, ["state"], [])
    assert values.columns == ["state", "regressor", "date", "value", "is_forecast"] and values.isEmpty()


def test_repair_of_dips_gaps_and_corrections(spark):
    counts = [None, 5, 9, 7, 9, None, 8]
    rows = [("A", "1", dt.date(2022, 1, 1 + k), "cases", c) for k, c in enumerate(counts)]
    long = spark.createDataFrame(rows + rows[:3], "state string, county_fips_code string, date date, measure string, counts long")
    found = repair_cumulative(long).orderBy("date").collect()
    assert [r["cases"] for r in found] == [None, 5, 8, 8, 8, 8, 8] and [r["daily_cases"] for r in found] == [0, 0, 3, 0, 0, 0, 0]
    assert {(r["deaths"], r["daily_deaths"]) for r in found} == {(None, 0)}


def test_bands_match_simulated_trend_changes(spark):
    """25 changes per unit of time with Laplace sizes, 10 to 90 days beyond 1,000 days of history."""
    draws, names = np.random.default_rng(5), "_t sigma _cp_scale _cp_count weekly yearly extra yhat y_scale"
    cases = [(1 + h, sigma, size, 25, 0.2, 0.1, 0.0, 5.0, 10.0) for h in (0.03, 0.06, 0.09) for sigma in (0.02, 0.1) for size in (0.1, 0.5, 1.0)]
    table = with_intervals(spark.createDataFrame(cases, names.split()))
    for r in table.collect():
        h, values = r["_t"] - 1, draws.normal(size=100_000) * r["sigma"]
        changes = draws.poisson(25 * h, len(values))
        for k in range(changes.max()):
            on = changes > k
            values[on] += 1.3 * r["_cp_scale"] * draws.laplace(size=on.sum()) * draws.random(on.sum()) * h
        low, high = np.quantile(values * 10, [0.1, 0.9])
        assert r["yhat_upper"] - r["yhat_lower"] == pytest.approx(high - low, rel=0.15)


def test_panel_from_other_sources(spark, odd_folder, scratch):
    tables = CountyTables(spark, odd_folder)
    path = os.path.join(scratch, "cases")
    tables.cases().write.json(path)
    tables.deaths().write.mode("overwrite").saveAsTable("deaths_by_county")
    sources = {CASES: WideSource(path, "json", schema=tables.cases().schema), DEATHS: WideSource("deaths_by_county", "table")}
    want, found = panel_jobs.prepare_county_panel(spark, odd_folder), panel_jobs.prepare_county_panel(spark, "/none", sources=sources)
    assert want.exceptAll(found).isEmpty() and found.exceptAll(want).isEmpty()
    loaded = panel_jobs.load_warehouse_counts(spark, "/none", "deaths_by_county", "table")
    assert loaded.count() == panel_jobs.load_warehouse_counts(spark, odd_folder).count()
    spark.sql("drop table deaths_by_county")


def test_latest_days_read_few_columns(spark, odd_folder):
    for job in (panel_jobs.state_case_fatality, panel_jobs.top_rising_counties):
        plan = job(spark, odd_folder)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 2 and "_2021_01_01" not in plan


def test_daily_panel_shuffles_wide_rows_only(spark, small_folder):
    daily = CountyTables(spark, small_folder).daily_panel()
    above_unpivot, single, below = daily._jdf.queryExecution().executedPlan().toString().split("Generate")
    above_repeated = single.rsplit("FileScan", 1)[1]
    # Long rows are never shuffled, and sorted only for counties with repeated keys.
    assert not any(step in above_unpivot for step in ("Exchange", "Sort", "Window"))
    assert "Window" in above_repeated and "Exchange" not in above_repeated
    for part in (single, below):
        assert "SortMergeJoin" in part and part.count("Exchange") == 2
    daily.collect()
    final = daily._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") == 2


def test_state_forecast_agrees_with_the_full_run(spark, odd_folder):
    ranked = {r["state"]: r for r in forecast_jobs.forecast_all_states(spark, odd_folder).collect()}
    one = forecast_jobs.forecast_one_state(spark, odd_folder, "AL").first()
    assert one["forecast_mean"] == pytest.approx(ranked["AL"]["forecast_mean"], rel=1e-6)
    future = forecast_jobs.forecast_deaths_with_regressors(spark, odd_folder).where(F.col("date") > one["date"])
    mean = future.where("state = 'AL'").agg(F.avg("yhat")).first()[0]
    assert mean == pytest.approx(one["forecast_mean"], rel=1e-6)


def test_nowcast_reads_and_shuffles_each_report_once(spark, odd_folder):
    plan = panel_jobs.nowcast_recent_reports(spark, odd_folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Window" not in plan


def test_joined_counties_stay_spread(spark):
    """Partitions of the join are not merged by their compressed size, which says little about their memory."""
    days = [f"{n} AS _2020_03_{n:02d}" for n in range(1, 31)]
    ids = ["IF(id % 2 = 0, 'AL', 'TX') AS state", "CAST(id AS string) AS county_fips_code", "'x' AS county_name", "'01' AS state_fips_code"]
    wide = spark.range(40).selectExpr(*ids, *days)
    joined = join_measures(wide, wide)
    assert joined.count() == 40 * 30
    assert joined.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
