"""Forecasts that follow the report feed: refreshed states, alerts, and merges of growing feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from panelcast.plans import forecast_jobs
from panelcast.plans.tables import CASES, DEATHS, REPORTS, CountyTables
from panelcast.streaming.alert_jobs import earlier_forecast, stream_forecast_alerts

STATES = ["KY", "OH", "OK"]


@pytest.fixture(scope="module")
def few_states(spark, odd_folder, tmp_path_factory):
    """The wide tables of three states; the feed is written by each test."""
    folder = str(tmp_path_factory.mktemp("states"))
    for name in (CASES, DEATHS):
        spark.read.parquet(os.path.join(odd_folder, f"{name}.parquet")).where(F.col("state").isin(STATES)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def reports(spark, odd_folder):
    return spark.read.parquet(os.path.join(odd_folder, f"{REPORTS}.parquet")).where(F.col("state").isin(STATES))


def _folder(few_states, scratch, name):
    """A folder with links to the wide tables and a feed of its own."""
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    for table in (CASES, DEATHS):
        os.symlink(f"{few_states}/{table}.parquet", f"{folder}/{table}.parquet")
    return folder, f"{folder}/{REPORTS}.parquet"


def _rows(df, digits=9):
    return sorted((tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_scenarios_share_one_model(spark, few_states, scratch):
    """One run with the given factors, one with the user's own table, and the plain forecast, on the same stored models."""
    found = {(r["state"], r["scenario"], r["date"]): r for r in forecast_jobs.forecast_case_scenarios(spark, few_states, out=scratch).collect()}
    assert len(found) == 3 * 3 * 90 and spark.read.parquet(f"{scratch}/models").count() == 3
    for (state, scenario, date), row in found.items():
        expected = found[state, "expected", date]
        assert row["difference"] == row["yhat"] - expected["yhat"]
        assert row["cases"] == expected["cases"] * {"halved": 0.5, "expected": 1, "doubled": 2}[scenario]
        assert found[state, "doubled", date]["difference"] == pytest.approx(-2 * found[state, "halved", date]["difference"], abs=1e-6)
    plain = forecast_jobs.forecast_deaths_with_regressors(spark, few_states).where("date > '2022-10-17'").collect()
    assert {(r["state"], r["date"]): r["yhat"] for r in plain} == pytest.approx({k[::2]: r["yhat"] for k, r in found.items() if k[1] == "expected"})

    own = spark.createDataFrame([("wave", "OH", dt.date(2022, 11, 1), 900)], "scenario string, state string, date date, cases long")
    rows = {r["scenario"]: r for r in forecast_jobs.forecast_case_scenarios(spark, few_states, own, scratch).where("state = 'OH' and date = '2022-11-01'").collect()}
    assert set(rows) == {"expected", "wave"} and rows["wave"]["cases"] == 900
    assert rows["expected"]["yhat"] == found["OH", "expected", dt.date(2022, 11, 1)]["yhat"]


def test_recent_days_do_not_reach_the_earlier_forecast(spark, few_states):
    history = CountyTables(spark, few_states).state_history().cache()
    recent = F.col("date") > F.lit(dt.date(2022, 7, 19))
    changed = history.withColumns({c: F.when(recent, F.col(c) + 500).otherwise(F.col(c)) for c in ("deaths", "cases")})
    assert _rows(earlier_forecast(history)) == _rows(earlier_forecast(changed))
