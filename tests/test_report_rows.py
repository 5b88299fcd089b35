"""Rows of the report tables, on small frames with known models and forecasts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelcast.functions.columns import epoch_days
from panelcast.operators import forecast as fc
from panelcast.operators.solver import ModelConfig
from panelcast.plans import panel_jobs
from panelcast.plans.tables import CountyTables

DAY = dt.date(2022, 3, 1)


def _day(k: int) -> dt.date:
    return DAY + dt.timedelta(days=k)


@pytest.fixture(scope="module")
def models(spark):
    rows = [("A", "ok", [_day(0), _day(1), _day(2)], [0.01, -0.5, 0.009]), ("B", "error: x", [_day(0)], [9.0]), ("C", "ok", [], [])]
    return spark.createDataFrame(rows, "state string, status string, cp_date array<date>, delta array<double>")


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [("A", _day(k), k > 2, k + 0.5, k - 1.0, k + 2.0) for k in range(5)]
    return spark.createDataFrame(rows, "state string, date date, is_future boolean, yhat double, yhat_lower double, yhat_upper double")


def test_observed_regressor_values_win_over_forecasts(spark):
    values = {k: float(k % 7) for k in range(60) if k not in (20, 21)}  # two days without a value
    rows = [("A", _day(k), 1.0, values.get(k)) for k in range(60)]
    history = spark.createDataFrame(rows, "state string, date date, deaths double, cases double")
    _, spliced = fc.forecast_regressors(history, ["state"], ["cases"], 10, ModelConfig(n_changepoints=3, yearly_order=0))
    found = {r["date"]: r for r in spliced.collect()}
    assert set(found) == {_day(k) for k in range(70)}
    assert all(found[_day(k)]["value"] == v and not found[_day(k)]["is_forecast"] for k, v in values.items())
    assert all(found[_day(k)]["is_forecast"] and found[_day(k)]["value"] == pytest.approx(k % 7, abs=0.5) for k in (20, 21, *range(60, 70)))


def test_approximate_counts_and_quantiles(spark, odd_folder):
    reports = spark.read.parquet(os.path.join(odd_folder, "county_daily_reports.parquet"))
    exact = {r[0]: r[1] for r in reports.groupBy("state").agg(F.count_distinct("county_fips_code")).collect()}
    estimated = {r["state"]: r["approx_counties"] for r in panel_jobs.approx_distinct_counties(spark, odd_folder).collect()}
    assert estimated == pytest.approx(exact, rel=0.05)

    daily = {r[0]: sorted(r[1]) for r in CountyTables(spark, odd_folder).daily_panel().groupBy("date").agg(F.collect_list("daily_cases")).collect()}
    for row in panel_jobs.approx_daily_quantiles(spark, odd_folder).collect():
        values = daily[row["date"]]
        assert row["n_rows"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            first, last = values.index(row[name]) + 1, len(values) - values[::-1].index(row[name])
            assert first - 0.01 * len(values) <= max(q * len(values), 1) <= last + 0.01 * len(values) or first - 1 < q * len(values) <= last


def test_days_of_timestamps_keep_the_time_of_day(spark):
    table = spark.sql("select date'1970-01-03' as d, timestamp'1970-01-03 06:00:00 UTC' as t, cast(null as date) as n")
    assert tuple(table.select(epoch_days("d"), epoch_days("t"), epoch_days("n")).first()) == (2.0, 2.25, None)
