"""Small hand-worked inputs with known results: preparation, rollups, folds, smoothing, summaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.functions.columns import epoch_days, parse_day_label, whole_number
from panelcast.operators import forecast as fc
from panelcast.operators.calendar import changepoint_grid
from panelcast.operators.panel import cumulative_to_daily, join_measures, rollup_daily
from panelcast.sources.wide import rejected_rows, unpivot_days, valid_rows

DAYS = ["_2020_03_01", "_2020_03_02", "_2020_03_03", "_2020_03_04"]


def _wide(spark, rows, text_days=(), corrupt=True):
    fields = ["state string", "county_fips_code string", "county_name string", "state_fips_code string"]
    fields += [f"{d} {'string' if d in text_days else 'bigint'}" for d in DAYS]
    if corrupt:
        fields.append("_corrupt_record string")
    return spark.createDataFrame(rows, ", ".join(fields))


@pytest.fixture()
def cases(spark):
    rows = [
        ("AL", "01001", "Autauga", "01", 2, 5, 4, 10, None),
        ("AL", "01003", "Baldwin", "01", 0, None, 3, 7, None),
        ("AL", "01005", "Barbour", "01", 9, 9, 9, 20, None),
        ("AK", "02013", "Aleutians East", "02", 1, 1, 2, 4, None),
        ("AZ", "04001", "Apache", "04", 3, 6, 9, 12, None),
        # Made-up unparsable line and a row without its county code.
        (None, None, None, None, None, None, None, None, '{"state": "AL", "county_fips'),
        ("AL", None, "Nowhere", "01", 1, 1, 1, 1, None),
    ]
    return _wide(spark, rows)


@pytest.fixture()
def deaths(spark):
    rows = [
        ("AL", "01001", "Autauga", "1", 0, " 1 ", 1, 3),
        ("AL", "01003", "baldwin ", "1", 0, "0", 1, 1),
        ("AK", "02013", "Aleutians East", "2", 0, "+0", 0, 1),
        ("AZ", "04001", "Apache", "4", 1, "n/a", 2, 2),
    ]
    return _wide(spark, rows, text_days=("_2020_03_02",), corrupt=False)


def test_day_labels_accept_only_dates():
    assert parse_day_label("_2020_03_01") == dt.date(2020, 3, 1)
    assert parse_day_label("_2020_02_30") is None
    assert parse_day_label("_PARTITIONDATE") is None
    assert parse_day_label("_corrupt_record") is None
    assert parse_day_label("__2020_03_01", "__") == dt.date(2020, 3, 1)


def test_whole_number_text_rule(spark):
    values = [" 12 ", "-3", "+4", "", "n/a", "1.5", "12e3", "—", "NULL", None, "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(whole_number("v", df.schema["v"].dataType)).collect()]
    assert got == [12, -3, 4, None, None, None, None, None, None, None, None]


def test_validation_splits_rows(cases):
    assert cases.count() == valid_rows(cases).count() + rejected_rows(cases, "t").count()
    reasons = sorted(r.reason for r in rejected_rows(cases, "t").collect())
    assert reasons == ["corrupt_record", "missing_key"]


def test_unpivot_keeps_null_cells(cases):
    long = unpivot_days(valid_rows(cases))
    assert long.count() == 5 * len(DAYS)
    assert long.where(F.col("counts").isNull()).count() == 1


def test_preparation_and_rollup(cases, deaths):
    panel = join_measures(cases, deaths, bound="AM")
    assert panel.count() == 12
    assert {r.county_name for r in panel.collect()} == {"Autauga", "Baldwin", "Aleutians East"}
    history = rollup_daily(cumulative_to_daily(panel))
    got = {}
    for r in history.orderBy("state", "date").collect():
        got.setdefault(r.state, ([], []))
        got[r.state][0].append(r.deaths)
        got[r.state][1].append(r.cases)
    assert got == {"AK": ([0, 0, 0, 1], [0, 0, 1, 2]), "AL": ([0, 1, 1, 2], [0, 3, -1, 10])}
    assert history.columns == ["state", "date", "deaths", "cases"]


def test_empty_bound_result_is_empty(cases, deaths):
    assert join_measures(cases, deaths, bound="A").count() == 0


def test_daily_law_without_nulls(cases, deaths):
    daily = cumulative_to_daily(join_measures(cases, deaths)).where(F.col("county_fips_code") == "01001")
    rows = daily.orderBy("date").collect()
    assert sum(r.daily_cases for r in rows) == rows[-1].cases - rows[0].cases


def test_epoch_days(spark):
    df = spark.createDataFrame([(dt.date(2022, 2, 23),)], "d date")
    assert df.select(epoch_days("d")).first()[0] == 19046.0


def test_changepoint_grid_of_100_rows(spark):
    start = dt.date(2020, 1, 1)
    history = spark.createDataFrame([("X", start + dt.timedelta(days=i)) for i in range(100)], "state string, date date")
    rows = changepoint_grid(history).orderBy("cp_index").collect()
    assert len(rows) == 25
    assert rows[0].cp_row == 3 and rows[-1].cp_row == 79


def test_period_change_example(spark):
    start = dt.date(2020, 1, 1)
    preds = spark.createDataFrame(
        [("X", start + dt.timedelta(days=i), i >= 6, float(i + 1)) for i in range(8)],
        "state string, date date, is_future boolean, yhat double",
    )
    history = preds.where(~F.col("is_future")).select("state", "date", F.lit(1).alias("deaths"))
    status = spark.createDataFrame([("X", "ok")], "state string, status string")
    row = fc.summarize_forecast(preds, history, status, ["state"], periods=2).first()
    assert row.past_mean == pytest.approx(5.5)
    assert row.forecast_mean == pytest.approx(7.5)
    assert row.mean_change == pytest.approx(0.363636, abs=1e-6)


def test_zero_past_mean_gives_null_change(spark):
    start = dt.date(2020, 1, 1)
    preds = spark.createDataFrame(
        [("X", start + dt.timedelta(days=i), i >= 6, 0.0) for i in range(8)],
        "state string, date date, is_future boolean, yhat double",
    )
    history = preds.where(~F.col("is_future")).select("state", "date", F.lit(0).alias("deaths"))
    status = spark.createDataFrame([("X", "ok")], "state string, status string")
    assert fc.summarize_forecast(preds, history, status, ["state"], periods=2).first().mean_change is None
