"""The forecast that one model of all counties gives."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.panel import long_counts, repair_cumulative
from panelcast.operators.pooled import FEATURES, learn_weights, pooled_forecast, series_spans
from panelcast.plans import forecast_jobs
from panelcast.plans.tables import DEATHS, CountyTables, WideSource
from panelcast.sources.wide import day_columns

LAST = dt.date(2022, 6, 30)
COUNTY = ["state", "county_fips_code"]


def _daily(spark, values: dict[str, np.ndarray]):
    rows = [(k, LAST - dt.timedelta(days=len(v) - 1 - i), int(x)) for k, v in values.items() for i, x in enumerate(v)]
    return spark.createDataFrame(rows, "k string, date date, n long")


def _features(values: np.ndarray, end: int, ahead: int) -> list[float]:
    """The features of a forecast ``ahead`` days after the first ``end`` values, written out."""
    level, quarter = values[end - 28 : end].mean(), values[end - 84 : end].mean()
    same = [values[i] for i in range(end - 84, end) if (end + ahead - 1 - i) % 7 == 0]
    return [level, quarter, level * ahead / 90, quarter * ahead / 90, np.mean(same)]


def test_weights_and_forecasts_match_least_squares_over_all_series(spark):
    random = np.random.default_rng(5)
    weekly = 1 + np.sin(np.arange(360) * 2 * np.pi / 7)
    series = {k: random.poisson(mean * weekly * np.linspace(1, 2, 360)) for k, mean in (("a", 40), ("b", 3), ("c", 0))}
    spans = series_spans(_daily(spark, series), ["k"], "n", LAST)
    weights = learn_weights(spans, ["k"], LAST)
    found = {r["feature"]: r["weight"] for r in weights.collect()}
    rows = [(_features(v, end, h), v[end + h - 1]) for v in series.values() for end in (90, 180, 270) for h in range(1, 91)]
    x, y = (np.array(part, float) for part in zip(*rows, strict=True))
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    assert [found[f] for f in FEATURES] == pytest.approx(expected, abs=1e-5)

    keys = spark.createDataFrame([("a",), ("b",), ("c",), ("unseen",)], "k string")
    yhat = {(r["k"], r["date"]): r["yhat"] for r in pooled_forecast(keys, spans, weights, ["k"], LAST).collect()}
    assert len(yhat) == 4 * 90
    for h in (1, 6, 90):
        day = LAST + dt.timedelta(days=h)
        assert yhat["a", day] == pytest.approx(max(0, np.dot(_features(series["a"], 360, h), expected)), rel=1e-4)
        assert yhat["c", day] == yhat["unseen", day] == 0


def test_a_short_history_keeps_its_level(spark):
    spans = series_spans(_daily(spark, {"a": np.full(40, 3)}), ["k"], "n", LAST)
    weights = learn_weights(spans, ["k"], LAST)
    rows = pooled_forecast(spans.select("k"), spans, weights, ["k"], LAST).collect()
    assert len(rows) == 90 and {r["yhat"] for r in rows} == {3.0}


def _root_mean_square(df, error) -> float:
    return df.agg(F.sqrt(F.avg(error * error))).first()[0]


def test_pooled_forecast_beats_the_flat_one(spark, small_folder):
    rows = forecast_jobs.forecast_counties_pooled(spark, small_folder)
    assert rows.where("yhat is null or (actual is null) != is_future").isEmpty()
    assert rows.count() == rows.select(*COUNTY, "date").distinct().count()
    t = CountyTables(spark, small_folder)
    last = rows.where("not is_future").agg(F.max("date")).first()[0]
    earlier = last - dt.timedelta(days=90)
    known = repair_cumulative(long_counts(t.cases(), t.deaths()).where(F.col("date") <= F.lit(earlier)))
    flat = known.where(F.datediff(F.lit(earlier), "date") < 28).groupBy(*COUNTY).agg(F.avg("daily_deaths").alias("flat"))
    past = rows.where("not is_future").join(flat, COUNTY)
    assert _root_mean_square(past, F.col("yhat") - F.col("actual")) < _root_mean_square(past, F.col("flat") - F.col("actual"))


def test_later_and_repeated_values_leave_the_check_alone(spark, odd_folder, scratch):
    before = forecast_jobs.forecast_counties_pooled(spark, odd_folder)
    deaths = CountyTables(spark, odd_folder).deaths()
    # Made-up figures for the latest days, and every row twice.
    late = [name for name, _ in sorted(day_columns(deaths), key=lambda column: column[1])[-60:]]
    changed = deaths.withColumns({name: F.lit(10**6).cast(deaths.schema[name].dataType) for name in late})
    changed.union(changed).write.parquet(f"{scratch}/deaths")
    after = forecast_jobs.forecast_counties_pooled(spark, odd_folder, sources={DEATHS: WideSource(f"{scratch}/deaths")})
    key = [*COUNTY, "date"]
    both = before.where("not is_future").join(after.where("not is_future").select(*key, F.col("yhat").alias("again")), key)
    assert both.count() == before.where("not is_future").count() > 0
    assert both.where("yhat != again").isEmpty()
