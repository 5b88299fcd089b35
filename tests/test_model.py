"""The per-series model on planted series: recovery, optimality, degenerate inputs, Spark/NumPy agreement."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from panelcast.operators import forecast as fc
from panelcast.operators.model import fit_all_series, fit_models, fit_series, model_schema
from panelcast.operators.predict import predict_components, with_intervals
from panelcast.operators.solver import ModelConfig, _Objective, changepoint_rows, seasonal_matrix

CONFIG = ModelConfig()
START = dt.date(2019, 1, 1)
N_DAYS = 1100


def planted(kind: str, n: int = N_DAYS, seed: int = 7) -> pd.DataFrame:
    """A made-up daily series with a known structure."""
    rng = np.random.default_rng(seed)
    dates = [START + dt.timedelta(days=i) for i in range(n)]
    d = np.array([(x - dt.date(1970, 1, 1)).days for x in dates], dtype=float)
    t = np.arange(n) / (n - 1)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    if kind == "line":
        y = 5.0 + 3.0 * t
    elif kind == "kink":
        y = 10.0 + 4.0 * t - np.where(t > 0.4, 9.0 * (t - 0.4), 0.0) + 0.02 * rng.normal(size=n)
    else:
        trend = 10.0 + 4.0 * t
        season = 0.15 * np.sin(2 * np.pi * d / 7) + 0.1 * np.cos(2 * np.pi * 2 * d / 7) + 0.2 * np.sin(2 * np.pi * d / 365.25)
        driver = 0.1 * x1 if kind == "regressor" else 0.0
        y = trend * (1 + season + driver) * (1 + 0.02 * rng.normal(size=n))
    return pd.DataFrame({"key": "s", "date": dates, "y": y, "x1": x1, "x2": x2})


def _fit(pdf, regressors=()):
    return fit_series(pdf, ["key"], "date", "y", list(regressors), CONFIG)


def _design(pdf, row, regressors=()):
    rows = pdf[pdf["y"].notna()].sort_values("date")
    days = np.array([(x - dt.date(1970, 1, 1)).days for x in rows["date"]], dtype=float)
    t = (days - days[0]) / (days[-1] - days[0])
    cp = np.array(row["cp_t"])
    hinge = np.maximum(t[:, None] - cp[None, :], 0.0)
    cols = [seasonal_matrix(days, CONFIG)]
    for i, r in enumerate(regressors):
        cols.append(((rows[r].to_numpy() - row["reg_mean"][i]) / row["reg_sd"][i])[:, None])
    x = np.hstack(cols)
    return rows["y"].to_numpy() / row["y_scale"], t, hinge, x


def _fitted(pdf, row, regressors=()):
    y, t, hinge, x = _design(pdf, row, regressors)
    g = row["m"] + row["k"] * t + hinge @ np.array(row["delta"])
    return row["y_scale"] * g * (1 + x @ np.array(row["beta"])), row["y_scale"] * g


def test_straight_line_is_continued():
    pdf = planted("line")
    row = _fit(pdf)
    assert row["status"] == "ok"
    assert np.isfinite(row["sigma"]) and row["sigma"] >= CONFIG.sigma_floor
    fitted, _ = _fitted(pdf, row)
    assert np.max(np.abs(fitted - pdf["y"].to_numpy())) < 1e-3


def test_slope_change_is_recovered():
    pdf = planted("kink")
    row = _fit(pdf)
    _, trend = _fitted(pdf, row)
    t = np.arange(N_DAYS) / (N_DAYS - 1)
    truth = 10.0 + 4.0 * t - np.where(t > 0.4, 9.0 * (t - 0.4), 0.0)
    assert np.max(np.abs(trend - truth) / truth) < 0.02
    delta = np.abs(np.array(row["delta"]))
    cp = np.array(row["cp_t"])
    assert abs(cp[np.argmax(delta)] - 0.4) < 0.05


def test_seasonality_beats_seasonal_naive_and_band_covers():
    pdf = planted("seasonal")
    train, test = pdf.iloc[:-90], pdf.iloc[-90:]
    row = _fit(train)
    d = np.array([(x - dt.date(1970, 1, 1)).days for x in test["date"]], dtype=float)
    first = (train["date"].iloc[0] - dt.date(1970, 1, 1)).days
    last = (train["date"].iloc[-1] - dt.date(1970, 1, 1)).days
    t = (d - first) / (last - first)
    g = row["m"] + row["k"] * t + np.maximum(t[:, None] - np.array(row["cp_t"])[None, :], 0) @ np.array(row["delta"])
    pred = row["y_scale"] * g * (1 + seasonal_matrix(d, CONFIG) @ np.array(row["beta"]))
    naive = np.tile(train["y"].to_numpy()[-7:], 13)[:90]
    actual = test["y"].to_numpy()
    assert np.sqrt(np.mean((pred - actual) ** 2)) < np.sqrt(np.mean((naive - actual) ** 2))
    fitted, _ = _fitted(train, row)
    half = 1.2815515655446004 * row["sigma"] * row["y_scale"]
    inside = np.mean(np.abs(train["y"].to_numpy() - fitted) <= half)
    assert 0.7 < inside < 0.9


def test_regressor_effect_is_recovered():
    pdf = planted("regressor")
    row = _fit(pdf, ["x1", "x2"])
    beta_x1 = row["beta"][-2] / row["reg_sd"][0]
    beta_x2 = row["beta"][-1] / row["reg_sd"][1]
    assert beta_x1 == pytest.approx(0.1, abs=0.01)
    assert abs(beta_x2) < 0.01


def test_optimality_conditions():
    pdf = planted("regressor")
    row = _fit(pdf, ["x1"])
    y, t, hinge, x = _design(pdf, row, ["x1"])
    beta_sd = np.full(x.shape[1], 10.0)
    obj = _Objective(y, t, hinge, x, beta_sd, CONFIG)
    z = np.concatenate([[row["k"], row["m"]], row["delta"], row["beta"]])
    delta = np.array(row["delta"])
    grad, hess = obj.derivatives(z, row["sigma"], 1e-300)
    smooth = grad.copy()
    smooth[2: 2 + len(delta)] -= np.sign(delta) / CONFIG.changepoint_prior_scale
    lasso = smooth[2: 2 + len(delta)]
    active = np.abs(delta) > 1e-5
    scale = 1.0 / CONFIG.changepoint_prior_scale
    assert np.all(np.abs(lasso[active] + np.sign(delta[active]) * scale) < 1e-2 * scale)
    assert np.all(np.abs(lasso[~active]) <= scale * (1 + 1e-2))
    # Newton decrement over the smooth coordinates: the log posterior still to gain there.
    idx = np.r_[0:2, 2 + len(delta): len(z)]
    g, h = smooth[idx], hess[np.ix_(idx, idx)]
    assert 0.5 * g @ np.linalg.solve(h, g) < 1e-6
    rss = float(np.sum((y - (row["m"] + row["k"] * t + hinge @ delta) * (1 + x @ np.array(row["beta"]))) ** 2))
    n = len(y)
    assert row["sigma"] ** 2 == pytest.approx((-n + np.sqrt(n * n + 16 * rss)) / 8, rel=1e-6)


def test_row_order_and_nulls_do_not_matter():
    pdf = planted("seasonal", n=500)
    messy = pdf.copy()
    messy.loc[messy.index[::17], "y"] = np.nan
    gappy = messy.drop(index=messy.index[5:9])
    a = _fit(gappy[gappy["y"].notna()])
    b = _fit(gappy.sample(frac=1.0, random_state=3))
    assert a["log_posterior"] == pytest.approx(b["log_posterior"], rel=1e-12)
    assert np.allclose(a["beta"], b["beta"])


def test_degenerate_series():
    dates = [START + dt.timedelta(days=i) for i in range(200)]
    zeros = _fit(pd.DataFrame({"key": "z", "date": dates, "y": 0.0}))
    assert zeros["status"] == "ok" and zeros["k"] == 0 and zeros["m"] == 0 and not any(zeros["beta"])
    const = _fit(pd.DataFrame({"key": "c", "date": dates, "y": 4.0}))
    fitted, _ = _fitted(pd.DataFrame({"key": "c", "date": dates, "y": 4.0}), const)
    assert np.allclose(fitted, 4.0, atol=1e-3)
    one = _fit(pd.DataFrame({"key": "o", "date": dates[:1], "y": 1.0}))
    assert one["status"].startswith("error") and one["k"] is None
    nulls = _fit(pd.DataFrame({"key": "n", "date": dates, "y": 1.0, "x1": [None] + [1.0] * 199}), ["x1"])
    assert nulls["status"].startswith("error")


def test_series_fitted_at_once_are_fitted_as_if_alone():
    """Made-up series, two of them over fewer days: each gets the model that it gets on its own."""
    frames = [planted(kind, n, seed).assign(key=f"{kind}{n}") for seed, (kind, n) in enumerate(
        [("kink", 700), ("seasonal", 700), ("regressor", 700), ("line", 700), ("seasonal", 500), ("regressor", 500)]
    )]
    together = {row["key"]: row for row in fit_all_series(pd.concat(frames), ["key"], "date", "y", ["x1"], CONFIG)}
    assert len(together) == len(frames)
    for pdf in frames:
        alone, row = _fit(pdf, ["x1"]), together[pdf["key"].iloc[0]]
        assert row["status"] == alone["status"] == "ok" and row["n_rows"] == len(pdf)
        assert (row["first_date"], row["last_date"], row["cp_date"]) == (alone["first_date"], alone["last_date"], alone["cp_date"])
        assert row["log_posterior"] == pytest.approx(alone["log_posterior"], rel=1e-9)
        for name in ("delta", "beta", "reg_mean", "reg_sd"):
            assert np.allclose(row[name], alone[name], atol=1e-6)


def _planted_panel(spark):
    frames = []
    for key, kind in (("A", "seasonal"), ("B", "regressor")):
        pdf = planted(kind)
        pdf["key"] = key
        frames.append(pdf)
    dates = [START + dt.timedelta(days=i) for i in range(N_DAYS)]
    frames.append(pd.DataFrame({"key": "Z", "date": dates, "y": 0.0, "x1": 0.0, "x2": 0.0}))
    frames.append(pd.DataFrame({"key": "O", "date": dates[:1], "y": 1.0, "x1": 1.0, "x2": 0.0}))
    return spark.createDataFrame(pd.concat(frames, ignore_index=True))


def test_spark_fit_isolates_failures_and_matches_numpy(spark):
    panel = _planted_panel(spark)
    models = fit_models(panel, ["key"], "date", "y", ["x1"], CONFIG).cache()
    status = {r.key: r.status for r in models.select("key", "status").collect()}
    assert status["A"] == status["B"] == status["Z"] == "ok"
    assert status["O"].startswith("error")
    calendar = panel.select("key", "date", "x1", F.lit(False).alias("is_future"))
    pred = with_intervals(predict_components(calendar, models, ["key"], ["x1"], CONFIG), CONFIG)
    got = pred.where(F.col("key") == "B").orderBy("date").toPandas()
    row = models.where(F.col("key") == "B").first().asDict()
    want, trend = _fitted(planted("regressor"), row, ["x1"])
    assert np.allclose(got["yhat"].to_numpy(), want, rtol=1e-9, atol=1e-9)
    assert np.allclose(got["trend"].to_numpy(), trend, rtol=1e-9, atol=1e-9)
    assert np.allclose(got["yhat"], got["trend"] * (1 + got["weekly"] + got["yearly"] + got["extra"]), atol=1e-9)
    assert (got["yhat_lower"] <= got["yhat"]).all() and (got["yhat"] <= got["yhat_upper"]).all()
    zero = pred.where(F.col("key") == "Z").agg(F.max(F.abs("yhat"))).first()[0]
    assert zero == 0.0


def test_band_widens_beyond_history(spark):
    panel = _planted_panel(spark).where(F.col("key") == "A")
    models, predicted = fc.forecast_univariate(panel, ["key"], "y", 90, CONFIG)
    factor = 1 + F.col("weekly") + F.col("yearly") + F.col("extra")
    widths = predicted.select(
        "date", "is_future", (F.col("yhat_upper") - F.col("yhat_lower")).alias("w"), factor.alias("f"), "sigma", "y_scale"
    ).toPandas()
    hist = widths[~widths["is_future"]]["w"]
    fut = widths[widths["is_future"]].sort_values("date")
    assert hist.max() / hist.min() < 1.5
    assert (fut["w"] >= hist.min() * (1 - 1e-9)).all()
    # The trend-change part, net of the seasonal multiplier, grows with the horizon.
    half = fut["w"] / (2 * 1.2815515655446004 * fut["y_scale"])
    trend_sd = np.sqrt(np.maximum(half**2 - fut["sigma"] ** 2, 0)) / np.abs(fut["f"])
    assert np.all(np.diff(trend_sd.to_numpy()) >= -1e-9)
    assert trend_sd.iloc[-1] > trend_sd.iloc[0]


def test_changepoint_rows_match_the_grid():
    assert changepoint_rows(100, CONFIG).tolist()[:2] == [3, 6]
    assert changepoint_rows(100, CONFIG)[-1] == 79
    assert len(changepoint_rows(2, CONFIG)) == 0


def test_county_intervals_cover_every_county_and_future_day(spark, small_folder):
    """Each county with a fitted model gets its history plus 90 future days, bounds around the forecast."""
    from panelcast.plans import forecast_jobs, panel_jobs

    table = forecast_jobs.county_forecast_intervals(spark, small_folder).toPandas()
    panel = panel_jobs.county_daily_panel(spark, small_folder).select("state", "county_fips_code").distinct().count()
    counties = table[["state", "county_fips_code"]].drop_duplicates()
    assert 0 < len(counties) <= panel
    future = table[table["is_future"]]
    assert (future.groupby(["state", "county_fips_code"]).size() == 90).all()
    assert future["actual"].isna().all()
    banded = table.dropna(subset=["yhat"])
    assert (banded["yhat_lower"] <= banded["yhat"]).all() and (banded["yhat"] <= banded["yhat_upper"]).all()
    assert not table.duplicated(["state", "county_fips_code", "date"]).any()


def test_interval_coverage_on_odd_tables(spark, odd_folder):
    """Over tables with nulls and repeated keys every scored held-out point lands in exactly one bucket and one of inside, below, above."""
    from panelcast.plans import forecast_jobs

    coverage = forecast_jobs.backtest_interval_coverage(spark, odd_folder).toPandas()
    backtest = forecast_jobs.backtest_forecasts(spark, odd_folder).toPandas()
    assert len(coverage) > 0
    shares = coverage["coverage"] + coverage["below_share"] + coverage["above_share"]
    assert np.allclose(shares, 1.0)
    assert ((coverage["coverage"] >= 0) & (coverage["coverage"] <= 1)).all()
    assert (coverage["horizon_to"] - coverage["horizon_from"] == 29).all()
    assert (coverage["mean_width"] > 0).all()
    scored = backtest.dropna(subset=["actual", "yhat"])
    assert coverage["points"].sum() == len(scored)
    assert set(coverage["state"]) == set(scored["state"])


def test_sparse_counts_are_fitted_in_few_iterations():
    """Few deaths on few days, as most counties report them; the series are made up for the test."""
    iterations = []
    for seed in range(6):
        rng = np.random.default_rng(seed)
        level = 0.4 * np.exp(-((np.arange(N_DAYS) - 600) / 150.0) ** 2) + 0.02
        pdf = planted("line").assign(y=rng.poisson(level).astype(float))
        row = _fit(pdf)
        assert row["status"] == "ok"
        iterations.append(row["iterations"])
    assert np.mean(iterations) < 50


def test_prediction_code_is_short_enough_to_be_compiled(spark):
    """The JVM leaves methods of over 8,000 bytes uncompiled, which makes predictions several times slower."""
    panel = _planted_panel(spark)
    models = spark.createDataFrame([], model_schema([panel.schema["key"]]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the final plan at once
    try:
        predicted = with_intervals(predict_components(panel.select("key", "date"), models, ["key"], (), CONFIG), CONFIG)
        plan = predicted._jdf.queryExecution().executedPlan()
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        stages = debug.codegenStringSeq(plan)
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sizes and max(sizes) < 8000
