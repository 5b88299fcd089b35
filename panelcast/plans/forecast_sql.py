"""Reference SQL for the model-free forecasting steps: calendars, features, folds and baselines.

Stated over the input tables (registered as views under their names) and
compared with the Spark jobs of the same name in the tests.
"""

from panelcast.plans.panel_sql import _HISTORY

FUTURE_CALENDAR_SQL = "WITH" + _HISTORY + """
SELECT state, date, false AS is_future FROM history
UNION ALL
SELECT state, CAST(last + CAST(i AS INTEGER) AS DATE), true
FROM (SELECT state, MAX(date) AS last FROM history GROUP BY state), range(1, 91) r(i)"""

SEASONAL_FEATURES_SQL = "WITH" + _HISTORY + """,
cal AS (
  SELECT date FROM history
  UNION
  SELECT CAST(last + CAST(i AS INTEGER) AS DATE)
  FROM (SELECT state, MAX(date) AS last FROM history GROUP BY state), range(1, 91) r(i)
),
d AS (SELECT date, CAST(date - DATE '1970-01-01' AS INTEGER) AS epoch_day FROM cal)
SELECT date, epoch_day,
  [sin(2 * pi() * 1 * epoch_day / 7), cos(2 * pi() * 1 * epoch_day / 7),
   sin(2 * pi() * 2 * epoch_day / 7), cos(2 * pi() * 2 * epoch_day / 7),
   sin(2 * pi() * 3 * epoch_day / 7), cos(2 * pi() * 3 * epoch_day / 7)] AS weekly,
  flatten(list_transform(range(1, 11), lambda j: [sin(2 * pi() * j * epoch_day / 365.25), cos(2 * pi() * j * epoch_day / 365.25)])) AS yearly
FROM d"""

CHANGEPOINT_GRID_SQL = "WITH" + _HISTORY + """,
ranked AS (
  SELECT state, date, ROW_NUMBER() OVER (PARTITION BY state ORDER BY date) - 1 AS rn,
         COUNT(*) OVER (PARTITION BY state) AS n
  FROM history
),
sizes AS (
  SELECT DISTINCT state, CAST(floor(n * 0.8) AS BIGINT) AS h, LEAST(25, CAST(floor(n * 0.8) AS BIGINT) - 1) AS s
  FROM ranked
),
grid AS (
  SELECT state, CAST(i AS INTEGER) AS cp_index,
         CAST(round_even(CAST(i * (h - 1) AS DOUBLE) / s, 0) AS INTEGER) AS cp_row
  FROM sizes, range(1, 26) r(i) WHERE i <= s
)
SELECT g.state, g.cp_index, g.cp_row, r.date AS cp_date
FROM grid g JOIN ranked r ON r.state = g.state AND r.rn = g.cp_row"""

SCALE_SERIES_SQL = "WITH" + _HISTORY + """
SELECT state, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS n_rows,
       CASE WHEN MAX(abs(deaths)) = 0 THEN 1.0 ELSE CAST(MAX(abs(deaths)) AS DOUBLE) END AS y_scale,
       AVG(cases) AS cases_mean,
       CASE WHEN COUNT(*) >= 2 THEN stddev_samp(cases) END AS cases_sd,
       NOT (bool_and(cases IN (0, 1)) OR COUNT(*) < 2 OR stddev_samp(cases) = 0) AS cases_standardized
FROM history GROUP BY state"""

_FOLDS = _HISTORY + """,
ext AS (SELECT state, MIN(date) AS first, MAX(date) AS last FROM history GROUP BY state),
cut AS (
  SELECT state, CAST(last - CAST(180 + 90 * i AS INTEGER) AS DATE) AS cutoff
  FROM ext, range(0, 1000) r(i)
  WHERE CAST(last - CAST(180 + 90 * i AS INTEGER) AS DATE) >= first + 540
),
folds AS (
  SELECT c.state, c.cutoff,
         CAST(SUM(CASE WHEN h.date <= c.cutoff THEN 1 ELSE 0 END) AS BIGINT) AS train_rows,
         CAST(SUM(CASE WHEN h.date > c.cutoff AND h.date <= c.cutoff + 180 THEN 1 ELSE 0 END) AS BIGINT) AS test_rows
  FROM cut c JOIN history h ON h.state = c.state GROUP BY c.state, c.cutoff
  HAVING SUM(CASE WHEN h.date > c.cutoff AND h.date <= c.cutoff + 180 THEN 1 ELSE 0 END) > 0
)"""

BACKTEST_FOLDS_SQL = "WITH" + _FOLDS + """
SELECT * FROM folds"""

LINEAR_TREND_PER_STATE_SQL = "WITH" + _HISTORY + """,
d AS (
  SELECT state, CAST(date - MIN(date) OVER (PARTITION BY state) AS DOUBLE) AS t,
         CAST(cases AS DOUBLE) AS x, CAST(deaths AS DOUBLE) AS y
  FROM history
),
s AS (
  SELECT state, COUNT(*) AS n_rows, AVG(t) AS mt, AVG(x) AS mx, AVG(y) AS my,
         var_pop(t) AS vt, var_pop(x) AS vx, covar_pop(t, x) AS ctx, covar_pop(t, y) AS cty, covar_pop(x, y) AS cxy
  FROM d GROUP BY state
),
c AS (
  SELECT state, n_rows, mt, mx, my,
         CASE WHEN n_rows >= 3 AND vt * vx - ctx * ctx > 1e-12 * vt * vx
              THEN (vx * cty - ctx * cxy) / (vt * vx - ctx * ctx) END AS slope_per_day,
         CASE WHEN n_rows >= 3 AND vt * vx - ctx * ctx > 1e-12 * vt * vx
              THEN (vt * cxy - ctx * cty) / (vt * vx - ctx * ctx) END AS cases_coef
  FROM s
),
c2 AS (SELECT *, my - slope_per_day * mt - cases_coef * mx AS intercept FROM c)
SELECT c2.state, c2.n_rows, c2.intercept, c2.slope_per_day, c2.cases_coef,
       sqrt(AVG((d.y - c2.intercept - c2.slope_per_day * d.t - c2.cases_coef * d.x) ^ 2)) AS rmse
FROM c2 JOIN d USING (state)
GROUP BY c2.state, c2.n_rows, c2.intercept, c2.slope_per_day, c2.cases_coef"""

SEASONAL_NAIVE_FORECAST_SQL = "WITH" + _HISTORY + """,
f AS (
  SELECT state, CAST(last + CAST(h AS INTEGER) AS DATE) AS date, CAST(h AS INTEGER) AS horizon,
         CAST(last - CAST((7 - h % 7) % 7 AS INTEGER) AS DATE) AS source_date
  FROM (SELECT state, MAX(date) AS last FROM history GROUP BY state), range(1, 91) r(h)
)
SELECT f.state, f.date, f.horizon, f.source_date, h.deaths AS forecast
FROM f LEFT JOIN history h ON h.state = f.state AND h.date = f.source_date"""

NAIVE_BACKTEST_RMSE_SQL = "WITH" + _FOLDS + """,
last_value AS (
  SELECT f.state, f.cutoff, arg_max(h.deaths, h.date) AS pred
  FROM folds f JOIN history h ON h.state = f.state AND h.date <= f.cutoff GROUP BY f.state, f.cutoff
),
errors AS (
  SELECT f.state, CAST(h.date - f.cutoff AS INTEGER) AS horizon, CAST(h.deaths - l.pred AS DOUBLE) AS err
  FROM folds f JOIN history h ON h.state = f.state AND h.date > f.cutoff AND h.date <= f.cutoff + 180
  JOIN last_value l ON l.state = f.state AND l.cutoff = f.cutoff
),
per_h AS (
  SELECT state, horizon, COUNT(*) AS c, SUM(err * err) / COUNT(*) AS mse FROM errors GROUP BY state, horizon
),
cum AS (
  SELECT *, SUM(c) OVER (PARTITION BY state ORDER BY horizon) AS cc,
         GREATEST(1, CAST(floor(0.1 * SUM(c) OVER (PARTITION BY state)) AS BIGINT)) AS w
  FROM per_h
)
SELECT a.state, a.horizon, a.c AS n_points,
       sqrt(SUM(LEAST(b.c, GREATEST(0, a.w - (a.cc - b.cc))) * b.mse) / a.w) AS rmse
FROM cum a JOIN cum b ON b.state = a.state AND b.horizon <= a.horizon
WHERE a.cc >= a.w
GROUP BY a.state, a.horizon, a.c, a.w"""
