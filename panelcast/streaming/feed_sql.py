"""Reference SQL for the streaming jobs: what their final tables hold once the whole feed is read.

The streams must end in exactly these rows whatever the arrival order and
batch boundaries, so each is stated as plain SQL over the feed table.
"""

from panelcast.plans.panel_sql import _PANEL

_ONCE = """
once AS (SELECT DISTINCT * FROM county_daily_reports)"""

INGEST_DAILY_REPORTS_SQL = "WITH" + _ONCE + """,
ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY state, county_fips_code, report_date ORDER BY reported_at DESC, report_id DESC) AS r,
    COUNT(*) OVER (PARTITION BY state, county_fips_code, report_date) AS n_reports
  FROM once
)
SELECT state, county_fips_code, report_date, cumulative_cases, cumulative_deaths, reported_at, report_id, n_reports
FROM ranked WHERE r = 1"""

STREAM_LATE_REPORT_SPLIT_SQL = "WITH" + _ONCE + """
SELECT report_id, state, county_fips_code, report_date, reported_at,
       (epoch_us(reported_at) - epoch_us(CAST(report_date AS TIMESTAMP))) / 3.6e9 AS lag_hours,
       (epoch_us(reported_at) - epoch_us(CAST(report_date AS TIMESTAMP))) / 3.6e9 > 168 AS is_late
FROM once"""

STREAM_REPORT_COUNTS_BY_WINDOW_SQL = "WITH" + _ONCE + """
SELECT source, CAST(date_trunc('day', CAST(reported_at AS TIMESTAMP)) AS TIMESTAMP) AS window_start,
       COUNT(*) AS n_reports, COUNT(DISTINCT (state, county_fips_code)) AS n_counties
FROM once GROUP BY ALL"""

STREAM_LATEST_STATE_SNAPSHOT_SQL = "WITH" + _ONCE + """,
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY state, county_fips_code
                               ORDER BY report_date DESC, reported_at DESC, report_id DESC) AS r
  FROM once
)
SELECT state, COUNT(*) AS n_counties,
       CAST(COALESCE(SUM(cumulative_cases), 0) AS BIGINT) AS cases,
       CAST(COALESCE(SUM(cumulative_deaths), 0) AS BIGINT) AS deaths,
       MAX(report_date) AS as_of
FROM ranked WHERE r = 1 GROUP BY state"""

STREAM_REPORT_SESSIONS_SQL = "WITH" + _ONCE + """,
gaps AS (
  SELECT *, CASE WHEN LAG(reported_at) OVER w IS NULL
                   OR epoch_us(reported_at) - epoch_us(LAG(reported_at) OVER w) > CAST(21600000000 AS BIGINT)
                 THEN 1 ELSE 0 END AS new_session
  FROM once WINDOW w AS (PARTITION BY state, county_fips_code ORDER BY reported_at, report_id)
),
numbered AS (
  SELECT *, SUM(new_session) OVER (PARTITION BY state, county_fips_code ORDER BY reported_at, report_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM gaps
)
SELECT state, county_fips_code, MIN(reported_at) AS session_start, MAX(reported_at) AS session_end, COUNT(*) AS n_reports
FROM numbered GROUP BY state, county_fips_code, s"""

MERGE_REPORTS_INTO_PANEL_SQL = "WITH" + _PANEL + "," + _ONCE + """,
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY state, county_fips_code, report_date ORDER BY reported_at DESC, report_id DESC) AS r
  FROM once
),
latest AS (SELECT * FROM ranked WHERE r = 1)
SELECT p.state, p.county_fips_code, p.county_name, p.state_fips_code, p.date,
       CASE WHEN l.state IS NOT NULL THEN COALESCE(l.cumulative_cases, p.cases) ELSE p.cases END AS cases,
       CASE WHEN l.state IS NOT NULL THEN COALESCE(l.cumulative_deaths, p.deaths) ELSE p.deaths END AS deaths,
       CASE WHEN l.state IS NOT NULL THEN 'updated' ELSE 'panel' END AS origin
FROM panel p LEFT JOIN latest l
  ON l.state = p.state AND l.county_fips_code = p.county_fips_code AND l.report_date = p.date
UNION ALL
SELECT l.state, l.county_fips_code, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), l.report_date,
       l.cumulative_cases, l.cumulative_deaths, 'inserted'
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM panel p
                  WHERE p.state = l.state AND p.county_fips_code = l.county_fips_code AND p.date = l.report_date)"""

COMPACT_REPORT_LOG_SQL = """
SELECT report_date,
       COUNT(*) AS log_rows,
       COUNT(*) - COUNT(DISTINCT report_id) AS resent_rows,
       COUNT(DISTINCT report_id) - COUNT(DISTINCT (state, county_fips_code)) AS superseded_reports,
       COUNT(DISTINCT (state, county_fips_code)) AS snapshot_rows
FROM county_daily_reports GROUP BY report_date"""

NOWCAST_RECENT_REPORTS_SQL = """
WITH figures AS (
  SELECT DISTINCT report_id, state, county_fips_code, report_date, reported_at, 'cases' AS measure, cumulative_cases AS figure FROM county_daily_reports
  UNION ALL
  SELECT DISTINCT report_id, state, county_fips_code, report_date, reported_at, 'deaths', cumulative_deaths FROM county_daily_reports
),
newest AS (SELECT MAX(report_date) AS n FROM county_daily_reports),
moments AS (
  SELECT CAST(n - CAST(b AS INTEGER) AS DATE) AS d, a AS age, CAST(n - CAST(b AS INTEGER) + CAST(a AS INTEGER) AS TIMESTAMP) AS t
  FROM newest, range(28, 84) x(b), range(1, 15) y(a)
  UNION ALL SELECT CAST(n - CAST(b AS INTEGER) AS DATE), 0, CAST(n + 1 AS TIMESTAMP) FROM newest, range(0, 84) x(b) WHERE b < 14 OR b >= 28
  UNION ALL SELECT CAST(n - CAST(b AS INTEGER) AS DATE), -1, TIMESTAMP '9999-01-01' FROM newest, range(0, 14) x(b)
),
latest AS (
  SELECT state, county_fips_code, measure, d, age, ARG_MAX(figure, ROW(report_date, reported_at, report_id)) AS figure
  FROM moments JOIN figures ON report_date <= d AND CAST(reported_at AS TIMESTAMP) < t
  WHERE figure IS NOT NULL GROUP BY ALL
),
totals AS (SELECT state, measure, d, age, CAST(SUM(figure) AS BIGINT) AS total FROM latest GROUP BY ALL),
shares AS (
  SELECT w.state, w.measure, a.age, COALESCE(SUM(k.total), 0) / NULLIF(w.total, 0) AS completeness
  FROM (SELECT state, measure, SUM(total) AS total FROM totals, newest WHERE age = 0 AND d <= n - 28 GROUP BY ALL) w
  CROSS JOIN range(1, 15) a(age) LEFT JOIN totals k ON k.state = w.state AND k.measure = w.measure AND k.age = a.age
  GROUP BY w.state, w.measure, a.age, w.total
)
SELECT r.state, r.d AS date, r.measure, r.total AS reported, s.completeness, r.total / NULLIF(s.completeness, 0) AS estimate, f.total AS final_total
FROM totals r CROSS JOIN newest JOIN totals f ON f.state = r.state AND f.measure = r.measure AND f.d = r.d AND f.age = -1
LEFT JOIN shares s ON s.state = r.state AND s.measure = r.measure AND s.age = n + 1 - r.d
WHERE r.age = 0 AND r.d > n - 14"""
