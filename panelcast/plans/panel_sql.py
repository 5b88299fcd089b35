"""Reference SQL for the preparation, quality and descriptive jobs.

Each constant states, in plain SQL over the input tables registered as
views under their own names, what the job of the same name returns. The
tests run them in DuckDB and compare the rows with the Spark jobs.
"""

# Valid rows, every day column as text, then the whole-number rule and the day label parsed as a date.
_LONG = r"""
cases_ok AS (
  SELECT * FROM county_cases_wide
  WHERE _corrupt_record IS NULL AND state IS NOT NULL AND county_fips_code IS NOT NULL
),
deaths_ok AS (
  SELECT * FROM county_deaths_wide WHERE state IS NOT NULL AND county_fips_code IS NOT NULL
),
cases_text AS (
  SELECT state, county_fips_code, county_name, state_fips_code,
         COLUMNS('^_[0-9]{4}_[0-9]{2}_[0-9]{2}$')::VARCHAR
  FROM cases_ok
),
deaths_text AS (
  SELECT state, county_fips_code, county_name, state_fips_code,
         COLUMNS('^_[0-9]{4}_[0-9]{2}_[0-9]{2}$')::VARCHAR
  FROM deaths_ok
),
cases_long AS (
  SELECT state, county_fips_code, county_name, state_fips_code,
         CAST(strptime(substr(day, 2), '%Y_%m_%d') AS DATE) AS date,
         TRY_CAST(regexp_extract(v, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS counts
  FROM cases_text UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^_[0-9]')))
),
deaths_long AS (
  SELECT state, county_fips_code, county_name, state_fips_code,
         CAST(strptime(substr(day, 2), '%Y_%m_%d') AS DATE) AS date,
         TRY_CAST(regexp_extract(v, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS counts
  FROM deaths_text UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^_[0-9]')))
)"""

_PANEL = _LONG + """,
panel AS (
  SELECT c.state, c.county_fips_code, c.county_name, c.state_fips_code, c.date,
         c.counts AS cases, d.counts AS deaths
  FROM cases_long c
  JOIN deaths_long d
    ON c.state = d.state AND c.county_fips_code = d.county_fips_code AND c.date = d.date
)"""

_DAILY = _PANEL + """,
daily AS (
  SELECT *,
         COALESCE(cases - LAG(cases) OVER w, 0) AS daily_cases,
         COALESCE(deaths - LAG(deaths) OVER w, 0) AS daily_deaths
  FROM panel
  WINDOW w AS (PARTITION BY state, county_fips_code
               ORDER BY date, cases ASC NULLS FIRST, deaths ASC NULLS FIRST)
)"""

_HISTORY = _DAILY + """,
history AS (
  SELECT state, date, CAST(SUM(daily_deaths) AS BIGINT) AS deaths, CAST(SUM(daily_cases) AS BIGINT) AS cases
  FROM daily GROUP BY state, date
)"""

LOAD_WIDE_COUNTS_SQL = "WITH" + _LONG + """
SELECT 'cases' AS measure, * FROM cases_long
UNION ALL
SELECT 'deaths' AS measure, * FROM deaths_long"""

LOAD_WAREHOUSE_COUNTS_SQL = "WITH" + _LONG + """
SELECT * FROM deaths_long"""

PREPARE_COUNTY_PANEL_SQL = "WITH" + _PANEL + """
SELECT * FROM panel"""

COUNTY_DAILY_PANEL_SQL = "WITH" + _DAILY + """
SELECT * FROM daily"""

STATE_DAILY_HISTORY_SQL = "WITH" + _HISTORY + """
SELECT * FROM history"""

QUARANTINED_WIDE_ROWS_SQL = """
SELECT 'county_cases_wide' AS source_table,
       CASE WHEN _corrupt_record IS NOT NULL THEN 'corrupt_record' ELSE 'missing_key' END AS reason,
       state, county_fips_code, _corrupt_record AS raw_record
FROM county_cases_wide
WHERE _corrupt_record IS NOT NULL OR state IS NULL OR county_fips_code IS NULL
UNION ALL
SELECT 'county_deaths_wide', 'missing_key', state, county_fips_code, CAST(NULL AS VARCHAR)
FROM county_deaths_wide
WHERE state IS NULL OR county_fips_code IS NULL"""

UNMATCHED_COUNTIES_SQL = "WITH" + _LONG.split(",\ncases_text")[0] + """,
c AS (SELECT DISTINCT state, county_fips_code FROM cases_ok),
d AS (SELECT DISTINCT state, county_fips_code FROM deaths_ok)
SELECT state, county_fips_code, 'cases' AS present_in FROM (SELECT * FROM c EXCEPT SELECT * FROM d)
UNION ALL
SELECT state, county_fips_code, 'deaths' AS present_in FROM (SELECT * FROM d EXCEPT SELECT * FROM c)"""

DUPLICATE_COUNTY_KEYS_SQL = "WITH" + _LONG.split(",\ncases_text")[0] + """,
per_table AS (
  SELECT 'county_cases_wide' AS source_table, r.state, r.county_fips_code, r.n_rows, v.n_versions
  FROM (SELECT state, county_fips_code, COUNT(*) AS n_rows FROM cases_ok GROUP BY ALL) r
  JOIN (SELECT state, county_fips_code, COUNT(*) AS n_versions
        FROM (SELECT DISTINCT * FROM cases_ok) GROUP BY ALL) v USING (state, county_fips_code)
  UNION ALL
  SELECT 'county_deaths_wide', r.state, r.county_fips_code, r.n_rows, v.n_versions
  FROM (SELECT state, county_fips_code, COUNT(*) AS n_rows FROM deaths_ok GROUP BY ALL) r
  JOIN (SELECT state, county_fips_code, COUNT(*) AS n_versions
        FROM (SELECT DISTINCT * FROM deaths_ok) GROUP BY ALL) v USING (state, county_fips_code)
)
SELECT source_table, state, county_fips_code, n_rows, n_versions, n_versions = 1 AS identical
FROM per_table WHERE n_rows > 1"""

NEGATIVE_CORRECTIONS_SQL = "WITH" + _DAILY + """
SELECT state, county_fips_code, date, 'cases' AS measure,
       cases - daily_cases AS previous, cases AS current, daily_cases AS delta
FROM daily WHERE daily_cases < 0
UNION ALL
SELECT state, county_fips_code, date, 'deaths', deaths - daily_deaths, deaths, daily_deaths
FROM daily WHERE daily_deaths < 0"""

PANEL_QUALITY_BY_STATE_SQL = "WITH" + _DAILY + """,
long_rows AS (
  SELECT 'cases' AS measure, state, counts FROM cases_long
  UNION ALL SELECT 'deaths', state, counts FROM deaths_long
),
c AS (SELECT DISTINCT state, county_fips_code FROM cases_ok),
d AS (SELECT DISTINCT state, county_fips_code FROM deaths_ok),
unmatched AS (
  SELECT * FROM (SELECT * FROM c EXCEPT SELECT * FROM d)
  UNION ALL SELECT * FROM (SELECT * FROM d EXCEPT SELECT * FROM c)
),
repeated AS (
  SELECT state FROM cases_ok GROUP BY state, county_fips_code HAVING COUNT(*) > 1
  UNION ALL
  SELECT state FROM deaths_ok GROUP BY state, county_fips_code HAVING COUNT(*) > 1
),
states AS (SELECT state FROM cases_ok UNION SELECT state FROM deaths_ok)
SELECT s.state,
  COALESCE((SELECT COUNT(DISTINCT county_fips_code) FROM cases_ok x WHERE x.state = s.state), 0) AS n_counties,
  COALESCE((SELECT COUNT(*) FROM long_rows x WHERE x.state = s.state AND x.measure = 'cases' AND x.counts IS NULL), 0) AS null_case_cells,
  COALESCE((SELECT COUNT(*) FROM long_rows x WHERE x.state = s.state AND x.measure = 'deaths' AND x.counts IS NULL), 0) AS null_death_cells,
  COALESCE((SELECT COUNT(*) FROM daily x WHERE x.state = s.state AND x.daily_cases < 0), 0) AS negative_daily_cases,
  COALESCE((SELECT COUNT(*) FROM daily x WHERE x.state = s.state AND x.daily_deaths < 0), 0) AS negative_daily_deaths,
  COALESCE((SELECT COUNT(*) FROM repeated x WHERE x.state = s.state), 0) AS repeated_keys,
  COALESCE((SELECT COUNT(*) FROM unmatched x WHERE x.state = s.state), 0) AS unmatched
FROM states s"""

COUNT_DISTINCT_STATES_SQL = """
SELECT 'county_cases_wide' AS source_table, COUNT(*) AS n_states FROM (SELECT DISTINCT state FROM county_cases_wide)
UNION ALL
SELECT 'county_deaths_wide', COUNT(*) FROM (SELECT DISTINCT state FROM county_deaths_wide)"""

SERIES_LAST_DATE_SQL = "WITH" + _HISTORY + """
SELECT state, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS n_days,
       CAST(MAX(date) - MIN(date) + 1 - COUNT(*) AS BIGINT) AS gaps
FROM history GROUP BY state"""

FIRST_CASE_DATE_PER_COUNTY_SQL = "WITH" + _PANEL + """
SELECT state, county_fips_code,
       MIN(CASE WHEN cases > 0 THEN date END) AS first_case_date,
       MIN(CASE WHEN deaths > 0 THEN date END) AS first_death_date
FROM panel GROUP BY state, county_fips_code"""

LATEST_DAYS_PER_COUNTY_SQL = "WITH" + _DAILY + """,
ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY state, county_fips_code ORDER BY date DESC) AS INTEGER) AS day_rank
  FROM daily
)
SELECT state, county_fips_code, date, day_rank, cases, deaths, daily_cases, daily_deaths
FROM ranked WHERE day_rank <= 14"""

RECENT_CHANGE_BY_STATE_SQL = "WITH" + _HISTORY + """,
pos AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY state ORDER BY date DESC) AS p FROM history),
agg AS (
  SELECT state, COUNT(*) AS n_rows,
         AVG(CASE WHEN p <= 90 THEN deaths END) AS recent,
         AVG(CASE WHEN p > 90 AND p <= 180 THEN deaths END) AS past
  FROM pos GROUP BY state
)
SELECT state, n_rows,
       CASE WHEN n_rows >= 180 THEN past END AS past_mean,
       CASE WHEN n_rows >= 180 THEN recent END AS recent_mean,
       CASE WHEN n_rows >= 180 AND past <> 0 THEN (recent - past) / past END AS change
FROM agg"""

TOP_RISING_COUNTIES_SQL = "WITH" + _DAILY + """,
l AS (SELECT MAX(date) AS L FROM daily),
sums AS (
  SELECT state, county_fips_code,
         CAST(COALESCE(SUM(CASE WHEN date > L - 14 AND date <= L THEN daily_cases END), 0) AS BIGINT) AS recent,
         CAST(COALESCE(SUM(CASE WHEN date > L - 28 AND date <= L - 14 THEN daily_cases END), 0) AS BIGINT) AS previous
  FROM daily, l GROUP BY state, county_fips_code
),
ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY recent - previous DESC, state, county_fips_code) AS INTEGER) AS rank,
         state, county_fips_code, recent, previous, recent - previous AS rise
  FROM sums
)
SELECT * FROM ranked WHERE rank <= 60"""

ROLLING_7DAY_AVERAGE_SQL = "WITH" + _HISTORY + """
SELECT state, date,
       CAST(COUNT(*) OVER w AS INTEGER) AS n_days,
       AVG(deaths) OVER w AS avg_deaths,
       AVG(cases) OVER w AS avg_cases
FROM history
WINDOW w AS (PARTITION BY state ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

WEEKLY_STATE_TOTALS_SQL = "WITH" + _HISTORY + """
SELECT state, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(COUNT(*) AS INTEGER) AS n_days,
       CAST(SUM(deaths) AS BIGINT) AS deaths, CAST(SUM(cases) AS BIGINT) AS cases
FROM history GROUP BY ALL"""

DAILY_TOTALS_ROLLUP_SQL = "WITH" + _DAILY + """
SELECT 'state' AS level, state, date,
       CAST(SUM(daily_deaths) AS BIGINT) AS deaths, CAST(SUM(daily_cases) AS BIGINT) AS cases
FROM daily GROUP BY state, date
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), date, CAST(SUM(daily_deaths) AS BIGINT), CAST(SUM(daily_cases) AS BIGINT)
FROM daily GROUP BY date"""

PEAK_DAY_PER_STATE_SQL = "WITH" + _HISTORY + """,
avg7 AS (
  SELECT state, date, AVG(deaths) OVER w AS avg_deaths, AVG(cases) OVER w AS avg_cases
  FROM history
  WINDOW w AS (PARTITION BY state ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY state ORDER BY avg_deaths DESC, date) AS r FROM avg7)
SELECT state, date AS peak_date, avg_deaths AS peak_avg_deaths, avg_cases AS peak_avg_cases
FROM ranked WHERE r = 1"""

STATE_CASE_FATALITY_SQL = "WITH" + _PANEL + """,
l AS (SELECT MAX(date) AS L FROM panel),
agg AS (
  SELECT state, COUNT(DISTINCT county_fips_code) AS n_counties,
         CAST(COALESCE(SUM(cases), 0) AS BIGINT) AS cases, CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths
  FROM panel, l WHERE date = L GROUP BY state
)
SELECT state, n_counties, cases, deaths, CASE WHEN cases <> 0 THEN deaths / cases END AS ratio FROM agg"""

STATE_WEEKDAY_PROFILE_SQL = "WITH" + _HISTORY + """,
per_day AS (
  SELECT state, CAST(isodow(date) AS INTEGER) AS weekday, CAST(SUM(cases) AS BIGINT) AS cases
  FROM history GROUP BY ALL
)
SELECT state, weekday, cases,
       CASE WHEN SUM(cases) OVER (PARTITION BY state) <> 0
            THEN cases / SUM(cases) OVER (PARTITION BY state) END AS share
FROM per_day"""

LAGGED_CORRELATION_CASES_DEATHS_SQL = "WITH" + _HISTORY + """,
lags AS (SELECT range AS lag_days FROM range(0, 29)),
pairs AS (
  SELECT y.state, l.lag_days, y.deaths AS y, x.cases AS x
  FROM history y, lags l, history x
  WHERE x.state = y.state AND x.date = y.date - CAST(l.lag_days AS INTEGER)
),
stats AS (
  SELECT state, lag_days, COUNT(*) AS n_pairs, corr(y, x) AS r, var_pop(x) AS vx, var_pop(y) AS vy
  FROM pairs GROUP BY state, lag_days
)
SELECT state, CAST(lag_days AS INTEGER) AS lag_days, n_pairs,
       CASE WHEN n_pairs >= 3 AND vx > 0 AND vy > 0 THEN r END AS correlation
FROM stats"""

STATE_HISTORY_WITH_WEATHER_SQL = "WITH" + _HISTORY + """,
w AS (
  SELECT state, obs_date, AVG(mean_temp_c) AS mean_temp_c, AVG(relative_humidity) AS relative_humidity
  FROM state_weather_daily GROUP BY state, obs_date
)
SELECT h.state, h.date, h.deaths, h.cases, w.mean_temp_c, w.relative_humidity
FROM history h LEFT JOIN w ON w.state = h.state AND w.obs_date = h.date"""

WEATHER_COMPLETENESS_SQL = """
WITH per_day AS (
  SELECT state, obs_date, COUNT(mean_temp_c) AS nt, COUNT(relative_humidity) AS nh
  FROM state_weather_daily GROUP BY state, obs_date
),
d AS (SELECT state, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM state_weather_daily) GROUP BY state),
r AS (SELECT state, COUNT(*) AS n FROM state_weather_daily GROUP BY state)
SELECT p.state, MIN(obs_date) AS first_date, MAX(obs_date) AS last_date, COUNT(*) AS n_days,
       CAST(MAX(obs_date) - MIN(obs_date) + 1 - COUNT(*) AS BIGINT) AS missing_days,
       CAST(SUM(CASE WHEN nt = 0 THEN 1 ELSE 0 END) AS BIGINT) AS null_temp_days,
       CAST(SUM(CASE WHEN nh = 0 THEN 1 ELSE 0 END) AS BIGINT) AS null_humidity_days,
       CAST(ANY_VALUE(r.n) - ANY_VALUE(d.distinct_rows) AS BIGINT) AS repeated_rows
FROM per_day p JOIN d USING (state) JOIN r USING (state)
GROUP BY p.state"""

MISSING_REPORT_DAYS_SQL = """
SELECT state, county_fips_code, MIN(report_date) AS first_date, MAX(report_date) AS last_date,
       COUNT(DISTINCT report_date) AS n_report_days,
       CAST(MAX(report_date) - MIN(report_date) + 1 - COUNT(DISTINCT report_date) AS BIGINT) AS missing_days
FROM county_daily_reports GROUP BY state, county_fips_code"""

DETECT_STALE_COUNTIES_SQL = """
WITH m AS (SELECT MAX(report_date) AS M FROM county_daily_reports),
last AS (SELECT state, county_fips_code, MAX(report_date) AS last_report_date FROM county_daily_reports GROUP BY ALL)
SELECT state, county_fips_code, last_report_date, CAST(M - last_report_date AS INTEGER) AS days_behind
FROM last, m WHERE M - last_report_date > 7"""

DAILY_REPORT_LATENESS_SQL = """
WITH once AS (SELECT DISTINCT * FROM county_daily_reports),
lagged AS (
  SELECT source, (epoch_us(reported_at) - epoch_us(CAST(report_date AS TIMESTAMP))) / 3.6e9 AS lag_hours
  FROM once
)
SELECT source, COUNT(*) AS n_reports, AVG(lag_hours) AS mean_lag_hours, MAX(lag_hours) AS max_lag_hours,
       AVG(CASE WHEN lag_hours > 48 THEN 1.0 ELSE 0.0 END) AS share_over_48h
FROM lagged GROUP BY source"""

REVISION_IMPACT_SQL = """
WITH once AS (SELECT DISTINCT * FROM county_daily_reports),
ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY state, county_fips_code, report_date ORDER BY reported_at, report_id) AS rf,
    ROW_NUMBER() OVER (PARTITION BY state, county_fips_code, report_date ORDER BY reported_at DESC, report_id DESC) AS rl,
    COUNT(*) OVER (PARTITION BY state, county_fips_code, report_date) AS ids
  FROM once
)
SELECT state, report_date,
  CAST(COALESCE(SUM(CASE WHEN rf = 1 THEN cumulative_cases END), 0) AS BIGINT) AS first_cases,
  CAST(COALESCE(SUM(CASE WHEN rl = 1 THEN cumulative_cases END), 0) AS BIGINT) AS latest_cases,
  CAST(COALESCE(SUM(CASE WHEN rf = 1 THEN cumulative_deaths END), 0) AS BIGINT) AS first_deaths,
  CAST(COALESCE(SUM(CASE WHEN rl = 1 THEN cumulative_deaths END), 0) AS BIGINT) AS latest_deaths,
  CAST(SUM(CASE WHEN rf = 1 AND ids > 1 THEN 1 ELSE 0 END) AS BIGINT) AS revised_counties
FROM ranked GROUP BY state, report_date"""

REPAIR_COUNTY_PANEL_SQL = f"""
WITH counts AS ({LOAD_WIDE_COUNTS_SQL}),
merged AS (
    SELECT state, county_fips_code, date, measure, max(counts) AS figure
    FROM (
        SELECT k.state, k.county_fips_code, k.date, m.measure, c.counts
        FROM (SELECT DISTINCT state, county_fips_code, date FROM counts) k
        CROSS JOIN (VALUES ('cases'), ('deaths')) m(measure)
        LEFT JOIN counts c USING (state, county_fips_code, date, measure)
    )
    GROUP BY ALL
),
neighbours AS (
    SELECT *,
        last_value(figure IGNORE NULLS) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
        first_value(figure IGNORE NULLS) OVER (series ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after
    FROM merged
    WINDOW series AS (PARTITION BY state, county_fips_code, measure ORDER BY date)
),
filled AS (
    SELECT *,
        last_value(CASE WHEN figure < before AND after >= before THEN NULL ELSE figure END IGNORE NULLS)
            OVER (PARTITION BY state, county_fips_code, measure ORDER BY date ROWS UNBOUNDED PRECEDING) AS filled
    FROM neighbours
),
lowered AS (
    SELECT *,
        CASE WHEN filled IS NOT NULL THEN min(filled)
            OVER (PARTITION BY state, county_fips_code, measure ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        END AS value
    FROM filled
),
daily AS (
    SELECT *, coalesce(value - lag(value) OVER (PARTITION BY state, county_fips_code, measure ORDER BY date), 0) AS change
    FROM lowered
)
SELECT state, county_fips_code, date,
    max(value) FILTER (measure = 'cases') AS cases,
    max(value) FILTER (measure = 'deaths') AS deaths,
    max(change) FILTER (measure = 'cases') AS daily_cases,
    max(change) FILTER (measure = 'deaths') AS daily_deaths
FROM daily
GROUP BY state, county_fips_code, date
"""
