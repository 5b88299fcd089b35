"""Preparation, quality and descriptive jobs over the county tables.

Each function takes ``(spark, folder)`` and returns a DataFrame; jobs whose
result is a stored table write it under ``spark.checkpoint.dir`` and return
the rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import analytics, feed, quality
from panelcast.operators.nowcast import nowcast
from panelcast.operators.panel import filter_one_series, long_counts, repair_cumulative, series_extent
from panelcast.plans.tables import CASES, DEATHS, CountyTables, WideSource
from panelcast.session import materialize, work_path
from panelcast.sources import sinks
from panelcast.sources.wide import drop_pseudo_columns, read_connector_table, unpivot_days, valid_rows


def load_wide_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate both wide tables, store rejected rows, and return the long table of every day cell."""
    t = CountyTables(spark, folder)
    cases, deaths = t.cases(), t.deaths()
    materialize(quality.quarantine({CASES: cases, DEATHS: deaths}), work_path(spark, "quarantine"))
    return materialize(long_counts(cases, deaths), work_path(spark, "long_counts"))


def load_warehouse_counts(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Deaths as a named warehouse table, in long form.

    ``table``, ``fmt`` and ``options`` pass straight to the connector; without
    a name the deaths table of ``folder`` is read.
    """
    raw = read_connector_table(spark, table or CountyTables(spark, folder).path(DEATHS), fmt=fmt, options=options)
    return unpivot_days(valid_rows(drop_pseudo_columns(raw)))


def prepare_county_panel(
    spark: SparkSession,
    folder: str,
    bound: str | None = None,
    out: str | None = None,
    sources: dict[str, WideSource] | None = None,
) -> DataFrame:
    """County x day panel of cumulative cases and deaths, optionally only states below ``bound``.

    Stores the panel and the rejected rows under ``out`` (panel, quarantine).
    ``sources`` names other places for the wide tables, see ``CountyTables``.
    """
    t = CountyTables(spark, folder, sources or {})
    root = out or work_path(spark, "county_panel")
    materialize(quality.quarantine({CASES: t.cases(), DEATHS: t.deaths()}), f"{root}/quarantine")
    return materialize(t.panel(bound), f"{root}/panel")


def repair_county_panel(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One repaired row per county and day: repeats merged, gaps filled, corrections spread back.

    Stores the repaired panel and the rejected rows under ``out`` (panel, quarantine).
    """
    t = CountyTables(spark, folder)
    cases, deaths = t.cases(), t.deaths()
    root = out or work_path(spark, "repaired_panel")
    materialize(quality.quarantine({CASES: cases, DEATHS: deaths}), f"{root}/quarantine")
    return materialize(repair_cumulative(long_counts(cases, deaths)), f"{root}/panel")


def county_daily_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The county panel with daily new cases and deaths."""
    t = CountyTables(spark, folder)
    return materialize(t.daily_panel(), work_path(spark, "county_daily_panel"))


def state_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per state and day: summed daily deaths and cases."""
    return CountyTables(spark, folder).state_history()


def export_panel_by_state(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the daily panel partitioned by state (replacing earlier output) and read it back."""
    target = out or work_path(spark, "panel_by_state")
    daily = CountyTables(spark, folder).daily_panel()
    return sinks.write_partitioned(daily, target, ["state"])


def quarantined_wide_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every wide-table row that fails validation, with the reason, stored as a table of its own."""
    t = CountyTables(spark, folder)
    return materialize(quality.quarantine({CASES: t.cases(), DEATHS: t.deaths()}), out or work_path(spark, "quarantine"))


def unmatched_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Counties present in only one of the two wide tables."""
    t = CountyTables(spark, folder)
    return quality.unmatched_keys(t.cases(), t.deaths())


def duplicate_county_keys(spark: SparkSession, folder: str) -> DataFrame:
    """County keys with more than one row per table, and whether the copies agree."""
    t = CountyTables(spark, folder)
    return quality.duplicate_keys({CASES: t.cases(), DEATHS: t.deaths()})


def negative_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """County days whose cumulative count fell."""
    return quality.negative_deltas(CountyTables(spark, folder).daily_panel())


def panel_quality_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state defect counts of the prepared data."""
    t = CountyTables(spark, folder)
    cases, deaths = t.cases(), t.deaths()
    return quality.panel_quality(
        cases,
        deaths,
        t.daily_panel(),
        quality.duplicate_keys({CASES: cases, DEATHS: deaths}),
        quality.unmatched_keys(cases, deaths),
    )


def count_distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct state values per wide table, rejected rows included."""
    t = CountyTables(spark, folder)
    return quality.distinct_values_per_table({CASES: t.cases(), DEATHS: t.deaths()})


def series_last_date(spark: SparkSession, folder: str) -> DataFrame:
    """First and last date, days and gaps of each state series."""
    return series_extent(CountyTables(spark, folder).state_history())


def first_case_date_per_county(spark: SparkSession, folder: str) -> DataFrame:
    """First day each county's cumulative cases and deaths were above zero."""
    return analytics.first_positive_dates(CountyTables(spark, folder).panel())


def latest_days_per_county(spark: SparkSession, folder: str) -> DataFrame:
    """The last 14 observed days of every county."""
    return analytics.latest_days(CountyTables(spark, folder).daily_panel(last_days=14), 14)


def recent_change_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily deaths of the last 90 rows against the 90 before, per state."""
    return analytics.recent_vs_past_mean(CountyTables(spark, folder).state_history(), 90)


def top_rising_counties(spark: SparkSession, folder: str) -> DataFrame:
    """The 60 counties whose new cases rose most over the last 14 days."""
    t = CountyTables(spark, folder)
    return analytics.top_rising(t.daily_panel(last_days=28), max(t.days(), default=None), 14, 60)


def rolling_7day_average(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day average of state daily deaths and cases."""
    return analytics.trailing_average(CountyTables(spark, folder).state_history(), 7)


def weekly_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """State daily deaths and cases summed by Monday-based week."""
    return analytics.weekly_totals(CountyTables(spark, folder).state_history())


def daily_totals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per state plus the national total per day."""
    return analytics.daily_totals_with_national(CountyTables(spark, folder).daily_panel())


def peak_day_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Day of each state's highest seven-day average of deaths."""
    return analytics.peak_day(analytics.trailing_average(CountyTables(spark, folder).state_history(), 7))


def state_case_fatality(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative deaths over cases per state on the panel's latest date."""
    return analytics.fatality(CountyTables(spark, folder).panel(last_days=1))


def state_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each state's new cases falling on each weekday."""
    return analytics.weekday_profile(CountyTables(spark, folder).state_history())


def lagged_correlation_cases_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily deaths with daily cases 0..28 days earlier, per state."""
    return analytics.lagged_correlation(CountyTables(spark, folder).state_history(), 28)


def state_history_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """State history with the day's mean temperature and humidity."""
    t = CountyTables(spark, folder)
    return analytics.attach_weather(t.state_history(), t.weather())


def weather_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per state completeness of the weather table."""
    return quality.weather_completeness(CountyTables(spark, folder).weather())


def missing_report_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days without any report between each county's first and last report date."""
    return feed.missing_days(CountyTables(spark, folder).reports())


def approx_distinct_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct reporting counties per state."""
    return feed.approx_distinct_counties(CountyTables(spark, folder).reports())


def detect_stale_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Counties whose latest report is more than seven days behind the feed."""
    return feed.stale_counties(CountyTables(spark, folder).reports(), 7)


def daily_report_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per source delivery delay of the report feed."""
    return feed.source_lateness(CountyTables(spark, folder).reports())


def nowcast_recent_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated final figures of each state's last 14 days, while late reports are missing."""
    return nowcast(CountyTables(spark, folder).reports())


def revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How much later revisions changed the summed figures, per state and day."""
    return feed.revision_impact(CountyTables(spark, folder).reports())


def approx_daily_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of county daily new cases per date."""
    daily = CountyTables(spark, folder).daily_panel()
    q = F.percentile_approx("daily_cases", [0.5, 0.9, 0.99], 10000)
    return daily.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "date",
        "n_rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def one_state_history(spark: SparkSession, folder: str, state: str = "AL") -> DataFrame:
    """The daily history of one state."""
    return filter_one_series(CountyTables(spark, folder).state_history(), state)
