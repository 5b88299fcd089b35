"""The input tables of the county forecasting jobs, read from one folder.

A folder holds one parquet table per name: ``county_cases_wide``,
``county_deaths_wide``, ``county_daily_reports`` and ``state_weather_daily``.
Every job function takes a SparkSession and such a folder.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.panel import cumulative_to_daily, filter_one_series, join_daily, join_measures, rollup_daily
from panelcast.sources.wide import day_columns, read_wide

CASES = "county_cases_wide"
DEATHS = "county_deaths_wide"
REPORTS = "county_daily_reports"
WEATHER = "state_weather_daily"


@dataclass(frozen=True)
class WideSource:
    """Where a table comes from: a path or connector table name, its format, reader options and schema."""

    table: str | None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    schema: T.StructType | str | None = None


@dataclass
class CountyTables:
    """Lazy readers for the tables of one folder, plus the common derived panels.

    A table with an entry in ``sources`` is read from there instead of the
    folder, such as JSON lines or a warehouse table.
    """

    spark: SparkSession
    folder: str
    sources: dict[str, WideSource] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        source = self.sources.get(name) or WideSource(self.path(name))
        return read_wide(self.spark, source.table, source.fmt, source.schema, source.options)

    def cases(self) -> DataFrame:
        return self.read(CASES)

    def deaths(self) -> DataFrame:
        return self.read(DEATHS)

    def reports(self) -> DataFrame:
        return self.read(REPORTS)

    def weather(self) -> DataFrame:
        return self.read(WEATHER)

    def _wide(self, state: str | None = None) -> tuple[DataFrame, DataFrame]:
        cases, deaths = self.cases(), self.deaths()
        if state is not None:
            cases, deaths = filter_one_series(cases, state), filter_one_series(deaths, state)
        return cases, deaths

    def panel(self, bound: str | None = None, state: str | None = None, last_days: int | None = None) -> DataFrame:
        """County x day cumulative cases and deaths (inner join of the two tables).

        ``bound`` keeps states sorting below it, ``state`` one state; both
        filters reach the parquet scans. ``last_days`` reads only the columns
        of the latest days.
        """
        return join_measures(*self._wide(state), bound, last_days=last_days)

    def daily_panel(self, bound: str | None = None, state: str | None = None, last_days: int | None = None) -> DataFrame:
        """The panel with daily_cases and daily_deaths, if asked for the latest days only."""
        days = self.days()
        if last_days is None or last_days >= len(days):
            return DataFrame.unionByName(*join_daily(*self._wide(state), bound))
        # One day more gives the first of them something to subtract.
        daily = cumulative_to_daily(self.panel(bound, state, last_days + 1))
        return daily.where(F.col("date") >= F.lit(days[-last_days]))

    def days(self) -> list[dt.date]:
        """The days that both wide tables have a column for, in order; read from the schemas alone."""
        return sorted({day for _, day in day_columns(self.cases())} & {day for _, day in day_columns(self.deaths())})

    def state_history(self, bound: str | None = None, state: str | None = None) -> DataFrame:
        """state, date, deaths, cases: daily values summed per state and day."""
        return rollup_daily(self.daily_panel(bound, state))

    def county_history(self, bound: str | None = None) -> DataFrame:
        """state, county_fips_code, date, deaths, cases: county series, repeated rows summed."""
        single, repeated = join_daily(*self._wide(), bound)
        keys = ("state", "county_fips_code")
        history = single.select(*keys, "date", F.col("daily_deaths").alias("deaths"), F.col("daily_cases").alias("cases"))
        return history.unionByName(rollup_daily(repeated, keys=keys))
