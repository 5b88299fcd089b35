"""Extending a stored panel as the wide tables arrive with new day columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.plans.tables import CountyTables, WideSource
from panelcast.streaming.keyed_log import last_batch, read_all, read_batch, write_batch

DAILY_SCHEMA = T.StructType(
    [
        *(T.StructField(name, T.StringType()) for name in ("state", "county_fips_code", "county_name", "state_fips_code")),
        T.StructField("date", T.DateType()),
        *(T.StructField(name, T.LongType()) for name in ("cases", "deaths", "daily_cases", "daily_deaths")),
    ]
)


def _number(day: dt.date) -> int:
    return int(f"{day:%Y%m%d}")


def extend_daily_panel(spark: SparkSession, folder: str, out: str, sources: dict[str, WideSource] | None = None) -> DataFrame:
    """Adds the days that the stored panel at ``out`` lacks, and returns the rows added.

    The panel is that of ``county_daily_panel``. Its parts are named by their
    latest day, so the schemas of the wide tables and the newest part's name
    tell which days are new; only these and the day before the first of them
    are read. A stopped run leaves no complete part, and the next one writes it
    anew. The first run stores all days, one without new days adds nothing.
    Revised figures of stored days are not looked at.
    """
    tables = CountyTables(spark, folder, sources or {})
    stored = last_batch(spark, out)
    new = [day for day in tables.days() if stored is None or _number(day) > stored]
    if not new:
        return spark.createDataFrame([], DAILY_SCHEMA)
    write_batch(tables.daily_panel(last_days=len(new)).select(DAILY_SCHEMA.fieldNames()), out, _number(new[-1]))
    return read_batch(spark, out, DAILY_SCHEMA, _number(new[-1]))


def stored_daily_panel(spark: SparkSession, out: str) -> DataFrame:
    """All rows of the panel that ``extend_daily_panel`` keeps at ``out``."""
    return read_all(spark, out, DAILY_SCHEMA)
