"""Panel preparation: filters, joins, cumulative-to-daily windows and rollups.

A panel is many independent daily series identified by key columns. These
operators keep every step declarative so Catalyst can push filters to the
scan and reuse the join's partitioning for the per-county window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import null_safe_difference
from panelcast.sources.wide import (
    ID_COLUMNS,
    KEY_COLUMNS,
    counts_array,
    dates_array,
    day_columns,
    spread_rows,
    unpivot_days,
    valid_rows,
)


def filter_key_below(df: DataFrame, bound: str | None, key: str = "state") -> DataFrame:
    """Keep rows whose key sorts strictly below ``bound`` (binary order); no bound, no filter."""
    if not bound:
        return df
    return df.where(F.col(key) < F.lit(bound))


def filter_one_series(df: DataFrame, value: str, key: str = "state") -> DataFrame:
    """Keep the rows of one key, matched exactly."""
    return df.where(F.col(key) == F.lit(value))


def long_counts(cases_wide: DataFrame, deaths_wide: DataFrame, prefix: str = "_") -> DataFrame:
    """Both wide tables in long form with a ``measure`` column naming the source."""
    cases = unpivot_days(valid_rows(cases_wide), prefix).select(F.lit("cases").alias("measure"), "*")
    deaths = unpivot_days(valid_rows(deaths_wide), prefix).select(F.lit("deaths").alias("measure"), "*")
    return cases.unionByName(deaths)


def _join_wide(
    cases_wide: DataFrame, deaths_wide: DataFrame, bound: str | None, prefix: str, last_days: int | None = None
) -> tuple[DataFrame, list[tuple[str, dt.date]]]:
    """Joined wide rows with the arrays ``_cases`` and ``_deaths``, and the day columns of their cells in date order."""
    cases_ok = valid_rows(filter_key_below(cases_wide, bound))
    deaths_ok = valid_rows(filter_key_below(deaths_wide, bound))
    death_days = {day: name for name, day in day_columns(deaths_ok, prefix)}
    shared = [(name, day) for name, day in day_columns(cases_ok, prefix) if day in death_days]
    shared = sorted(shared, key=lambda column: column[1])[-(last_days or 0):]
    deaths_shared = [(death_days[day], day) for _, day in shared]

    left = cases_ok.select(*[F.col(c) for c in ID_COLUMNS], counts_array(cases_ok, shared).alias("_cases"))
    right = deaths_ok.select(*[F.col(c) for c in KEY_COLUMNS], counts_array(deaths_ok, deaths_shared).alias("_deaths"))
    # Both sides grow with the data, so the join shuffles wide rows on the county
    # key; the per-county windows downstream reuse that partitioning. Without the
    # hint a small right side is broadcast, and the long rows are shuffled instead.
    # Both are spread by number: counts shrink so well in a shuffle that partitions
    # merged by their compressed size take many times that in memory.
    return spread_rows(left).join(spread_rows(right).hint("merge"), list(KEY_COLUMNS), "inner"), shared


def _unpivot_joined(joined: DataFrame, shared: list[tuple[str, dt.date]], **arrays: Column) -> DataFrame:
    """One row per joined wide row and day, with the cells of ``arrays``."""
    zipped = F.arrays_zip(dates_array(shared).alias("date"), *[cells.alias(name) for name, cells in arrays.items()])
    return joined.select(*[F.col(c) for c in ID_COLUMNS], F.inline(zipped))


def join_measures(
    cases_wide: DataFrame,
    deaths_wide: DataFrame,
    bound: str | None = None,
    prefix: str = "_",
    last_days: int | None = None,
) -> DataFrame:
    """County-by-day panel of cumulative cases and deaths (inner join on state, county, date).

    Equivalent to unpivoting both tables and joining the long forms on
    (state, county_fips_code, date), but the join runs on the wide rows:
    a thousand times fewer rows cross the shuffle, and each joined pair is
    exploded once over the days both tables carry. Duplicate keys multiply
    (m x n rows), unmatched keys drop out, and descriptive columns come from
    the cases row. With ``last_days`` only the latest so many day columns
    are read.
    """
    joined, shared = _join_wide(cases_wide, deaths_wide, bound, prefix, last_days)
    return _unpivot_joined(joined, shared, cases=F.col("_cases"), deaths=F.col("_deaths"))


def join_daily(
    cases_wide: DataFrame,
    deaths_wide: DataFrame,
    bound: str | None = None,
    prefix: str = "_",
) -> tuple[DataFrame, DataFrame]:
    """The rows of ``cumulative_to_daily(join_measures(...))``, as those of single and of repeated counties.

    The cells of a county with one joined row already stand in date order, so
    each is paired with the one before it and no long rows are sorted. Only
    counties with repeated keys need the window over their long rows.
    """
    joined, shared = _join_wide(cases_wide, deaths_wide, bound, prefix)
    joined = joined.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*KEY_COLUMNS)))
    cells = {m: F.col(f"_{m}") for m in ("cases", "deaths")}
    # The last cell has none after it; left in, it would make a row of its own.
    before = {f"_previous_{m}": F.slice(F.concat(F.array(F.lit(None).cast("bigint")), c), 1, len(shared)) for m, c in cells.items()}
    single = _unpivot_joined(joined.where("_copies = 1"), shared, **cells, **before)
    daily = [null_safe_difference(F.col(m), F.col(f"_previous_{m}")).alias(f"daily_{m}") for m in cells]
    repeated = cumulative_to_daily(_unpivot_joined(joined.where("_copies > 1"), shared, **cells))
    return single.select(*ID_COLUMNS, "date", *cells, *daily), repeated


def cumulative_to_daily(
    panel: DataFrame,
    measures: Sequence[str] = ("cases", "deaths"),
    keys: Sequence[str] = KEY_COLUMNS,
    date: str = "date",
) -> DataFrame:
    """Add ``daily_<m>`` = m minus the previous row's m within each series.

    Rows of a series are ordered by date, then by the measures (nulls first),
    so repeated keys get a deterministic order. The first row and any row
    where either value is null get 0; missing days are not filled, so the
    previous row may be several days back. All measures share one window.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(date), *[F.col(m) for m in measures])
    return panel.withColumns(
        {f"daily_{m}": null_safe_difference(F.col(m), F.lag(m).over(window)) for m in measures}
    )


def repair_cumulative(long: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """One clean row per series and date from long counts (keys, date, measure, counts).

    Repeated rows merge into the largest count. A dip that the next report
    takes back is an error and is dropped; gaps take the last figure before
    them; what still falls is a correction of earlier days, which are lowered
    to it. So figures never fall and daily values are never negative.
    """
    measures = ("cases", "deaths")
    # Hashed on the series alone, so that the merge and all windows share one shuffle.
    merged = long.repartition(*keys).groupBy(*keys, "date").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("counts"))).alias(m) for m in measures]
    )
    onward = Window.partitionBy(*keys).orderBy("date")
    backward = Window.partitionBy(*keys).orderBy(F.desc("date"))
    before = onward.rowsBetween(Window.unboundedPreceding, -1)
    so_far = onward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = backward.rowsBetween(Window.unboundedPreceding, -1)
    from_here = backward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = merged.withColumns({f"_next_{m}": F.last(m, True).over(after) for m in measures})
    table = table.withColumns({f"_last_{m}": F.last(m, True).over(before) for m in measures})
    dip = {m: (F.col(m) < F.col(f"_last_{m}")) & (F.col(f"_next_{m}") >= F.col(f"_last_{m}")) for m in measures}
    kept = {m: F.when(~F.coalesce(dip[m], F.lit(False)), F.col(m)) for m in measures}
    table = table.withColumns(kept).withColumns({m: F.last(m, True).over(so_far) for m in measures})
    table = table.withColumns({m: F.when(F.col(m).isNotNull(), F.min(m).over(from_here)) for m in measures})
    # Going backward in time, the row ahead is the day before.
    daily = {f"daily_{m}": null_safe_difference(F.col(m), F.lead(m).over(backward)) for m in measures}
    return table.withColumns(daily).select(*keys, "date", *measures, *daily)


def rollup_daily(
    daily: DataFrame,
    keys: Sequence[str] = ("state",),
    date: str = "date",
    target: tuple[str, str] = ("daily_deaths", "deaths"),
    regressors: Sequence[tuple[str, str]] = (("daily_cases", "cases"),),
) -> DataFrame:
    """Sum daily values to one row per key and date: key, date, target, regressors."""
    outputs = [target, *regressors]
    aggregated = daily.groupBy(*keys, date).agg(*[F.sum(src).alias(dst) for src, dst in outputs])
    return aggregated.select(*keys, date, *[dst for _, dst in outputs])


def series_extent(history: DataFrame, keys: Sequence[str] = ("state",), date: str = "date") -> DataFrame:
    """First and last date, row count and calendar gaps of each series."""
    return history.groupBy(*keys).agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
    ).withColumn(
        "gaps",
        (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("bigint"),
    )
