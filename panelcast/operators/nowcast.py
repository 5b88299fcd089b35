"""Estimates of figures that late and corrected reports have not completed yet."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_package
from panelcast.sources.wide import KEY_COLUMNS

#: Days to estimate, and the days before the newest one from which completeness is learned (first and last).
RECENT_DAYS, LEARN_FROM, LEARN_TO = 14, 83, 28
#: Besides the age in days, a total may be taken as of the moment of the estimate, or with all reports.
_NOW, _FINAL = 0, -1


def _county_figures(reports: pd.DataFrame, newest: int) -> pd.DataFrame:
    """One county's share of ``totals_by_age``.

    The latest report known for a day is the last in report order of those
    that count from that day or an earlier one.
    """
    reports = reports.sort_values(["own_day", "sent", "report_id"])
    first, ages = newest - LEARN_FROM, np.arange(1, RECENT_DAYS + 1)
    own, arrived = reports["own_day"].to_numpy(), reports["arrived"].to_numpy()
    # Known at the end of day d + age - 1 means arrived before midnight of day d + age.
    since = np.vstack([own, np.where(arrived <= newest, own, newest + 1), np.maximum(own, arrived - (ages[:, None] - 1))])
    since = np.clip(since - first, 0, LEARN_FROM + 1)
    learning, recent = np.arange(LEARN_FROM - LEARN_TO + 1), np.arange(LEARN_FROM - RECENT_DAYS + 1, LEARN_FROM + 1)
    rows = []
    for measure in ("cases", "deaths"):
        counted = np.flatnonzero(reports[f"has_{measure}"])
        figures = reports[measure].to_numpy()[counted]
        latest = np.full((len(since), LEARN_FROM + 2), -1)
        # Reports come in order, so the last one of a day stays.
        for row, days in zip(latest, since[:, counted], strict=True):
            row[days] = np.arange(len(counted))
        latest = np.maximum.accumulate(latest, axis=1)
        for age, row in zip((_FINAL, _NOW, *ages), latest, strict=True):
            if age != _FINAL and row[learning[-1]] >= 0:
                rows.append((measure, age, None, figures[row[learning][row[learning] >= 0]].sum()))
            if age in (_FINAL, _NOW):
                rows += [(measure, age, first + day, figures[row[day]]) for day in recent if row[day] >= 0]
    found = pd.DataFrame(rows, columns=["measure", "age", "day", "total"]).astype({"day": "Int32"})
    return found.assign(state=reports["state"].iloc[0])


def totals_by_age(reports: DataFrame, newest: int) -> DataFrame:
    """(state, measure, age, day, total): summed latest figures of all counties, as known ``age`` days after a day.

    Days are whole numbers since 1970. The days from which completeness is
    learned are summed up in one row without a day. Each report is shuffled
    once, to its county's few hundred others; re-sent copies change nothing.
    """
    ship_package(reports.sparkSession)
    measures = {m: F.col(f"cumulative_{m}") for m in ("cases", "deaths")}
    known = reports.where("state is not null and report_date is not null and reported_at is not null").select(
        *KEY_COLUMNS,
        F.unix_date("report_date").alias("own_day"),
        F.expr("unix_micros(reported_at) div 86400000000").alias("arrived"),
        F.unix_micros("reported_at").alias("sent"),
        "report_id",
        *[F.coalesce(figure, F.lit(0)).alias(m) for m, figure in measures.items()],
        *[figure.isNotNull().alias(f"has_{m}") for m, figure in measures.items()],
    )

    def figures(county: pd.DataFrame) -> pd.DataFrame:
        return _county_figures(county, newest)

    found = known.groupBy(*KEY_COLUMNS).applyInPandas(figures, "state string, measure string, age int, day int, total long")
    return found.groupBy("state", "measure", "age", "day").agg(F.sum("total").alias("total"))


def nowcast(reports: DataFrame) -> DataFrame:
    """Estimated final figures of the last 14 days: state, date, measure, reported, completeness, estimate, final_total.

    The estimate is made at the end of the newest report date. ``reported`` is
    the total known by then; ``completeness`` is the share of earlier days'
    totals that was known when they were as old as this day is, and dividing
    by it gives the estimate. ``final_total`` also counts reports that came
    later. Re-sent reports change nothing; an empty feed gives no rows.
    """
    newest = reports.agg(F.max(F.unix_date("report_date"))).first()[0] or 0
    totals = totals_by_age(reports, newest)

    def lookup(key: str, condition: str) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.expr(condition), F.struct(key, "total"))))

    # A state's few totals come together in one row, so that the reports are read once.
    states = totals.groupBy("state", "measure").agg(
        lookup("age", "day is null").alias("known"),
        lookup("day", f"day is not null and age = {_NOW}").alias("now"),
        lookup("day", f"day is not null and age = {_FINAL}").alias("final"),
    )
    found = states.select("*", F.explode("now").alias("day", "reported"))
    whole, known = F.try_element_at("known", F.lit(_NOW)), F.try_element_at("known", F.lit(newest + 1) - F.col("day"))
    found = found.withColumn("completeness", F.when(whole != 0, F.coalesce(known, F.lit(0)) / whole))
    return found.select(
        "state", F.date_from_unix_date("day").alias("date"), "measure", "reported", "completeness",
        F.when(F.col("completeness") != 0, F.col("reported") / F.col("completeness")).alias("estimate"),
        F.try_element_at("final", "day").alias("final_total"),
    )
