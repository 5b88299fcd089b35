"""Data-quality reports over the wide inputs, the prepared panel and the weather table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.wide import KEY_COLUMNS, counts_array, day_columns, rejected_rows, valid_rows


def quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rejected row of each wide table, with its source table and reason."""
    parts = [rejected_rows(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def unmatched_keys(
    cases_wide: DataFrame,
    deaths_wide: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Keys present in exactly one of the two tables, with the table they are in.

    One full outer join of the two distinct key sets; each side is reduced
    to distinct keys (with map-side partial aggregation) before the shuffle.
    """
    left = valid_rows(cases_wide).select(*keys).distinct().withColumn("_in_cases", F.lit(True))
    right = valid_rows(deaths_wide).select(*keys).distinct().withColumn("_in_deaths", F.lit(True))
    joined = left.join(right, list(keys), "full_outer")
    return joined.where(F.col("_in_cases").isNull() | F.col("_in_deaths").isNull()).select(
        *keys,
        F.when(F.col("_in_cases"), F.lit("cases")).otherwise(F.lit("deaths")).alias("present_in"),
    )


def duplicate_keys(tables: dict[str, DataFrame], keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keys with more than one valid row per table, and how many distinct versions they have.

    Keys are counted first (a narrow aggregate); only rows of repeated keys
    go on to the exact whole-row distinct, where nulls compare equal.
    """
    parts = []
    for name, df in tables.items():
        ok = valid_rows(df)
        repeated = ok.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
        versions = (
            ok.join(repeated.select(*keys), list(keys), "left_semi")
            .distinct()
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_versions"))
        )
        parts.append(
            repeated.join(versions, list(keys)).select(
                F.lit(name).alias("source_table"),
                *keys,
                "n_rows",
                "n_versions",
                (F.col("n_versions") == 1).alias("identical"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def negative_deltas(daily: DataFrame, measures: Sequence[str] = ("cases", "deaths")) -> DataFrame:
    """One row per panel row and measure whose daily value is below zero."""
    falls = [
        F.struct(
            F.lit(m).alias("measure"),
            (F.col(m) - F.col(f"daily_{m}")).alias("previous"),
            F.col(m).alias("current"),
            F.col(f"daily_{m}").alias("delta"),
        )
        for m in measures
    ]
    fallen = daily.where(F.least(*[F.col(f"daily_{m}") for m in measures], F.lit(0)) < 0)
    return fallen.select(*KEY_COLUMNS, "date", F.inline(F.array(*falls))).where(F.col("delta") < 0)


def null_cells_per_state(wide: DataFrame, alias: str, prefix: str = "_") -> DataFrame:
    """Null day cells per state, counted on the wide rows (no unpivot needed)."""
    ok = valid_rows(wide)
    cells = counts_array(ok, day_columns(ok, prefix))
    nulls = F.size(F.filter(cells, lambda c: c.isNull()))
    return ok.groupBy("state").agg(F.sum(nulls).cast("bigint").alias(alias))


def panel_quality(
    cases_wide: DataFrame,
    deaths_wide: DataFrame,
    daily: DataFrame,
    duplicates: DataFrame,
    unmatched: DataFrame,
) -> DataFrame:
    """Per state: counties, null cells, negative daily values, repeated keys, unmatched keys.

    Each measure is a small per-state aggregate; they are combined with
    outer joins on the state key (one row per state, tens of rows per side).
    Null cells are counted per wide row, so the long table is never built.
    """
    states = (
        valid_rows(cases_wide).select("state").unionByName(valid_rows(deaths_wide).select("state")).distinct()
    )
    counties = valid_rows(cases_wide).groupBy("state").agg(F.count_distinct("county_fips_code").alias("n_counties"))
    null_cases = null_cells_per_state(cases_wide, "null_case_cells")
    null_deaths = null_cells_per_state(deaths_wide, "null_death_cells")
    negatives = daily.groupBy("state").agg(
        F.sum(F.when(F.col("daily_cases") < 0, 1).otherwise(0)).alias("negative_daily_cases"),
        F.sum(F.when(F.col("daily_deaths") < 0, 1).otherwise(0)).alias("negative_daily_deaths"),
    )
    repeated = duplicates.groupBy("state").agg(F.count(F.lit(1)).alias("repeated_keys"))
    missing = unmatched.groupBy("state").agg(F.count(F.lit(1)).alias("unmatched"))
    out = states
    for part in (counties, null_cases, null_deaths, negatives, repeated, missing):
        out = out.join(part, "state", "left")
    measures = [
        "n_counties",
        "null_case_cells",
        "null_death_cells",
        "negative_daily_cases",
        "negative_daily_deaths",
        "repeated_keys",
        "unmatched",
    ]
    return out.select("state", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def distinct_values_per_table(tables: dict[str, DataFrame], column: str = "state") -> DataFrame:
    """Distinct values of one column in each table, all rows included, null as a value."""
    parts = [
        df.select(column).distinct().agg(F.count(F.lit(1)).alias("n_states")).select(
            F.lit(name).alias("source_table"), "n_states"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def weather_completeness(weather: DataFrame) -> DataFrame:
    """Per state: date span, distinct days, missing days, days with no measurement, repeated rows."""
    per_day = weather.groupBy("state", "obs_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("mean_temp_c").isNotNull().cast("int")).alias("_has_temp"),
        F.max(F.col("relative_humidity").isNotNull().cast("int")).alias("_has_hum"),
    )
    distinct_rows = weather.distinct().groupBy("state").agg(F.count(F.lit(1)).alias("_distinct_rows"))
    per_state = per_day.groupBy("state").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum(1 - F.col("_has_temp")).alias("null_temp_days"),
        F.sum(1 - F.col("_has_hum")).alias("null_humidity_days"),
        F.sum("_rows").alias("_rows"),
    )
    return per_state.join(distinct_rows, "state").select(
        "state",
        "first_date",
        "last_date",
        "n_days",
        (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("bigint").alias("missing_days"),
        F.col("null_temp_days").cast("bigint"),
        F.col("null_humidity_days").cast("bigint"),
        (F.col("_rows") - F.col("_distinct_rows")).cast("bigint").alias("repeated_rows"),
    )
