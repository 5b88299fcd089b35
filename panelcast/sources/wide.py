"""Wide cumulative tables: one row per county, one column per day.

Reading, validation and the unpivot to long form. Day columns are found
from the schema when the plan is built (column names are metadata), so the
per-row work is a single generator over a literal date array.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import parse_day_label, whole_number_sql

ID_COLUMNS = ("state", "county_fips_code", "county_name", "state_fips_code")
KEY_COLUMNS = ("state", "county_fips_code")
CORRUPT_COLUMN = "_corrupt_record"
# Load pseudo-columns of warehouse partitions: they start with the day prefix but are not days.
PSEUDO_COLUMNS = ("_PARTITIONTIME", "_PARTITIONDATE")


def read_wide(
    spark: SparkSession,
    path: str | None,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a wide table from any Spark source.

    ``fmt`` and ``options`` pass straight to ``spark.read``; an explicit
    ``schema`` avoids inference for text formats such as JSON lines. For
    JSON, malformed lines land in ``_corrupt_record`` when the schema has it.
    The format "table" reads a table of the session's catalog by name.
    """
    if fmt == "table":
        return spark.read.options(**(options or {})).table(path)
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def read_connector_table(
    spark: SparkSession,
    table: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Load a named warehouse table through a connector with pass-through options.

    For a warehouse connector the name is the table identifier; for JDBC
    the table goes in the ``dbtable`` option and ``table`` may be None; for
    file formats the name is the table's location.
    """
    return read_wide(spark, table, fmt=fmt, options=options)


def day_columns(df: DataFrame, prefix: str = "_") -> list[tuple[str, dt.date]]:
    """(column, date) for every day column, in schema order."""
    days = []
    for name in df.columns:
        if name in PSEUDO_COLUMNS or name == CORRUPT_COLUMN:
            continue
        day = parse_day_label(name, prefix)
        if day is not None:
            days.append((name, day))
    return days


def drop_pseudo_columns(df: DataFrame) -> DataFrame:
    """Remove warehouse load pseudo-columns when present."""
    return df.drop(*[c for c in PSEUDO_COLUMNS if c in df.columns])


def rejection_reason(df: DataFrame) -> Column:
    """Why a row fails validation, or null for a valid row."""
    reason = F.when(F.col("state").isNull() | F.col("county_fips_code").isNull(), F.lit("missing_key"))
    if CORRUPT_COLUMN in df.columns:
        reason = F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.lit("corrupt_record")).otherwise(reason)
    return reason


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows that pass validation: parsed, with both key columns present."""
    return df.where(rejection_reason(df).isNull())


def rejected_rows(df: DataFrame, source_table: str) -> DataFrame:
    """Rows that fail validation, with the reason and the raw text if any."""
    raw = F.col(CORRUPT_COLUMN) if CORRUPT_COLUMN in df.columns else F.lit(None).cast("string")
    reason = rejection_reason(df)
    return df.where(reason.isNotNull()).select(
        F.lit(source_table).alias("source_table"),
        reason.alias("reason"),
        F.col("state"),
        F.col("county_fips_code"),
        raw.alias("raw_record"),
    )


def counts_array(df: DataFrame, days: list[tuple[str, dt.date]]) -> Column:
    """array<bigint> of every day cell, read as whole numbers, in ``days`` order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.expr("array(" + ", ".join(whole_number_sql(name, types[name]) for name, _ in days) + ")")


def dates_array(days: list[tuple[str, dt.date]]) -> Column:
    """Literal array<date> of the day labels; folded to a constant by the optimizer."""
    return F.expr("array(" + ", ".join(f"DATE'{day.isoformat()}'" for _, day in days) + ")")


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread a wide table over the session's shuffle partitions before it is unpivoted.

    Each wide row explodes into a thousand long rows, so splits sized by input
    bytes are far too large for the output. Moving the wide rows costs a
    thousandth of moving the long ones.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *KEY_COLUMNS)


def unpivot_days(df: DataFrame, prefix: str = "_", value_name: str = "counts") -> DataFrame:
    """Long form of a validated wide table: ids, ``date``, counts; null cells kept.

    One output row per input row and day column. Uses one generator over two
    zipped arrays, which stays cheaper than ``unpivot`` at a thousand columns.
    """
    days = day_columns(df, prefix)
    ids = [F.col(c) for c in ID_COLUMNS]
    return spread_rows(df.select(*ids, counts_array(df, days).alias("_counts"))).select(
        *[F.col(c) for c in ID_COLUMNS], F.inline(F.arrays_zip(dates_array(days).alias("date"), F.col("_counts").alias(value_name)))
    )
