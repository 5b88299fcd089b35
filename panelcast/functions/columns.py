"""Scalar column expressions used across the library.

All of these build Catalyst expressions, so they stay inside whole-stage
codegen; none of them calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A day column is the prefix followed by a date written yyyy_MM_dd.
_DAY_LABEL = re.compile(r"^(\d{4})_(\d{2})_(\d{2})$")

# Text cells that are a whole number: optional sign and digits, padded by white space.
_WHOLE_NUMBER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def parse_day_label(name: str, prefix: str = "_") -> dt.date | None:
    """Return the date a day column stands for, or None if the name is not a day.

    The whole prefix is stripped and the rest must be a real calendar date in
    ``yyyy_MM_dd`` form, so pseudo-columns such as ``_PARTITIONTIME`` or
    ``_corrupt_record`` are never taken for days. Column names are plan
    metadata, so this runs once per column when the plan is built.
    """
    if not name.startswith(prefix):
        return None
    match = _DAY_LABEL.match(name[len(prefix):])
    if match is None:
        return None
    try:
        return dt.date(int(match.group(1)), int(match.group(2)), int(match.group(3)))
    except ValueError:
        return None


def whole_number(column: str | Column, data_type: T.DataType) -> Column:
    """Read a cell as a whole number (bigint), or null when it is not one.

    Integer columns pass through. Text is accepted when, after trimming white
    space, it is an optionally signed decimal integer; anything else
    (``''``, ``n/a``, ``1.5``, ``12e3``, dashes, ``NULL``) and overflow give null.
    Fractional columns keep only integral values.
    """
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("bigint")
    if isinstance(data_type, T.StringType):
        digits = F.regexp_extract(c, _WHOLE_NUMBER_TEXT, 1)
        return F.when(c.rlike(_WHOLE_NUMBER_TEXT), digits.try_cast("bigint"))
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(c == F.floor(c), c.try_cast("bigint"))
    return F.lit(None).cast("bigint")


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def whole_number_sql(name: str, data_type: T.DataType) -> str:
    """SQL text of :func:`whole_number` for one column.

    Used to build the thousand-cell arrays of wide tables as one expression,
    parsed once by Spark instead of thousands of client calls.
    """
    q = quote_name(name)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return f"CAST({q} AS BIGINT)"
    if isinstance(data_type, T.StringType):
        pattern = _WHOLE_NUMBER_TEXT.replace("\\", "\\\\")
        return f"CASE WHEN {q} RLIKE '{pattern}' THEN TRY_CAST(regexp_extract({q}, '{pattern}', 1) AS BIGINT) END"
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return f"CASE WHEN {q} = floor({q}) THEN TRY_CAST({q} AS BIGINT) END"
    return "CAST(NULL AS BIGINT)"


def null_safe_difference(current: Column, previous: Column) -> Column:
    """current - previous, or 0 when either side is null."""
    return F.coalesce(current - previous, F.lit(0).cast("bigint"))


def epoch_days(column: str | Column) -> Column:
    """Days since 1970-01-01 UTC as a double; those of a timestamp include its time of day."""
    c = F.col(column) if isinstance(column, str) else column
    instant = F.unix_micros(c.cast("timestamp")) / F.lit(86_400e6)
    return F.when(F.typeof(c) == "date", F.unix_date(c.cast("date")).cast("double")).otherwise(instant)


def fourier_term_list(day: Column, period: float, order: int) -> list[Column]:
    """[sin(2*pi*1*d/P), cos(2*pi*1*d/P), ..., sin(2*pi*J*d/P), cos(2*pi*J*d/P)] as separate columns."""
    terms = []
    for j in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * j) * day / F.lit(float(period))
        terms += [F.sin(angle), F.cos(angle)]
    return terms


def fourier_terms(day: Column, period: float, order: int) -> Column:
    """Array [sin(2*pi*1*d/P), cos(2*pi*1*d/P), ..., sin(2*pi*J*d/P), cos(2*pi*J*d/P)]."""
    return F.array(*fourier_term_list(day, period, order))


def format_thousands(value: Column, decimals: int = 1) -> Column:
    """Number with thousands separators and fixed decimals, halves to even."""
    return F.format_number(value, decimals)
