"""Per-series model fitting on Spark: grouped pandas tasks over some series each, a model row per key.

The fit is the only Python stage of the forecasts. Series that were observed
on the same days, such as the counties of one table, are fitted at once, which
takes less than half the time. They are spread over an explicit number of
partitions because the work is CPU-bound while the bytes are small (byte-based
coalescing would pile many fits onto one task).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.solver import (
    ModelConfig,
    changepoint_rows,
    fit_map,
    seasonal_matrix,
    standardization,
)
from panelcast.session import ship_package

MODEL_FIELDS = [
    T.StructField("n_rows", T.LongType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("cp_t", T.ArrayType(T.DoubleType())),
    T.StructField("cp_date", T.ArrayType(T.DateType())),
    T.StructField("regressors", T.ArrayType(T.StringType())),
    T.StructField("reg_mean", T.ArrayType(T.DoubleType())),
    T.StructField("reg_sd", T.ArrayType(T.DoubleType())),
    T.StructField("log_posterior", T.DoubleType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("multiplicative", T.BooleanType()),
]

# Columns a user of the model table sees; the rest serve prediction and diagnostics.
PUBLIC_MODEL_COLUMNS = ["n_rows", "first_date", "last_date", "y_scale", "k", "m", "delta", "beta", "sigma", "status"]


def model_schema(key_fields: Sequence[T.StructField]) -> T.StructType:
    return T.StructType([*key_fields, *MODEL_FIELDS])


def _epoch_days(dates: pd.Series) -> np.ndarray:
    """Days since 1970-01-01; numbers are taken as such days."""
    if pd.api.types.is_numeric_dtype(dates):
        return dates.to_numpy(dtype=float)
    return np.asarray(pd.to_datetime(dates).values.astype("datetime64[D]").astype(np.int64), dtype=float)


def _dates(days: np.ndarray) -> list:
    return days.astype("datetime64[D]").tolist()


def _error_row(key_values: dict, status: str, n: int, regressors: Sequence[str]) -> dict:
    row = {name: None for name in [f.name for f in MODEL_FIELDS]}
    row.update(key_values)
    row["n_rows"] = n
    row["status"] = status
    row["regressors"] = list(regressors)
    return row


def fit_series(
    pdf: pd.DataFrame,
    keys: Sequence[str],
    date: str,
    target: str,
    regressors: Sequence[str],
    config: ModelConfig,
) -> dict:
    """Fit one series (already restricted to one key) and return its model row as a dict."""
    return fit_all_series(pdf, keys, date, target, regressors, config)[0]


#: Series that are fitted at once; more gain little and take more memory.
SERIES_AT_ONCE = 64


def fit_all_series(
    pdf: pd.DataFrame,
    keys: Sequence[str],
    date: str,
    target: str,
    regressors: Sequence[str],
    config: ModelConfig,
    settings: Mapping[str, str] | None = None,
) -> list[dict]:
    """The model rows of all series of ``pdf``; those over the same days and with the same settings share a fit."""
    rows, alike = [], defaultdict(list)
    for _, series in pdf.groupby(list(keys), sort=False, dropna=False):
        key_values = {k: series[k].iloc[0] for k in keys}
        own = replace(config, **{name: series[column].iloc[0].item() for name, column in (settings or {}).items()})
        used = series[series[target].notna()]
        days = _epoch_days(used[date])
        order = np.argsort(days, kind="stable")
        days, y, *values = (v[order] for v in (days, *[used[c].to_numpy(dtype=float) for c in (target, *regressors)]))
        gaps = [r for r, x in zip(regressors, values, strict=True) if np.isnan(x).any()]
        if len(days) < 2:
            rows.append(_error_row(key_values, "error: fewer than two rows", len(days), regressors))
        elif gaps:
            rows.append(_error_row(key_values, f"error: null regressor {gaps[0]}", len(days), regressors))
        elif not days[-1] > days[0]:
            rows.append(_error_row(key_values, "error: zero time span", len(days), regressors))
        else:
            alike[own, days.tobytes()].append((key_values, y, values))
    for (own, days), series in alike.items():
        for i in range(0, len(series), SERIES_AT_ONCE):
            rows += _fit_alike(series[i: i + SERIES_AT_ONCE], np.frombuffer(days), regressors, own)
    return rows


def _fit_alike(series: Sequence[tuple], days: np.ndarray, regressors: Sequence[str], config: ModelConfig) -> list[dict]:
    """The model rows of series (key values, target, regressor values) that were all observed on ``days``."""
    n = len(days)
    y = np.stack([target for _, target, _ in series])
    y_scale = np.abs(y).max(axis=1)
    y_scale[y_scale == 0] = 1.0
    t = (days - days[0]) / (days[-1] - days[0])
    cp_idx = changepoint_rows(n, config)
    cp_t = t[cp_idx]
    hinge = np.maximum(t[:, None] - cp_t[None, :], 0.0)
    seasonal = seasonal_matrix(days, config)
    scales = [[standardization(x) for x in values] for _, _, values in series]
    standardized = np.zeros((len(series), len(regressors), n))
    for i, (_, _, values) in enumerate(series):
        for j, x in enumerate(values):
            standardized[i, j] = (x - scales[i][j][0]) / scales[i][j][1]
    beta_sd = np.concatenate(
        [np.full(seasonal.shape[1], config.seasonality_prior_scale), np.full(len(regressors), config.regressor_prior_scale)]
    )
    fits = fit_map(y / y_scale[:, None], t, hinge, seasonal, beta_sd, config, standardized)
    first_date, last_date, cp_dates = *_dates(days[[0, -1]]), _dates(days[cp_idx])
    rows = []
    for (key_values, _, _), scale, own_scales, fit in zip(series, y_scale, scales, fits, strict=True):
        values = [fit.k, fit.m, fit.sigma, fit.log_posterior, *fit.delta, *fit.beta]
        if not np.all(np.isfinite(values)):
            rows.append(_error_row(key_values, "error: solver did not reach a finite optimum", n, regressors))
            continue
        if not fit.converged:
            rows.append(_error_row(key_values, f"error: no optimum within {fit.iterations} iterations", n, regressors))
            continue
        row = dict(key_values)
        row.update(
            n_rows=n,
            first_date=first_date,
            last_date=last_date,
            y_scale=float(scale),
            k=fit.k,
            m=fit.m,
            delta=fit.delta.tolist(),
            beta=fit.beta.tolist(),
            sigma=fit.sigma,
            status="ok",
            cp_t=cp_t.tolist(),
            cp_date=cp_dates,
            regressors=list(regressors),
            reg_mean=[mean for mean, _ in own_scales],
            reg_sd=[sd for _, sd in own_scales],
            log_posterior=fit.log_posterior,
            iterations=fit.iterations,
            converged=fit.converged,
            multiplicative=config.multiplicative,
        )
        rows.append(row)
    return rows


_SLOT, _PART = "_fit_slot", "_fit_part"
#: Groups that the series of a task are fitted in, so that Python doesn't hold all of them.
PARTS_PER_TASK = 4


def fit_models(
    df: DataFrame,
    keys: Sequence[str],
    date: str = "date",
    target: str = "y",
    regressors: Sequence[str] = (),
    config: ModelConfig = ModelConfig(),
    partitions: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """One model row per key: fit ``target`` on trend, seasonality and ``regressors``.

    ``settings`` gives fields of ``config`` that differ between series, each
    with the key column that holds its value.

    Only the model columns reach Python (column pruning stops at the pandas
    function). Rows with a null target are left out; a key with fewer than
    two rows or a null regressor gets an error status and null parameters,
    and other keys are unaffected. Each of the ``partitions`` tasks holds a
    quarter of its series in Python at a time, so many series need many tasks.
    """
    ship_package(df.sparkSession)
    fields = {f.name: f for f in df.schema.fields}
    key_fields = [T.StructField(k, fields[k].dataType) for k in keys]
    schema = model_schema(key_fields)
    narrow = df.select(*keys, F.unix_date(F.col(date).cast("date")).alias(date), F.col(target).cast("double").alias(target), *[F.col(r).cast("double").alias(r) for r in regressors])
    n = partitions or max(2 * df.sparkSession.sparkContext.defaultParallelism, 1)
    key_list, reg_list, columns, own = list(keys), list(regressors), schema.fieldNames(), dict(settings or {})

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = fit_all_series(pdf, key_list, date, target, reg_list, config, own)
        return pd.DataFrame([[row.get(c) for c in columns] for row in rows], columns=columns)

    # Spread the fits over n tasks by a slot derived from the keys. A plain
    # repartition on the keys is dropped by the planner when the input is
    # already hashed on some of them (after a join on the series key), and
    # the remaining shuffle is then coalesced by size, which can leave every
    # fit of a small input in one task. Grouping by the slot as well lets the
    # fit stage reuse this shuffle.
    key_hash = F.xxhash64(*keys)
    slot = F.pmod(key_hash, F.lit(n)).cast("int").alias(_SLOT)
    part = F.pmod(F.xxhash64(key_hash), F.lit(PARTS_PER_TASK)).cast("int").alias(_PART)
    spread = narrow.select(slot, part, *narrow.columns).repartition(n, _SLOT)
    return spread.groupBy(_SLOT, _PART).applyInPandas(fn, schema)
