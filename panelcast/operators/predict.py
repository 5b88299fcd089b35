"""Prediction and intervals from model rows, entirely as Spark expressions.

A calendar (key, date, regressor values) is joined to the model table on the
key; trend, seasonal and regressor parts are sums over the model's
coefficient arrays. The arrays have lengths bounded by the model settings
(changepoints, Fourier orders, regressors), so the long sums are written out
term by term with ``get``: plain arithmetic in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.calendar import seasonal_term_lists
from panelcast.operators.solver import ModelConfig


def _dot(values: Sequence[Column], coefs: Column, offset: int = 0) -> Column:
    """sum_j values[j] * coefs[offset + j], summed left to right from 0."""
    total = F.lit(0.0)
    for j, v in enumerate(values):
        total = total + v * F.get(coefs, offset + j)
    return total


def _array_dot(values: Sequence[Column], coefs: Column) -> Column:
    """The same sum for the first coefficients, as an array aggregate.

    Written out, all parts of a forecast end up in one generated method, which
    is too long for the JVM to compile. An aggregate makes Spark generate a
    method per column instead.
    """
    terms = F.zip_with(F.array(*values), F.slice(coefs, 1, len(values)), lambda value, coef: value * coef)
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def _multiplicative(df: DataFrame, config: ModelConfig) -> Column:
    """Whether a row's seasonality scales its trend: as its model was fitted, else as ``config`` says."""
    default = F.lit(config.multiplicative)
    return F.coalesce(F.col("multiplicative"), default) if "multiplicative" in df.columns else default


def _checked_changepoints(config: ModelConfig) -> Column:
    """Fails the query when a model row has more changepoints than the settings allow."""
    return F.when(
        F.size(F.col("delta")) > F.lit(config.n_changepoints),
        F.raise_error(F.lit(f"model has more than {config.n_changepoints} changepoints; predict with the settings of the fit")),
    )


def scaled_time(date: Column) -> Column:
    """t = (date - first_date) / (last_date - first_date) of the joined model row."""
    return F.datediff(date, F.col("first_date")).cast("double") / F.datediff(F.col("last_date"), F.col("first_date")).cast("double")


def _padded(values: str, config: ModelConfig) -> Column:
    """A model row's changepoint array, filled up with zeros to the length that the settings allow."""
    missing = F.greatest(F.lit(config.n_changepoints) - F.size(values), F.lit(0))
    return F.when(_checked_changepoints(config).isNull(), F.concat(F.col(values), F.array_repeat(F.lit(0.0), missing)))


def trend_expression(t: Column, config: ModelConfig = ModelConfig()) -> Column:
    """m + k t + sum_i delta_i max(t - s_i, 0) on the scaled target; ``delta`` and ``cp_t`` are padded.

    Padding once per model spares every calendar row a test for nulls at each
    changepoint, which takes ten times as long as the sum itself.
    """
    hinges = F.lit(0.0)
    for i in range(config.n_changepoints):
        hinges = hinges + F.get(F.col("delta"), i) * F.greatest(t - F.get(F.col("cp_t"), i), F.lit(0.0))
    return F.col("m") + F.col("k") * t + hinges


def predict_components(
    calendar: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    regressors: Sequence[str] = (),
    config: ModelConfig = ModelConfig(),
    how: str = "inner",
) -> DataFrame:
    """trend, weekly, yearly, extra and yhat for every calendar row of a key with an ok model.

    With ``how`` = "left", rows of other keys are kept, with nulls.

    ``calendar`` carries the keys, ``date`` and one column per regressor (raw
    values; they are standardized with the model's own mean and sd). Extra
    calendar columns pass through. Of the model only the scalars the band
    needs follow each row (y_scale, sigma, the changepoint count and mean
    size), not the coefficient arrays. Models that were fitted with different
    seasonality modes are each predicted in their own.
    """
    ok = models.where(F.col("status") == "ok").select(
        *keys,
        "first_date",
        "last_date",
        "y_scale",
        "k",
        "m",
        _padded("delta", config).alias("delta"),
        _padded("cp_t", config).alias("cp_t"),
        "beta",
        "sigma",
        "reg_mean",
        "reg_sd",
        _multiplicative(models, config).alias("multiplicative"),
        F.size(F.col("delta")).alias("_cp_count"),
        _mean_abs_change(config).alias("_cp_scale"),
    )
    joined = calendar.join(ok, list(keys), how)
    season = seasonal_term_lists("date", config)
    n_week = 2 * config.weekly_order
    n_year = 2 * config.yearly_order
    t = scaled_time(F.col("date"))
    weekly = _array_dot(season["weekly"], F.col("beta")) if season["weekly"] else F.lit(0.0)
    yearly = _dot(season["yearly"], F.col("beta"), n_week)
    extra = F.lit(0.0)
    for i, r in enumerate(regressors):
        coef = F.element_at(F.col("beta"), n_week + n_year + i + 1)
        standardized = (F.col(r).cast("double") - F.element_at(F.col("reg_mean"), i + 1)) / F.element_at(F.col("reg_sd"), i + 1)
        extra = extra + coef * standardized
    trend = F.col("y_scale") * trend_expression(t, config)
    with_parts = joined.withColumns(
        {"_t": t, "trend": trend, "weekly": weekly, "yearly": yearly, "extra": extra}
    )
    effects = F.col("weekly") + F.col("yearly") + F.col("extra")
    yhat = F.when(F.col("multiplicative"), F.col("trend") * (1 + effects)).otherwise(F.col("trend") + F.col("y_scale") * effects)
    parts = ["_t", "trend", "weekly", "yearly", "extra", "yhat", "y_scale", "sigma", "multiplicative", "_cp_count", "_cp_scale"]
    return with_parts.withColumn("yhat", yhat).select(*calendar.columns, *parts)


def _mean_abs_change(config: ModelConfig) -> Column:
    """mean(|delta|) of a model row, 0 without changepoints."""
    abs_sum = F.lit(0.0)
    for i in range(config.n_changepoints):
        abs_sum = abs_sum + F.coalesce(F.abs(F.get(F.col("delta"), i)), F.lit(0.0))
    s = F.size(F.col("delta")).cast("double")
    return F.when(s > 0, F.coalesce(_checked_changepoints(config), abs_sum) / s).otherwise(F.lit(0.0))


def with_intervals(predicted: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Add yhat_lower / yhat_upper: central ``interval_width`` band of the predictive distribution.

    Observation noise has sd y_scale * sigma. Beyond the history, trend
    changes arrive at the historical changepoint rate S per unit of t with
    Laplace sizes of scale lambda = mean(|delta|); their accumulated effect
    at h = t - 1 has variance 2 S lambda^2 h^3 / 3, scaled by the seasonal
    multiplier in multiplicative mode.

    A few rare changes make long tails, so most of the mass lies closer to the
    middle than a normal distribution of the same variance would have it. The
    normal quantile is therefore reduced by a function of the excess kurtosis
    (constants fitted to simulated mixtures), but never below that of the noise.
    """
    z = NormalDist().inv_cdf(0.5 + config.interval_width / 2.0)
    s = F.col("_cp_count").cast("double")
    lam = F.col("_cp_scale")
    h = F.greatest(F.col("_t") - F.lit(1.0), F.lit(0.0))
    effects = F.col("weekly") + F.col("yearly") + F.col("extra")
    reach = lam * h * F.when(_multiplicative(predicted, config), F.lit(1.0) + effects).otherwise(F.lit(1.0))
    noise_var = F.col("sigma") * F.col("sigma")
    total_var = noise_var + F.lit(2.0 / 3.0) * s * h * reach * reach
    kurtosis = F.lit(24.0 / 5.0) * s * h * F.pow(reach * reach / total_var, F.lit(2.0))
    shrink = F.lit(1.0) - F.lit(0.035) * kurtosis / (F.lit(1.0) + F.lit(0.02) * kurtosis)
    half = F.lit(z) * F.col("y_scale") * F.greatest(F.sqrt(total_var) * shrink, F.col("sigma"))
    return predicted.withColumns({"yhat_lower": F.col("yhat") - half, "yhat_upper": F.col("yhat") + half})
