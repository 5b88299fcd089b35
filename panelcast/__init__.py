"""panelcast: keyed daily panels and per-series forecasting on Spark.

The library turns wide tables of cumulative counts into a long keyed panel,
derives daily series, fits one trend + seasonality + regressor model per
series (a model is a row in a table), predicts with Spark expressions, and
backtests over rolling cutoffs. Every function takes and returns DataFrames
and uses the caller's SparkSession.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
