"""DataFrame -> DataFrame operators: panel preparation, quality checks, analytics, models and backtests."""
