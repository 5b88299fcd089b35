"""Column-level helpers: JVM-side expressions only, no Python UDFs."""

from panelcast.functions.columns import (
    epoch_days,
    format_thousands,
    fourier_terms,
    null_safe_difference,
    parse_day_label,
    whole_number,
)

__all__ = [
    "epoch_days",
    "format_thousands",
    "fourier_terms",
    "null_safe_difference",
    "parse_day_label",
    "whole_number",
]
