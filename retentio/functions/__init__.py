"""Column expressions shared by the operators; all built-in and JVM-side."""

from retentio.functions.columns import (
    MONEY,
    RATE,
    clamped_score,
    delivery_days_exact,
    frequency_band,
    heavy_bulky_rule,
    mean_rounded,
    ontime_flag,
    ratio_rounded,
    width_bucket_score,
)
