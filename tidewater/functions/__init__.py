"""Column expressions shared by the pipeline's steps (all built-in, JVM-side)."""

from tidewater.functions.columns import (
    age_group,
    completeness_score,
    full_name,
    latency_seconds,
    quality_label,
    raw_latency_seconds,
    street_info,
    utc_day,
    utc_hour_start,
)

__all__ = [
    "age_group",
    "completeness_score",
    "full_name",
    "latency_seconds",
    "quality_label",
    "raw_latency_seconds",
    "street_info",
    "utc_day",
    "utc_hour_start",
]
