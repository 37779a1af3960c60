"""Column expressions used across the engine."""

from feedlens.functions.columns import (
    FEED_ACTIONS,
    bucket_start,
    date_lit,
    hour_minute,
    is_counted_action,
    monday,
    month_start,
    normalized_action,
    null_safe_join_keys,
    percent,
    ratio,
    round_half_even,
    truncated_percent,
    ts_between_days,
    ts_lit,
    utc_day,
)
from feedlens.functions.hashing import hash_bucket, poisson1, uniform
from feedlens.functions.stats import (
    mann_whitney_z,
    normal_two_sided_p,
    student_t,
    student_two_sided_p,
    welch_t,
)

__all__ = [
    "FEED_ACTIONS", "bucket_start", "date_lit", "hour_minute", "is_counted_action", "monday",
    "month_start", "normalized_action", "null_safe_join_keys", "percent", "ratio",
    "round_half_even", "truncated_percent", "ts_between_days", "ts_lit", "utc_day",
    "hash_bucket", "poisson1", "uniform",
    "mann_whitney_z", "normal_two_sided_p", "student_t", "student_two_sided_p", "welch_t",
]
