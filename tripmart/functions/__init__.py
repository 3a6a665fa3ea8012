"""Column expressions: calendar parts, durations, speed, decoding and rounding."""

from tripmart.functions.columns import (
    DAY_NAMES,
    LICENCE_PROVIDERS,
    OTHER_PROVIDER,
    day_name,
    day_of_week,
    duration_minutes,
    micros_between,
    pickup_hour,
    provider_from_licence,
    ratio,
    round_half_away,
    share_pct,
    speed_mph,
    tip_or_zero,
    trip_date,
)

__all__ = [
    "DAY_NAMES",
    "LICENCE_PROVIDERS",
    "OTHER_PROVIDER",
    "day_name",
    "day_of_week",
    "duration_minutes",
    "micros_between",
    "pickup_hour",
    "provider_from_licence",
    "ratio",
    "round_half_away",
    "share_pct",
    "speed_mph",
    "tip_or_zero",
    "trip_date",
]
