"""Parameters of the demand job.

The defaults are the rules of the hourly pickup-demand workload: the valid
zone range, the trip-validity bounds, the study month, the lag and trailing
window lengths and the chronological split ratios.  Every transform takes a
``DemandConfig`` so a different month or feed can be processed without code
changes.
"""

from __future__ import annotations

from dataclasses import dataclass

# Column names of the trip feed that the demand job relies on.
ZONE = "PULocationID"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DROPOFF_ZONE = "DOLocationID"
FARE = "fare_amount"
DISTANCE = "trip_distance"
INGESTED = "ingested_at"
HOUR = "pickup_hour"
COUNT = "pickup_count"

# Every column of the raw trip feed except the landing time, in feed order.
# Two records with equal values here describe the same trip.
TRIP_IDENTITY_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
)

# Hourly demand columns, then the 17 feature-table columns, in table order.
HOURLY_COLUMNS = ("PULocationID", "pickup_hour", "pickup_count", "avg_fare", "avg_distance")
CALENDAR_COLUMNS = ("hour", "day_of_week", "is_weekend", "day_of_month")
LAG_COLUMNS = ("lag_1h", "lag_2h", "lag_24h")
ROLLING_COLUMNS = ("rolling_3h_mean", "rolling_24h_mean")
ZONE_STAT_COLUMNS = ("zone_avg_fare", "zone_avg_distance", "zone_avg_demand")
FEATURE_COLUMNS = (
    HOURLY_COLUMNS + CALENDAR_COLUMNS + LAG_COLUMNS + ROLLING_COLUMNS + ZONE_STAT_COLUMNS
)

# The 12 model inputs used by the regression, drift and boosting jobs.
PREDICTOR_COLUMNS = (
    "lag_1h", "lag_2h", "lag_24h", "rolling_3h_mean", "rolling_24h_mean",
    "hour", "day_of_week", "is_weekend", "day_of_month",
    "zone_avg_fare", "zone_avg_distance", "zone_avg_demand",
)

SPLITS = ("train", "val", "test")


@dataclass(frozen=True)
class DemandConfig:
    """Bounds and window lengths of the demand job.

    ``period_start`` / ``period_end`` are wall-clock bounds (no time zone) of
    the half-open study window.  ``utc_offset_hours`` is the offset of the
    pickup wall clock from UTC, used only where a pickup must be compared with
    an instant such as ``ingested_at``.
    """

    zone_min: int = 1
    zone_max: int = 263
    min_fare: float = 0.0
    max_distance: float = 100.0
    period_start: str = "2024-01-01 00:00:00"
    period_end: str = "2024-02-01 00:00:00"
    lags: tuple[int, ...] = (1, 2, 24)
    rolling_windows: tuple[int, ...] = (3, 24)
    train_ratio: float = 0.70
    val_ratio: float = 0.15
    utc_offset_hours: int = -5
    allowed_lateness_hours: int = 24


DEFAULT_CONFIG = DemandConfig()
