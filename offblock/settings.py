"""Delay study configuration: label definition, date ranges and feature columns."""

from dataclasses import dataclass
from datetime import date

# Minimum delay in minutes for a flight to count as delayed, as in official on-time statistics.
DELAY_THRESHOLD_MIN = 15

# Default probability at or above which a flight raises an alert.
ALERT_THRESHOLD = 0.5

TRAIN = "train"
VALIDATION = "validation"

# Columns that describe a flight in the feature tables and are never used as model inputs.
METADATA_COLUMNS = (
    "carrier_code",
    "flight_date",
    "flight_number",
    "dest_airport",
    "sched_dep_time",
    "departure_delay_min",
    "delay_label",
)

# The model inputs, in the order in which they are stored and assembled.
FEATURES = (
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "dayofweek",
    "month",
    "is_weekend",
    "is_holiday",
    "is_school_break",
    "sched_dep_hour",
    "sched_dep_min_of_day",
    "tod_sin",
    "tod_cos",
    "sched_elapsed_min",
    "dest_freq",
    "origin_daily_arrival_delay_mean",
    "origin_7d_arrival_delay_mean",
    "cancellations_on_day",
    "temp_c",
    "wind_kts",
    "precip_1h_mm",
    "pressure_hpa",
    "dest_3d_arrival_delay_mean",
    "is_congestion_window",
)

WEATHER_FEATURES = ("temp_c", "wind_kts", "precip_1h_mm", "pressure_hpa")

# Additional candidate features, computed alongside the model inputs for feature experiments.
EXTRA_FEATURES = (
    "day",
    "weekofyear",
    "quarter",
    "is_free_day",
    "sched_dep_minute",
    "time_of_day",
    "flight_combo_freq",
    "origin_daily_arrival_n",
    "origin_7d_arrival_n",
)


@dataclass(frozen=True)
class StudyConfig:
    """Settings for the label, the train/validation split and the feature set.

    Attributes:
        delay_threshold_min: Minimum delay in minutes for the label to be 1.
        split_date: First day of the validation period; earlier flights are used for training.
        cutoff_date: Last day of the validation period. Weather data is published with a lag,
            so this is normally the last day with full weather coverage.
        use_weather: Whether to include the weather features.
        weather_offset_hours: Hours from a scheduled departure to its joined weather observation.
    """

    delay_threshold_min: int = DELAY_THRESHOLD_MIN
    split_date: date = date(2025, 7, 1)
    cutoff_date: date = date(2025, 8, 26)
    use_weather: bool = True
    weather_offset_hours: int = 0

    @property
    def features(self) -> list[str]:
        """The model inputs of this study, in order."""
        return [
            name
            for name in FEATURES
            if self.use_weather or name not in WEATHER_FEATURES
        ]


DEFAULT_STUDY = StudyConfig()
