"""Thresholds and options that a fleet operator can configure."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters of every stage. The defaults suit an island fleet metered in 2021 and 2022."""

    # Limit a trial run to the first N stations, ordered by file name.
    trial_stations: int | None = None
    # Ignore the blank days that a meter sends before its first load and after its last.
    trim_blank_ends: bool = False
    # Stations are used if less than this fraction of their active period is missing.
    max_missing_ratio: float = 0.70
    # Stations with shorter histories are reported but not excluded.
    min_active_days: int = 180
    excluded_stations: tuple[int, ...] = ()
    # Excluded by default: residential load far exceeds charger load and inflates every score.
    keep_residential: bool = False
    # Maximum number of rows per gap to forward-fill with the last known load.
    fill_limit: int = 3
    outlier_deviations: float = 4.0
    outlier_iqrs: float = 1.5

    time_zone: str = "Asia/Seoul"
    # Stations in these cities use their city's weather; all others fall back to the first city.
    weather_cities: tuple[str, ...] = ("Harun-Si", "Morae-Si")
    cold_below_c: float = 5.0
    # Country suffix of city names in the gazetteer.
    country: str = "South Korea"
    # Bounding box of the main island, in degrees.
    service_lat: tuple[float, float] = (33.1, 33.7)
    service_lon: tuple[float, float] = (126.1, 126.95)

    cap_quantile: float = 0.995
    # Fit caps, category codes and scaling on the training period only, not on all dates.
    fit_on_training_only: bool = False
    test_start: str = "2022-07-01 00:00:00"
    # Validate on the last 10% of training rows, ordered by time if True, otherwise by station ID.
    validate_by_time: bool = False
    seed: int = 42

    # Early stopping: consecutive boosting rounds allowed without improving the validation loss.
    patience: int = 50
    trial_patience: int = 30
    max_rounds: int = 500
    refit_max_rounds: int = 1000
    trials_per_study: int = 30


# Settings that control the training budget and do not affect the training data.
TRAINING_BUDGET_FIELDS = (
    "patience",
    "trial_patience",
    "max_rounds",
    "refit_max_rounds",
    "trials_per_study",
)

DEFAULT_SETTINGS = Settings()
