"""Settings and defaults for the train/test split, model fitting and monitoring."""

from dataclasses import dataclass

DELAY_THRESHOLD_MINUTES = 15

# Values that mean "no class weighting" in CLI arguments and legacy run records.
NO_WEIGHTING = ("none", "None", "")


@dataclass(frozen=True)
class SplitSettings:
    test_share: float = 0.2
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, got {self.test_share}"
            )


@dataclass(frozen=True)
class FitSettings:
    """Model hyperparameters. ``c_value`` is the inverse strength of the L2 penalty."""

    max_iter: int = 1000
    c_value: float = 1.0
    class_weight: str | None = "balanced"

    def __post_init__(self):
        if self.class_weight in NO_WEIGHTING:
            object.__setattr__(self, "class_weight", None)
        if self.class_weight not in ("balanced", None):
            raise ValueError(
                f"class_weight must be balanced or none, got {self.class_weight!r}"
            )
        if not self.c_value > 0 or self.max_iter < 1:
            raise ValueError("c_value and max_iter must be positive")


@dataclass(frozen=True)
class DriftSettings:
    """Flag drift when a window mean deviates from the expected distance by at least ``threshold``."""

    window_size: int = 20
    expected_distance: int = 800
    threshold: float = 0.35


@dataclass(frozen=True)
class AnomalyLimits:
    """Requests strictly outside these limits (miles, HHMM) are flagged but still served."""

    max_distance: int = 5000
    earliest_departure: int = 300
    latest_departure: int = 2300


# Default hyperparameter grid, keyed by run name.
STANDARD_GRID = {
    "logreg-c-0.1-balanced": FitSettings(500, 0.1, "balanced"),
    "logreg-c-1.0-balanced": FitSettings(1000, 1.0, "balanced"),
    "logreg-c-10-none": FitSettings(1000, 10.0, None),
}
