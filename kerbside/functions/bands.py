"""Distance bands: turning metres into labels such as ``Close (≤500m)``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Default band thresholds in metres, and band labels from nearest to farthest.
DEFAULT_THRESHOLDS = (100, 500, 1000, 2000)
DEFAULT_LABELS = ("Very Close", "Close", "Moderate", "Far", "Very Far")


@dataclass(frozen=True)
class DistanceBands:
    """Bands with ascending, inclusive upper bounds in metres, plus an overflow band for larger values and nulls."""

    thresholds: Sequence[float] = DEFAULT_THRESHOLDS
    labels: Sequence[str] = DEFAULT_LABELS

    def __post_init__(self) -> None:
        if not self.thresholds or any(
            low >= high for low, high in pairwise(self.thresholds)
        ):
            raise ValueError(
                f"thresholds must be a non-empty rising sequence, got {self.thresholds}"
            )
        if len(self.labels) <= len(self.thresholds):
            raise ValueError(
                f"{len(self.thresholds)} thresholds need {len(self.thresholds) + 1} labels"
            )

    @property
    def reach_m(self) -> float:
        """The largest threshold. Greater distances all fall in the overflow band."""
        return self.thresholds[-1]

    @property
    def categories(self) -> tuple[str, ...]:
        """All labels that :meth:`category` can return, nearest first."""
        limits = [f"≤{threshold}" for threshold in self.thresholds] + [
            f">{self.reach_m}"
        ]
        return tuple(
            f"{label} ({limit}m)"
            for label, limit in zip(self.labels, limits, strict=False)
        )

    def category_sql(self, distance: str) -> str:
        quoted_labels = [
            "'" + label.replace("\\", "\\\\").replace("'", "\\'") + "'"
            for label in self.categories
        ]
        return self._first_fit(distance, quoted_labels)

    def category(self, distance: str) -> Column:
        """Return the label of the first band that contains the distance."""
        return expr(self.category_sql(distance))

    def points(self, distance: str) -> Column:
        """Score a distance by the number of thresholds it does not exceed."""
        return expr(self._first_fit(distance, range(len(self.thresholds), -1, -1)))

    def _first_fit(self, distance: str, band_values: Sequence[object]) -> str:
        branches = zip(self.thresholds, band_values, strict=False)
        when_clauses = " ".join(
            f"WHEN {distance} <= {threshold}D THEN {value}"
            for threshold, value in branches
        )
        return f"CASE {when_clauses} ELSE {band_values[-1]} END"
