"""The score scale and its risk bands."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, when

MAX_SCORE = 1000


class Band(NamedTuple):
    """A named score range from `low` (inclusive) to `high` (exclusive)."""

    name: str
    low: int
    high: int

    def holds(self, score: Column) -> Column:
        """Return whether the score falls within this band."""
        return (score >= self.low) & (score < self.high)


HIGH_RISK = Band("High Risk", 0, 200)
MEDIUM_RISK = Band("Medium Risk", 200, 800)
LOW_RISK = Band("Low Risk", 800, MAX_SCORE + 1)
THREE_BANDS = (HIGH_RISK, MEDIUM_RISK, LOW_RISK)

# Bands used in the final summary. MAX_SCORE itself falls outside all of them.
FOUR_BANDS = (
    Band("High Risk", 0, 200),
    Band("Medium-High Risk", 200, 500),
    Band("Medium Risk", 500, 800),
    Band("Low Risk", 800, MAX_SCORE),
)

# Borrowers scoring below this threshold are flagged for monitoring.
WEAK_SCORE = 500


def extend_to_max_score(bands: Sequence[Band]) -> tuple[Band, ...]:
    """Return the bands with the last one extended to include `MAX_SCORE`."""
    return (*bands[:-1], bands[-1]._replace(high=MAX_SCORE + 1))


def equal_bins(width: int) -> tuple[Band, ...]:
    """Split the score scale into equal-width bins, each named after its lower bound."""
    bins = [Band(str(low), low, low + width) for low in range(0, MAX_SCORE, width)]
    return extend_to_max_score(bins)


def band_name(score: Column, bands: Sequence[Band] = THREE_BANDS) -> Column:
    """Return the name of the band containing the score, or null if none matches."""
    return coalesce(*(when(band.holds(score), band.name) for band in bands))


def to_score(fraction: Column) -> Column:
    """Scale a fraction in [0, 1] to an integer score, rounding down."""
    return floor(fraction * MAX_SCORE).cast("int")
