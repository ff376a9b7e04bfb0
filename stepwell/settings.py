"""Reporting conventions, business assumptions and fixed analysis thresholds."""

from dataclasses import dataclass
from enum import Enum


class Profile(Enum):
    """The two sets of calculation conventions for published metrics.

    ==============  ===========================  ===============================
    convention      BATCH (weekly report)        DASHBOARD
    ==============  ===========================  ===============================
    rounding        half-even                    half-up
    week            the date as stored           the Monday on or before it
    weekly rate     unrounded                    rounded to one decimal
    volatility      sample stddev, else 0        population stddev, else 1
    median, even n  mean of the middle two       upper of the middle two
    ==============  ===========================  ===============================
    """

    BATCH = "batch"
    DASHBOARD = "dashboard"


@dataclass(frozen=True)
class Assumptions:
    """Analyst-configurable inputs: the value of a first order and three integer percentages."""

    order_value: int = 350
    target_pct: int = 40
    industry_pct: int = 35
    spike_pct: int = 35


# Merchant attributes other than channel, and the two dimensions used to segment drop-offs.
ATTRIBUTES = ("business_type", "seller_type", "device")
SEGMENT_DIMENSIONS = ("device", "business_type")

# Number of weeks of events that a report covers.
LOOKBACK_WEEKS = 8

# Evidence tiers, strongest first. A cohort is unreliable if it has fewer than MIN_SAMPLE_SIZE merchants, or if
# the standard deviation of its weekly rates exceeds MAX_VOLATILITY times their mean.
TIERS = OBSERVED, HYPOTHESIS, NEEDS_VALIDATION = (
    "observed",
    "hypothesis",
    "needs_validation",
)
MIN_SAMPLE_SIZE = 50
MAX_VOLATILITY = 0.25

# Display labels for each tier on reports and insight cards.
TIER_LABELS = {
    OBSERVED: "✅ Observed pattern",
    HYPOTHESIS: "🟡 AI hypothesis",
    NEEDS_VALIDATION: "🔴 Needs validation",
}
TIER_CONFIDENCE = {OBSERVED: "High", HYPOTHESIS: "Medium", NEEDS_VALIDATION: "Low"}
