"""Thresholds and defaults shared by the operators.

The values are the behaviour rules of the analytics: changing one changes the
meaning of a label or flag, so they live in one frozen place.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    # savings-rate levels: below 0 negative, below 0.2 low, below 0.4 medium, else high
    savings_low: float = 0.2
    savings_medium: float = 0.4
    # income volatility (coefficient of variation) levels, right-closed
    volatility_low: float = 0.2
    volatility_medium: float = 0.5
    # top-5 merchant concentration above which dependency is flagged
    merchant_dependency: float = 0.6
    # recurring-to-spend ratio levels, right-closed
    recurring_low: float = 0.1
    recurring_medium: float = 0.3
    # cash share bounds: above cash_heavy, below digital_heavy
    cash_heavy: float = 0.6
    digital_heavy: float = 0.2
    # share of active days on weekends: above weekend_heavy, below weekday_heavy
    weekend_heavy: float = 0.6
    weekday_heavy: float = 0.4
    # daily spike threshold = mean + k * population std
    spike_k: int = 2
    # category share rise (percentage points) that counts as overspend
    overspend_points: float = 10.0
    # spend change fraction for trend labels and change flags
    trend_change: float = 0.1
    # z-score bounds for unusual months
    spend_z_high: float = 2.0
    spend_z_low: float = -2.0
    savings_z_low: float = -1.0
    # category spend move that counts as a shift
    category_shift: float = 0.2
    # cash ratio move that counts as a change
    cash_change: float = 0.1
    # weekend share move that counts as a shift
    weekend_shift: float = 0.1
    # transaction z-score beyond which an amount is a spike
    amount_spike_z: float = 3.0
    # minimum distinct months for a recurring merchant
    recurring_min_months: int = 3
    # top merchants kept per user-month, and globally
    top_merchants_k: int = 5
    global_top_k: int = 3


DEFAULTS = Thresholds()

# Income used when a profile declares none and its seed transactions hold none.
DEFAULT_MONTHLY_INCOME = 30000
# Declared income below this marks a student earner.
STUDENT_INCOME_BELOW = 20000
