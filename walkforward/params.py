"""Fixed parameters of the walk-forward method and its reports.

Values that define results are kept together here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trading days per year used to annualise daily means and deviations.
ANNUALIZATION = 252

# Market zone of the vendor's daily bars and the inclusive landing range.
MARKET_ZONE = "Asia/Tokyo"
PRICE_RANGE_START = "2009-01-01"
PRICE_RANGE_END = "2023-12-31"

# Zero thresholds: weights below SNAP_ZERO in magnitude are reported as 0,
# weights above ACTIVE_WEIGHT are held in evaluation, weights above 0 count
# as invested in reports.
SNAP_ZERO = 1e-12
ACTIVE_WEIGHT = 1e-10

# Acceptance tolerances of a set of weights.
SUM_TOLERANCE = 1e-7
BOUND_TOLERANCE = 1e-8

# A portfolio whose annual variance is at or below this floor scores PENALTY.
VARIANCE_FLOOR = 1e-18
PENALTY = -1e12

# Volatility below this is taken as zero (and its Sharpe ratio as 0).
ZERO_VOLATILITY = 1e-12

# Label of the annual return convention.
ANNUAL_RETURN_METHOD = "arithmetic_daily_mean_x_252"

# Regime split year of the cross-year summary: early is <=, late is >.
REGIME_SPLIT_YEAR = 2017

# Weight buckets of allocation reports: label, inclusive lower bound,
# exclusive upper bound (None is unbounded), in report order.
WEIGHT_BUCKETS = [
    (">=10%", 0.10, None),
    ("5%-10%", 0.05, 0.10),
    ("1%-5%", 0.01, 0.05),
    ("<1%", 0.0, 0.01),
]

TOP_HOLDINGS = 10
SMALLEST_ACTIVE = 5
BUCKET_SAMPLE = 5
REPORT_HOLDINGS = 10


def valid_parameters(max_weight: Column, lookback: Column, min_obs: Column) -> Column:
    """0 < max_weight <= 1, lookback >= 2 and 2 <= min_obs <= lookback."""
    return (
        (max_weight > 0)
        & (max_weight <= 1)
        & (lookback >= 2)
        & (min_obs >= 2)
        & (min_obs <= lookback)
    )


def assets_needed(max_weight: Column) -> Column:
    """Fewest assets that can hold a fully invested portfolio under the cap."""
    return F.ceil(F.lit(1.0) / max_weight - F.lit(1e-12))

#: First and last day of the monetary policy period that the long-run curves are read against.
POLICY_PERIOD = ("2012-12-26", "2020-09-16")
