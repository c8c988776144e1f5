"""DuckDB SQL stating the result of the jobs that SQL can express exactly.

Each statement lives beside its job's code; this module only collects them.
They read the input tables as views under their own names.
"""

from walkforward.operators.allocations import (
    ALLOCATION_SUMMARY_SQL,
    BUCKET_SAMPLES_SQL,
    SMALLEST_ACTIVE_SQL,
    TOP_HOLDINGS_SQL,
    WEIGHT_BUCKETS_SQL,
    WEIGHT_VIOLATIONS_SQL,
)
from walkforward.operators.evaluation import (
    ALLOCATION_RISK_METRICS_SQL,
    EVALUATION_DATE_LOSSES_SQL,
    EVALUATION_RETURNS_SQL,
    EX_ANTE_SHARPE_SQL,
    PORTFOLIO_EQUITY_CURVE_SQL,
)
from walkforward.operators.prices import (
    ALIGNED_CLOSES_SQL,
    DAILY_RETURNS_SQL,
    PRICE_COVERAGE_SQL,
    TRADING_CALENDAR_SQL,
)
from walkforward.operators.reports import (
    PERIOD_AVERAGES_SQL,
    PERIOD_HIGHLIGHTS_SQL,
    PERIOD_SUMMARY_SQL,
    REGIME_AVERAGES_SQL,
    REPORT_HOLDINGS_SQL,
    REPORT_TICKERS_SQL,
)
from walkforward.operators.universe import (
    PROVENANCE_COVERAGE_SQL,
    PROVENANCE_VIOLATIONS_SQL,
    SNAPSHOT_KEY_DATES_SQL,
    SNAPSHOT_VIOLATIONS_SQL,
)
from walkforward.sources.price_store import INGEST_REJECTS_SQL, INGEST_VENDOR_BARS_SQL

ORACLE_SQL: dict[str, str] = {
    "ingest_vendor_bars": INGEST_VENDOR_BARS_SQL,
    "ingest_rejects": INGEST_REJECTS_SQL,
    "trading_calendar": TRADING_CALENDAR_SQL,
    "aligned_closes": ALIGNED_CLOSES_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "price_coverage": PRICE_COVERAGE_SQL,
    "snapshot_key_dates": SNAPSHOT_KEY_DATES_SQL,
    "provenance_coverage": PROVENANCE_COVERAGE_SQL,
    "allocation_summary": ALLOCATION_SUMMARY_SQL,
    "weight_buckets": WEIGHT_BUCKETS_SQL,
    "top_holdings": TOP_HOLDINGS_SQL,
    "smallest_active": SMALLEST_ACTIVE_SQL,
    "bucket_samples": BUCKET_SAMPLES_SQL,
    "weight_violations": WEIGHT_VIOLATIONS_SQL,
    "period_summary": PERIOD_SUMMARY_SQL,
    "evaluation_returns": EVALUATION_RETURNS_SQL,
    "portfolio_equity_curve": PORTFOLIO_EQUITY_CURVE_SQL,
    "allocation_risk_metrics": ALLOCATION_RISK_METRICS_SQL,
    "ex_ante_sharpe": EX_ANTE_SHARPE_SQL,
    "snapshot_violations": SNAPSHOT_VIOLATIONS_SQL,
    "provenance_violations": PROVENANCE_VIOLATIONS_SQL,
    "period_averages": PERIOD_AVERAGES_SQL,
    "regime_averages": REGIME_AVERAGES_SQL,
    "period_highlights": PERIOD_HIGHLIGHTS_SQL,
    "report_holdings": REPORT_HOLDINGS_SQL,
    "report_tickers": REPORT_TICKERS_SQL,
    "evaluation_date_losses": EVALUATION_DATE_LOSSES_SQL,
}
