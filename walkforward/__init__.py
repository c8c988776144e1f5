"""Walk-forward equity portfolio analytics as Spark DataFrame jobs.

From daily vendor bars and dated index memberships the package lands a price
store, gates memberships on their provenance, resolves each period's
investable universe, screens assets for enough history, fits capped long-only
maximum-Sharpe weights for every period in one job, and reports out-of-sample
risk, allocations and long-run performance.

Every operator is a function from DataFrames to DataFrames; ``walkforward.jobs``
wires them to table folders.
"""

__all__ = ["jobs"]
