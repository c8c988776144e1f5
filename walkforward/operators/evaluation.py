"""Out-of-sample evaluation of weights held constant over each period.

Weights are held constant (daily rebalancing).  A date is evaluated only if
every active asset (weight above 1e-10) has a return on it; zero-weight
assets are ignored.  Annual return is the daily mean times 252, not a
compound rate; volatility uses the population deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walkforward import params
from walkforward.operators import prices, spans
from walkforward.operators.allocations import distinct_allocations
from walkforward.operators.prices import CALENDAR_CTE
from walkforward.session import cut_lineage
from walkforward.sources.price_store import PRICE_STORE_CTE


def period_windows(periods: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar positions of each period's training and evaluation windows.

    train_first..train_last are the last ``lookback`` calendar dates strictly
    before eval_start (fewer if the calendar is shorter); eval_first..eval_last
    are the calendar dates from eval_start to eval_end inclusive.
    """
    with_before = prices.with_calendar_counts(periods, calendar, "eval_start", before_as="train_last")
    with_upto = prices.with_calendar_counts(with_before, calendar, "eval_end", upto_as="eval_last")
    return with_upto.select(
        "*",
        F.greatest(F.lit(1).cast("long"), F.col("train_last") - F.col("lookback") + 1).alias("train_first"),
        (F.col("train_last") + 1).alias("eval_first"),
    )


def window_panel(
    keyed_tickers: DataFrame,
    windows: DataFrame,
    first_col: str,
    last_col: str,
    calendar: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """(period_id, ticker, ..., trade_date, ret) on every window date, ret NULL when missing.

    ``keyed_tickers`` has period_id and ticker (plus any payload columns);
    rows are generated per (period, ticker) from the window's calendar
    positions, then matched to returns on (ticker, trade_date).
    """
    bounds = windows.select("period_id", F.col(first_col).alias("_first"), F.col(last_col).alias("_last"))
    spans = keyed_tickers.join(bounds, "period_id")
    panel = prices.explode_positions(spans, "_first", "_last", calendar).drop("_first", "_last")
    return panel.join(returns, ["ticker", "trade_date"], "left")


def returns_held(active: DataFrame, windows: DataFrame, first_col: str, last_col: str, calendar: DataFrame, returns: DataFrame) -> DataFrame:
    """Every return of the held tickers within their period's window: (period_id, ticker, ..., trade_date, ret)."""
    bounds = windows.select("period_id", F.col(first_col).alias("first"), F.col(last_col).alias("last"))
    return spans.returns_in_spans(active.join(bounds, "period_id"), returns, calendar)


def active_weights(allocations: DataFrame) -> DataFrame:
    """(period_id, ticker, weight) held in evaluation: weight above 1e-10, not NaN."""
    w = F.col("weight")
    return distinct_allocations(allocations).where(~F.isnan(w) & (w > F.lit(params.ACTIVE_WEIGHT)))


def evaluation_returns(allocations: DataFrame, periods: DataFrame, calendar: DataFrame,
                       returns: DataFrame) -> DataFrame:
    """Returns of each allocated (finite-weight) ticker on every date of its period's window."""
    w = F.col("weight")
    finite = ~F.isnan(w) & (F.abs(w) != F.lit(float("inf")))
    tickers = distinct_allocations(allocations).where(finite).select("period_id", "ticker").distinct()
    windows = period_windows(periods, calendar)
    panel = window_panel(tickers, windows, "eval_first", "eval_last", calendar, returns)
    return panel.select("period_id", "ticker", "trade_date", "ret")


def _complete_portfolio_days(held: DataFrame, n_active: DataFrame) -> DataFrame:
    """(period_id, trade_date, port_ret) on dates where every active asset has a return."""
    daily = held.groupBy("period_id", "trade_date").agg(
        F.sum(F.col("weight") * F.col("ret")).alias("port_ret"),
        F.count("ret").alias("n_ret"),
    )
    return daily.join(n_active, "period_id").where(F.col("n_ret") == F.col("n_active")).select(
        "period_id", "trade_date", "port_ret"
    )


def portfolio_equity_curve(weights: DataFrame, periods: DataFrame, calendar: DataFrame,
                           returns: DataFrame) -> DataFrame:
    """Daily portfolio return, compounded value and drawdown per period.

    The running windows are partitioned by period, whose size is bounded by
    the evaluation window's calendar dates.
    """
    active = active_weights(weights)
    n_active = active.groupBy("period_id").agg(F.count(F.lit(1)).alias("n_active"))
    windows = period_windows(periods, calendar)
    days = _complete_portfolio_days(returns_held(active, windows, "eval_first", "eval_last", calendar, returns), n_active)
    running = Window.partitionBy("period_id").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    equity = days.withColumn("equity", F.product(F.lit(1.0) + F.col("port_ret")).over(running))
    return equity.withColumn(
        "drawdown", F.try_divide(F.col("equity"), F.max("equity").over(running)) - F.lit(1.0)
    ).select("period_id", "trade_date", "port_ret", "equity", "drawdown")


def risk_metrics(curve: DataFrame) -> DataFrame:
    """Annual return, volatility, Sharpe ratio, maximum drawdown and observations per period."""
    agg = curve.groupBy("period_id").agg(
        F.avg("port_ret").alias("mean_ret"),
        F.stddev_pop("port_ret").alias("sd"),
        F.min("drawdown").alias("max_drawdown"),
        F.count(F.lit(1)).alias("evaluation_observations"),
    )
    annual_return = F.col("mean_ret") * F.lit(float(params.ANNUALIZATION))
    raw_vol = F.col("sd") * F.sqrt(F.lit(float(params.ANNUALIZATION)))
    volatility = F.when(raw_vol < F.lit(params.ZERO_VOLATILITY), F.lit(0.0)).otherwise(raw_vol)
    out = agg.select("period_id", annual_return.alias("annual_return"), volatility.alias("volatility"),
                     "max_drawdown", "evaluation_observations")
    sharpe = F.when(F.col("volatility") == 0, F.lit(0.0)).otherwise(
        F.col("annual_return") / F.col("volatility")
    )
    return out.select(
        "period_id",
        "annual_return",
        "volatility",
        sharpe.alias("sharpe_ratio"),
        "max_drawdown",
        F.col("evaluation_observations").cast("long"),
        F.lit(params.ANNUAL_RETURN_METHOD).alias("annual_return_method"),
    )


def allocation_risk_metrics(weights: DataFrame, periods: DataFrame, calendar: DataFrame,
                            returns: DataFrame) -> DataFrame:
    """Out-of-sample risk metrics of given weights per period."""
    return risk_metrics(portfolio_equity_curve(weights, periods, calendar, returns))


def ex_ante_sharpe(weights: DataFrame, periods: DataFrame, calendar: DataFrame,
                   returns: DataFrame) -> DataFrame:
    """In-sample Sharpe ratio of given weights over the training window before each period."""
    valid = periods.where(params.valid_parameters(F.col("max_weight"), F.col("lookback"), F.col("min_obs")))
    active = active_weights(weights).join(valid.select("period_id"), "period_id", "left_semi")
    n_active = active.groupBy("period_id").agg(F.count(F.lit(1)).alias("n_active"))
    windows = period_windows(valid, calendar)
    days = _complete_portfolio_days(returns_held(active, windows, "train_first", "train_last", calendar, returns), n_active)
    stats = days.groupBy("period_id").agg(
        F.avg("port_ret").alias("mean_p"),
        F.var_samp("port_ret").alias("var_p"),
        F.count(F.lit(1)).alias("n"),
    )
    ann = float(params.ANNUALIZATION)
    annual_var = F.lit(ann) * F.col("var_p")
    sharpe = F.when(
        (F.col("n") >= 2) & (annual_var > F.lit(params.VARIANCE_FLOOR)),
        F.lit(ann) * F.col("mean_p") / F.sqrt(annual_var),
    )
    return n_active.select("period_id").join(stats, "period_id", "left").select(
        "period_id",
        sharpe.alias("ex_ante_sharpe"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("training_observations"),
    )


def evaluation_date_losses(weights: DataFrame, periods: DataFrame, calendar: DataFrame, returns: DataFrame, bars: DataFrame) -> DataFrame:
    """Which held tickers cost a period its evaluation dates.

    A date is lost when any held ticker has no return on it.  Only the missing
    dates of tickers that lack some are generated.
    """
    held = active_weights(weights).select("period_id", "ticker").distinct()
    windows = period_windows(periods, calendar).select("period_id", F.col("eval_first").alias("first"), F.col("eval_last").alias("last"))
    gaps = spans.gaps_in_spans(held.join(windows, "period_id"), spans.return_gaps(returns, calendar, held))
    cells = cut_lineage(gaps.select("period_id", "ticker", F.explode(F.sequence("gap_first", "gap_last")).alias("obs_no")))
    lost = cells.groupBy("period_id", "obs_no").agg(F.count("*").alias("lacking"), F.min("ticker").alias("ticker"))
    alone = lost.where("lacking = 1").groupBy("period_id", "ticker").agg(F.count("*").alias("sole"))
    lost_dates = lost.groupBy("period_id").agg(F.count("*").alias("lost_dates"))
    last_traded = bars.groupBy("ticker").agg(F.max("trade_date").alias("last_trade_date"))
    dates = F.col("last") - F.col("first") + 1
    return (cells.groupBy("period_id", "ticker").agg(F.count("*").alias("missing_dates"))
            .join(alone, ["period_id", "ticker"], "left").join(windows, "period_id").join(lost_dates, "period_id").join(last_traded, "ticker", "left")
            .select("period_id", "ticker", dates.alias("calendar_dates"), (dates - F.col("lost_dates")).alias("evaluated_dates"), "missing_dates",
                    F.coalesce("sole", F.lit(0)).cast("long").alias("sole_missing_dates"), "last_trade_date"))


def restated_risk_metrics(first: DataFrame, latest: DataFrame) -> DataFrame:
    """Each period's ``allocation_risk_metrics`` on the first downloads beside those on the latest."""
    names = {"annual_return": "return", "volatility": "volatility", "sharpe_ratio": "sharpe", "max_drawdown": "drawdown",
             "evaluation_observations": "observations"}
    sides = [metrics.select("period_id", *[F.col(c).alias(f"{side}_{n}") for c, n in names.items()]) for side, metrics in (("first", first), ("latest", latest))]
    return sides[0].join(sides[1], "period_id", "full_outer").select("period_id", *[f"{side}_{n}" for n in names.values() for side in ("first", "latest")])


def sharpe_decay(ex_ante: DataFrame, metrics: DataFrame) -> DataFrame:
    """In-sample against realised Sharpe ratio per period."""
    joined = ex_ante.where(F.col("ex_ante_sharpe").isNotNull()).join(
        metrics.select("period_id", F.col("sharpe_ratio").alias("realized_sharpe")), "period_id"
    )
    return joined.select(
        "period_id",
        "ex_ante_sharpe",
        "realized_sharpe",
        (F.col("realized_sharpe") - F.col("ex_ante_sharpe")).alias("decay"),
    )


def parameter_set_averages(metrics: DataFrame, periods: DataFrame) -> DataFrame:
    """Unweighted means of the metrics per index and parameter set."""
    joined = metrics.join(periods, "period_id")
    agg = joined.groupBy("index_code", "max_weight", "lookback", "min_obs").agg(
        F.count(F.lit(1)).cast("long").alias("periods"),
        F.avg("annual_return").alias("mean_return"),
        F.avg("volatility").alias("mean_volatility"),
        F.avg("sharpe_ratio").alias("mean_sharpe"),
        F.avg("max_drawdown").alias("mean_drawdown"),
        F.min(F.year("eval_start")).alias("first_year"),
        F.max(F.year("eval_start")).alias("last_year"),
    )
    return agg


# DuckDB statements over ``vendor_bars``, ``periods`` and ``allocations``
# views, used as independent checks of the evaluation jobs.
RETURNS_CTE = PRICE_STORE_CTE + CALENDAR_CTE + """,
numbered AS (SELECT s.ticker, s.trade_date, s.close, c.obs_no FROM store s JOIN calendar c USING (trade_date)),
returns AS (
  SELECT cur.ticker, cur.trade_date, cur.close / prev.close - 1 AS ret
  FROM numbered cur JOIN numbered prev ON prev.ticker = cur.ticker AND prev.obs_no = cur.obs_no - 1
  WHERE prev.close <> 0
),
given AS (
  SELECT DISTINCT period_id, ticker, weight, lower(CAST(weight AS VARCHAR)) LIKE '%nan%' AS is_nan FROM allocations
),
active AS (SELECT period_id, ticker, weight FROM given WHERE NOT is_nan AND weight > 1e-10),
n_active AS (SELECT period_id, count(*) AS n FROM active GROUP BY period_id)"""

CURVE_CTE = RETURNS_CTE + """,
eval_dates AS (
  SELECT p.period_id, c.trade_date FROM periods p JOIN calendar c ON c.trade_date BETWEEN p.eval_start AND p.eval_end
),
eval_days AS (
  SELECT a.period_id, e.trade_date, sum(a.weight * r.ret) AS port_ret, count(r.ret) AS n_ret
  FROM active a JOIN eval_dates e ON e.period_id = a.period_id
  LEFT JOIN returns r ON r.ticker = a.ticker AND r.trade_date = e.trade_date
  GROUP BY a.period_id, e.trade_date
),
curve AS (
  SELECT d.period_id, d.trade_date, d.port_ret,
         product(1 + d.port_ret) OVER (PARTITION BY d.period_id ORDER BY d.trade_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
  FROM eval_days d JOIN n_active n ON n.period_id = d.period_id WHERE d.n_ret = n.n
),
drawn AS (
  SELECT *, equity / max(equity) OVER (PARTITION BY period_id ORDER BY trade_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
  FROM curve
)"""

EVALUATION_RETURNS_SQL = "WITH" + RETURNS_CTE + """
SELECT f.period_id, f.ticker, c.trade_date, r.ret
FROM (SELECT DISTINCT period_id, ticker FROM given
      WHERE NOT is_nan AND lower(CAST(weight AS VARCHAR)) NOT LIKE '%inf%') f
JOIN periods p ON p.period_id = f.period_id
JOIN calendar c ON c.trade_date BETWEEN p.eval_start AND p.eval_end
LEFT JOIN returns r ON r.ticker = f.ticker AND r.trade_date = c.trade_date"""

PORTFOLIO_EQUITY_CURVE_SQL = "WITH" + CURVE_CTE + """
SELECT period_id, trade_date, port_ret, equity, drawdown FROM drawn"""

ALLOCATION_RISK_METRICS_SQL = "WITH" + CURVE_CTE + """,
stats AS (
  SELECT period_id, 252 * avg(port_ret) AS annual_return, sqrt(252) * stddev_pop(port_ret) AS vol,
         min(drawdown) AS max_drawdown, count(*) AS evaluation_observations
  FROM drawn GROUP BY period_id
)
SELECT period_id, annual_return,
       CASE WHEN vol < 1e-12 THEN 0.0 ELSE vol END AS volatility,
       CASE WHEN vol < 1e-12 THEN 0.0 ELSE annual_return / vol END AS sharpe_ratio,
       max_drawdown, evaluation_observations, 'arithmetic_daily_mean_x_252' AS annual_return_method
FROM stats"""

EX_ANTE_SHARPE_SQL = "WITH" + RETURNS_CTE + """,
valid AS (
  SELECT p.*, (SELECT count(*) FROM calendar c WHERE c.trade_date < p.eval_start) AS last_obs
  FROM periods p
  WHERE p.max_weight > 0 AND p.max_weight <= 1 AND p.lookback >= 2 AND p.min_obs >= 2 AND p.min_obs <= p.lookback
),
train_days AS (
  SELECT a.period_id, c.trade_date, sum(a.weight * r.ret) AS p, count(r.ret) AS n_ret
  FROM active a JOIN valid v ON v.period_id = a.period_id
  JOIN calendar c ON c.obs_no BETWEEN v.last_obs - v.lookback + 1 AND v.last_obs
  LEFT JOIN returns r ON r.ticker = a.ticker AND r.trade_date = c.trade_date
  GROUP BY a.period_id, c.trade_date
),
stats AS (
  SELECT d.period_id, avg(d.p) AS m, var_samp(d.p) AS v, count(*) AS n
  FROM train_days d JOIN n_active n ON n.period_id = d.period_id WHERE d.n_ret = n.n
  GROUP BY d.period_id
)
SELECT n.period_id,
       CASE WHEN s.n >= 2 AND 252 * s.v > 1e-18 THEN 252 * s.m / sqrt(252 * s.v) END AS ex_ante_sharpe,
       coalesce(s.n, 0) AS training_observations
FROM n_active n JOIN valid v ON v.period_id = n.period_id
LEFT JOIN stats s ON s.period_id = n.period_id"""

EVALUATION_DATE_LOSSES_SQL = "WITH" + RETURNS_CTE + """,
cells AS (
  SELECT a.period_id, a.ticker, c.trade_date, r.ret
  FROM (SELECT DISTINCT period_id, ticker FROM active) a
  JOIN periods p ON p.period_id = a.period_id
  JOIN calendar c ON c.trade_date BETWEEN p.eval_start AND p.eval_end
  LEFT JOIN returns r ON r.ticker = a.ticker AND r.trade_date = c.trade_date
),
dates AS (SELECT period_id, trade_date, count(*) - count(ret) AS lacking FROM cells GROUP BY ALL),
totals AS (SELECT period_id, count(*) AS calendar_dates, count(*) FILTER (WHERE lacking = 0) AS evaluated_dates FROM dates GROUP BY period_id)
SELECT period_id, ticker, any_value(t.calendar_dates) AS calendar_dates, any_value(t.evaluated_dates) AS evaluated_dates,
       count(*) AS missing_dates, count(*) FILTER (WHERE d.lacking = 1) AS sole_missing_dates,
       (SELECT max(trade_date) FROM store s WHERE s.ticker = cells.ticker) AS last_trade_date
FROM cells JOIN dates d USING (period_id, trade_date) JOIN totals t USING (period_id)
WHERE ret IS NULL GROUP BY period_id, ticker"""
