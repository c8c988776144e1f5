"""Follow strategies over the years: one strategy is an index with one parameter set.

All functions read the per-period results of the walk-forward job (period_id,
status, weights and metrics).  A strategy has about one period a year, so
windows and lists over its periods are small; a window over its trading dates
is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkforward import params
from walkforward.operators import evaluation
from walkforward.operators.comparisons import PARAMETER_SET


def _held() -> Column:
    """The nonzero weights of a period, without names."""
    return F.transform(F.filter("weights", lambda w: w["weight"] != 0), lambda w: F.struct(w["ticker"].alias("ticker"), w["weight"].alias("weight")))


def strategy_track_record(result: DataFrame, periods: DataFrame, calendar: DataFrame, returns: DataFrame) -> DataFrame:
    """Each strategy's accepted periods chained into one record: growth, compound return and drawdown across years.

    A date that several periods evaluate counts for the latest of them.
    """
    accepted = result.where("status = 'accepted'").select("period_id", _held().alias("weights"))
    curve = evaluation.portfolio_equity_curve(accepted.select("period_id", F.inline("weights")), periods, calendar, returns)
    strategy = periods.select("period_id", "eval_start", *PARAMETER_SET)
    days = curve.select("period_id", "trade_date", "port_ret").join(strategy, "period_id").groupBy(*PARAMETER_SET, "trade_date").agg(
        F.max_by(F.struct("period_id", "port_ret"), F.struct("eval_start", "period_id")).alias("day"))
    so_far = Window.partitionBy(*PARAMETER_SET).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = days.select(*PARAMETER_SET, "trade_date", "day.*").withColumn("equity", F.product(1 + F.col("port_ret")).over(so_far))
    fallen = grown.withColumn("drawdown", F.try_divide("equity", F.max("equity").over(so_far)) - 1)
    record = fallen.select("*", F.min("drawdown").over(so_far).alias("max_drawdown"), F.count("*").over(so_far).alias("n"))
    at_end = F.max_by(F.struct("equity", "max_drawdown", "n"), "trade_date").alias("end")
    years = record.groupBy(*PARAMETER_SET, "period_id").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"), F.count("*").alias("observations"), at_end)
    return years.join(accepted, "period_id").select(
        *PARAMETER_SET, "period_id", "weights", "first_date", "last_date", "observations", "end.equity", "end.max_drawdown",
        (F.pow("end.equity", params.ANNUALIZATION / F.col("end.n")) - 1).alias("compound_return"))


def parameter_choice(result: DataFrame, periods: DataFrame) -> DataFrame:
    """For each index and start, the parameter set with the best Sharpe ratios so far, and what it then earned.

    Only periods that ended before the start count as past.
    """
    fitted = result.where("status IN ('accepted', 'no_evaluation_date')").join(periods, "period_id").select(
        *PARAMETER_SET, "period_id", "eval_start", "eval_end", _held().alias("weights"), F.when(F.col("status") == "accepted", F.col("sharpe_ratio")).alias("sharpe_ratio"))
    past = fitted.where(F.col("sharpe_ratio").isNotNull()).select(*PARAMETER_SET, F.col("eval_end").alias("past_end"), F.col("sharpe_ratio").alias("past_ratio"))
    scores = fitted.join(past, PARAMETER_SET).where("past_end < eval_start").groupBy("period_id").agg(
        F.count("*").alias("past_periods"), F.avg("past_ratio").alias("past_sharpe"))
    candidates = fitted.join(scores, "period_id", "left")
    entry = F.struct("period_id", "weights", "sharpe_ratio", F.coalesce("past_periods", F.lit(0)).cast("long").alias("past_periods"), "past_sharpe")
    order = F.when(F.col("past_sharpe").isNotNull(), F.struct("past_sharpe", -F.col("period_id")))
    return candidates.groupBy("index_code", "eval_start").agg(
        F.collect_list(entry).alias("candidates"), F.max_by("period_id", order).alias("chosen_period_id"), F.max_by("sharpe_ratio", order).alias("realized_sharpe"))


def strategy_summary(reports: DataFrame, periods: DataFrame, split_year: int = params.REGIME_SPLIT_YEAR) -> DataFrame:
    """The years of each strategy side by side: metrics and top holdings, highlights and averages.

    ``reports`` has period_id and report as ``period_reports`` gives them; its
    figures are taken as they are, rounded.  Ties go to the earliest period.
    """
    metrics = ["annual_return", "volatility", "sharpe_ratio", "max_drawdown"]
    entries = reports.where("report.status = 'accepted'").join(periods.select("period_id", "eval_start", *PARAMETER_SET), "period_id").select(
        *PARAMETER_SET, "eval_start", F.col("report.year").alias("year"), "period_id", *[f"report.portfolio.risk_metrics.{m}" for m in metrics],
        F.col("report.portfolio.allocations.top_holdings").alias("top_holdings"))
    earliest, latest = F.struct("eval_start", "period_id"), F.struct(-F.unix_date("eval_start"), -F.col("period_id"))

    def mean(metric: str, when: Column | None = None) -> Column:
        return F.avg(F.col(metric) if when is None else F.when(when, F.col(metric)))

    def least(metric: str) -> Column:
        return F.min_by("year", F.struct(metric, earliest))

    early = F.col("year") <= split_year
    listed = F.array_sort(F.collect_list(F.struct("eval_start", "period_id", F.struct("year", "period_id", *metrics, "top_holdings").alias("entry"))))
    return entries.groupBy(*PARAMETER_SET).agg(
        F.transform(listed, lambda e: e["entry"]).alias("years"),
        F.max_by("year", F.struct("annual_return", latest)).alias("best_return_year"), least("annual_return").alias("worst_return_year"),
        least("volatility").alias("lowest_volatility_year"), least("max_drawdown").alias("deepest_drawdown_year"), F.max("year").alias("latest_year"),
        mean("annual_return").alias("mean_return"), mean("volatility").alias("mean_volatility"), mean("sharpe_ratio").alias("mean_sharpe"),
        mean("max_drawdown").alias("mean_drawdown"), mean("annual_return", early).alias("early_return"), mean("volatility", early).alias("early_volatility"),
        mean("annual_return", ~early).alias("late_return"), mean("volatility", ~early).alias("late_volatility"))
