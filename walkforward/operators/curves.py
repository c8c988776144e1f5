"""Long-run curves of stored yearly portfolios.

Each stored year's top holdings are followed from a common start to the end
of the price data as a buy-and-hold portfolio: weights are renormalised over
holdings that have prices, never rebalanced, and the evaluation end is
ignored.  Panels are generated per (report, holding) from calendar positions,
so the work is linear in the rows of the curves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walkforward.operators import prices

REPORT_KEY = ["run_name", "year"]


def curve_start_weights(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Start date and renormalised weight of every priced holding per report.

    A ticker listed twice counts once, at its first rank.  The start is the
    latest of the evaluation start and every kept holding's first trade date
    (zero-weight holdings included).  Weights are NULL when they sum to 0.
    """
    first_rank = Window.partitionBy(*REPORT_KEY, "ticker").orderBy("holding_rank")
    unique = (
        holdings.where(F.col("eval_start").isNotNull())
        .withColumn("dup", F.row_number().over(first_rank))
        .where(F.col("dup") == 1)
    )
    first_dates = bars.groupBy("ticker").agg(F.min("trade_date").alias("first_date"))
    kept = unique.join(first_dates, "ticker")
    per_report = Window.partitionBy(*REPORT_KEY)
    start = F.greatest(F.col("eval_start"), F.max("first_date").over(per_report))
    total = F.sum("weight").over(per_report)
    return kept.select(
        *REPORT_KEY,
        "ticker",
        "holding_rank",
        start.alias("start_date"),
        F.when(total != 0, F.col("weight") / total).alias("weight"),
    )


def long_run_curves(start_weights: DataFrame, bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rebased holding values and the portfolio value per report and date.

    Returns run_name, year, series, holding_rank (0 for the portfolio),
    trade_date and value.
    """
    held = start_weights.where(F.col("weight").isNotNull())
    n_dates = calendar.select(F.max("obs_no")).scalar()
    spans = prices.with_calendar_counts(held, calendar, "start_date", before_as="_before")
    spans = spans.withColumn("_first", F.col("_before") + 1).withColumn("_last", n_dates)
    panel = prices.explode_positions(spans, "_first", "_last", calendar).drop("_before", "_first", "_last")
    closes = bars.select("ticker", "trade_date", "close")
    panel = panel.join(closes, ["ticker", "trade_date"], "left")
    # Dates of a report are those on which one of its holdings has a bar.
    on_date = Window.partitionBy(*REPORT_KEY, "trade_date")
    dated = panel.withColumn("any_bar", F.max(F.col("close").isNotNull()).over(on_date)).where(F.col("any_bar"))
    running = Window.partitionBy(*REPORT_KEY, "ticker").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    valued = dated.withColumn("value", F.last("close", ignorenulls=True).over(running))
    rebased = valued.withColumn(
        "rebased", F.try_divide(F.col("value"), F.first("value", ignorenulls=False).over(running))
    )
    holdings_rows = rebased.where(F.col("rebased").isNotNull()).select(
        *REPORT_KEY, F.col("ticker").alias("series"), "holding_rank", "trade_date", F.col("rebased").alias("value")
    )
    portfolio_rows = (
        rebased.groupBy(*REPORT_KEY, "trade_date")
        .agg(F.sum(F.coalesce(F.col("weight") * F.col("rebased"), F.lit(0.0))).alias("value"))
        .select(*REPORT_KEY, F.lit("portfolio").alias("series"), F.lit(0).alias("holding_rank"), "trade_date",
                "value")
    )
    return portfolio_rows.unionByName(holdings_rows)


def final_value_ranking(curves: DataFrame) -> DataFrame:
    """Rank each report's series by final value; ties: portfolio, then holding rank."""
    finals = curves.groupBy(*REPORT_KEY, "series", "holding_rank").agg(
        F.max_by("value", "trade_date").alias("final_value")
    )
    order = Window.partitionBy(*REPORT_KEY).orderBy(F.desc("final_value"), "holding_rank")
    return finals.select(
        *REPORT_KEY, F.row_number().over(order).cast("int").alias("rank"), "series", "final_value"
    )
