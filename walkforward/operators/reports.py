"""Cross-year summaries and display text of stored reports.

Stored metrics are already rounded to six places; the summaries use them as
stored.  Means are unweighted across years, so a mean Sharpe ratio is a mean
of ratios.  Highlights break ties towards the earliest year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkforward import params
from walkforward.functions.formatting import percent_text, ratio_text
from walkforward.sources.price_store import PRICE_STORE_CTE
from walkforward.sources.reports import evaluation_bounds, field, stored_holdings

METRICS = ["annual_return", "volatility", "sharpe_ratio", "max_drawdown"]


def period_summary(report_rows: DataFrame) -> DataFrame:
    """One row of stored risk metrics per run and year."""
    return report_rows.select(
        "run_name",
        "year",
        *[field(f"$.portfolio.risk_metrics.{m}", "double").alias(m) for m in METRICS],
    )


def period_highlights(summary: DataFrame) -> DataFrame:
    """Per run: best and worst return, lowest volatility, deepest drawdown, latest year.

    One aggregate per run; each highlight is ``max_by``/``min_by`` over a key
    that is NULL for rows without the metric, so those rows are skipped.
    """
    row = F.struct("year", *METRICS)
    neg_year = -F.col("year")

    def keyed(metric: str, *extra: Column) -> Column:
        return F.when(F.col(metric).isNotNull(), F.struct(F.col(metric), *extra))

    picks = {
        "best_return": F.max_by(row, keyed("annual_return", neg_year)),
        "worst_return": F.min_by(row, keyed("annual_return", F.col("year"))),
        "lowest_volatility": F.min_by(row, keyed("volatility", F.col("year"))),
        "deepest_drawdown": F.min_by(row, keyed("max_drawdown", F.col("year"))),
        "latest_year": F.max_by(row, F.col("year")),
    }
    agg = summary.groupBy("run_name").agg(
        F.array(*[F.struct(F.lit(name).alias("highlight"), pick.alias("pick")) for name, pick in picks.items()])
        .alias("items")
    )
    flat = agg.select("run_name", F.inline("items")).where(F.col("pick").isNotNull())
    return flat.select("run_name", "highlight", "pick.year", *[f"pick.{m}" for m in METRICS])


def period_averages(summary: DataFrame) -> DataFrame:
    """Per run: number of years and the plain mean of each metric."""
    return summary.groupBy("run_name").agg(
        F.count(F.lit(1)).cast("long").alias("years"),
        F.avg("annual_return").alias("mean_return"),
        F.avg("volatility").alias("mean_volatility"),
        F.avg("sharpe_ratio").alias("mean_sharpe"),
        F.avg("max_drawdown").alias("mean_drawdown"),
    )


def regime_averages(summary: DataFrame, split_year: int = params.REGIME_SPLIT_YEAR) -> DataFrame:
    """Per run: mean return and volatility up to and after the split year."""
    early = F.col("year") <= F.lit(split_year)
    late = F.col("year") > F.lit(split_year)
    return summary.groupBy("run_name").agg(
        F.avg(F.when(early, F.col("annual_return"))).alias("early_return"),
        F.avg(F.when(early, F.col("volatility"))).alias("early_volatility"),
        F.avg(F.when(late, F.col("annual_return"))).alias("late_return"),
        F.avg(F.when(late, F.col("volatility"))).alias("late_volatility"),
    )


def formatted_summary(summary: DataFrame) -> DataFrame:
    """Display text of each run's yearly metrics."""
    return summary.select(
        "run_name",
        "year",
        percent_text(F.col("annual_return")).alias("return_text"),
        percent_text(F.col("volatility")).alias("volatility_text"),
        ratio_text(F.col("sharpe_ratio")).alias("sharpe_text"),
        percent_text(F.col("max_drawdown")).alias("drawdown_text"),
    )


def report_holdings(report_rows: DataFrame, ticker_names: DataFrame,
                    k: int = params.REPORT_HOLDINGS) -> DataFrame:
    """The k heaviest stored holdings per report, named, with the evaluation bounds.

    Ties keep document order.  Name: the fallback table's non-NULL name, else
    the holding's own name (even empty), else the ticker.
    """
    holdings = stored_holdings(report_rows)
    rank = F.row_number().over(Window.partitionBy("run_name", "year").orderBy(F.desc("weight"), "doc_pos"))
    top = holdings.withColumn("holding_rank", rank).where(F.col("holding_rank") <= k)
    names = ticker_names.select("ticker", F.col("name").alias("fallback_name"))
    named = top.join(names, "ticker", "left")
    bounds = evaluation_bounds(report_rows)
    return named.join(bounds, ["run_name", "year"]).select(
        "run_name",
        "year",
        F.col("holding_rank").cast("int"),
        "ticker",
        F.coalesce(F.col("fallback_name"), F.col("holding_name"), F.col("ticker")).alias("name"),
        "weight",
        "eval_start",
        "eval_end",
    )


def report_tickers(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Every ticker held in any stored report: in how many, from when to when, and whether it has prices."""
    held = holdings.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count_distinct("run_name", "year").alias("reports"), F.count_distinct("run_name").alias("runs"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    priced = bars.select("ticker").distinct().withColumn("priced", F.lit(True))
    return held.join(priced, "ticker", "left").select(
        "ticker", "reports", "runs", "first_year", "last_year", F.coalesce("priced", F.lit(False)).alias("has_prices"))


def formatted_holdings(holdings: DataFrame) -> DataFrame:
    """Display label and weight percent of each stored top holding."""
    label = F.when(F.col("name") == "", F.col("ticker")).otherwise(F.col("name"))
    return holdings.select(
        "run_name", "year", "holding_rank", label.alias("label"), percent_text(F.col("weight")).alias("weight_text")
    )


def report_coverage(summary: DataFrame, report_rows: DataFrame, holdings: DataFrame,
                    bars: DataFrame) -> DataFrame:
    """Per run, every year from first to last report: ok, no_report or no_prices_in_range.

    A report has prices in range when one of its holdings has a stored bar on
    or after its evaluation start, i.e. the holding's last trade date is on
    or after it; tickers are reduced to their last date before the join.
    """
    span = summary.groupBy("run_name").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = span.select("run_name", F.explode(F.sequence("lo", "hi")).alias("year"))
    last_dates = bars.groupBy("ticker").agg(F.max("trade_date").alias("last_date"))
    in_range = (
        holdings.join(last_dates, "ticker")
        .where(F.col("last_date") >= F.col("eval_start"))
        .select("run_name", "year")
        .distinct()
        .withColumn("has_prices", F.lit(True))
    )
    present = evaluation_bounds(report_rows).select("run_name", "year", "eval_start")
    joined = years.join(present.withColumn("has_report", F.lit(True)), ["run_name", "year"], "left").join(
        in_range, ["run_name", "year"], "left"
    )
    status = (
        F.when(F.col("has_report").isNull(), F.lit("no_report"))
        .when(F.col("eval_start").isNull() | F.col("has_prices").isNull(), F.lit("no_prices_in_range"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("run_name", "year", status.alias("status"))


# DuckDB statement over a ``report_files`` view, used as an independent check:
# valid JSON with an integer year, the latest report per run and year.
REPORTS_CTE = """
reports AS (
  SELECT * FROM (
    SELECT report_id, run_name, body, CAST(json_extract(body, '$.year') AS INTEGER) AS year,
           row_number() OVER (PARTITION BY run_name, CAST(json_extract(body, '$.year') AS INTEGER)
                              ORDER BY written_at DESC, report_id DESC) AS rn
    FROM report_files
    WHERE json_valid(body) AND json_type(body, '$.year') IN ('UBIGINT', 'BIGINT')
  ) r WHERE rn = 1
)"""

PERIOD_SUMMARY_SQL = "WITH" + REPORTS_CTE + """
SELECT run_name, year,
       TRY_CAST(json_extract_string(body, '$.portfolio.risk_metrics.annual_return') AS DOUBLE) AS annual_return,
       TRY_CAST(json_extract_string(body, '$.portfolio.risk_metrics.volatility') AS DOUBLE) AS volatility,
       TRY_CAST(json_extract_string(body, '$.portfolio.risk_metrics.sharpe_ratio') AS DOUBLE) AS sharpe_ratio,
       TRY_CAST(json_extract_string(body, '$.portfolio.risk_metrics.max_drawdown') AS DOUBLE) AS max_drawdown
FROM reports"""

_SUMMARY_CTE = REPORTS_CTE + """,
summary AS (
  SELECT run_name, year,
         TRY_CAST(json_extract_string(body, '$.portfolio.risk_metrics.annual_return') AS DOUBLE) AS annual_return,
         TRY_CAST(json_extract_string(body, '$.portfolio.risk_metrics.volatility') AS DOUBLE) AS volatility,
         TRY_CAST(json_extract_string(body, '$.portfolio.risk_metrics.sharpe_ratio') AS DOUBLE) AS sharpe_ratio,
         TRY_CAST(json_extract_string(body, '$.portfolio.risk_metrics.max_drawdown') AS DOUBLE) AS max_drawdown
  FROM reports
)"""

PERIOD_AVERAGES_SQL = "WITH" + _SUMMARY_CTE + """
SELECT run_name, count(*) AS years, avg(annual_return) AS mean_return, avg(volatility) AS mean_volatility,
       avg(sharpe_ratio) AS mean_sharpe, avg(max_drawdown) AS mean_drawdown
FROM summary GROUP BY run_name"""

REGIME_AVERAGES_SQL = "WITH" + _SUMMARY_CTE + """
SELECT run_name,
       avg(annual_return) FILTER (WHERE year <= 2017) AS early_return,
       avg(volatility) FILTER (WHERE year <= 2017) AS early_volatility,
       avg(annual_return) FILTER (WHERE year > 2017) AS late_return,
       avg(volatility) FILTER (WHERE year > 2017) AS late_volatility
FROM summary GROUP BY run_name"""

PERIOD_HIGHLIGHTS_SQL = "WITH" + _SUMMARY_CTE + """,
picks AS (
  SELECT run_name, 'best_return' AS highlight,
         row_number() OVER (PARTITION BY run_name ORDER BY annual_return DESC, year) AS k, * EXCLUDE (run_name)
  FROM summary WHERE annual_return IS NOT NULL
  UNION ALL
  SELECT run_name, 'worst_return', row_number() OVER (PARTITION BY run_name ORDER BY annual_return, year),
         * EXCLUDE (run_name) FROM summary WHERE annual_return IS NOT NULL
  UNION ALL
  SELECT run_name, 'lowest_volatility', row_number() OVER (PARTITION BY run_name ORDER BY volatility, year),
         * EXCLUDE (run_name) FROM summary WHERE volatility IS NOT NULL
  UNION ALL
  SELECT run_name, 'deepest_drawdown', row_number() OVER (PARTITION BY run_name ORDER BY max_drawdown, year),
         * EXCLUDE (run_name) FROM summary WHERE max_drawdown IS NOT NULL
  UNION ALL
  SELECT run_name, 'latest_year', row_number() OVER (PARTITION BY run_name ORDER BY year DESC),
         * EXCLUDE (run_name) FROM summary
)
SELECT run_name, highlight, year, annual_return, volatility, sharpe_ratio, max_drawdown FROM picks WHERE k = 1"""

REPORT_HOLDINGS_SQL = "WITH" + REPORTS_CTE + """,
items AS (
  SELECT run_name, year, body, pos,
         json_extract(body, '$.portfolio.allocations.top_holdings[' || pos || ']') AS h
  FROM reports,
       range(CAST(coalesce(json_array_length(json_extract(body, '$.portfolio.allocations.top_holdings')), 0) AS BIGINT)) t(pos)
),
ranked AS (
  SELECT run_name, year, body, json_extract_string(h, '$.ticker') AS ticker,
         json_extract_string(h, '$.name') AS holding_name,
         coalesce(TRY_CAST(json_extract_string(h, '$.weight') AS DOUBLE), 0.0) AS weight,
         row_number() OVER (PARTITION BY run_name, year
                            ORDER BY coalesce(TRY_CAST(json_extract_string(h, '$.weight') AS DOUBLE), 0.0) DESC, pos)
           AS holding_rank
  FROM items
)
SELECT r.run_name, r.year, CAST(r.holding_rank AS INTEGER) AS holding_rank, r.ticker,
       coalesce(n.name, r.holding_name, r.ticker) AS name, r.weight,
       CASE WHEN regexp_full_match(json_extract_string(r.body, '$.conditions.evaluation_window.start'),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(json_extract_string(r.body, '$.conditions.evaluation_window.start'), '%Y-%m-%d') AS DATE)
       END AS eval_start,
       CASE WHEN regexp_full_match(json_extract_string(r.body, '$.conditions.evaluation_window.end'),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(json_extract_string(r.body, '$.conditions.evaluation_window.end'), '%Y-%m-%d') AS DATE)
       END AS eval_end
FROM ranked r LEFT JOIN ticker_names n ON n.ticker = r.ticker
WHERE r.holding_rank <= 10"""

REPORT_TICKERS_SQL = "WITH" + PRICE_STORE_CTE + ", holdings AS (" + REPORT_HOLDINGS_SQL + """)
SELECT ticker, count(DISTINCT (run_name, year)) AS reports, count(DISTINCT run_name) AS runs, min(year) AS first_year, max(year) AS last_year,
       ticker IN (SELECT ticker FROM store) AS has_prices
FROM holdings WHERE ticker IS NOT NULL GROUP BY ticker"""
