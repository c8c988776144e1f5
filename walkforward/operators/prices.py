"""Calendar, aligned closes and daily returns over the price store.

The trading calendar is every date on which any stored ticker has a bar.  It
is bounded by the landing range (at most one row per day of it), so it is
the one table these jobs broadcast; everything keyed by ticker is shuffled
by ticker and date.

Dense panels (a ticker on every calendar date of a window) are generated per
(key, ticker) by exploding a range of calendar positions, never by joining
keys with dates, so their cost is linear in the rows they produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkforward.sources.price_store import PRICE_STORE_CTE


def trading_calendar(bars: DataFrame) -> DataFrame:
    """(trade_date, obs_no): distinct trade dates, numbered 1.. in order."""
    dates = bars.select("trade_date").where(F.col("trade_date").isNotNull()).distinct()
    # One ordered pass over a table bounded by the days of the landing range.
    return dates.withColumn("obs_no", F.row_number().over(Window.orderBy("trade_date")).cast("long"))


def calendar_positions(calendar: DataFrame) -> DataFrame:
    """(day, before, upto) for every day from the day before the first
    calendar date to the day after the last: the number of calendar dates
    strictly before ``day`` and on or before it.
    """
    bounds = calendar.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence(F.date_sub("lo", 1), F.date_add("hi", 1))).alias("day"))
    marked = days.join(F.broadcast(calendar), days.day == calendar.trade_date, "left")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.count("trade_date").over(running)
    return marked.select(
        "day",
        (upto - F.when(F.col("trade_date").isNotNull(), 1).otherwise(0)).cast("long").alias("before"),
        upto.cast("long").alias("upto"),
    )


def _clamped_day(day: Column, calendar: DataFrame) -> Column:
    lo = calendar.select(F.date_sub(F.min("trade_date"), 1)).scalar()
    hi = calendar.select(F.date_add(F.max("trade_date"), 1)).scalar()
    return F.least(F.greatest(day, lo), hi)


def with_calendar_counts(df: DataFrame, calendar: DataFrame, day_col: str, before_as: str | None = None,
                         upto_as: str | None = None) -> DataFrame:
    """Add the number of calendar dates before / up to ``day_col``.

    Days outside the calendar are clamped to the day before its first date or
    the day after its last, which leaves both counts unchanged, so the lookup
    is an equi-join on a bounded day table.
    """
    positions = calendar_positions(calendar)
    keyed = df.withColumn("_day", _clamped_day(F.col(day_col), calendar))
    joined = keyed.join(F.broadcast(positions), keyed["_day"] == positions.day, "left")
    out = joined
    if before_as:
        out = out.withColumn(before_as, F.coalesce(F.col("before"), F.lit(0)))
    if upto_as:
        out = out.withColumn(upto_as, F.coalesce(F.col("upto"), F.lit(0)))
    return out.drop("_day", "day", "before", "upto")


def explode_positions(df: DataFrame, first_col: str, last_col: str, calendar: DataFrame) -> DataFrame:
    """One row per row of ``df`` and calendar position first..last, with its date."""
    exploded = df.where(F.col(first_col) <= F.col(last_col)).withColumn(
        "obs_no", F.explode(F.sequence(F.col(first_col), F.col(last_col)))
    )
    return exploded.join(F.broadcast(calendar), "obs_no")


def aligned_closes(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """(ticker, trade_date, close) on every calendar date, NULL without a bar."""
    n_dates = calendar.select(F.max("obs_no")).scalar()
    tickers = bars.select("ticker").distinct().withColumn("first", F.lit(1).cast("long")).withColumn("last", n_dates)
    grid = explode_positions(tickers, "first", "last", calendar)
    closes = bars.select("ticker", "trade_date", "close")
    return grid.join(closes, ["ticker", "trade_date"], "left").select("ticker", "trade_date", "close")


def daily_returns(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """(ticker, trade_date, ret): close over the previous calendar date's close, minus 1.

    Computed on real bars only: the previous bar of a ticker is used only
    when it sits on the previous calendar position, so a gap gives NULL
    returns on both sides of it and is never bridged.  A zero previous close
    gives NULL.  Rows with a NULL return are left out.
    """
    numbered = bars.select("ticker", "trade_date", "close").join(F.broadcast(calendar), "trade_date")
    by_ticker = Window.partitionBy("ticker").orderBy("obs_no")
    prev_obs = F.lag("obs_no").over(by_ticker)
    prev_close = F.lag("close").over(by_ticker)
    ret = F.when(prev_obs == F.col("obs_no") - 1, F.try_divide(F.col("close"), prev_close) - F.lit(1.0))
    out = numbered.select("ticker", "trade_date", ret.alias("ret"))
    return out.where(F.col("ret").isNotNull())


def price_coverage(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per ticker: first/last date, bars, zero-volume bars and calendar gaps.

    Gaps are calendar dates between the first and last bar with no bar,
    which is the span of calendar positions minus the bars on it.
    """
    numbered = bars.join(F.broadcast(calendar), "trade_date")
    agg = numbered.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("volume") == 0, 1)).alias("zero_volume_bars"),
        (F.max("obs_no") - F.min("obs_no") + 1 - F.count(F.lit(1))).alias("calendar_gaps"),
    )
    return agg.select(
        "ticker",
        "first_date",
        "last_date",
        F.col("bars").cast("long"),
        F.col("zero_volume_bars").cast("long"),
        F.col("calendar_gaps").cast("long"),
    )


# DuckDB statements over a ``vendor_bars`` view, used as independent checks.
CALENDAR_CTE = """,
calendar AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS obs_no
  FROM (SELECT DISTINCT trade_date FROM store) d
)"""

TRADING_CALENDAR_SQL = "WITH" + PRICE_STORE_CTE + CALENDAR_CTE + """
SELECT trade_date, obs_no FROM calendar"""

ALIGNED_CLOSES_SQL = "WITH" + PRICE_STORE_CTE + CALENDAR_CTE + """
SELECT t.ticker, c.trade_date, s.close
FROM (SELECT DISTINCT ticker FROM store) t
CROSS JOIN calendar c
LEFT JOIN store s ON s.ticker = t.ticker AND s.trade_date = c.trade_date"""

DAILY_RETURNS_SQL = "WITH" + PRICE_STORE_CTE + CALENDAR_CTE + """,
numbered AS (SELECT s.ticker, s.trade_date, s.close, c.obs_no FROM store s JOIN calendar c USING (trade_date))
SELECT cur.ticker, cur.trade_date, cur.close / prev.close - 1 AS ret
FROM numbered cur
JOIN numbered prev ON prev.ticker = cur.ticker AND prev.obs_no = cur.obs_no - 1
WHERE prev.close <> 0"""

PRICE_COVERAGE_SQL = "WITH" + PRICE_STORE_CTE + CALENDAR_CTE + """
SELECT s.ticker, min(s.trade_date) AS first_date, max(s.trade_date) AS last_date, count(*) AS bars,
       count(*) FILTER (WHERE s.volume = 0) AS zero_volume_bars,
       max(c.obs_no) - min(c.obs_no) + 1 - count(*) AS calendar_gaps
FROM store s JOIN calendar c USING (trade_date)
GROUP BY s.ticker"""
