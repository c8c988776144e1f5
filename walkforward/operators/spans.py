"""Match spans of the trading calendar to the returns in them and to the gaps between those.

A span is a ticker with the first and last of the calendar positions that a
period asks for.  Spans and returns meet by ticker and block of the calendar,
so a span is one or two rows in a shuffle however many dates it has, and a
ticker that every period asks for is spread over the blocks.

What a ticker lacks is far less than what it has.  Its gaps (runs of calendar
positions without a return) are found once, and counting or listing a span's
missing dates reads only the gaps that the span touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Calendar positions in one block: about a year of trading.
BLOCK = 256


def _block(position: str) -> Column:
    return F.floor(F.col(position) / BLOCK)


def _by_block(spans: DataFrame, first: str, last: str) -> DataFrame:
    """One row for each block that a span touches; empty spans have none."""
    return spans.where(F.col(first) <= F.col(last)).withColumn("block", F.explode(F.sequence(_block(first), _block(last))))


def returns_in_spans(spans: DataFrame, returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every return of a span's ticker on the positions ``first`` to ``last``, with the span's other columns.

    Dates without a return give no row.
    """
    placed = returns.select("ticker", "trade_date", "ret").join(F.broadcast(calendar), "trade_date").withColumn("block", _block("obs_no"))
    inside = F.col("obs_no").between(F.col("first"), F.col("last"))
    return _by_block(spans, "first", "last").join(placed, ["ticker", "block"]).where(inside).drop("block", "first", "last", "obs_no")


def packed_returns_in_spans(spans: DataFrame, returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """The same returns with one row for each span and block: ``positions`` and ``rets`` are lists of one length.

    A job that takes a whole period at once moves a few hundred times fewer rows in this form.
    """
    placed = returns.select("ticker", "trade_date", "ret").join(F.broadcast(calendar), "trade_date").withColumn("block", _block("obs_no"))
    days = F.sort_array(F.collect_list(F.struct("obs_no", "ret")))
    packed = placed.groupBy("ticker", "block").agg(days.alias("days")).select(
        "ticker", "block", F.col("days.obs_no").alias("have"), F.col("days.ret").alias("had"))
    # Most spans begin and end on a date with a return, whose place is quickly found; only the others count the dates before.
    first, last = F.array_position("have", F.col("first")), F.array_position("have", F.col("last"))
    before = (F.when(F.col("first") <= F.get("have", F.lit(0)), 0).when(first > 0, first - 1)
              .otherwise(F.size(F.filter("have", lambda day: day < F.col("first")))))
    upto = (F.when(F.col("last") >= F.element_at("have", -1), F.size("have")).when(last > 0, last)
            .otherwise(F.size(F.filter("have", lambda day: day <= F.col("last")))))
    met = _by_block(spans, "first", "last").join(packed, ["ticker", "block"]).withColumns({"before": before.cast("int"), "upto": upto.cast("int")})
    inside = {to: F.slice(c, F.col("before") + 1, F.col("upto") - F.col("before")) for c, to in (("have", "positions"), ("had", "rets"))}
    return met.withColumns(inside).where(F.size("positions") > 0).drop("block", "first", "last", "have", "had", "before", "upto")


def return_gaps(returns: DataFrame, calendar: DataFrame, tickers: DataFrame) -> DataFrame:
    """(ticker, gap_first, gap_last): the longest runs of calendar positions on which a ticker has no return.

    A ticker of ``tickers`` without any return has one gap over the whole calendar.
    """
    placed = returns.join(F.broadcast(calendar), "trade_date").select("ticker", "obs_no")
    # Position 0 stands before every ticker's first return, so that the gap there is found like the others.
    marks = placed.join(tickers.select("ticker").distinct(), "ticker", "left_semi").unionByName(
        tickers.select("ticker").distinct().withColumn("obs_no", F.lit(0).cast("long")))
    end = F.coalesce(calendar.select(F.max("obs_no")).scalar(), F.lit(0)) + 1
    following = F.coalesce(F.lead("obs_no").over(Window.partitionBy("ticker").orderBy("obs_no")), end)
    gaps = marks.select("ticker", (F.col("obs_no") + 1).alias("gap_first"), (following - 1).alias("gap_last"))
    return gaps.where(F.col("gap_first") <= F.col("gap_last"))


def gaps_in_spans(spans: DataFrame, gaps: DataFrame) -> DataFrame:
    """The parts of a ticker's gaps that lie in each span, as ``gap_first`` to ``gap_last``, with the span's other columns.

    A gap is cut where a block ends, so the parts of a span do not overlap and
    add up to its missing dates.
    """
    start = F.col("block") * BLOCK
    first = F.greatest("first", "gap_first", start).alias("gap_first")
    last = F.least("last", "gap_last", start + (BLOCK - 1)).alias("gap_last")
    met = _by_block(spans, "first", "last").join(_by_block(gaps, "gap_first", "gap_last"), ["ticker", "block"])
    kept = [c for c in spans.columns if c not in ("first", "last")]
    return met.select(*kept, first, last).where(F.col("gap_first") <= F.col("gap_last"))
