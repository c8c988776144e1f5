"""Long-run performance of stored yearly portfolios, from report files and the price store.

Reads every report file, quarantines bodies that are not valid JSON, follows
each stored year's top holdings and their buy-and-hold portfolio from base 1
to the end of the price data, ranks the series by final value and lists the
years of each run that have no report or no prices in range.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from walkforward.operators import curves, prices, reports
from walkforward.session import cut_lineage
from walkforward.sources import price_store
from walkforward.sources import reports as report_source
from walkforward.sources.tables import Tables


def run_long_run_performance(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    store_path: str | None = None,
) -> DataFrame:
    """Write curves, final-value rankings, report coverage and quarantined reports.

    Prices come from the price store at ``store_path`` when given, else from
    the ingest rules applied to ``vendor_bars``.  Returns the curves as read
    back from ``output_dir``.
    """
    t = Tables(spark, tables_dir)
    bars = price_store.read_price_store(spark, store_path) if store_path else price_store.normalize_bars(t.vendor_bars)
    bars = cut_lineage(bars)
    calendar = cut_lineage(prices.trading_calendar(bars))
    rows = cut_lineage(report_source.reports(t.report_files))
    holdings = reports.report_holdings(rows, t.ticker_names)
    report_source.invalid_report_files(t.report_files).write.mode("overwrite").parquet(
        os.path.join(output_dir, "quarantined_reports")
    )
    curve_rows = cut_lineage(curves.long_run_curves(curves.curve_start_weights(holdings, bars), bars, calendar))
    curves_path = os.path.join(output_dir, "long_run_performance")
    curve_rows.select("run_name", "year", "series", "trade_date", "value").write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("run_name").parquet(curves_path)
    curves.final_value_ranking(curve_rows).write.mode("overwrite").parquet(os.path.join(output_dir, "final_value_ranking"))
    reports.report_coverage(reports.period_summary(rows), rows, holdings, bars).write.mode("overwrite").parquet(
        os.path.join(output_dir, "report_coverage")
    )
    return spark.read.parquet(curves_path)
