import os

import pytest
from pyspark.sql import functions as F

from walkforward.operators.universe import QuarantinedIndexError
from walkforward.plans.walk_forward import run_walk_forward
from walkforward.sources.price_store import read_price_store


def test_run_writes_store_results_and_fails_strictly(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "out")
    with pytest.raises(QuarantinedIndexError, match="quarantined"):
        run_walk_forward(spark, tables, out, strict=True)
    assert not os.path.exists(out)
    written = run_walk_forward(spark, tables, out, strict=False)
    periods = spark.read.parquet(os.path.join(tables, "periods.parquet"))
    assert written.count() == periods.count()
    assert written.where(F.col("status").isNull()).count() == 0
    store = read_price_store(spark, os.path.join(out, "price_store"))
    assert store.count() > 0
    rejects = spark.read.parquet(os.path.join(out, "ingest_rejects"))
    vendor = spark.read.parquet(os.path.join(tables, "vendor_bars.parquet"))
    assert rejects.count() + store.count() == vendor.count()


def test_long_run_entry_point(spark, data_dir, tmp_path):
    from walkforward import jobs
    from walkforward.plans.long_run import run_long_run_performance

    tables = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "curves")
    written = run_long_run_performance(spark, tables, out)
    expected = jobs.long_run_performance(spark, tables)
    assert written.count() == expected.count()
    coverage = spark.read.parquet(os.path.join(out, "report_coverage"))
    assert coverage.count() == jobs.report_coverage(spark, tables).count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantined_reports"))
    files = spark.read.parquet(os.path.join(tables, "report_files.parquet"))
    assert quarantined.count() == files.where(F.try_parse_json("body").isNull()).count()


def test_period_reports_round_trip(spark, tmp_path):
    import datetime as dt

    import numpy as np

    from walkforward import schemas
    from walkforward.operators.period_reports import period_reports, rounded, write_period_reports
    from walkforward.plans.walk_forward import WalkForward
    from walkforward.sources import reports as report_source

    rng = np.random.default_rng(5)
    start = dt.date(2020, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(120)]
    tickers = [f"T{i}" for i in range(6)]
    closes = {t: 100 * np.cumprod(1 + rng.normal(0.001 * (i + 1), 0.01, len(days))) for i, t in enumerate(tickers)}
    bars = spark.createDataFrame(
        [(t, d, float(closes[t][k]), 1.0) for t in tickers for k, d in enumerate(days)],
        "ticker string, trade_date date, close double, volume double",
    )
    # Made-up memberships and provenance records for the test.
    memberships = spark.createDataFrame(
        [("I", "2019-12-01", t, f"name {t}" if t != "T2" else "", i) for i, t in enumerate(tickers)], schemas.MEMBERSHIPS
    )
    evidence = spark.createDataFrame(
        [("I", "verified", "2019-12-01", "2019-12-01", "https://x.example/l", "2019-11-30", "2020-01-02", "0" * 64, "r")],
        schemas.MEMBERSHIP_EVIDENCE,
    )
    periods = spark.createDataFrame(
        [(1, "I", dt.date(2020, 3, 1), dt.date(2020, 4, 29), 0.4, 40, 20)], schemas.PERIODS
    )
    # An empty name in a snapshot stays empty, whatever the table of names says.
    names = spark.createDataFrame([("T2", "another name")], schemas.TICKER_NAMES)
    job = WalkForward(periods, memberships, evidence, names, bars=bars)
    reports = period_reports(job)
    doc = reports.collect()[0]["report"]
    assert doc["status"] == "accepted" and doc["universe"]["count"] == 6
    assert [m["name"] for m in doc["universe"]["members"]] == [f"name {t}" if t != "T2" else "" for t in tickers]
    weights = [v["weight"] for v in doc["portfolio"]["allocations"]["by_ticker"].values()]
    assert abs(sum(weights) - 1) < 1e-5 and all(round(w, 6) == w for w in weights)
    assert [b["label"] for b in doc["portfolio"]["allocations"]["weight_buckets"]] == [">=10%", "5%-10%", "1%-5%", "<1%"]
    out = str(tmp_path / "reports")
    write_period_reports(reports, periods, out)
    summary = spark.read.parquet(os.path.join(out, "summary")).collect()[0]
    held = sorted(([-v["weight"], t] for t, v in doc["portfolio"]["allocations"]["by_ticker"].items()))
    assert [(h.rank, h.ticker) for h in summary.top_holdings] == [(n, t) for n, (_, t) in enumerate(held, 1)]
    assert {h.ticker: h.name for h in summary.top_holdings} == {t: f"name {t}" if t != "T2" else "" for t in tickers}
    strategy = spark.read.parquet(os.path.join(out, "strategies")).collect()[0]
    assert strategy.years[0].top_holdings == summary.top_holdings and strategy.best_return_year == strategy.latest_year == 2020
    files = spark.read.text(os.path.join(out, "reports")).selectExpr(
        "period_id as report_id", "'run' as run_name", "'x.json' as file_name",
        "timestamp'2024-01-01 00:00:00' as written_at", "value as body")
    back = report_source.reports(files)
    metrics = rounded(job.result().select("annual_return", "sharpe_ratio")).collect()[0]
    from walkforward.operators.reports import period_summary
    stored = period_summary(back).collect()[0]
    assert stored["year"] == 2020
    assert stored["annual_return"] == metrics["annual_return"] and stored["sharpe_ratio"] == metrics["sharpe_ratio"]
