"""Turnover, download revisions, snapshot plausibility and report conditions on hand-built rows."""

import datetime as dt
import json

from table_rows import rows
from walkforward import schemas
from walkforward.operators import plausibility, prices
from walkforward.sources.reports import reports

D = dt.date


def test_download_revisions(spark):
    # Made-up downloads: the second adds a date, loses one and halves prices; the third has no usable bar.
    at = lambda n: dt.datetime(2024, 1, n)
    bars = [(1, 1, 6, 10.0), (1, 1, 7, 20.0), (1, 1, 8, 0.0), (2, 2, 7, 10.0), (2, 2, 8, 5.0), (2, 2, 9, 7.0), (2, 2, 9, 7.0), (3, 3, 6, None)]
    vendor = spark.createDataFrame([(r, at(n), "1:A", dt.datetime(2020, 1, d), 1.0, 1.0, 1.0, 1.0, p, 1.0) for r, n, d, p in bars],
                                   schemas.VENDOR_BARS)
    got = [tuple(r.values()) for r in rows(plausibility.download_revisions(vendor), "request_id")]
    assert got == [("1:A", 2, 1, 1, 1, 2, 0.5, 0.5), ("1:A", 3, 2, 0, 3, 0, None, None)]


def test_snapshot_plausibility(spark):
    members = [("X", "2020-01-01", "A"), ("X", "2020-01-01", "B"), ("X", "20210101", "B"), ("X", "2021-01-01", "A"), ("X", "2022-01-01", None),
               ("X", "not a date", "A")]
    memberships = spark.createDataFrame([(i, k, t, None, 0) for i, k, t in members], schemas.MEMBERSHIPS)
    bars = spark.createDataFrame([("A", D(2020, 1, 6)), ("A", D(2020, 5, 1)), ("B", D(2020, 2, 3)), ("B", D(2021, 6, 1))], "ticker string, trade_date date")
    got = [tuple(r.values())[1:] for r in rows(plausibility.snapshot_plausibility(memberships, bars, prices.trading_calendar(bars)), "snapshot_date")]
    assert got == [(D(2020, 1, 1), 2, 1, 0, None), (D(2021, 1, 1), 2, 0, 1, True), (D(2022, 1, 1), 0, 0, 0, False)]


def test_report_conditions(spark):
    # Made-up reports: one in order, one that fails every condition.
    def body(year, end, start, weights, metrics):
        return json.dumps({"year": year, "conditions": {"training_window": {"end": end}, "evaluation_window": {"start": start}}, "portfolio": {
            "risk_metrics": metrics, "allocations": {"top_holdings": [{"ticker": t, "weight": w} for t, w in weights]}}})

    files = [(1, "run", "2013.json", dt.datetime(2024, 1, 1), body(2013, "2012-12-28", "2013-01-04", [("A", 0.2)],
                                                                  {"evaluation_observations": 245, "annual_return_method": "mean"})),
             (2, "run", "2014.json", dt.datetime(2024, 1, 1), body(2014, "2014-01-06", "2014-01-06", [("A", 0.3), ("A", 0.3), ("B", -0.1), ("C", None)],
                                                                  {"evaluation_observations": 0, "annual_return_method": ""}))]
    got = rows(plausibility.report_acceptance_violations(reports(spark.createDataFrame(files, schemas.REPORT_FILES))), "violation", "ticker")
    assert [(r["year"], r["violation"], r["ticker"]) for r in got] == [
        (2014, "method_missing", None), (2014, "observations_missing", None), (2014, "training_not_before_evaluation", None),
        (2014, "weight_out_of_bounds", "A"), (2014, "weight_out_of_bounds", "B")]
