"""Whole jobs over a small made-up market whose results can be worked out by hand."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from table_rows import rows
from walkforward import jobs, params, schemas
from walkforward.plans.walk_forward import NotAcceptedError, run_walk_forward

D = dt.date
DAYS = [D(2019, 11, 1) + dt.timedelta(days=k) for k in range(60)]
NOISE = np.random.default_rng(41)
#: Daily returns; the first day has none.  D lacks a bar on the eleventh day, so it has no return on that day and the next.
RETURNS = {t: np.r_[np.nan, NOISE.normal(0.002, 0.01, 59)] for t in "ABCDZ"}
RETURNS["D"][10:12] = np.nan
FIRST = slice(40, 50)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("market"))
    at, bars = dt.datetime(2024, 1, 1), []
    for ticker, own in RETURNS.items():
        closes = 100 * np.cumprod(1 + np.nan_to_num(own))
        bars += [(1, at, ticker, dt.datetime.combine(day, dt.time()), 1.0, 1.0, 1.0, 1.0, float(c), 1.0)
                 for k, (day, c) in enumerate(zip(DAYS, closes, strict=True)) if (ticker, k) != ("D", 10)]
    # Made-up memberships and provenance records: E never trades, and Z is no member.
    members = [("I", "2019-10-01", t, n, k) for k, (t, n) in enumerate({"A": "a", "B": None, "C": "", "D": None, "E": "e"}.items())]
    records = [("I", "verified", "2019-10-01", "2019-10-01", "https://x.example/l", "2019-09-30", "2020-01-02", "1f" * 32, "r")]
    periods = [(1, "I", DAYS[40], DAYS[49], 0.5, 30, 20), (2, "I", DAYS[50], DAYS[59], 0.5, 30, 20), (3, "I", DAYS[50], DAYS[59], 0.4, 30, 20)]
    tables = {"vendor_bars": bars, "memberships": members, "membership_evidence": records, "audited_memberships": members, "audited_evidence": records,
              "ticker_names": [("B", "bee"), ("C", "sea")], "periods": periods, "allocations": [(1, "A", 0.6), (1, "C", 0.4), (2, "B", 1.0)]}
    for name, data in tables.items():
        spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def sharpe(daily, ddof):
    return math.sqrt(252) * daily.mean() / daily.std(ddof=ddof)


def test_requested_tickers_and_their_weights(spark, market):
    assert {(r["period_id"], r["ticker"]) for r in rows(jobs.priced_universe(spark, market))} == {(p, t) for p in (1, 2, 3) for t in "ABCD"}
    got = [(r["ticker"], r["name"], r["weight"]) for r in rows(jobs.weight_entries(spark, market).where("period_id = 1"), "ticker")]
    assert got == [("A", "a", 0.6), ("B", "bee", 0.0), ("C", "", 0.4), ("D", "", 0.0)]


def test_window_bounds_are_complete_dates(spark, market):
    first = rows(jobs.window_bounds(spark, market), "period_id")[0]
    # The window begins on the eleventh day; D has a return from the thirteenth.
    assert list(first.values()) == [1, DAYS[12], DAYS[39], DAYS[40], DAYS[49]]


def test_sharpe_decay_and_parameter_averages(spark, market):
    mixed = 0.6 * RETURNS["A"] + 0.4 * RETURNS["C"]
    before, after = sharpe(mixed[10:40], 1), sharpe(mixed[FIRST], 0)
    first = rows(jobs.sharpe_decay(spark, market), "period_id")[0]
    assert np.allclose([first["ex_ante_sharpe"], first["realized_sharpe"], first["decay"]], [before, after, after - before])
    mean, = rows(jobs.parameter_set_averages(spark, market))
    assert mean["periods"] == 2 and math.isclose(mean["mean_sharpe"], (after + sharpe(RETURNS["B"][50:], 0)) / 2, rel_tol=1e-9)


def test_fitted_weights_against_equal_ones(spark, market):
    first = rows(jobs.benchmark_relative_metrics(spark, market), "period_id")[0]
    held = sum(w["weight"] * RETURNS[w["ticker"]][FIRST] for w in first["weights"])
    equal = np.mean([RETURNS[t][FIRST] for t in "ABCD"], axis=0)
    want = [252 * held.mean(), 252 * equal.mean(), 252 * (held - equal).mean(), math.sqrt(252) * (held - equal).std()]
    assert np.allclose([first[c] for c in ("annual_return", "benchmark_return", "active_return", "tracking_error")], want)


def test_only_requested_tickers_are_landed(spark, market):
    got = jobs.requested_bar_ingest(spark, market).groupBy("ticker").count()
    assert {r["ticker"]: r["count"] for r in rows(got)} == {"A": 60, "B": 60, "C": 60, "D": 59}


def test_supplied_universe(spark, market, tmp_path):
    got = {r["period_id"]: r for r in rows(jobs.supplied_universe_walk_forward(spark, market))}
    assert {p: r["status"] for p, r in got.items()} == {1: "accepted", 2: "too_few_assets", 3: "no_universe"}
    assert got[1]["weights"] == [{"ticker": "A", "weight": 0.5}, {"ticker": "C", "weight": 0.5}]
    universe = spark.createDataFrame([(1, "A"), (1, "Z"), (2, "A")], "period_id long, ticker string")
    with pytest.raises(NotAcceptedError, match="2 period"):
        run_walk_forward(spark, market, str(tmp_path / "out"), strict=True, supplied_universe=universe)
    assert {r.period_id for r in spark.read.parquet(str(tmp_path / "out" / "not_accepted")).collect()} == {2, 3}


def test_policy_period_is_marked(spark, data_dir):
    first, last = map(D.fromisoformat, params.POLICY_PERIOD)
    found = jobs.policy_period_curves(spark, os.path.join(data_dir, "sf0.01")).select("trade_date", "in_policy_period").distinct().collect()
    assert all(r.in_policy_period == (first <= r.trade_date <= last) for r in found) and {r.in_policy_period for r in found} == {True, False}
