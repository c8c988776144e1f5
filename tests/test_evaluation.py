import datetime as dt
import math

import numpy as np

from table_rows import rows
from walkforward import schemas
from walkforward.operators import allocations, evaluation

D = dt.date
START = D(2021, 1, 1)


def setup(spark, series, weights, lookback=5, min_obs=2, train_days=0):
    """Calendar of consecutive days; training days first, then the evaluation days."""
    n = train_days + max(len(s) for s in series.values())
    cal = spark.createDataFrame(
        [(START + dt.timedelta(days=i), i + 1) for i in range(n)], "trade_date date, obs_no long"
    )
    rets = spark.createDataFrame(
        [(t, START + dt.timedelta(days=i), float(v)) for t, s in series.items() for i, v in enumerate(s) if v is not None],
        "ticker string, trade_date date, ret double",
    )
    eval_start = START + dt.timedelta(days=train_days)
    periods = spark.createDataFrame(
        [(1, "I", eval_start, START + dt.timedelta(days=n - 1), 1.0, lookback, min_obs)], schemas.PERIODS
    )
    allocs = spark.createDataFrame([(1, t, float(w)) for t, w in weights.items()], schemas.ALLOCATIONS)
    return allocs, periods, cal, rets


def test_first_day_loss_is_not_a_drawdown(spark):
    allocs, periods, cal, rets = setup(spark, {"A": [-0.10, 0.05, -0.02, 0.10]}, {"A": 1.0})
    m = rows(evaluation.allocation_risk_metrics(allocs, periods, cal, rets))[0]
    assert math.isclose(m["max_drawdown"], -0.02, rel_tol=1e-12)
    assert m["evaluation_observations"] == 4
    curve = rows(evaluation.portfolio_equity_curve(allocs, periods, cal, rets), "trade_date")
    assert math.isclose(curve[-1]["equity"], 0.9 * 1.05 * 0.98 * 1.1, rel_tol=1e-12)


def test_constant_returns_have_zero_volatility(spark):
    allocs, periods, cal, rets = setup(spark, {"A": [0.001] * 20}, {"A": 1.0})
    m = rows(evaluation.allocation_risk_metrics(allocs, periods, cal, rets))[0]
    assert math.isclose(m["annual_return"], 0.252, rel_tol=1e-12)
    assert m["volatility"] == 0.0 and m["sharpe_ratio"] == 0.0
    assert m["annual_return_method"] == "arithmetic_daily_mean_x_252"


def test_only_held_assets_decide_which_dates_count(spark):
    # The second asset is next to nothing and the third is sold short by rounding: neither has a return on most dates.
    series = {"held": [0.02, -0.01, 0.03], "dust": [None, None, 0.5], "short": [None, 0.1, None]}
    allocs, periods, cal, rets = setup(spark, series, {"held": 0.9, "dust": 1e-11, "short": -2e-9})
    curve = rows(evaluation.portfolio_equity_curve(allocs, periods, cal, rets), "trade_date")
    assert [round(r["port_ret"], 12) for r in curve] == [0.018, -0.009, 0.027]


def test_active_gap_drops_the_date_for_all(spark):
    rng = np.random.default_rng(1)
    a = list(rng.normal(0, 0.01, 10))
    b = list(rng.normal(0, 0.01, 10))
    b[3] = None
    allocs, periods, cal, rets = setup(spark, {"A": a, "B": b}, {"A": 0.6, "B": 0.4})
    curve = rows(evaluation.portfolio_equity_curve(allocs, periods, cal, rets), "trade_date")
    assert len(curve) == 9
    p = [0.6 * x + 0.4 * y for x, y in zip(a, b) if y is not None]
    assert math.isclose(curve[0]["port_ret"], p[0], rel_tol=1e-12)
    m = rows(evaluation.risk_metrics(evaluation.portfolio_equity_curve(allocs, periods, cal, rets)))[0]
    assert math.isclose(m["annual_return"], 252 * np.mean(p), rel_tol=1e-9)
    assert math.isclose(m["volatility"], math.sqrt(252) * np.std(p), rel_tol=1e-9)


def test_ex_ante_sharpe_matches_numpy(spark):
    rng = np.random.default_rng(2)
    a = list(rng.normal(0.001, 0.01, 8))
    b = list(rng.normal(0.0005, 0.02, 8))
    allocs, periods, cal, rets = setup(spark, {"A": a, "B": b}, {"A": 0.5, "B": 0.5}, lookback=5, train_days=6)
    got = rows(evaluation.ex_ante_sharpe(allocs, periods, cal, rets))[0]
    p = np.array([0.5 * x + 0.5 * y for x, y in zip(a[1:6], b[1:6])])
    assert got["training_observations"] == 5
    assert math.isclose(got["ex_ante_sharpe"], 252 * p.mean() / math.sqrt(252 * p.var(ddof=1)), rel_tol=1e-9)


def entries(spark, weights, names=()):
    allocs = spark.createDataFrame([(1, t, float(w)) for t, w in weights], schemas.ALLOCATIONS)
    tn = spark.createDataFrame(list(names), schemas.TICKER_NAMES)
    return allocations.allocation_entries(allocs, tn)


def test_zero_weights_fill_the_top_ten_and_buckets(spark):
    weights = [(f"Z{i}", 0.0) for i in range(7)] + [(f"A{i}", 0.2) for i in range(5)]
    e = entries(spark, weights + [("A0", 0.2)], names=[("A0", "First"), ("Z0", None)])
    top = rows(allocations.top_holdings(e), "rank")
    assert [r["ticker"] for r in top] == ["A0", "A1", "A2", "A3", "A4", "Z0", "Z1", "Z2", "Z3", "Z4"]
    assert top[0]["name"] == "First" and top[5]["name"] == ""
    buckets = {r["label"]: (r["bucket_count"], r["weight_share"]) for r in rows(allocations.weight_buckets(e))}
    assert buckets == {">=10%": (5, 1.0), "5%-10%": (0, 0.0), "1%-5%": (0, 0.0), "<1%": (7, 0.0)}
    summary = rows(allocations.allocation_summary(e))[0]
    assert (summary["total_constituents"], summary["invested_constituents"], summary["zero_weight_constituents"]) == (12, 5, 7)
    assert math.isclose(summary["top3_weight"], 0.6) and math.isclose(summary["top10_weight"], 1.0)


def test_bucket_edges_negative_and_nan(spark):
    weights = [("A", 0.10), ("B", 0.05), ("C", 0.01), ("D", -3e-9), ("E", float("nan")), ("F", 0.009)]
    e = entries(spark, weights)
    buckets = {r["label"]: r["bucket_count"] for r in rows(allocations.weight_buckets(e))}
    assert buckets == {">=10%": 1, "5%-10%": 1, "1%-5%": 1, "<1%": 1}
    smallest = rows(allocations.smallest_active(e), "position")
    assert [r["ticker"] for r in smallest] == ["F", "C", "B", "A"]
    samples = rows(allocations.bucket_samples(e), "label", "position")
    assert sorted(r["ticker"] for r in samples) == ["A", "B", "C", "F"]


def test_weight_violations(spark):
    allocs = spark.createDataFrame(
        [(1, "A", 0.7), (1, "B", 0.3), (2, "A", 0.5), (2, "B", -0.1), (2, "C", float("nan")), (3, "A", 1.0),
         (4, "A", 0.5), (4, "B", 0.5 + 5e-13)],
        schemas.ALLOCATIONS,
    )
    periods = spark.createDataFrame(
        [(p, "I", START, START, 0.6, 10, 5) for p in (1, 2, 4)], schemas.PERIODS
    )
    got = sorted((r["period_id"], r["violation"]) for r in rows(allocations.weight_violations(allocs, periods)))
    assert got == [(1, "above_cap"), (2, "below_zero"), (2, "non_finite"), (2, "sum_not_one")]


def test_year_end_bar_is_trained_on_next_year_not_evaluated(spark):
    days = [D(2018, 12, 27), D(2018, 12, 28), D(2018, 12, 31), D(2019, 1, 4), D(2019, 1, 7)]
    cal = spark.createDataFrame([(d, i + 1) for i, d in enumerate(days)], "trade_date date, obs_no long")
    periods = spark.createDataFrame(
        [(2018, "I", D(2018, 1, 1), D(2018, 12, 30), 0.5, 2, 2), (2019, "I", D(2019, 1, 1), D(2019, 12, 30), 0.5, 2, 2),
         (2017, "I", D(2017, 1, 1), D(2017, 12, 30), 0.5, 2, 2)],
        schemas.PERIODS,
    )
    w = {r["period_id"]: r for r in rows(evaluation.period_windows(periods, cal))}
    assert (w[2018]["eval_first"], w[2018]["eval_last"]) == (1, 2)
    assert (w[2019]["train_first"], w[2019]["train_last"]) == (2, 3)
    assert w[2017]["train_last"] == 0 and w[2017]["eval_last"] == 0
