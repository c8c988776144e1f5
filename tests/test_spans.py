"""Spans, gaps and returns against loops over every date."""

import datetime as dt
import random

from walkforward.operators import spans


def test_spans_equal_a_loop_over_dates(spark):
    rng = random.Random(31)
    day, dates = dt.date(2001, 1, 1), 700
    calendar = spark.createDataFrame([(day + dt.timedelta(days=3 * i), i) for i in range(1, dates + 1)], "trade_date date, obs_no long")
    # Tickers that trade always, mostly, for a while, rarely, and never.
    have = {"all": range(1, dates + 1), "most": [i for i in range(1, dates + 1) if rng.random() < 0.97], "while": range(255, 513),
            "rare": rng.sample(range(1, dates + 1), 9), "never": []}
    returns = spark.createDataFrame([(t, day + dt.timedelta(days=3 * i), i / 7) for t, own in have.items() for i in own], "ticker string, trade_date date, ret double")
    asked = [(n, rng.choice(list(have)), *sorted(rng.sample(range(1, dates + 1), 2))) for n in range(60)]
    asked += [(60, "all", 256, 256), (61, "never", 1, dates), (62, "all", 5, 4), (63, "unknown", 1, 9)]
    frame = spark.createDataFrame(asked, "period_id long, ticker string, first long, last long")

    found = {(r.period_id, r.trade_date): r.ret for r in spans.returns_in_spans(frame, returns, calendar).collect()}
    assert found == {(n, day + dt.timedelta(days=3 * i)): i / 7 for n, t, first, last in asked for i in have.get(t, []) if first <= i <= last}

    packed = spans.packed_returns_in_spans(frame, returns, calendar).collect()
    assert sorted((r.period_id, i, ret) for r in packed for i, ret in zip(r.positions, r.rets, strict=True)) == sorted(
        (n, i, i / 7) for n, t, first, last in asked for i in have.get(t, []) if first <= i <= last)
    assert len(packed) <= sum(last // spans.BLOCK - first // spans.BLOCK + 1 for _, _, first, last in asked if first <= last)

    gaps = spans.return_gaps(returns, calendar, frame)
    missing = [(r.period_id, i) for r in spans.gaps_in_spans(frame, gaps).collect() for i in range(r.gap_first, r.gap_last + 1)]
    assert sorted(missing) == [(n, i) for n, t, first, last in asked for i in range(first, last + 1) if i not in set(have.get(t, []))]


def test_no_calendar_has_no_gaps(spark):
    none = spark.createDataFrame([], "trade_date date, obs_no long")
    returns = spark.createDataFrame([], "ticker string, trade_date date, ret double")
    assert spans.return_gaps(returns, none, spark.createDataFrame([("A",)], "ticker string")).collect() == []
