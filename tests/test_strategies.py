"""Records, choices and summaries of strategies, membership history and restated metrics on hand-worked rows."""

import datetime as dt
import math

from table_rows import rows
from walkforward import schemas
from walkforward.operators import evaluation, prices, strategies, universe
from walkforward.sources.price_store import normalize_bars

D = dt.date
WEIGHTS = "array<struct<ticker:string,name:string,weight:double>>"


def test_track_record_runs_on_across_periods(spark):
    days = [D(2021, 1, 1) + dt.timedelta(days=k) for k in range(6)]
    calendar = spark.createDataFrame([(d, n) for n, d in enumerate(days, 1)], "trade_date date, obs_no long")
    returns = spark.createDataFrame([("A", d, r) for d, r in zip(days, [0.1, -0.2, 0.5, -0.1, 0.0, 0.3])] + [("B", d, -0.5) for d in days],
                                    "ticker string, trade_date date, ret double")
    # Periods 1 and 2 overlap on the third day, which counts for period 2; period 3 is another strategy; period 4 is not accepted.
    periods = spark.createDataFrame([(1, "I", days[0], days[2], 1.0, 9, 2), (2, "I", days[2], days[3], 1.0, 9, 2), (3, "I", days[0], days[1], 0.5, 9, 2),
                                     (4, "I", days[4], days[5], 1.0, 9, 2)], schemas.PERIODS)
    result = spark.createDataFrame([(1, "accepted", [("A", "", 1.0), ("B", "", 0.0)]), (2, "accepted", [("A", "", 1.0)]), (3, "accepted", [("B", "", 1.0)]),
                                    (4, "fit_failed", None)], f"period_id long, status string, weights {WEIGHTS}")
    got = {r["period_id"]: r for r in rows(strategies.strategy_track_record(result, periods, calendar, returns))}
    assert set(got) == {1, 2, 3} and got[1]["weights"] == [{"ticker": "A", "weight": 1.0}]
    for n, first, last, count, equity, fall, so_far in [(1, 0, 1, 2, 0.88, -0.2, 2), (2, 2, 3, 2, 1.188, -0.2, 4), (3, 0, 1, 2, 0.25, -0.5, 2)]:
        r = got[n]
        assert (r["first_date"], r["last_date"], r["observations"]) == (days[first], days[last], count)
        assert all(math.isclose(a, b) for a, b in [(r["equity"], equity), (r["max_drawdown"], fall), (r["compound_return"], equity ** (252 / so_far) - 1)])


def test_parameters_are_chosen_by_the_past_alone(spark):
    # Two parameter sets over three years; the second set does better at first and worse in the end.
    periods = spark.createDataFrame([(10 * s + y, "I", D(2000 + y, 1, 1), D(2000 + y, 12, 30), cap, 9, 2) for s, cap in ((1, 0.5), (2, 0.2)) for y in (1, 2, 3)],
                                    schemas.PERIODS)
    ratios = {11: 0.5, 12: 4.0, 13: 1.5, 21: 1.0, 22: None, 23: -2.0}
    result = spark.createDataFrame([(n, "accepted" if r is not None else "no_evaluation_date", [("A", "", 1.0)], r) for n, r in ratios.items()],
                                   f"period_id long, status string, weights {WEIGHTS}, sharpe_ratio double")
    got = rows(strategies.parameter_choice(result, periods), "eval_start")
    assert [(r["chosen_period_id"], r["realized_sharpe"]) for r in got] == [(None, None), (22, None), (13, 1.5)]
    assert {c["period_id"]: (c["past_periods"], c["past_sharpe"]) for c in got[2]["candidates"]} == {13: (2, 2.25), 23: (1, 1.0)}


def test_summary_breaks_ties_to_the_earliest_year(spark):
    figures = {2016: (0.1, 0.3, 0.33, -0.2), 2017: (0.3, 0.1, 3.0, -0.2), 2018: (0.3, 0.1, 3.0, -0.1), 2020: (0.1, 0.2, 0.5, -0.1)}
    holding = [(1, "A", "", 1.0)]
    reports = spark.createDataFrame([(y, (y, "accepted", (m, (holding,)))) for y, m in figures.items()] + [(1999, (1999, "no_snapshot", None))],
        "period_id long, report struct<year:int,status:string,portfolio:struct<risk_metrics:struct<annual_return:double,volatility:double,sharpe_ratio:double,"
        "max_drawdown:double>,allocations:struct<top_holdings:array<struct<rank:int,ticker:string,name:string,weight:double>>>>>")
    periods = spark.createDataFrame([(y, "I", D(y, 1, 1), D(y, 12, 30), 0.5, 9, 2) for y in (1999, *figures)], schemas.PERIODS)
    r, = rows(strategies.strategy_summary(reports, periods))
    assert [y["year"] for y in r["years"]] == list(figures) and r["years"][0]["top_holdings"] == [{"rank": 1, "ticker": "A", "name": "", "weight": 1.0}]
    assert [r[f"{c}_year"] for c in ("best_return", "worst_return", "lowest_volatility", "deepest_drawdown", "latest")] == [2017, 2016, 2017, 2016, 2020]
    assert all(math.isclose(r[c], v) for c, v in {"mean_return": 0.2, "mean_drawdown": -0.15, "early_return": 0.2, "late_volatility": 0.15}.items())


def test_membership_history_starts_anew_after_absence_or_renaming(spark):
    listed = [("I", 2001, "A", "a"), ("I", 2002, "A", "a"), ("I", 2003, "A", "A"), ("I", 2001, "B", None), ("I", 2002, "B", None), ("I", 2003, "C", "c"),
              ("I", 2004, "B", None), ("J", 2002, "A", "a")]
    verified = spark.createDataFrame([(i, D(y, 1, 1), t, n, 0) for i, y, t, n in listed], "index_code string, snapshot_date date, ticker string, name string, member_ord int")
    bars = spark.createDataFrame([("A", D(2000, 5, 5)), ("A", D(2009, 5, 5))], "ticker string, trade_date date")
    got = [(r["index_code"], r["ticker"], r["name"], r["valid_from"].year, r["valid_to"] and r["valid_to"].year, r["last_trade_date"])
           for r in rows(universe.membership_history(verified, bars), "index_code", "ticker", "valid_from")]
    end = D(2009, 5, 5)
    assert got == [("I", "A", "a", 2001, 2003, end), ("I", "A", "A", 2003, 2004, end), ("I", "B", None, 2001, 2003, None), ("I", "B", None, 2004, None, None),
                   ("I", "C", "c", 2003, 2004, None), ("J", "A", "a", 2002, None, end)]


def test_restated_metrics_use_first_and_latest_downloads(spark):
    # Made-up downloads: the second one doubles the last price; ticker B comes with the second request only.
    at = lambda n: dt.datetime(2024, 1, n)
    bars = [(1, 1, "A", 6, 10.0), (1, 1, "A", 7, 11.0), (2, 2, "A", 6, 10.0), (2, 2, "A", 7, 22.0), (2, 2, "B", 6, 5.0), (2, 2, "B", 7, 6.0)]
    vendor = spark.createDataFrame([(r, at(n), t, dt.datetime(2020, 1, d), 1.0, 1.0, 1.0, 1.0, p, 1.0) for r, n, t, d, p in bars], schemas.VENDOR_BARS)
    periods = spark.createDataFrame([(1, "I", D(2020, 1, 1), D(2020, 12, 30), 1.0, 9, 2), (2, "I", D(2021, 1, 1), D(2021, 12, 30), 1.0, 9, 2)], schemas.PERIODS)
    given = spark.createDataFrame([(1, "A", 1.0), (2, "A", 1.0)], schemas.ALLOCATIONS)

    def metrics(first):
        store = normalize_bars(vendor, first=first)
        calendar = prices.trading_calendar(store)
        return evaluation.allocation_risk_metrics(given, periods, calendar, prices.daily_returns(store, calendar))

    r, = rows(evaluation.restated_risk_metrics(metrics(True), metrics(False)))
    assert math.isclose(r["first_return"], 25.2) and math.isclose(r["latest_return"], 302.4) and r["first_observations"] == r["latest_observations"] == 1
