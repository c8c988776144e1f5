import datetime as dt
import json

from table_rows import rows
from walkforward import schemas
from walkforward.operators import curves, prices, reports
from walkforward.sources import reports as source

D = dt.date
WRITTEN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Yearly metrics of a stored eight-year run: annual_return, volatility, sharpe_ratio, max_drawdown.
GOLDEN = {
    2013: (0.569277, 0.247648, 2.298731, -0.174918),
    2014: (0.416052, 0.262423, 1.585426, -0.153221),
    2015: (0.228915, 0.255947, 0.894384, -0.217835),
    2016: (-0.049642, 0.262326, -0.189237, -0.212193),
    2017: (0.163218, 0.158650, 1.028793, -0.117513),
    2018: (-0.190319, 0.205709, -0.925184, -0.297521),
    2019: (0.123713, 0.165566, 0.747210, -0.079597),
    2020: (0.258528, 0.240779, 1.073713, -0.257515),
}


def body(year, metrics=None, holdings=(), start=None, end=None):
    doc = {"year": year, "conditions": {"evaluation_window": {"start": start or f"{year}-01-05", "end": end or f"{year}-12-28"}}}
    doc["portfolio"] = {"allocations": {"top_holdings": list(holdings)}}
    if metrics:
        keys = ["annual_return", "volatility", "sharpe_ratio", "max_drawdown"]
        doc["portfolio"]["risk_metrics"] = dict(zip(keys, metrics))
    return json.dumps(doc, indent=1)


def files(spark, items):
    return spark.createDataFrame(
        [(i, run, f"{name}.json", written, b) for i, (run, name, written, b) in enumerate(items)], schemas.REPORT_FILES
    )


def test_golden_summaries(spark):
    rf = files(spark, [("gold", str(y), WRITTEN, body(y, m)) for y, m in GOLDEN.items()])
    summary = reports.period_summary(source.reports(rf))
    picks = {r["highlight"]: r["year"] for r in rows(reports.period_highlights(summary))}
    assert picks == {"best_return": 2013, "worst_return": 2018, "lowest_volatility": 2017,
                     "deepest_drawdown": 2018, "latest_year": 2020}
    avg = reports.period_averages(summary)
    text = rows(avg.selectExpr(
        "years",
        "concat(format_number(round(mean_return * 100, 1), 1), '%') as r",
        "concat(format_number(round(mean_volatility * 100, 1), 1), '%') as v",
        "format_number(round(mean_sharpe, 2), 2) as s",
        "concat(format_number(round(mean_drawdown * 100, 1), 1), '%') as d",
    ))[0]
    assert (text["years"], text["r"], text["v"], text["s"], text["d"]) == (8, "19.0%", "22.5%", "0.81", "-18.9%")
    regime = rows(reports.regime_averages(summary))[0]
    assert round(regime["early_return"] * 100, 1) == 26.6 and round(regime["early_volatility"] * 100, 1) == 23.7
    formatted = {r["year"]: r for r in rows(reports.formatted_summary(summary))}
    assert (formatted[2013]["return_text"], formatted[2013]["sharpe_text"], formatted[2013]["drawdown_text"]) == (
        "56.9%", "2.30", "-17.5%")


def test_percent_text_rounds_decimals_and_keeps_sign(spark):
    from walkforward.functions.formatting import percent_text, ratio_text

    df = spark.createDataFrame([(0.1235,), (-0.0004,), (None,), (float("nan"),), (0.125,), (-0.00125,)], "v double")
    got = [(r["p"], r["q"]) for r in df.select(percent_text(df.v).alias("p"), ratio_text(df.v).alias("q")).collect()]
    assert got == [("12.4%", "0.12"), ("-0.0%", "-0.00"), ("—", "—"), ("—", "—"), ("12.5%", "0.13"),
                   ("-0.1%", "-0.00")]


def test_reports_latest_invalid_and_holdings(spark):
    later = WRITTEN + dt.timedelta(days=1)
    holdings = [{"rank": 1, "ticker": "A", "name": "Alpha", "weight": 0.3},
                {"rank": 2, "ticker": "B", "name": "", "weight": 0.3},
                {"rank": 3, "ticker": "C"},
                {"rank": 4, "ticker": "D", "weight": 0.4}]
    rf = files(spark, [
        ("r", "2014", WRITTEN, body(2014, (0.1, 0.2, 0.5, -0.1))),
        ("r", "2014b", later, body(2014, (0.2, 0.2, 1.0, -0.1), holdings)),
        ("r", "2015", WRITTEN, '{"year": 2015, "portfolio": {'),
        ("r", "2016", WRITTEN, '{"year": "2016"}'),
    ])
    assert [r["file_name"] for r in rows(source.invalid_report_files(rf))] == ["2015.json"]
    summary = rows(reports.period_summary(source.reports(rf)))
    assert [(r["year"], r["annual_return"]) for r in summary] == [(2014, 0.2)]
    names = spark.createDataFrame([("A", None), ("D", "Delta")], schemas.TICKER_NAMES)
    held = rows(reports.report_holdings(source.reports(rf), names), "holding_rank")
    assert [(r["ticker"], r["name"], r["weight"]) for r in held] == [
        ("D", "Delta", 0.4), ("A", "Alpha", 0.3), ("B", "", 0.3), ("C", "C", 0.0)]
    assert held[0]["eval_start"] == D(2014, 1, 5)
    labels = [r["label"] for r in rows(reports.formatted_holdings(reports.report_holdings(source.reports(rf), names)),
                                       "holding_rank")]
    assert labels == ["Delta", "Alpha", "B", "C"]


def test_curve_starts_below_one_when_a_holding_lacks_the_first_bar(spark):
    rf = files(spark, [("r", "2020", WRITTEN, body(2020, None, [
        {"rank": 1, "ticker": "H1", "name": "h1", "weight": 0.5},
        {"rank": 2, "ticker": "H2", "name": "h2", "weight": 0.5},
        {"rank": 3, "ticker": "H3", "name": "h3", "weight": 0.2}], start="2020-01-06"))])
    bars = spark.createDataFrame(
        [("H1", D(2020, 1, 2), 10.0, 1.0), ("H1", D(2020, 1, 3), 11.0, 1.0), ("H1", D(2020, 1, 7), 12.0, 1.0),
         ("H2", D(2020, 1, 6), 20.0, 1.0), ("H2", D(2020, 1, 7), 22.0, 1.0)],
        "ticker string, trade_date date, close double, volume double",
    )
    held = reports.report_holdings(source.reports(rf), spark.createDataFrame([], schemas.TICKER_NAMES))
    starts = rows(curves.curve_start_weights(held, bars), "ticker")
    assert [(r["ticker"], r["start_date"], r["weight"]) for r in starts] == [
        ("H1", D(2020, 1, 6), 0.5), ("H2", D(2020, 1, 6), 0.5)]
    cal = prices.trading_calendar(bars)
    curve = rows(curves.long_run_curves(curves.curve_start_weights(held, bars), bars, cal), "series", "trade_date")
    port = [(r["trade_date"], r["value"]) for r in curve if r["series"] == "portfolio"]
    assert port == [(D(2020, 1, 6), 0.5), (D(2020, 1, 7), 0.55)]
    assert {r["series"] for r in curve} == {"portfolio", "H2"}
    ranking = rows(curves.final_value_ranking(curves.long_run_curves(curves.curve_start_weights(held, bars), bars, cal)),
                   "rank")
    assert [(r["rank"], r["series"]) for r in ranking] == [(1, "H2"), (2, "portfolio")]
    coverage = rows(reports.report_coverage(reports.period_summary(source.reports(rf)), source.reports(rf), held, bars))
    assert [(r["year"], r["status"]) for r in coverage] == [(2020, "ok")]
