import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_rows import rows
from walkforward import schemas
from walkforward.operators import prices
from walkforward.sources import price_store
from walkforward.sources.tables import read_table

D = dt.date
TS = dt.datetime
LANDED_1 = TS(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
LANDED_2 = TS(2024, 2, 1, 0, 0, tzinfo=dt.timezone.utc)


def bars_df(spark, data):
    return spark.createDataFrame(data, "ticker string, trade_date date, close double, volume double")


def vendor_df(spark, data):
    full = [(r, la, t, ts, None, None, None, None, adj, vol) for (r, la, t, ts, adj, vol) in data]
    return spark.createDataFrame(full, schemas.VENDOR_BARS)


def test_gap_gives_two_null_returns(spark):
    days = [D(2020, 1, d) for d in range(6, 11)]
    closes = [100.0, 110.0, None, 121.0, 133.1]
    data = [("A", d, c, 1.0) for d, c in zip(days, closes) if c is not None]
    data += [("B", d, 50.0, 1.0) for d in days]
    bars = bars_df(spark, data)
    cal = prices.trading_calendar(bars)
    got = {r["trade_date"]: r["ret"] for r in rows(prices.daily_returns(bars, cal).where("ticker = 'A'"))}
    assert set(got) == {days[1], days[4]}
    assert math.isclose(got[days[1]], 0.1) and math.isclose(got[days[4]], 0.1)


def test_zero_previous_close_gives_null(spark):
    bars = bars_df(spark, [("A", D(2020, 1, 6), 0.0, 1.0), ("A", D(2020, 1, 7), 5.0, 1.0)])
    cal = prices.trading_calendar(bars)
    assert prices.daily_returns(bars, cal).count() == 0


def test_calendar_and_dense_panel(spark):
    bars = bars_df(
        spark,
        [("A", D(2020, 1, 6), 1.0, 0.0), ("A", D(2020, 1, 8), 2.0, 1.0), ("B", D(2020, 1, 7), 3.0, 1.0)],
    )
    cal = rows(prices.trading_calendar(bars), "obs_no")
    assert [(r["trade_date"], r["obs_no"]) for r in cal] == [(D(2020, 1, 6), 1), (D(2020, 1, 7), 2), (D(2020, 1, 8), 3)]
    panel = rows(prices.aligned_closes(bars, prices.trading_calendar(bars)), "ticker", "trade_date")
    assert len(panel) == 6
    assert [r["close"] for r in panel if r["ticker"] == "A"] == [1.0, None, 2.0]
    cov = {r["ticker"]: r for r in rows(prices.price_coverage(bars, prices.trading_calendar(bars)))}
    assert cov["A"]["calendar_gaps"] == 1 and cov["A"]["zero_volume_bars"] == 1 and cov["A"]["bars"] == 2
    assert cov["B"]["calendar_gaps"] == 0


def test_ingest_rules_and_rejects(spark):
    # Invented vendor rows: ticker X is re-sent by a later request that lacks one bar.
    data = [
        (1, LANDED_1, "X", TS(2020, 1, 6), 10.0, 5.0),
        (1, LANDED_1, "X", TS(2020, 1, 7), 11.0, 5.0),
        (2, LANDED_2, "X", TS(2020, 1, 6), 20.0, 5.0),
        (2, LANDED_2, "X", TS(2020, 1, 6), 20.0, 5.0),
        (2, LANDED_2, "Y", TS(2020, 1, 6), float("nan"), 5.0),
        (2, LANDED_2, "Y", TS(2020, 1, 7), 7.0, None),
        (2, LANDED_2, "Y", TS(2020, 1, 8), 8.0, 0.0),
        (2, LANDED_2, "Y", TS(2008, 12, 30), 8.0, 1.0),
        (3, LANDED_1, "Z", TS(2020, 1, 6), 1.0, 1.0),
    ]
    vendor = vendor_df(spark, data)
    kept = rows(price_store.normalize_bars(vendor), "ticker", "trade_date")
    assert [(r["ticker"], r["trade_date"], r["close"]) for r in kept] == [
        ("X", D(2020, 1, 6), 20.0),
        ("Y", D(2020, 1, 8), 8.0),
        ("Z", D(2020, 1, 6), 1.0),
    ]
    rejects = rows(price_store.ingest_rejects(vendor), "ticker", "bar_ts")
    reasons = sorted((r["ticker"], r["reason"]) for r in rejects)
    assert reasons == [
        ("X", "repeated_row"),
        ("X", "superseded_request"),
        ("X", "superseded_request"),
        ("Y", "missing_adj_close"),
        ("Y", "missing_volume"),
        ("Y", "out_of_range"),
    ]
    assert len(kept) + len(rejects) == len(data)


def test_midnight_bar_keeps_its_date(spark):
    vendor = vendor_df(spark, [(1, LANDED_1, "A", TS(2023, 12, 31), 1.0, 1.0)])
    assert rows(price_store.normalize_bars(vendor))[0]["trade_date"] == D(2023, 12, 31)


def test_landing_range_ends_at_midnight_of_the_market(spark):
    # Invented bars within a minute of both ends; Tokyo is nine hours ahead of UTC.
    times = [TS(2008, 12, 31, 14, 59), TS(2008, 12, 31, 15), TS(2023, 12, 31, 14, 59), TS(2023, 12, 31, 15)]
    vendor = vendor_df(spark, [(1, LANDED_1, "A", ts, 1.0, 1.0) for ts in times])
    assert [r["trade_date"] for r in rows(price_store.normalize_bars(vendor), "trade_date")] == [D(2009, 1, 1), D(2023, 12, 31)]
    assert [r["bar_ts"] for r in rows(price_store.ingest_rejects(vendor), "bar_ts")] == [times[0], times[3]]


def test_the_ingest_shuffles_vendor_rows_once(spark, data_dir):
    vendor = read_table(spark, os.path.join(data_dir, "sf0.001"), "vendor_bars")
    plan = price_store.normalize_bars(vendor)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_pandas_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    vendor = read_table(spark, path, "vendor_bars")
    got = price_store.normalize_bars(vendor).toPandas()
    raw = vendor.toPandas()
    latest = raw.sort_values(["landed_at", "request_id"]).groupby("ticker").tail(1)[["ticker", "request_id"]]
    kept = raw.merge(latest, on=["ticker", "request_id"])
    kept = kept[kept.adj_close.notna() & kept.volume.notna()]
    kept = kept.assign(
        trade_date=(kept.bar_ts + pd.Timedelta(hours=9)).dt.date
    ).drop_duplicates(["ticker", "request_id", "bar_ts"])
    kept = kept[(kept.trade_date >= D(2009, 1, 1)) & (kept.trade_date <= D(2023, 12, 31))]
    assert len(got) == len(kept)
    merged = got.merge(kept[["ticker", "trade_date", "adj_close"]], on=["ticker", "trade_date"])
    assert len(merged) == len(got)
    assert (merged.close == merged.adj_close).all()
    rejects = price_store.ingest_rejects(vendor).count()
    assert rejects + len(got) == len(raw)


def test_store_upsert_keeps_other_tickers_and_is_idempotent(spark, tmp_path):
    store = str(tmp_path / "store")
    first = vendor_df(
        spark,
        [(1, LANDED_1, "A", TS(2020, 1, 6), 1.0, 1.0), (1, LANDED_1, "B", TS(2020, 1, 6), 2.0, 1.0)],
    )
    price_store.land_vendor_bars(spark, first, store, str(tmp_path / "rejects"))
    later = vendor_df(spark, [(2, LANDED_2, "A", TS(2020, 1, 7), 3.0, 1.0)])
    price_store.land_vendor_bars(spark, later, store)
    price_store.land_vendor_bars(spark, later, store)
    stale = vendor_df(spark, [(0, LANDED_1 - dt.timedelta(days=1), "A", TS(2020, 1, 9), 9.0, 1.0)])
    price_store.land_vendor_bars(spark, stale, store)
    got = rows(price_store.read_price_store(spark, store), "ticker", "trade_date")
    assert [(r["ticker"], r["trade_date"], r["close"]) for r in got] == [
        ("A", D(2020, 1, 7), 3.0),
        ("B", D(2020, 1, 6), 2.0),
    ]


def test_latest_request_without_usable_bars_empties_ticker(spark, tmp_path):
    store = str(tmp_path / "store")
    price_store.land_vendor_bars(spark, vendor_df(spark, [(1, LANDED_1, "A", TS(2020, 1, 6), 1.0, 1.0)]), store)
    price_store.land_vendor_bars(spark, vendor_df(spark, [(2, LANDED_2, "A", TS(2020, 1, 6), None, 1.0)]), store)
    assert price_store.read_price_store(spark, store).count() == 0
    assert price_store.read_store_rows(spark, store).where(F.col("trade_date").isNull()).count() == 1


def test_read_requested_tickers(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [(1, LANDED_1, t, TS(2020, 1, 6), 1.0, 1.0) for t in ["A", "B", "C"]]
    price_store.land_vendor_bars(spark, vendor_df(spark, rows), store)
    wanted = spark.createDataFrame([("A",), ("C",), ("Q",)], "ticker string")
    got = sorted(r.ticker for r in price_store.read_price_store(spark, store, wanted).collect())
    assert got == ["A", "C"]
    many = wanted.union(spark.range(150).selectExpr("concat('N', id) AS ticker"))
    with pytest.raises(price_store.MissingTickersError, match="151 requested .* listed in .*/missing"):
        price_store.read_price_store(spark, store, many, missing_path=str(tmp_path / "missing"))
    assert {r.ticker for r in spark.read.parquet(str(tmp_path / "missing")).collect()} == {"Q", *(f"N{n}" for n in range(150))}
    priced = wanted.where("ticker < 'Q'")
    assert price_store.read_price_store(spark, store, priced, missing_path=str(tmp_path / "none")).count() == 2
