import datetime as dt
import os

import pytest

from table_rows import rows
from walkforward import jobs, schemas
from walkforward.sources import price_store
from walkforward.sources.price_store import land_vendor_bars, normalize_bars, read_price_store
from walkforward.streaming.bar_ingest import start_bar_ingest

TS = dt.datetime


def landed(request_id, day):
    return TS(2024, 1, day, tzinfo=dt.timezone.utc), request_id


def vendor_rows():
    # Invented vendor responses: request 2 re-sends A without one bar; request 1 lands in two pieces.
    out = []
    for i in range(5):
        out.append((1, *landed(1, 1)[:1], "A", TS(2020, 1, 6 + i), 10.0 + i, 1.0))
        out.append((1, *landed(1, 1)[:1], "B", TS(2020, 1, 6 + i), 20.0 + i, 1.0))
    for i in [0, 1, 3, 4]:
        out.append((2, *landed(2, 2)[:1], "A", TS(2020, 1, 6 + i), 30.0 + i, 1.0))
    out.append((3, *landed(3, 3)[:1], "C", TS(2020, 1, 6), float("nan"), 1.0))
    out.append((3, *landed(3, 3)[:1], "C", TS(2020, 1, 7), 5.0, 1.0))
    return [(r, la, t, ts, None, None, None, None, adj, vol) for (r, la, t, ts, adj, vol) in out]


def write_pieces(spark, data, folder, pieces):
    for n, piece in enumerate(pieces):
        part = [data[i] for i in piece]
        spark.createDataFrame(part, schemas.VENDOR_BARS).coalesce(1).write.parquet(os.path.join(folder, f"f{n:02d}"))


def expected(spark, data):
    return sorted(
        tuple(r.values())
        for r in rows(price_store.normalize_bars(spark.createDataFrame(data, schemas.VENDOR_BARS)))
    )


def test_stream_equals_batch_in_any_order_and_after_restart(spark, tmp_path):
    data = vendor_rows()
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    n = len(data)
    # Later requests land first; request 1 is split over two files.
    order = [list(range(10, 14)), list(range(14, n)), list(range(0, 5)), list(range(5, 10))]
    write_pieces(spark, data, landing, order[:2])
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    q = start_bar_ingest(spark, landing + "/*", store, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    # Stop, land the rest, restart from the same checkpoint.
    for k, piece in enumerate(order[2:], start=2):
        part = [data[i] for i in piece]
        spark.createDataFrame(part, schemas.VENDOR_BARS).coalesce(1).write.parquet(os.path.join(landing, f"f{k:02d}"))
    q = start_bar_ingest(spark, landing + "/*", store, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(tuple(r.values()) for r in rows(price_store.read_price_store(spark, store)))
    assert got == expected(spark, data)
    # Replaying everything into the same store changes nothing.
    q = start_bar_ingest(spark, landing + "/*", store, str(tmp_path / "ckpt2"))
    q.awaitTermination()
    again = sorted(tuple(r.values()) for r in rows(price_store.read_price_store(spark, store)))
    assert again == got


def test_landings_lose_no_row(spark, tmp_path):
    # Made-up responses: two requests of one ticker, an exact repeat, and a row without a price.
    landed = [("2020-01-02 00:00:00", 1), ("2020-01-03 00:00:00", 2)]
    data = [(request, at, "1:A", f"2019-05-0{day}", price) for at, request in landed for day, price in ((1, 10.0), (2, 11.0), (3, None))]
    data.append(data[0])
    everything = spark.createDataFrame(data, "request_id long, landed_at string, ticker string, bar_ts string, adj_close double").selectExpr(
        "request_id", "cast(landed_at as timestamp) landed_at", "ticker", "cast(bar_ts as timestamp_ntz) bar_ts",
        "1D open", "1D high", "1D low", "1D close", "adj_close", "5D volume")
    first, second = everything.where("request_id = 1"), everything.where("request_id = 2")
    for n, parts in enumerate([[everything], [first, second], [second, first], [first, first, second]]):
        store, rejects = str(tmp_path / f"store{n}"), str(tmp_path / f"rejects{n}")
        for k, part in enumerate(parts):
            land_vendor_bars(spark, part, store, rejects, landing=f"l{k}")
            land_vendor_bars(spark, part, store, rejects, landing=f"l{k}")  # run again: nothing changes
        stored = read_price_store(spark, store)
        assert sorted(r.close for r in stored.collect()) == [10.0, 11.0] and stored.count() == normalize_bars(everything).count()
        assert stored.count() + spark.read.parquet(rejects).count() == sum(p.count() for p in parts)


def test_stream_reads_one_file_or_part_files(spark, data_dir, tmp_path):
    one = os.path.join(data_dir, "sf0.001")
    vendor = spark.read.parquet(os.path.join(one, "vendor_bars.parquet"))
    vendor.repartition(3).write.parquet(str(tmp_path / "vendor_bars.parquet"))
    want = normalize_bars(vendor)
    for folder in (one, str(tmp_path)):
        got = jobs.streaming_bar_ingest(spark, folder)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0
