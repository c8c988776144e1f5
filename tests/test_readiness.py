import datetime as dt

import numpy as np

from table_rows import rows
from walkforward import schemas
from walkforward.plans.walk_forward import WalkForward

D = dt.date


def test_every_status_in_order(spark):
    rng = np.random.default_rng(9)
    start = D(2020, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(60)]
    closes = {}
    for i, t in enumerate(["A", "B", "C", "D", "E"]):
        closes[t] = 50 * np.cumprod(1 + rng.normal(0.002 * (i + 1), 0.01, len(days)))
    bar_rows = [(t, d, float(c[k]), 1.0) for t, c in closes.items() for k, d in enumerate(days)]
    # F trades only on the first 30 days, G only on the last 30: never a common window together.
    bar_rows += [("F", d, 10.0 + k, 1.0) for k, d in enumerate(days[:30])]
    bar_rows += [("G", d, 20.0 + k, 1.0) for k, d in enumerate(days[30:])]
    bars = spark.createDataFrame(bar_rows, "ticker string, trade_date date, close double, volume double")
    # Made-up memberships and provenance records for the test.
    members = [("I", "2019-12-01", t, t.lower(), k) for k, t in enumerate("ABCDE")]
    members += [("K", "2019-12-01", "Z", "z", 0)]
    members += [("L", "2019-12-01", t, t.lower(), k) for k, t in enumerate("FG")]
    members += [("J", "2019-12-01", "A", "a", 0)]
    memberships = spark.createDataFrame(members, schemas.MEMBERSHIPS)
    good = ("https://x.example/l", "2019-11-30", "2020-01-02", "0" * 64, "r")
    evidence = spark.createDataFrame(
        [(i, "verified", "2019-12-01", "2019-12-01", *good) for i in ["I", "K", "L"]]
        + [("J", "unverified", "2019-12-01", "2019-12-01", *good)],
        schemas.MEMBERSHIP_EVIDENCE,
    )
    p = [
        (1, "I", D(2020, 3, 1), D(2020, 3, 30), 0.5, 1, 2),      # invalid parameters
        (2, "J", D(2020, 3, 1), D(2020, 3, 30), 0.5, 40, 20),    # index not verified
        (3, "I", D(2019, 6, 1), D(2019, 6, 30), 0.5, 40, 20),    # before the first snapshot
        (4, "K", D(2020, 3, 1), D(2020, 3, 30), 0.5, 40, 20),    # no priced member
        (5, "I", D(2019, 12, 15), D(2019, 12, 30), 0.5, 40, 20),  # no calendar date before the start
        (6, "I", D(2020, 3, 1), D(2020, 3, 30), 0.1, 40, 20),    # ten assets needed, five eligible
        (7, "L", D(2020, 3, 1), D(2020, 3, 30), 0.5, 60, 20),    # eligible but never together
        (8, "I", D(2020, 2, 15), D(2020, 3, 30), 0.5, 40, 20),   # ready
    ]
    periods = spark.createDataFrame(p, schemas.PERIODS)
    names = spark.createDataFrame([], schemas.TICKER_NAMES)
    job = WalkForward(periods, memberships, evidence, names, bars=bars)
    got = {r["period_id"]: r for r in rows(job.readiness())}
    statuses = [got[i]["status"] for i in range(1, 9)]
    assert statuses == ["invalid_parameters", "index_not_verified", "no_snapshot", "no_priced_member",
                        "empty_training_window", "too_few_assets", "no_common_window", "ready"]
    assert got[3]["requested_assets"] is None and got[4]["requested_assets"] == 0
    assert got[4]["lookback_observations"] is None and got[5]["lookback_observations"] == 0
    assert got[6]["requested_assets"] == 5 and got[6]["eligible_assets"] is None
    assert got[8]["eligible_assets"] == 5 and got[8]["lookback_observations"] == 40
    assert got[8]["complete_training_observations"] == 40
    result = {r["period_id"]: r for r in rows(job.result())}
    assert result[8]["status"] == "accepted" and len(result[8]["weights"]) == 5
    assert result[7]["weights"] is None and result[7]["eligible_assets"] is None
    quality = rows(job.data_quality())
    assert [q["period_id"] for q in quality] == [8] and quality[0]["excluded_assets"] == {}
