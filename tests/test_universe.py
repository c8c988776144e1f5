import datetime as dt

import pytest

from table_rows import rows
from walkforward import schemas
from walkforward.operators import universe

D = dt.date
SHA = "ab" * 32


def memberships(spark, data):
    return spark.createDataFrame(data, schemas.MEMBERSHIPS)


def evidence(spark, data):
    return spark.createDataFrame(data, schemas.MEMBERSHIP_EVIDENCE)


def record(index, key, as_of=None, url="https://lists.example/x", pub="2011-03-09", ret="20190517",
           sha=SHA, by="reviewer", status="verified"):
    # Made-up provenance record for the tests.
    return (index, status, key, as_of if as_of is not None else key, url, pub, ret, sha, by)


def test_key_dates(spark):
    m = memberships(
        spark,
        [
            ("I", "2013-01-01", "A", "a", 0),
            ("I", "20130101", "A", "a", 0),
            ("I", "2013-02-30", "A", "a", 0),
            ("I", "2013-1-1", "A", "a", 0),
            ("I", " 2013-01-02", "A", "a", 0),
            ("I", "2014-01-01", None, None, None),
        ],
    )
    got = {r["snapshot_key"]: r for r in rows(universe.snapshot_key_dates(m))}
    assert got["2013-01-01"]["snapshot_date"] == D(2013, 1, 1)
    assert got["20130101"]["iso_text"] == "2013-01-01"
    assert got["2013-02-30"]["snapshot_date"] is None
    assert got["2013-1-1"]["snapshot_date"] is None
    assert got[" 2013-01-02"]["snapshot_date"] is None
    assert got["2014-01-01"]["members"] == 0
    v = rows(universe.snapshot_violations(m, evidence(spark, [record("J", "2013-01-01")])), "index_code", "violation")
    codes = sorted((r["index_code"], r["violation"]) for r in v)
    assert codes == [
        ("I", "duplicate_snapshot_date"),
        ("I", "empty_snapshot"),
        ("I", "invalid_snapshot_key"),
        ("I", "invalid_snapshot_key"),
        ("I", "invalid_snapshot_key"),
        ("J", "empty_dataset"),
    ]


def test_an_index_with_a_record_for_each_snapshot_is_verified(spark):
    m = memberships(spark, [("Q", key, t, None, k) for key in ("20170403", "2018-04-02") for k, t in enumerate(["77:X", "78:X"])])
    e = evidence(spark, [record("Q", "2017-04-03", as_of="20170403"), record("Q", "2018-04-02", sha="0f" * 32, by="two people")])
    assert rows(universe.provenance_violations(m, e)) == [] and rows(universe.snapshot_violations(m, e)) == []
    assert rows(universe.index_verdicts(m, e)) == [{"index_code": "Q", "verified": True, "violations": 0, "message": None}]
    assert universe.verified_memberships(m, e, strict=True).count() == 4


def test_provenance_rules(spark):
    m = memberships(
        spark,
        [("I", "2013-01-01", "A", "a", 0), ("I", "2014-01-01", "A", "a", 0), ("K", "2013-01-01", "A", "a", 0)],
    )
    e = evidence(
        spark,
        [
            record("I", "2013-01-01", sha=SHA.upper(), url="http://lists.example/x", by=None),
            record("I", "2015-01-01"),
            record("I", "bad-key"),
            record("K", "2013-01-01", status="Verified"),
        ],
    )
    got = sorted(
        (r["index_code"], r["violation"], r["snapshot_date"], r["raw_key"])
        for r in rows(universe.provenance_violations(m, e))
    )
    assert got == [
        ("I", "invalid_record_date", None, "bad-key"),
        ("I", "missing_record", D(2014, 1, 1), None),
        ("I", "source_url_not_https", D(2013, 1, 1), None),
        ("I", "unknown_record", D(2015, 1, 1), None),
        ("I", "verifier_missing", D(2013, 1, 1), None),
        ("K", "status_not_verified", None, None),
    ]
    verdicts = {r["index_code"]: r for r in rows(universe.index_verdicts(m, e))}
    assert verdicts["I"]["message"] == (
        "quarantined: invalid_record_date, missing_record, source_url_not_https, unknown_record, verifier_missing"
    )
    assert not verdicts["K"]["verified"]
    assert universe.verified_memberships(m, e).count() == 0
    with pytest.raises(universe.QuarantinedIndexError, match="quarantined"):
        universe.verified_memberships(m, e, strict=True)


def test_duplicate_record_and_as_of(spark):
    m = memberships(spark, [("I", "2013-01-01", "A", "a", 0), ("I", "2014-01-01", "A", "a", 0)])
    e = evidence(
        spark,
        [
            record("I", "2013-01-01"),
            record("I", "20130101"),
            record("I", "2014-01-01", as_of="2014-01-02", pub="01/01/2014"),
        ],
    )
    got = sorted((r["violation"], r["snapshot_date"]) for r in rows(universe.provenance_violations(m, e)))
    assert got == [
        ("as_of_mismatch", D(2014, 1, 1)),
        ("duplicate_record_date", D(2013, 1, 1)),
        ("published_at_invalid", D(2014, 1, 1)),
    ]


def _verified_set(spark):
    data = [("I", "2012-01-01", t, t.lower(), i) for i, t in enumerate(["A", "B", "C"])]
    data += [("I", "2013-07-01", t, t.lower(), i) for i, t in enumerate(["A", "B", "D"])]
    data += [("I", "2014-01-01", t, None if t == "B" else t.lower() + "2", i) for i, t in enumerate(["B", "C"])]
    data += [("J", "2014-01-01", "B", "zz", 0)]
    m = memberships(spark, data)
    keys = sorted({(r[0], r[1]) for r in data})
    e = evidence(spark, [record(i, k) for i, k in keys])
    return universe.verified_memberships(m, e)


def test_asof_never_uses_a_later_snapshot(spark):
    verified = _verified_set(spark)
    periods = spark.createDataFrame(
        [
            (1, "I", D(2011, 1, 1), D(2011, 12, 30), 0.5, 10, 5),
            (2, "I", D(2013, 1, 1), D(2013, 12, 30), 0.5, 10, 5),
            (3, "I", D(2013, 7, 1), D(2013, 12, 30), 0.5, 10, 5),
            (4, "I", D(2014, 1, 1), D(2014, 12, 30), 0.5, 10, 5),
        ],
        schemas.PERIODS,
    )
    got = sorted((r["period_id"], r["ticker"], r["snapshot_date"]) for r in rows(universe.universe_asof(periods, verified)))
    assert got == [
        (2, "A", D(2012, 1, 1)), (2, "B", D(2012, 1, 1)), (2, "C", D(2012, 1, 1)),
        (3, "A", D(2013, 7, 1)), (3, "B", D(2013, 7, 1)), (3, "D", D(2013, 7, 1)),
        (4, "B", D(2014, 1, 1)), (4, "C", D(2014, 1, 1)),
    ]


def test_changes_names_and_counts(spark):
    verified = _verified_set(spark)
    changes = sorted(
        (r["index_code"], r["snapshot_date"], r["ticker"], r["change"])
        for r in rows(universe.membership_changes(verified))
    )
    assert changes == [
        ("I", D(2013, 7, 1), "C", "left"),
        ("I", D(2013, 7, 1), "D", "joined"),
        ("I", D(2014, 1, 1), "A", "left"),
        ("I", D(2014, 1, 1), "C", "joined"),
        ("I", D(2014, 1, 1), "D", "left"),
    ]
    names = {r["ticker"]: r["name"] for r in rows(universe.union_names(verified))}
    # B's latest rows (2014-01-01) are NULL in I and 'zz' in J; C's latest is c2.
    assert names == {"A": "a", "B": "zz", "C": "c2", "D": "d"}
    tickers = {r["ticker"]: r["indexes"] for r in rows(universe.all_member_tickers(verified))}
    assert tickers == {"A": 1, "B": 2, "C": 1, "D": 1}
    bars = spark.createDataFrame([("A", D(2013, 1, 1), 1.0, 1.0)], "ticker string, trade_date date, close double, volume double")
    counts = {(r["index_code"], r["snapshot_date"]): r for r in rows(universe.snapshot_member_counts(verified, bars))}
    first = counts[("I", D(2012, 1, 1))]
    assert (first["members"], first["joiners"], first["leavers"], first["unpriced"]) == (3, 0, 0, 2)
    last = counts[("I", D(2014, 1, 1))]
    assert (last["members"], last["joiners"], last["leavers"], last["unpriced"]) == (2, 1, 2, 2)
