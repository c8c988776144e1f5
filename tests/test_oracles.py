import datetime as dt
import math
import os

import duckdb
import pytest

from walkforward import jobs
from walkforward.oracles import ORACLE_SQL

TABLES = ["vendor_bars", "memberships", "membership_evidence", "ticker_names", "periods", "allocations",
          "report_files"]


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value + 0.0:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def canonical(records):
    out = [tuple(normalise(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_its_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    expected = canonical(con.execute(ORACLE_SQL[name]).fetchall())
    got = canonical(tuple(r) for r in getattr(jobs, name)(spark, path).collect())
    assert len(got) == len(expected)
    assert got == expected
