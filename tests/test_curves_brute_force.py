import math
import os

import numpy as np
import pandas as pd
import pytest

from walkforward import jobs


def brute_force_curves(store: pd.DataFrame, holdings: pd.DataFrame) -> dict:
    """Long-run curves written directly in pandas, one report at a time."""
    out = {}
    first_dates = store.groupby("ticker").trade_date.min()
    for (run, year), h in holdings.groupby(["run_name", "year"]):
        h = h.sort_values("holding_rank").drop_duplicates("ticker")
        if h.eval_start.isna().all():
            continue
        kept = h[h.ticker.isin(first_dates.index)]
        if kept.empty:
            continue
        start = max([kept.eval_start.iloc[0]] + [first_dates[t] for t in kept.ticker])
        total = kept.weight.sum()
        if total == 0:
            continue
        weights = dict(zip(kept.ticker, kept.weight / total))
        mine = store[store.ticker.isin(kept.ticker) & (store.trade_date >= start)]
        dates = sorted(mine.trade_date.unique())
        wide = mine.pivot(index="trade_date", columns="ticker", values="close").reindex(dates)
        values = wide.ffill()
        rebased = values / values.iloc[0]
        portfolio = sum(rebased[t].fillna(0.0) * w for t, w in weights.items() if t in rebased)
        for d, v in portfolio.items():
            out[(run, year, "portfolio", d)] = v
        for t in rebased.columns:
            for d, v in rebased[t].items():
                if not np.isnan(v):
                    out[(run, year, t, d)] = v
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_long_run_matches_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    store = jobs.ingest_vendor_bars(spark, path).toPandas()
    holdings = jobs.report_holdings(spark, path).toPandas()
    expected = brute_force_curves(store, holdings)
    got = {(r.run_name, r.year, r.series, r.trade_date): r.value for r in jobs.long_run_performance(spark, path).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-12) for k in got)
    ranking = jobs.final_value_ranking(spark, path).toPandas()
    for (run, year), r in ranking.groupby(["run_name", "year"]):
        finals = r.sort_values("rank").final_value.to_numpy()
        assert (np.diff(finals) <= 1e-15).all()
