"""What each document filter removes in every order in which a set of filters can run."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subset_survivors(masks: np.ndarray, sums: np.ndarray, filters: int) -> np.ndarray:
    """Sums over the documents that pass every filter of a subset, for each of the 2**filters subsets.

    Documents are given as cells: bit n of a cell's mask says that its
    documents fail filter n, and its row of ``sums`` adds them up.  The subsets
    are visited in Gray-code order, so one filter at a time is switched on or
    off; each cell counts the active filters it fails, and only cells whose
    count leaves or reaches zero change the running sums.
    """
    states = np.zeros((2**filters, sums.shape[1]), dtype=np.int64)
    failing, left, subset = np.zeros(len(masks), dtype=np.int64), sums.sum(axis=0), 0
    states[subset] = left
    for n in range(1, 2**filters):
        toggled = n & -n
        subset ^= toggled
        passed = failing == 0
        failing += np.where(masks & toggled, 1 if subset & toggled else -1, 0)
        passes = failing == 0
        left = left + sums[passes & ~passed].sum(axis=0) - sums[passed & ~passes].sum(axis=0)
        states[subset] = left
    return states


def order_steps(states: np.ndarray, filters: Sequence[str], lost: Sequence[str]) -> pd.DataFrame:
    """One row for each order of the filters and each step, as differences between the subsets' sums.

    The first sum counts documents; the others are named by ``lost``.
    """
    every, rows = 2 ** len(filters) - 1, []
    removed_in_all = [0] * len(filters)
    for order in itertools.permutations(range(len(filters))):
        active = 0
        for step, n in enumerate(order, 1):
            gone = states[active] - states[active | 1 << n]
            active |= 1 << n
            removed_in_all[n] += gone[0]
            rows.append(("".join(filters[k] for k in order), step, n, states[active][0], gone[0],
                         states[0][0] - states[1 << n][0] - gone[0], states[every ^ 1 << n][0] - states[every][0], *gone[1:]))
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "n", "kept", "removed", "redundant", "unique_fails", *lost])
    return steps.assign(shapley=steps.pop("n").map(dict(enumerate(removed_in_all))))


def audit_filters(docs: DataFrame, failures: dict[str, Column], part: Column, lost: dict[str, Column] | None = None) -> DataFrame:
    """Count, for each part of the documents, what every filter removes in each order of all filters.

    ``failures`` maps a filter's name to the condition under which a document
    fails it; ``lost`` names conditions whose documents are counted among the
    removed.  Documents are first counted by part and by the set of filters
    they fail, which leaves at most 2**n rows for each part, so a part of any
    size is one small group.  With n filters a part has n! orders of n steps;
    this is meant for up to seven filters.

    Returns part, filter_order (the names in order, joined), step (from 1),
    kept (documents that pass this and all earlier filters), removed (here),
    redundant (failing this filter, but removed earlier), unique_fails (failing
    this filter only), one count for each of ``lost``, and shapley (what the
    filter removes, summed over all orders).

    A condition that is null counts as false.  A missing part is the part
    ``''``.  Repeated rows count each.  An empty table gives no rows.
    """
    lost = lost or {}
    bits = [F.when(failed, F.lit(1 << n)).otherwise(F.lit(0)) for n, failed in enumerate(failures.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask + bit
    cells = (docs.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), *[c.alias(f"sum_{n}") for n, c in enumerate(lost.values())])
             .groupBy("part", "mask").agg(F.count("*").alias("n"), *[F.count_if(f"sum_{n}").alias(f"sum_{n}") for n in range(len(lost))]))
    names, lost_names = list(failures), list(lost)

    def audit(key: tuple[str], own: pd.DataFrame) -> pd.DataFrame:
        states = subset_survivors(own["mask"].to_numpy(), own.drop(columns=["part", "mask"]).to_numpy(np.int64), len(names))
        steps = order_steps(states, names, lost_names)
        steps.insert(0, "part", key[0])
        return steps

    counts = ", ".join(f"`{name}` long" for name in ["kept", "removed", "redundant", "unique_fails", *lost_names, "shapley"])
    return cells.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {counts}")
