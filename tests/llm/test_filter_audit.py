"""The filter audit against filters applied one after the other."""

import collections
import itertools
import random

from pyspark.sql import functions as F

from walkforward.llm.filter_audit import audit_filters


def test_audit_equals_filters_applied_in_turn(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["x", "x", "x", "", None, "y z"]), *(rng.choice([True, False, False, None]) for _ in range(4)), rng.choice([True, False, None])) for _ in range(700)]
    docs = spark.createDataFrame(rows, "part string, P boolean, Q boolean, R boolean, mask boolean, liked boolean")
    names = {"P": F.col("P"), "Q": F.col("Q"), "R": F.col("R"), "S": F.col("mask")}
    got = sorted(map(tuple, audit_filters(docs, names, F.col("part"), {"liked_lost": F.col("liked")}).collect()))

    parts, want = collections.defaultdict(list), []
    for part, *fails, liked in rows:
        parts[part or ""].append(({n for n, f in zip("PQRS", fails, strict=True) if f}, liked is True))
    for part, docs_of in parts.items():
        own, in_all = [], collections.Counter()
        for order in itertools.permutations("PQRS"):
            left = docs_of
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                in_all[name] += len(gone)
                own.append((name, part, "".join(order), step, len(left), len(gone), sum(name in d[0] for d in docs_of) - len(gone),
                            sum(d[0] == {name} for d in docs_of), sum(d[1] for d in gone)))
        want += [(*row[1:], in_all[row[0]]) for row in own]
    assert got == sorted(want)


def test_audit_of_no_rows_and_clean_rows(spark):
    docs = spark.createDataFrame([("a", 1), ("a", 1)], "lang string, step int")
    audit = audit_filters(docs, {"K": F.col("step") > 1}, F.col("lang"))
    assert [tuple(r) for r in audit.collect()] == [("a", "K", 1, 2, 0, 0, 0, 0)]
    assert audit_filters(docs.limit(0), {"K": F.col("step") > 1}, F.col("lang")).collect() == []
