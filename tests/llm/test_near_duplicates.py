import random

import numpy as np

from walkforward.llm.components import connected_components
from walkforward.llm.minhash import shingle_set, signature, similar
from walkforward.llm.near_duplicates import near_duplicates
from walkforward.llm.skew import join_spread, spread


def words(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")


def shingles(text, size):
    found = [w for w in words(text) if w]
    return {tuple(found[n:n + size]) for n in range(max(len(found) - size + 1, 1))} if found else set()


def brute_force(texts, size, percent):
    """Smallest reachable id for each text, from all pairs."""
    sets, group = {i: shingles(t, size) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_brute_force(spark):
    # Made-up texts: copies of a few originals with some words changed, so that many pairs lie near the threshold.
    rng = random.Random(5)
    texts = {}
    for i in range(160):
        base = random.Random(i % 7)
        own = [f"w{base.randrange(400)}" for _ in range(60)]
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5, 8])):
            own[rng.randrange(60)] = f"n{rng.randrange(10_000)}"
        texts[i] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates(docs, shingle_size=2, percent=80).collect()}
    assert {i: r.component_id for i, r in got.items()} == brute_force(texts, 2, 80)
    assert all(r.kept == (r.component_id == i) and r.n_shingles == len(shingles(texts[i], 2)) for i, r in got.items())


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs, shingle_size=2).collect()
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert found[1][1:] == (1, True) and found[2][1:] == (1, False) and found[3][1:] == (1, False)
    assert [found[i] for i in (4, 5, 6)] == [(0, 4, True), (0, 5, True), (0, 6, True)]
    assert found[7] == (1, 7, True) and found[None][1:] == (None, True)
    assert near_duplicates(no_docs).collect() == []


def test_signature_estimates_similarity():
    rng = np.random.default_rng(3)
    pool = np.unique(rng.integers(0, 2**63, 1100, dtype=np.uint64))[:1000]
    off = [np.mean(signature(pool[:900 - n], 240) == signature(pool[n:], 240)) - (900 - 2 * n) / 1000 for n in range(0, 100, 5)]
    assert abs(np.mean(off)) < 0.03 and max(map(abs, off)) < 0.15
    assert (signature(pool[:0], 8) == np.iinfo(np.int64).max).all()


def test_similarity_is_exact_at_the_threshold():
    assert similar(np.arange(4), np.arange(5), 80) and not similar(np.arange(79), np.arange(100), 80)
    assert len(shingle_set("a b A B", 2)) == 2 and len(shingle_set("one", 5)) == 1 and not len(shingle_set(None, 5))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (102, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_frequent_keys_are_split(spark):
    keys = ["often"] * 5000 + [f"k{n}" for n in range(3000)] + ["unknown", None]
    rows = spark.createDataFrame(list(enumerate(keys)), "row int, key string")
    lookup = spark.createDataFrame([(k, len(k)) for k in {*filter(None, keys)} - {"unknown"}] + [("unused", 0)], "key string, size int")
    assert sorted(map(tuple, join_spread(rows, lookup, "key").select("row", "key", "size").collect())) == [(n, k, len(k)) for n, k in enumerate(keys[:-2])]
    assert max(r["count"] for r in spread(rows, lookup, "key")[0].groupBy("key", "_slice").count().collect()) < 40
    assert join_spread(rows.limit(0), lookup, "key").collect() == []


def test_exact_copies_of_a_third_of_all_documents(spark):
    copy = "the same made up text of nine words here"
    docs = spark.range(1500).selectExpr("id AS doc_id", f"CASE WHEN id % 3 = 1 THEN '{copy}' WHEN id % 3 = 2 THEN '' ELSE concat_ws(' ', id, id + 1, id + 2) END AS text")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: 1 if i % 3 == 1 else i for i in range(1500)}
