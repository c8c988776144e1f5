"""Url rules and nearest codes against brute force."""

import random

from pyspark.sql import functions as F

from walkforward.llm.nearest_codes import _segments, nearest_codes, sign_code
from walkforward.llm.url_rules import judge_urls


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(8)
    host = lambda: ".".join(rng.choice(["a", "b", "www", "x-y", "com", "net"]) for _ in range(rng.randrange(1, 5)))
    path = lambda: "/" + "".join(rng.choice(["en/", "de/", "e", "1"]) for _ in range(rng.randrange(0, 4)))
    rules = list({(host(), path()): rng.choice(["block", "allow"]) for _ in range(60)}.items())
    urls = [f"http{rng.choice(['', 's'])}://{host().upper()}{path()}{rng.choice(['', '?q=/en/', '#x'])}" for _ in range(800)]
    urls += ["http://a.com", None, "", "no scheme/a.com", "http://", "://a.net/en/", "http://.com/", "http://a.com./"] + ["http://a.com/en/"] * 400

    def judged(url):
        rest = (url or "").partition("://")[2]
        name = rest.split("/")[0].split("?")[0].split("#")[0]
        part, name = rest[len(name):].split("?")[0].split("#")[0], name.lower()
        fit = [(len(h + p), len(h), h + p, v) for (h, p), v in rules if (name == h or name.endswith("." + h)) and part.startswith(p)]
        return name, part, *(max(fit)[2:] if fit else (None, "allow"))

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, key string")
    frame = spark.createDataFrame([(h, p, v) for (h, p), v in rules], "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, frame).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in judge_urls(pages, frame.limit(0), "block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), frame).collect() == []


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(9)
    codes = {i: rng.getrandbits(64) for i in range(700)}
    codes |= {i: codes[i % 5] ^ (1 << rng.randrange(64)) for i in range(700, 800)} | {i: codes[0] for i in range(800, 830)}
    rows = [(i, f"{c:064b}") for i, c in codes.items()] + [(None, "0" * 64), (999, None), (0, f"{codes[0]:064b}")]
    frame = spark.createDataFrame(rows, "vec_id long, code string")
    got = {}
    for r in nearest_codes(frame, frame.where("vec_id % 50 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    assert got == {q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:7] for q in codes if q % 50 == 0}
    assert len(nearest_codes(frame.limit(3), frame.limit(1), k=7).collect()) == 2
    assert nearest_codes(frame.limit(0), frame, k=7).collect() == []


def test_vectors_of_any_length_equal_brute_force(spark):
    rng = random.Random(10)
    vectors = {i: [rng.choice([-1.0, 0.0, 2.0, None]) for _ in range(rng.choice([3, 90, 150, 150]))] for i in range(120)} | {120: None, 121: []}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    codes = frame.select("vec_id", sign_code(F.col("embedding"), 150).alias("code"))
    got = {}
    for r in nearest_codes(codes, codes, k=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    signs = {i: [n < len(v) and (v[n] or 0) > 0 for n in range(150)] for i, v in vectors.items() if v}
    apart = lambda a, b: sum(x != y for x, y in zip(signs[a], signs[b], strict=True))
    assert got == {q: sorted((apart(q, i), i) for i in signs if i != q)[:4] for q in signs}


def test_segments_are_of_nearly_equal_length(spark):
    """A short last segment would match a large part of all codes."""
    found = spark.createDataFrame([("1" * 65,)], "code string").select(_segments("code", 65, 4)).first()[0]
    assert sorted(found) == [2**16 - 1] * 3 + [2**17 - 1]


def test_many_codes_for_each_segment_value_equal_brute_force(spark):
    rng = random.Random(11)
    codes = {i: rng.getrandbits(11) for i in range(1500)}
    frame = spark.createDataFrame([(i, f"{c:011b}") for i, c in codes.items()], "vec_id long, code string")
    got = {}
    for r in nearest_codes(frame, frame.where("vec_id % 50 = 0"), k=12).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    assert got == {q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:12] for q in codes if q % 50 == 0}
