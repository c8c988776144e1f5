"""Shards, mixes and packed sequences."""

import collections
import math
import random
import zlib
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from walkforward.llm.mixing import mix_sources
from walkforward.llm.packing import pack_documents, plan_best_fit, word_encoder
from walkforward.llm.sharding import byte_shards


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, "é" * int(rng.paretovariate(1.2) * 5)) for i in rng.sample(range(10_000), 600)], "doc_id long, text string")
    rows = sorted(byte_shards(docs, 8).collect(), key=lambda r: r.doc_id)
    largest, sizes, places = max(r["size"] for r in rows), collections.Counter(), collections.defaultdict(list)
    for r in rows:
        sizes[r.shard] += r["size"]
        places[r.shard].append(r.slot)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    assert all(abs(s - sum(sizes.values()) / 8) <= largest for s in sizes.values())
    assert all(p == list(range(len(p))) for p in places.values())


def test_shards_of_odd_rows(odd_docs, no_docs):
    rows = byte_shards(odd_docs, 3).collect()
    assert len(rows) == odd_docs.count() and {r["size"] for r in rows if r.doc_id in (4, 5)} == {1}
    assert byte_shards(no_docs, 3).collect() == []


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, rng.choice(["a", "b", "b", "b", "b", "c", None]), rng.randrange(1, 400)) for i in range(3000)],
                                 "doc_id long, source string, words long")
    mixed = mix_sources(docs, F.col("words"), weights=[3, 1, 2], share=1.5, most=2)
    rows = mixed.collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs, F.col("words"), [3, 1, 2], 1.5).collect()), key=str)
    size, target, taken = collections.Counter(), {}, collections.Counter()
    for r in rows:
        size[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.source_size
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    # Expected targets, step by step: give out by weight, cut at the limit, share the excess again.
    weight, want, left = dict(zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True)), {}, 1.5 * sum(size.values())
    while full := [s for s in weight if s not in want and left * weight[s] / sum(w for t, w in weight.items() if t not in want) > 2 * size[s]]:
        want |= {s: 2 * size[s] for s in full}
        left = 1.5 * sum(size.values()) - sum(want.values())
    rest = sum(w for t, w in weight.items() if t not in want)
    want |= {s: left * weight[s] / rest for s in weight if s not in want}
    assert all(math.isclose(target[s], want[s]) and abs(taken[s] - target[s]) <= 400 for s in weight)


def test_mix_of_odd_rows(odd_docs, no_docs):
    size = F.length("text")
    assert mix_sources(odd_docs, size, [1, 2], 1.0).count() == odd_docs.count()
    assert mix_sources(no_docs, size, [1, 2], 1.0).collect() == []
    assert {r.copies for r in mix_sources(odd_docs, F.lit(0), [1], 1.0).collect()} == {0}


def test_mix_takes_every_document_as_often_as_expected(spark):
    docs = spark.range(900).selectExpr("id AS doc_id", "concat('s', id div 3) AS source", "id % 3 + 1 AS words")
    taken = collections.Counter()
    for r in mix_sources(docs, F.col("words"), weights=[1], share=1 / 3).collect():
        taken[r["size"]] += r.copies
    assert sum(taken.values()) in range(298, 303) and all(abs(taken[size] - 100) < 40 for size in (1, 2, 3))


def test_plan_fills_sequences():
    rng = random.Random(4)
    counts = collections.Counter(rng.randrange(1, 101) for _ in range(5000))
    used, pieces = collections.defaultdict(list), 0
    for length, runs in plan_best_fit(counts, 100).items():
        for (rank, first, offset), (end, *_) in zip(runs, [*runs[1:], (counts[length],)], strict=True):
            for n in range(end - rank):
                used[first + n].append((offset, length))
                pieces += 1
    assert pieces == 5000
    for parts in used.values():
        parts.sort()
        assert all(a + b == c for (a, b), (c, _) in zip(parts, parts[1:])) and parts[0][0] == 0 and sum(parts[-1]) <= 100
    assert len(used) <= 1.02 * math.ceil(sum(k * n for k, n in counts.items()) / 100)


def test_packing_keeps_every_token(odd_docs, no_docs, tokenizer_dir):
    content = Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(content)
    extra = ["dogs', \"x.\" ÀÉ STRASSE Straße İi Σας é, <|endoftext|>, <|EndOfText|> it's 12,5 a_b   z"]
    docs = odd_docs.select("doc_id", "text").union(odd_docs.sparkSession.createDataFrame([(99, extra[0])], "doc_id long, text string"))
    rows = pack_documents(docs, content, most=64).collect()
    ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4") for r in docs.collect()}
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in rows)
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) + len(ids[7])
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert pack_documents(no_docs, content).collect() == []


def test_word_ids_equal_the_library(tokenizer_dir):
    content = Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    tokenizer, encode, rng = Tokenizer.from_str(content), word_encoder(content), random.Random(14)
    signs = ["İ", "ß", "é", "e\u0301", "ŉ", "ǰ", "٣", "½", "中", "🙂", "\u200d", "a", "Z", "9", "_", *".,!?'\"-/<|>", " ", "\n", "\t", "\xa0"]
    texts = ["İ.", "İ\u0307!?", *("".join(rng.choices(signs, k=rng.randrange(1, 12))) for _ in range(20_000))]
    wrong = [t for t in texts if np.frombuffer(encode(t), dtype="<u4").tolist() != tokenizer.encode(t, add_special_tokens=False).ids]
    assert wrong == []
