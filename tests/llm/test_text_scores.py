"""Fingerprints, toxicity, quality and token counts of single texts."""

import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from walkforward.llm import quality
from walkforward.llm.quality import fit_quality, label_posteriors, votes
from walkforward.llm.sampling import chosen_by_hash
from walkforward.llm.spot_signatures import CHAIN, COMMON_WORDS, REACH, as_text, likeness, with_fingerprint
from walkforward.llm.token_counts import count_tokens
from walkforward.llm.toxicity import Grammar, learn_insults, toxicity_scorer


def test_fingerprints(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in with_fingerprint(odd_docs, "text", "marks").withColumn("shown", as_text(F.col("marks"))).collect()}
    assert rows[1].shown == rows[2].shown != rows[3].shown and rows[4].marks == rows[5].marks == rows[6].marks == []
    assert len(rows[1].shown) == 8 * len(rows[1].marks) and rows[7].marks and rows[8].marks
    pairs = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([1], []), ([1], [1, 2, 3, 4, 5])], "a array<int>, b array<int>")
    assert [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0, 0.0, 0.2]
    assert [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"), 0.5)).collect()] == [0.5, 1.0, 0.0, 0.0]
    assert with_fingerprint(no_docs, "text", "marks").collect() == []


def test_likeness_equals_brute_force(spark):
    rng = random.Random(12)
    words = ["the", "of", "and", "is"] * 3 + [f"{a}{b}" for a in "bdfgklmn" for b in ("ab", "ek", "il")]
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(60)]
    texts += [f"{t} {rng.choice(words)}, {rng.choice(words)}" for t in texts]

    def chains(text):
        tokens = ["" if w in COMMON_WORDS else w for w in re.split(r"[^a-z]+", text)]
        found = set()
        for at, word in enumerate(tokens):
            if word and (at == 0 or not tokens[at - 1] or all(tokens[max(0, at - REACH):at])):
                found.add(tuple([w for w in tokens[at:] if w][:CHAIN]))
        return found or ({text} if text.strip() else set())

    rows = spark.createDataFrame(list(enumerate(texts)), "_words long, text string")
    marked = with_fingerprint(rows, "text", "marks")
    other = marked.select((F.col("_words") - 60).alias("_words"), F.col("marks").alias("longer"))
    got = {r[0]: r[1] for r in marked.join(other, "_words").select("_words", likeness(F.col("marks"), F.col("longer"))).collect()}
    sets = [chains(t) for t in texts]
    assert got == {i: len(sets[i] & sets[i + 60]) / len(sets[i] | sets[i + 60]) for i in range(60)}


def test_grammar_scores_clauses():
    # Made-up sentences, one for each transducer.
    score = Grammar().score
    assert score("He is an idiot.") >= 0.5 and score("You idiot!") > score("What an idiot!")
    assert score("He is not an idiot.") < 0.5 and score("She said he was an idiot.") < 0.5
    assert score("I will kill you.") >= 0.5 and score("They kill time.") < 0.5
    assert score("He did not come. What an idiot!") >= 0.5
    assert score(None) == score("") == score("A quiet day.") < 0.1


def test_insults_are_learned_from_labels(spark, no_docs):
    # Made-up documents whose toxic half has invented insults on one stem.
    rng = random.Random(6)
    plain = [f"{a}{b}ung" for a in "bdfgklmnprst" for b in ("ab", "ek", "il", "or", "um")]
    rows = [(i, " ".join([*rng.sample(plain, 12), *([f"zrakk{rng.choice(plain)}"] if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = learn_insults(docs, docs.select("doc_id", "toxic"))
    assert "zrakk" in learned and not any(w[:n] in learned for w in plain for n in (4, 5, 6))
    scored = docs.select("toxic", toxicity_scorer(learned)("text").alias("score")).collect()
    assert all((r.score >= 0.5) == r.toxic for r in scored)
    assert learn_insults(no_docs, docs.select("doc_id", "toxic")) == frozenset()


def test_only_near_copies_count_as_one_labelled_document(spark):
    # Made-up documents that share one word, the one with the lowest hash; a toxic one has 40 lightly edited copies.
    rng = random.Random(8)
    plain = [f"{a}{b}{c}ung" for a in "bdfgklmnprst" for b in ("ab", "ek", "il", "or", "um") for c in "bdfgk"]
    shared = spark.range(5000).select(F.translate(F.concat(F.lit("xx"), "id"), "0123456789", "abcdefghij").alias("w")).orderBy(F.xxhash64("w")).first().w
    texts = [(" ".join([shared, *rng.sample(plain, 20), *["zrakk"] * (i % 3 == 0)]), int(i % 3 == 0)) for i in range(200)]
    copied = rng.sample(plain, 40)
    texts += [(" ".join([shared, "qwoblix", *copied[:i], f"edit{plain[i]}", *copied[i + 1:]]), 1) for i in range(40)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, toxic int")
    learned = learn_insults(docs, docs.select("doc_id", "toxic"))
    assert "zrakk" in learned and not any(stem.startswith("qwob") for stem in learned)


def test_quality_without_labels(spark, odd_docs, no_docs):
    # Made-up text in which some documents have one fault each.
    rng = random.Random(7)
    common, rare = "the of and to in is was for with that".split(), [f"w{chr(97 + a)}{chr(97 + b)}er" for a in range(20) for b in range(20)]

    def text(i):
        words = [rng.choice(common) if n % 2 else rng.choice(rare) for n in range(80)]
        faults = {1: [w + "###" for w in words], 2: [w.upper() for w in words], 3: [w for w in words[:8] for _ in range(10)]}
        return " ".join(w + "." * (n % 9 == 8) for n, w in enumerate(faults.get(i % 12, words)))

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    score = fit_quality(docs)
    rows = docs.select("doc_id", score("text").alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 12 not in (1, 2, 3)) for r in rows) >= 594
    odd = {r.doc_id: r.score for r in odd_docs.select("doc_id", score("text").alias("score")).collect()}
    assert odd[4] == odd[5] == odd[6] == 0 and all(0 <= s <= 1 for s in odd.values())
    assert fit_quality(no_docs)("text") is not None
    assert votes("") and label_posteriors({"gggggg": 5})["gggggg"] > 0.9


def test_quality_is_fitted_on_different_texts(spark, monkeypatch):
    # Made-up texts: half of the rows are copies of one, the others have 20 copies each.
    fitted = []
    monkeypatch.setattr(quality, "FIT_ROWS", 100)
    monkeypatch.setattr(quality, "fit_linear", lambda x, y: fitted.append(len(x)) or quality.np.zeros(quality.WEIGHTS + 1))
    docs = spark.range(3200).selectExpr("if(id % 2 = 0, 'the same text', concat('text number ', id % 160)) AS text")
    fit_quality(docs)
    assert fitted == [81]


def test_scorer_is_fitted_in_little_memory():
    rng = np.random.default_rng(5)
    x, y = rng.random((6_000, 200), dtype=np.float32), rng.random(6_000)
    tracemalloc.start()
    w = quality.fit_linear(x, y)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.nbytes
    # At the optimum the slope over all rows at once is nothing.
    wide = np.hstack([x, np.ones((len(x), 1))])
    assert np.abs(wide.T @ (1 / (1 + np.exp(-wide @ w)) - y) + 0.01 * w).max() < 1e-6


def test_a_sample_of_very_many_rows_is_not_empty(spark):
    # Hashes spread evenly over all 64-bit numbers.
    for among in (10**13, 10**10, 30_000):
        hashes = spark.createDataFrame([(n * (2**64 // among) - 2**63,) for n in range(30_000)], "hash long")
        assert abs(hashes.where(chosen_by_hash(F.col("hash"), 8_000, among)).count() - 8_000) <= 1
    ends = spark.createDataFrame([(-2**63,), (2**63 - 1,)], "hash long")
    assert ends.where(chosen_by_hash(F.col("hash"), 8_000, 5)).count() == ends.where(chosen_by_hash(F.col("hash"), 8_000, 0)).count() == 2


def test_token_counts_equal_the_library(spark, odd_docs, no_docs, tokenizer_dir):
    content = Path(tokenizer_dir, "byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(content)
    extra = ["a  b   c \n\n d\t\te ", "x<|endoftext|> y  <|endoftext|>", "it's we'll   12 345", "\x1c\x1d a\x85b", "   ", "日本語 テスト 🙂🙂"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(extra, 100)), "doc_id long, text string"))
    want = sorted((r.doc_id or 0, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(docs, content).collect()) == want
    assert count_tokens(no_docs, content).collect() == []
