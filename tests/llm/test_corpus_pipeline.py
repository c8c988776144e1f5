"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import collections
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string"


def test_mixing_counts_rows_without_an_id_of_their_own(spark):
    # Made-up documents of ten words: a third has no id, a third shares one id, and the rest have their own.
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else 100 + i, f"text {i} of the ten words that it has here", "ab"[i % 2]) for i in range(240)]
    docs = spark.createDataFrame(rows, COLUMNS)
    mixed = [tuple(r) for r in corpus_pipeline.mix_to_targets(spark, docs, "").collect()]
    # Half of the words each at first; the weights are 3 to 1.
    assert collections.Counter(r[2] for r in mixed) == {"a": 180, "b": 60}
    assert set(mixed) <= set(rows) and max(collections.Counter(mixed).values()) == 2
    turned = spark.createDataFrame(rows[::-1], COLUMNS)
    assert sorted(map(str, mixed)) == sorted(str(tuple(r)) for r in corpus_pipeline.mix_to_targets(spark, turned, "").collect())


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    # Made-up documents: copies without an id, copies under one id, copies under different ids, and texts without words.
    texts = [" ".join(f"{name}{n}" for n in range(60)) for name in "pqrs"]
    rows = [(None, texts[0], "a")] * 3 + [(5, texts[1], "a")] * 3 + [(9, texts[2], "a"), (8, texts[2], "a"), (None, texts[2], "a")]
    rows += [(5, texts[3], "b"), (None, "", "b"), (None, None, "b")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    want = [(None, texts[0], "a"), (5, texts[1], "a"), (8, texts[2], "a"), (5, texts[3], "b"), (None, "", "b"), (None, None, "b")]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


def test_all_stages_keep_clean_documents(spark, tmp_path, tokenizer_dir, monkeypatch):
    # Made-up documents in whole sentences, some with an insult, two with near copies, two of junk.
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    rng = random.Random(15)
    nouns, verbs = "river garden teacher window market doctor letter winter bridge kitchen".split(), "finds sees keeps leaves paints opens follows hears".split()

    def text(n):
        return " ".join(f"The {rng.choice(nouns)} {rng.choice(verbs)} the {rng.choice(nouns)} near a {rng.choice(nouns)} in the {rng.choice(nouns)} today." for _ in range(n))

    texts = {i: text(12) for i in range(60)}
    texts |= {i: text(6) + " You are a pathetic idiot, you stupid loser. " + text(6) for i in range(60, 70)}
    texts |= {70: texts[1], 71: texts[2] + " Again today.", 72: "$$$ ||| " * 90, 73: None}
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or ""), i) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long, _row long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(60 <= i < 70)) for i in range(70)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    def ids(stage, rows):
        kept = stage(spark, rows, str(tmp_path))
        assert kept.columns == docs.columns
        return {r.doc_id for r in kept.collect()}, kept

    good, kept = ids(corpus_pipeline.keep_good_text, docs)
    assert good >= set(range(60)) and 72 not in good
    assert ids(corpus_pipeline.drop_toxic_text, docs)[0] == set(texts) - set(range(60, 70))
    assert ids(corpus_pipeline.drop_near_duplicates, docs)[0] == set(texts) - {70, 71}
    assert {tuple(r)[-1] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == set(texts) - {70, 71}
    packed = corpus_pipeline.pack_sequences(spark, kept, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == good and all(r.offset + r.length <= 2048 for r in packed)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= good - {70, 71} - set(range(60, 70))
