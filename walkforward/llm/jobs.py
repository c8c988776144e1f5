"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkforward.llm import (
    filter_audit,
    mixing,
    near_duplicates,
    nearest_codes,
    packing,
    quality,
    sharding,
    token_counts,
    toxicity,
    url_rules,
    web_archives,
    whitening,
)
from walkforward.session import cut_lineage, shared_folder

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by at least 80 % common word pairs, with the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), shingle_size=2, percent=80)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    docs = _table(spark, tables_dir, "documents")
    checksum = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    sharded = sharding.byte_shards(docs, 16, keep={"text_crc32": checksum})
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url judged by four rules on hosts and paths; pages that none fits are allowed."""
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")],
        "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes: weights 3, 1, 2 in turn, 150 % of all words."""
    words = F.regexp_count("text", F.lit(WORD))
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"), words, weights=[3, 1, 2], share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it has more than 1024 tokens."""
    counted = token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as best fit finds."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), most=2048)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; insults are learned from four fifths of the labels, the rest is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 5 == 0

    score = toxicity.toxicity_scorer(toxicity.learn_insults(docs, labels.where(~held_out("doc_id"))))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a scorer that learns from heuristics alone, and whether to keep it."""
    docs = _table(spark, tables_dir, "documents")
    score = quality.fit_quality(docs)
    return docs.select("doc_id", score("text").alias("quality")).withColumn("good", F.col("quality") >= 0.5)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all embeddings by sign code, for every embedding whose id is divisible by 50."""
    vectors = _table(spark, tables_dir, "embeddings")
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    codes = vectors.select("vec_id", nearest_codes.sign_code(F.col("embedding"), max(size, 1)).alias("code"))
    return nearest_codes.nearest_codes(codes, codes.where(F.col("vec_id") % 50 == 0), k=10)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, for every language.

    The filters: A too few words, B too repetitive, C too many capitals, D
    markup signs, E a copy of a document with a smaller id.
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    text, words = F.coalesce("text", F.lit("")), F.col("words")
    counted = docs.select("doc_id", "lang", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    # The texts are read once; what follows works on a few values for each document.
    marks = cut_lineage(counted.select(
        "doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"), (F.size(words) < 200).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D")))
    # A text's first document is found by id and text together, so no task gets all copies of a text.
    first = marks.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    label = labels.groupBy(F.col("doc_id").alias("label_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = (marks.join(first.withColumnRenamed("digest", "first_digest"), (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
              .join(label, F.col("doc_id") == F.col("label_id"), "left"))
    failures = {name: F.col(name) for name in "ABCD"} | {"E": F.col("first_digest").isNull()}
    return filter_audit.audit_filters(joined, failures, F.col("lang"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their first eight principal components, each of variance 1."""
    made = whitening.whiten(_table(spark, tables_dir, "embeddings"), components=8)
    # An exact deviation beyond 64 bits (some millions of vectors) is null here; the operator itself gives it as a decimal.
    return made.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read every record back, and say how each page is kept there."""
    packages = web_archives.archive_pages(_table(spark, tables_dir, "pages"), f"{shared_folder(spark)}/packages", least=100)
    records = web_archives.read_archives(packages)

    def page(record_id: str) -> Column:
        return F.expr(f"try_cast(replace({record_id}, '{web_archives.RECORD_ID}') AS long)")

    # What was read back is digested anew; a revisit states the digest of the payload it refers to.
    digest = F.coalesce(F.sha2("payload", 256), F.replace("payload_digest", F.lit("sha256:")))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
