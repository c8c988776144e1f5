"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again as the next stage's documents.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkforward.llm import jobs
from walkforward.llm.columns import unused_name
from walkforward.llm.mixing import mix_sources
from walkforward.llm.near_duplicates import near_duplicates
from walkforward.llm.packing import pack_documents
from walkforward.llm.quality import fit_quality
from walkforward.llm.toxicity import learn_insults, toxicity_scorer
from walkforward.session import cut_lineage


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own, as ids may be missing or repeated, and its column's name; written, so that it stays."""
    row = unused_name(docs, "_row")
    return cut_lineage(docs.withColumn(row, F.monotonically_increasing_id())), row


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the quality scorer, fitted on these documents, takes for bad text."""
    return docs.where(fit_quality(docs)("text") >= 0.5)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents; further insults are learned from the table of labels."""
    learned = learn_insults(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity_scorer(learned)("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles: the one with the smallest id."""
    rows, row = numbered(docs)
    groups = near_duplicates(rows, id_col=row).select(row, "component_id")
    # Ties are settled by content, so what is kept does not depend on the order of the rows.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*docs.columns), F.col(row).alias("row"))
    kept = rows.select(row, order.alias("order")).join(groups, row).groupBy("component_id").agg(F.min("order")["row"].alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their weights; the whole keeps its size."""
    rows, row = numbered(docs)
    # Ties are settled by content, so the mix does not depend on the order of the rows.
    mixed = mix_sources(rows, F.regexp_count("text", F.lit(jobs.WORD)), weights=[3, 1, 2], share=1.0,
                        id_col=row, tie=F.xxhash64(*docs.columns))
    copies = mixed.where("copies > 0").select(row, F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return rows.join(copies, row).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in a training sequence of 2048 tokens."""
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), most=2048)


STAGES = [
    ("quality classifier", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
