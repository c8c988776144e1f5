"""Token counts of whole texts, with each distinct pre-token split into pieces once."""

from __future__ import annotations

import collections
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkforward.llm.tokenizer import load_tokenizer
from walkforward.session import cut_lineage

#: Pre-tokens whose counts every task holds: the most frequent ones up to this number and length.
COMMON, COMMON_CHARS = 200_000, 48

#: Documents whose pre-tokens a task holds at once.
SLICE = 500

#: White space as the tokenizers' patterns take it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def pre_tokens(tokenizer_json: str) -> Callable[[str], list[str]]:
    """A function that cuts a text into parts whose tokens don't depend on each other.

    The byte-level pattern never joins a letter, digit or sign to the white
    space after it, nor to more than one space before it, and it leaves the
    last white space of a run apart.  So the text can be cut there.  Added
    tokens in the text are cut out first, as the library does.
    """
    added = [re.escape(t["content"]) for t in json.loads(tokenizer_json)["added_tokens"]]
    parts = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
    if not added:
        return parts.findall
    special = re.compile(f"({'|'.join(added)})")

    def cut(text: str) -> list[str]:
        if "<" not in text and not special.search(text):
            return parts.findall(text)
        found = []
        for n, part in enumerate(special.split(text)):
            found += [part] if n % 2 else parts.findall(part)
        return found

    return cut


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (batch[at:at + SLICE] for batch in batches for at in range(0, len(batch), SLICE))


def count_tokens(docs: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's n_bytes (UTF-8) and n_tokens, as the tokenizer's own library counts them.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file; no
    begin, end or other added tokens are counted unless the text spells them.
    The corpus's distinct pre-tokens are collected and each is split once.
    The counts of the most frequent ones (``COMMON``, of at most
    ``COMMON_CHARS`` characters: a few MB) go to every task, which adds them up
    for its documents; the documents' other pre-tokens are joined to the
    vocabulary.  No token ids are kept.

    A missing or empty text has 0 bytes and 0 tokens.  Repeated rows are
    counted one by one.  Other columns are ignored; an empty table gives an
    empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def vocabulary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cut = pre_tokens(tokenizer_json)
        for batch in _slices(batches):
            uses: collections.Counter = collections.Counter()
            for text in batch["text"]:
                uses.update(set(cut(text)))
            yield pd.DataFrame({"part": uses.keys(), "uses": uses.values()}).astype({"part": "str"})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in _slices(batches):
            found = tokenizer.encode_batch_fast(batch["part"].tolist(), add_special_tokens=False)
            yield batch.assign(pieces=[len(x) for x in found])

    distinct = texts.select("text").mapInPandas(vocabulary, "part string, uses long").groupBy("part").agg(F.sum("uses").alias("uses"))
    pieces = cut_lineage(distinct.mapInPandas(split, "part string, uses long, pieces long"))
    # Of equally frequent pre-tokens at the limit none is taken, so no more than COMMON reach the driver.
    short = pieces.where(F.length("part") <= COMMON_CHARS)
    number, least = short.count(), 0
    if number > COMMON:
        least = short.agg(F.percentile_approx("uses", 1 - COMMON / number, 100_000)).first()[0]
    top = short.where(F.col("uses") > least).select("part", "pieces").toPandas()
    common = texts.sparkSession.sparkContext.broadcast(dict(zip(top["part"], top["pieces"], strict=True)))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cut, known = pre_tokens(tokenizer_json), common.value
        for batch in _slices(batches):
            sums, rare = [], []
            for text in batch["text"]:
                total, rest = 0, []
                for part in cut(text):
                    if (n := known.get(part)) is None:
                        rest.append(part)
                    else:
                        total += n
                sums.append(total)
                rare.append(collections.Counter(rest))
            yield batch[["row", "id", "n_bytes"]].assign(common=sums, part=[list(r) for r in rare], times=[list(r.values()) for r in rare])

    # The row number is written with the row, so it stays the same when a task is run again.
    counted = cut_lineage(
        texts.select(F.monotonically_increasing_id().alias("row"), "id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
        .mapInPandas(add_up, f"row long, id {id_type}, n_bytes long, common long, part array<string>, times array<long>"))
    rare = counted.select("row", F.explode(F.arrays_zip("part", "times")).alias("r")).select("row", "r.*").join(pieces.select("part", "pieces"), "part")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare_tokens"))
    return counted.drop("part", "times").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_bytes", (F.col("common") + F.coalesce("rare_tokens", F.lit(0))).alias("n_tokens"))
