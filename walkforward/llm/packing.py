"""Pack documents into training sequences by best fit over a histogram of lengths."""

from __future__ import annotations

import array
import bisect
import functools
import json
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walkforward.llm.tokenizer import load_tokenizer
from walkforward.session import cut_lineage

#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 400_000

#: Signs that never join the letter or digit before them in one token.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

#: Byte-level vocabularies spell the bytes that are no visible Latin-1 character as the characters from 256 on, in order.
_BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from text to its token ids as little-endian 32-bit numbers.

    For tokenizers that drop case and white space and split letters from
    signs: a text's ids are then those of its words one after the other, and
    each word is split once.  A worker keeps its encoder from task to task.
    """
    tokenizer = load_tokenizer(tokenizer_json)
    special = {t["content"] for t in json.loads(tokenizer_json)["added_tokens"]}
    known: dict[str, bytes] = {}
    words_of = re.compile(r"[^ \n\t]+").findall
    is_latin = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch

    def whole(word: str) -> bytes:
        if is_latin(word):
            ids = [t.id for t in tokenizer.model.tokenize(word.lower().encode().decode("latin-1").translate(_BYTE_SIGNS))]
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        return array.array("I", ids).tobytes()

    def learn(word: str) -> bytes:
        plain = word.lower() if word.isascii() and not any(s in word for s in special) else word
        stem = plain.rstrip(_SIGNS)
        # Some letters end in a mark when they are lower-cased, and a mark joins the signs behind it.
        if stem != plain and stem.lower()[-1:].isalnum() and not any(s in word for s in special):
            parts = stem, plain[len(stem):]
        else:
            parts = (plain,)
        for part in parts:
            if part not in known:
                known[part] = whole(part)
        return b"".join([known[part] for part in parts])

    def encode(text: str) -> bytes:
        words = words_of(text)
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = learn(word)
        return b"".join([known[w] for w in words])

    return encode


def token_pieces(docs: DataFrame, tokenizer_json: str, most: int, end_id: int, *,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ids with ``end_id`` behind them, cut into pieces of at most ``most`` tokens.

    Returns id, piece (from 0), start, length and ids_crc32, with the task and
    the number of the piece among the task's pieces of that length.  A missing
    or empty text is the end id alone.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, seen = word_encoder(tokenizer_json), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * most)):
                    part = ids[at:at + 4 * most]
                    length = len(part) // 4
                    rows.append((doc, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long, task int, nth long")


def plan_best_fit(counts: dict[int, int], most: int) -> dict[int, list[tuple[int, int, int]]]:
    """Best fit over counts, longest first: for each length, runs of (first rank, first sequence, offset).

    Sequences with the same room form runs of consecutive numbers.  The pieces
    of one length go, run by run, to the sequences with the least room that
    holds them, one piece to a sequence; what is left opens new sequences.  The
    work follows the number of different lengths, not of documents.
    """
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                room, first, count = most, opened, left
                opened += left
            else:
                room = rooms[at]
                first, count = runs[room].pop()
                if count > left:
                    runs[room].append((first + left, count - left))
                elif not runs[room]:
                    rooms.pop(at)
            taken = min(count, left)
            slots[length].append((rank, first, most - room))
            rank, left, room = rank + taken, left - taken, room - length
            if room:
                if not runs[room]:
                    bisect.insort(rooms, room)
                runs[room].append((first, taken))
    return dict(slots)


def pack_documents(docs: DataFrame, tokenizer_json: str, most: int = 2048, end_id: int = 0, *,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every piece of every document in a sequence of at most ``most`` tokens.

    The pieces are counted by length; the histogram (at most ``most`` rows) is
    packed on the Spark driver, and each piece takes the planned slot of its
    rank among the pieces of its length.  Ranks come from the tasks' own
    counts, so a length that very many documents share is never gathered.

    Returns id, piece, start, length, ids_crc32, sequence_id and offset.
    Documents longer than a sequence are cut, others never.  A missing or
    empty text is packed as its end id.  Repeated rows are packed one by one;
    an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = cut_lineage(token_pieces(docs, tokenizer_json, most, end_id, id_col=id_col, text_col=text_col))
    totals = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r.length: r.n for r in totals.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.sparkContext.broadcast(
        {length: np.array(runs, dtype=np.int64) for length, runs in plan_best_fit(histogram, most).items()})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.empty((2, len(batch)), dtype=np.int64)
            for length, rows in batch.groupby("length").indices.items():
                runs, rank = slots.value[length], batch["rank"].to_numpy()[rows]
                run = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1]
                sequence[rows], offset[rows] = run[:, 1] + rank - run[:, 0], run[:, 2]
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    return (pieces.join(before, ["length", "task"])
            .select("id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
            .mapInPandas(place, f"id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
