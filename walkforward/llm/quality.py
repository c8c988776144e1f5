"""Text quality without labels: overlapping heuristics, their accuracies by EM, and a hashed linear scorer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkforward.llm.minhash import word_hashes
from walkforward.llm.sampling import chosen_by_hash
from walkforward.llm.spot_signatures import COMMON_WORDS

#: For each heuristic the measure it reads, the value up to which it says good, and the one from which it says bad.
#: Between the two it abstains.
HEURISTICS = {
    "signs": (0.02, 0.06),          # characters that are no letter, digit, space or sentence mark
    "capitals": (0.15, 0.40),       # capitals among letters
    "repeats": (0.03, 0.15),        # words equal to the one before
    "few_common": (0.90, 0.97),     # words that are no common word, short texts given the benefit of the doubt
    "line_repeats": (0.20, 0.40),   # lines that stood before
    "long_sentences": (45.0, 90.0),  # words for each sentence mark
}
#: Different texts the scorer is fitted on, about, and the number of weights it has.
FIT_ROWS, WEIGHTS = 8_000, 1024
#: Rows that the fit widens to double precision at once.
FIT_BLOCK = 500

_COMMON = np.unique(np.concatenate([word_hashes(w.encode()) for w in COMMON_WORDS]))
#: Kinds of bytes: 0 small letters and all beyond ASCII, 1 capitals, 2 digits, 3 spaces, 4 line ends, 5 sentence marks, 6 other signs.
_KIND = np.full(256, 6, dtype=np.int64)
_KIND[ord("a"):ord("z") + 1] = _KIND[128:] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[[9, 32]], _KIND[[10, 13]], _KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 3, 4, 5


def measures(text: str) -> list[float]:
    """The value each heuristic reads, in the order of ``HEURISTICS``."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    kinds = np.bincount(_KIND[raw], minlength=7)
    words = word_hashes(raw.tobytes())
    lines = text.split("\n")
    return [
        kinds[6] / (len(raw) + 20), kinds[1] / (kinds[0] + kinds[1] + 20),
        float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0,
        1 - (float(np.isin(words, _COMMON).sum()) + 2) / (len(words) + 4),
        1 - len(set(lines)) / len(lines), len(words) / (sum(map(text.count, ".!?")) + 1)]


def features(text: str) -> np.ndarray:
    """Hashed shares of the text's runs of byte kinds, five at a time, and of equal neighbouring words."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    kinds = _KIND[raw]
    runs = kinds[np.flatnonzero(np.diff(kinds, prepend=-1))]
    out = np.zeros(WEIGHTS, dtype=np.float32)
    if len(runs) >= 5:
        grams = runs[:-4] + 7 * (runs[1:-3] + 7 * (runs[2:-2] + 7 * (runs[3:-1] + 7 * runs[4:])))
        out += np.bincount(grams * 2_654_435_761 % (2**32) * WEIGHTS >> 32, minlength=WEIGHTS) / len(grams)
    words = word_hashes(raw.tobytes())
    if len(words) > 1:
        out[0] += (words[1:] == words[:-1]).mean()
    return out / max(float(np.sqrt((out**2).sum())), 1e-9)


def votes(text: str) -> str:
    """One letter for each heuristic: g good, b bad, - abstains."""
    read = zip(measures(text), HEURISTICS.values(), strict=True)
    return "".join("g" if value <= good else "b" if value >= bad else "-" for value, (good, bad) in read)


def label_posteriors(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """For each pattern of votes the probability that a text with it is good, by expectation-maximisation.

    Texts are good or have one of as many faults as there are heuristics,
    since most heuristics know one fault only.  Each round estimates how often
    every heuristic gives each vote on good texts and on texts of each fault,
    weighing texts by the current probabilities, and then the probabilities
    from these rates.  At the start a text has the faults it is accused of, and
    each fault counts ten texts more that its own heuristic accuses, so a fault
    that no text has does not come to mean good text.
    """
    names = sorted(patterns)
    cast = np.array([["gb-".index(v) for v in name] for name in names])
    seen = np.eye(3)[cast]
    count = np.array([patterns[name] for name in names], dtype=float)
    accused = (cast == 1).astype(float)
    share = np.column_stack([accused.sum(axis=1) == 0, accused]) + 0.001
    prior = np.full((len(HEURISTICS) + 1, len(HEURISTICS), 3), 0.01)
    prior[np.arange(1, len(HEURISTICS) + 1), np.arange(len(HEURISTICS)), 1] = 10
    for _ in range(rounds):
        share /= share.sum(axis=1, keepdims=True)
        weight = share * count[:, None]
        rates = np.einsum("nk,nhv->khv", weight, seen) + prior
        logs = np.log(weight.sum(axis=0) + 0.01) + np.einsum("nhv,khv->nk", seen, np.log(rates / rates.sum(axis=2, keepdims=True)))
        share = np.exp(logs - logs.max(axis=1, keepdims=True))
    return dict(zip(names, (share[:, 0] / share.sum(axis=1)).tolist(), strict=True))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, rounds: int = 8) -> np.ndarray:
    """Weights of a logistic scorer for soft labels y, the last one constant (Newton's method).

    Rows are widened to double precision a block at a time, so memory stays near that of x.
    """
    w = np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        slope, curve = ridge * w, ridge * np.eye(len(w))
        for at in range(0, len(x), FIT_BLOCK):
            rows = np.ones((len(x[at:at + FIT_BLOCK]), len(w)))
            rows[:, :-1] = x[at:at + FIT_BLOCK]
            p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
            slope += rows.T @ (p - y[at:at + FIT_BLOCK])
            curve += (rows.T * (p * (1 - p) + 1e-4)) @ rows
        w -= np.linalg.solve(curve, slope)
    return w


def fit_quality(docs: DataFrame, text_col: str = "text") -> Callable[[Column], Column]:
    """Learn from unlabelled documents what good text looks like; returns a function from text to a score.

    Every document is voted on, and the counts of the vote patterns (at most 3
    to the number of heuristics) give the probabilities that serve as labels.
    The scorer is fitted on about ``FIT_ROWS`` different texts chosen by hash,
    or on all if there are fewer; copies of a text count once.  The score is between 0 and 1, higher for better
    text; 0.5 and above is good.  Missing, empty and blank texts score 0.
    Without any documents every text scores 0.5.
    """
    texts = (docs.select(F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike(r"\S"))
             .withColumn("hash", F.xxhash64("text")))

    def cast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["hash"]].assign(votes=[votes(t) for t in batch["text"]])

    # Equal texts have equal votes, so the patterns' different texts add up.
    patterns = (texts.mapInPandas(cast, "hash long, votes string").groupBy("votes")
                .agg(F.count("*").alias("n"), F.approx_count_distinct("hash").alias("different")).collect())
    posteriors = label_posteriors({r.votes: r.n for r in patterns}) if patterns else {}
    chosen = texts.where(chosen_by_hash(F.col("hash"), FIT_ROWS, sum(r.different for r in patterns))).dropDuplicates(["hash"])

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"y": [posteriors[votes(t)] for t in batch["text"]], "x": [features(t).tobytes() for t in batch["text"]]})

    # Arrow keeps the rows in a few buffers, where pandas would make an object of each.
    sample = chosen.mapInPandas(describe, "y double, x binary").toArrow()
    weights = np.zeros(WEIGHTS + 1)
    if len(sample):
        y, x = sample["y"].to_numpy(), b"".join(row.as_buffer() for row in sample["x"])
        del sample
        weights = fit_linear(np.frombuffer(x, dtype=np.float32).reshape(-1, WEIGHTS), y)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([0.0 if t is None or not t.strip() else float(1 / (1 + np.exp(-features(t) @ weights[:-1] - weights[-1]))) for t in batch],
                            dtype="float64")

    return score
