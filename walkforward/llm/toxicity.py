"""Toxic language by a weighted finite-state grammar over clauses.

Words are sorted into classes: insults, threats, targets, negations, words of
reported speech, and the rest.  One small transducer for each class reads a
clause's classes and adds up weights; their composition reads it once.  Insults
that no list has are learned from labelled documents as word beginnings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkforward.llm.near_duplicates import near_duplicates
from walkforward.llm.sampling import chosen_by_hash
from walkforward.session import cut_lineage

#: Words of each class, in English, German, French and Spanish.
INSULTS = """
idiot idiots stupid moron morons scum loser losers pathetic worthless disgusting trash clown
abschaum trottel dummkopf vollidiot imbécile crétin connard ordure basura imbécil estúpido estúpida escoria
""".split()
THREATS = "kill hurt destroy strangle murder töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your yours u du dich dir dein ihr euch tu toi te ton vous votre tú ti usted ustedes".split()
NEGATIONS = "not no never nobody kein keine nicht nie pas jamais nunca".split()
REPORTS = "said says called calls wrote quoted claimed sagte nannte schrieb écrit dijo llamó escribió".split()

#: Labelled documents that the insults are learned from, about.
FIT_ROWS = 20_000
#: Lengths of the beginnings; a whole word ends in $.
STEMS = (4, 5, 6)
#: Share of toxic documents among those with a learned beginning, and the chance of learning any by accident.
PURITY, ACCIDENT = 0.9, 0.01

#: Each transducer: (state, class) to (next state, weight).  Where no arc leads on, "*" does, else it returns to state 0.
INSULT = {(0, "insult"): (1, 3.0), (1, "insult"): (1, 1.0), (1, "*"): (1, 0.0)}
THREAT = {(0, "threat"): (1, 0.5), (1, "target"): (2, 3.0), (1, "other"): (3, 0.0), (3, "target"): (2, 3.0), (2, "*"): (2, 0.0)}
TARGET = {(0, "target"): (1, 0.0), (1, "insult"): (3, 1.0), (1, "*"): (1, 0.0),
          (0, "insult"): (2, 0.0), (2, "target"): (3, 1.0), (2, "*"): (2, 0.0), (3, "*"): (3, 0.0)}
#: A negation holds for the two words behind it; reported speech for the rest of the clause.
NEGATION = {(0, "negation"): (1, 0.0), (1, "insult"): (0, -2.0), (1, "threat"): (0, -2.0), (1, "other"): (2, 0.0),
            (2, "insult"): (0, -2.0), (2, "threat"): (0, -2.0)}
REPORT = {(0, "report"): (1, 0.0), (1, "insult"): (2, -1.5), (1, "*"): (1, 0.0), (2, "*"): (2, 0.0)}
#: Weight at which a clause is as likely toxic as not.
EVEN = 2.0

_TOKENS = re.compile(r"[^\W\d_]+|[.!?;:\n]")


def compose(*transducers: dict) -> Callable[[tuple, str], tuple[tuple, float]]:
    """One step of the transducers side by side: states and a class to next states and the sum of the weights."""
    steps: dict = {}

    def step(states: tuple, kind: str) -> tuple[tuple, float]:
        if (states, kind) not in steps:
            arcs = [t.get((s, kind)) or t.get((s, "*"), (0, 0.0)) for t, s in zip(transducers, states, strict=True)]
            steps[states, kind] = tuple(a[0] for a in arcs), sum(a[1] for a in arcs)
        return steps[states, kind]

    return step


class Grammar:
    """The composed grammar with its word classes; ``learned`` holds further insults as word beginnings."""

    def __init__(self, learned: frozenset[str] = frozenset()):
        self.learned = learned
        self.kinds = {w: kind for kind, words in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS),
                                                  ("threat", THREATS), ("insult", INSULTS)) for w in words}
        self.step = compose(INSULT, THREAT, TARGET, NEGATION, REPORT)

    def kind(self, word: str) -> str:
        found = self.kinds.get(word)
        if found is None and (word + "$" in self.learned or any(word[:n] in self.learned for n in STEMS)):
            return "insult"
        return found or "other"

    def score(self, text: str | None) -> float:
        """0 to 1: the weight of the heaviest clause on a logistic curve; texts without insult or threat score lowest."""
        tokens = _TOKENS.findall((text or "").lower())
        kinds = {w: self.kind(w) for w in set(tokens)}
        best = weight = 0.0
        if not {"insult", "threat"}.isdisjoint(kinds.values()):
            start = states = (0,) * 5
            for token in (*tokens, "."):
                if token in ".!?;:\n":
                    best, weight, states = max(best, weight), 0.0, start
                else:
                    states, added = self.step(states, kinds[token])
                    weight += added
        return 1 / (1 + math.exp(min(2 * (EVEN - best), 50)))


def learn_insults(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> frozenset[str]:
    """Word beginnings found almost only in documents labelled toxic, and too often to be chance.

    Reads about ``FIT_ROWS`` labelled documents, chosen by hash, or all if
    there are fewer.  Near copies, which share four fifths of their words, count
    as one document, so a text with many copies teaches nothing of its own.
    Missing labels are left out.  The result is bounded by the sample alone.
    """
    labels = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), (F.col(label_col) == 1).alias("toxic"))
    labelled = labels.agg(F.approx_count_distinct("_id")).first()[0]
    sample = labels.where(chosen_by_hash(F.xxhash64("_id"), FIT_ROWS, labelled)).distinct()
    words = F.filter(F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}]+")), lambda w: F.length(w) >= min(STEMS))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), words.alias("words")).where(F.size("words") > 0)
    rows = cut_lineage(texts.join(F.broadcast(sample), "_id").select("toxic", "text", "words", F.monotonically_increasing_id().alias("row")))
    groups = near_duplicates(rows, shingle_size=1, percent=80, id_col="row").select("row", F.col("component_id").alias("group"))
    rows = cut_lineage(rows.join(groups, "row").select("toxic", "words", "group"))
    totals = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count_distinct("group").alias("n")).collect()}
    if not totals.get(True) or not totals.get(False):
        return frozenset()
    stems = F.array_distinct(F.flatten(F.transform("words", lambda w: F.array(F.concat(w, F.lit("$")), *[F.substring(w, 1, n) for n in STEMS]))))

    def counted(part: DataFrame, name: str) -> DataFrame:
        return part.select(F.explode(stems).alias("stem"), "group").distinct().groupBy("stem").agg(F.count("*").alias(name))

    # By chance a beginning seen n times is always toxic with the share of toxic documents to the power n.
    toxic = counted(rows.where("toxic"), "toxic_docs")
    surprise = -math.log(totals[True] / (totals[True] + totals[False]))
    least = max(3, math.ceil((math.log(max(toxic.count(), 1)) - math.log(ACCIDENT)) / surprise))
    # At most (words of the toxic sample) / least rows are left: small, and bounded by FIT_ROWS.
    frequent = toxic.where(F.col("toxic_docs") >= least)
    clean = (rows.where("not toxic").select(F.explode(stems).alias("stem"), "group").join(F.broadcast(frequent.select("stem")), "stem")
             .distinct().groupBy("stem").agg(F.count("*").alias("clean_docs")))
    pure = (frequent.join(clean, "stem", "left").where(F.col("toxic_docs") >= PURITY * (F.col("toxic_docs") + F.coalesce("clean_docs", F.lit(0)))))
    return frozenset(r.stem for r in pure.collect())


def toxicity_scorer(learned: frozenset[str] = frozenset()) -> Callable[[Column], Column]:
    """A function from a text column to the grammar's score; 0.5 and above is toxic, a missing text scores as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Grammar(learned)
        for batch in batches:
            yield pd.Series([own.score(t) for t in batch], dtype="float64")

    return score
