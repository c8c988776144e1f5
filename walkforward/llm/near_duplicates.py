"""Groups of near-duplicate documents by SuperMinHash, banding and verification.

1. Each document becomes its set of word shingles.  Equal sets are one class,
   so thousands of exact copies cost one signature comparison.
2. Classes whose signatures agree in a whole band meet in a bucket.  Each
   bucket is compared with its hub only: the member that shares most buckets
   with others, which is the text the copies were made from.
3. Compared pairs are confirmed on the full sets and joined to components.
4. Buckets that still hold several components may hide links between members
   that are no hub.  Each such member visits the component of the hub, and is
   compared with all that stand there, in blocks of bounded size.

No pair of an already connected group is ever emitted.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkforward.llm.components import connected_components
from walkforward.llm.minhash import band_keys, shingle_set, signature, similar
from walkforward.llm.skew import join_spread, spread
from walkforward.session import cut_lineage

#: 40 bands of 6 places: a pair at a similarity of 0.8 meets in no band with a chance of 6 in a million.
BANDS, BAND_ROWS = 40, 6
#: Members whose signatures agree this much less than the threshold (5 standard errors) are not compared on their sets.
SLACK = 0.13
#: Texts compared in one block, in characters.
BLOCK_CHARS = 1_000_000


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80, *,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Two documents are linked when their sets of ``shingle_size``-word shingles
    share at least ``percent`` per cent of their union.  ``component_id`` is
    the smallest id reachable over links; that document alone is ``kept``.

    Ids should be whole numbers, each used once; a row repeated in full stays
    in its own group and each repeat is returned.  A document with fewer words
    is one shingle.  One without words or text has none, is linked with
    nothing and is kept.  A document without an id gets no component and is
    kept.  Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profiles = cut_lineage(_profiles(texts, shingle_size))
    known = profiles.where("id is not null and n_shingles > 0")
    classes = known.groupBy("shingles").agg(F.min("id").alias("node"))
    shared = _shared_buckets(known.join(classes.select(F.col("node").alias("id")), "id", "left_semi"))
    hubs = cut_lineage(_hubs(shared))
    compared = shared.select("node").distinct().withColumnRenamed("node", "id")
    texts = cut_lineage(texts.join(compared, "id", "left_semi").dropDuplicates(["id"]))

    pairs = cut_lineage(shared.join(hubs, "bucket").where("node != hub").select("node", "hub").distinct())
    links = cut_lineage(_confirmed(pairs, texts, shingle_size, percent))
    groups = cut_lineage(connected_components(links))
    late = connected_components(cut_lineage(_late_links(shared, hubs, groups, texts, shingle_size, percent)))
    groups = (groups.join(late.select(F.col("node").alias("component"), F.col("component").alias("joined")), "component", "left")
              .select("node", F.coalesce("joined", "component").alias("component"))
              .union(late.join(groups, "node", "left_anti")))

    classes = classes.join(groups, "node", "left").select("shingles", F.coalesce("component", "node").alias("component"))
    placed = join_spread(known.select("id", "n_shingles", "shingles"), classes, "shingles").select("id", "n_shingles", "component")
    alone = profiles.where("id is null or n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component"))
    return (placed.unionByName(alone).select(F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _profiles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """id, n_shingles, shingles (a digest of the whole set) and the band keys of its signature."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, shingle_size)
                keys = band_keys(signature(found, BANDS * BAND_ROWS), BAND_ROWS) if len(found) else found.view(np.int64)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), keys))
            yield batch[["id"]].assign(**dict(zip(("n_shingles", "shingles", "buckets"), zip(*rows, strict=True), strict=True)))

    return texts.mapInPandas(profile, "id long, n_shingles long, shingles binary, buckets array<long>")


def _shared_buckets(profiles: DataFrame) -> DataFrame:
    """node, bucket and the bucket's size, for buckets that several classes share."""
    rows = profiles.select(F.col("id").alias("node"), F.explode("buckets").alias("bucket")).distinct()
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return cut_lineage(rows.join(sizes, "bucket"))


def _hubs(shared: DataFrame) -> DataFrame:
    """For each bucket the member with the most company over all its buckets; the id's hash settles ties."""
    tie = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    company = shared.groupBy("node").agg(F.sum("size").alias("company")).withColumn("company", F.col("company") + tie)
    return shared.join(company, "node").groupBy("bucket").agg(F.max_by("node", "company").alias("hub"))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """The pairs (node, hub) whose full sets are similar enough, as edges a and b."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub, of_hub = None, None
        for batch in batches:
            keep = []
            for name, text, hub_text in zip(batch["hub"], batch["text"], batch["hub_text"], strict=True):
                if name != hub:
                    hub, of_hub = name, shingle_set(hub_text, shingle_size)
                keep.append(similar(shingle_set(text, shingle_size), of_hub, percent))
            yield batch.loc[keep, ["node", "hub"]].set_axis(["a", "b"], axis=1)

    dealt, hubs = spread(pairs, texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub")
    return (dealt.join(texts.withColumnRenamed("id", "node"), "node").join(hubs, ["hub", "_slice"])
            .mapInPandas(confirm, "a long, b long"))


def _late_links(shared: DataFrame, hubs: DataFrame, groups: DataFrame, texts: DataFrame,
                shingle_size: int, percent: int) -> DataFrame:
    """Links between components that share a bucket, as edges between the components a and b.

    A member outside its hub's component visits that component.  Visitors are
    compared with its residents and with each other, in blocks of bounded
    text; a block yields at most one link for each visitor and component.
    """
    placed = cut_lineage(shared.select("node").distinct().join(groups, "node", "left")
                         .select("node", F.coalesce("component", "node").alias("component")))
    home = placed.select(F.col("node").alias("hub"), F.col("component").alias("home"))
    open_buckets = (shared.join(placed, "node").groupBy("bucket")
                    .agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high"))
    visits = (shared.join(open_buckets, "bucket", "left_semi").join(hubs, "bucket").join(home, "hub").join(placed, "node")
              .where("component != home").select("home", "node", "component").distinct())
    visits = cut_lineage(visits)
    residents = placed.join(visits.select(F.col("home").alias("component")).distinct(), "component", "left_semi").select(
        F.col("component").alias("home"), "node", "component")
    people = cut_lineage(visits.withColumn("visitor", F.lit(True)).unionByName(residents.withColumn("visitor", F.lit(False)))
                         .join(texts.select(F.col("id").alias("node"), F.length("text").alias("chars")), "node"))
    # One visitor and one resident are a pair that has been compared already.
    blocks = (people.groupBy("home")
              .agg(F.ceil(F.sum("chars") / BLOCK_CHARS).alias("rights"), F.count("*").alias("people"),
                   F.ceil(F.sum(F.when(F.col("visitor"), F.col("chars"))) / BLOCK_CHARS).alias("lefts"))
              .where("people > 2").drop("people"))
    people = people.drop("chars").join(blocks, "home")
    spot = F.xxhash64("node")
    left = people.where("visitor").select(
        "home", "node", "component", F.pmod(spot, "lefts").alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("rights") - 1)).alias("j"), F.lit(1).alias("side"))
    right = people.select(
        "home", "node", "component", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lefts") - 1)).alias("i"),
        F.pmod(spot, "rights").alias("j"), F.lit(0).alias("side"))
    met = left.unionByName(right).join(texts.withColumnRenamed("id", "node"), "node")
    block = ["home", "i", "j"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, members in itertools.groupby(rows, key=lambda r: (r.home, r.i, r.j)):
            found = _block_links(list(members), shingle_size, percent)
            if found:
                yield pd.DataFrame(sorted(found), columns=["a", "b"])

    # The hash of the block deals them out; rows of a block follow each other.
    return (met.repartition(*block).sortWithinPartitions(*block, "side", "node")
            .mapInPandas(compare, "a long, b long").distinct())


def _block_links(members: list, shingle_size: int, percent: int) -> set[tuple[int, int]]:
    """Pairs of components that some visitor of the block links."""
    sets = [shingle_set(m.text, shingle_size) for m in members]
    marks = np.array([signature(s, BANDS * BAND_ROWS) for s in sets])
    components = np.array([m.component for m in members])
    resident = np.array([m.side == 0 for m in members])
    found = set()
    for v in np.flatnonzero(~resident):
        others = np.flatnonzero(resident & (components != components[v]))
        close = (marks[others] == marks[v]).mean(axis=1) if len(others) else np.empty(0)
        for o, _ in sorted(zip(others[close >= percent / 100 - SLACK], -close[close >= percent / 100 - SLACK], strict=True), key=lambda x: x[1]):
            edge = (int(components[v]), int(components[o]))
            if edge not in found and similar(sets[v], sets[o], percent):
                found.add(edge)
    return found
