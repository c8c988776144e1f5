"""Exact nearest neighbours among binary codes by incremental multi-index hashing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkforward.session import cut_lineage

#: Bits of a segment: about the logarithm of the number of codes, within these bounds.
LEAST_BITS, MOST_BITS = 8, 20


def sign_code(vector: Column, size: int) -> Column:
    """A code of ``size`` characters with one bit for each value of a vector: 1 where it is above 0.

    A vector shorter than ``size`` has 0 behind its end, and so has a missing
    value.  A missing or empty vector has no code.
    """
    bits = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.when(F.get(vector, i) > 0, "1").otherwise("0"))
    return F.when(F.size(vector) > 0, F.array_join(bits, ""))


def _segments(code: str, length: int, count: int) -> Column:
    """The code's ``count`` segments as whole numbers; their lengths differ by one at most, so none has few values that very many codes share."""
    ends = [length * i // count for i in range(count + 1)]
    return F.array(*[F.conv(F.substring(code, a + 1, b - a), 2, 10).cast("int") for a, b in zip(ends, ends[1:])])


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int, *, id_col: str = "vec_id", code_col: str = "code") -> DataFrame:
    """For each query the ``k`` other rows of ``codes`` at the least Hamming distance, ties by smaller id.

    Both tables have a whole-number id and a code of 0s and 1s, all of one
    length.  Codes are indexed by each of their segments.  A query looks up all
    values that differ from its own segments in few bits, and the radius grows
    until its k-th distance is covered: of S segments one at least differs by
    the radius at most while the distance is below S * (radius + 1).  Only
    queries that are still open go on, and what they meet from then on must be
    as near as the k-th code found so far.

    Equal codes are one entry of the index with their smallest ids, since no
    others can be among the nearest, so a code that very many rows share costs
    no more than any other.

    Returns query_id, rank (from 1), neighbour_id and distance.  Rows without
    id or code are left out.  A row is no neighbour of its own id.  Fewer than k
    other rows give fewer results, and an empty table none.
    """
    named = [F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")]
    rows = codes.where(F.col(id_col).isNotNull() & F.col(code_col).isNotNull()).select(*named).distinct()
    asked = queries.where(F.col(id_col).isNotNull() & F.col(code_col).isNotNull()).select(*named).distinct()
    # One more than asked for, since the query itself may be among them.
    smallest = rows.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("n") <= k + 1)
    entries = cut_lineage(smallest.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    number, length = entries.agg(F.count("*"), F.max(F.length("code"))).first()
    if not number:
        return codes.sparkSession.createDataFrame([], "query_id long, rank int, neighbour_id long, distance int")

    bits = min(MOST_BITS, max(LEAST_BITS, number.bit_length() - 1), length)
    segments = -(-length // bits)
    bits = -(-length // segments)
    index = cut_lineage(entries.withColumn("segments", _segments("code", length, segments)).select(
        "segments", "ids", F.posexplode("segments").alias("segment", "value")))
    distinct = cut_lineage(asked.select("code").distinct().withColumn("query", F.monotonically_increasing_id()))
    open_queries = distinct.select("query", _segments("code", length, segments).alias("asked"), F.lit(length).alias("bound"))
    differences = [F.bit_count(F.get("asked", F.lit(i)).bitwiseXOR(F.get("segments", F.lit(i)))) for i in range(segments)]
    # A pair meets in several segments; it counts where it differs least, and there in the first.
    counts_in = F.least(*[d * segments + i for i, d in enumerate(differences)], F.lit(length * segments + segments)) % segments
    # Each query becomes thousands of lookups, so even few queries are dealt to all cores.
    cores = codes.sparkSession.sparkContext.defaultParallelism
    values, best, done = np.arange(2**bits, dtype=np.int32), None, -1
    while open_queries.head(1):
        # The first lookups are few, so they are made at once; where values have several codes, fewer are enough to begin with.
        radius = done + 1 if done >= 0 else 1 if number >> bits else 2
        weights = np.bitwise_count(values)
        masks = F.lit(values[(weights > done) & (weights <= radius)])
        probes = open_queries.repartition(cores).select("query", "asked", "bound", F.posexplode("asked").alias("segment", "own"), masks.alias("masks")).select(
            "query", "asked", "bound", "segment", "own", F.explode("masks").alias("mask")).select(
            "query", "asked", "bound", "segment", F.col("own").bitwiseXOR(F.col("mask")).alias("value"))
        # Well compressed files look small enough to send to every task, but the index grows with the codes.
        found = probes.join(index.hint("merge"), ["segment", "value"]).withColumn("distance", sum(differences[1:], differences[0])).where(
            (F.col("distance") <= F.col("bound")) & (counts_in == F.col("segment"))).select("query", "ids", "distance")
        if best is not None:
            found = found.unionByName(best.join(open_queries, "query", "left_semi"))
        order = Window.partitionBy("query").orderBy("distance", F.element_at("ids", 1))
        found = cut_lineage(found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n"))
        best = found if best is None else best.join(open_queries, "query", "left_anti").unionByName(found)
        done = radius
        if done >= bits:
            break
        covered = F.when(F.col("distance") < segments * (radius + 1), F.size("ids")).otherwise(0)
        so_far = found.groupBy("query").agg(F.sum(covered).alias("settled"), F.when(F.count("*") > k, F.max("distance")).alias("nearer"))
        open_queries = cut_lineage(open_queries.join(so_far, "query", "left").where(F.coalesce("settled", F.lit(0)) <= k).select(
            "query", "asked", F.coalesce("nearer", "bound").alias("bound")))

    near = asked.withColumnRenamed("id", "query_id").join(distinct, "code").join(best, "query").select(
        "query_id", F.explode("ids").alias("neighbour_id"), F.col("distance").cast("int").alias("distance")).where("neighbour_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")
