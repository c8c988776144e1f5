"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkforward.session import cut_lineage


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Each source's target, from columns source, source_size and weight (one row for each source).

    The targets add up to ``share`` times all sizes, divided by weight.  No
    target exceeds ``most`` times its source's size; what is cut off goes to
    the other sources by weight, until none is above.  In order of room for
    each unit of weight, the sources before some point are full and the others
    share the rest at one level.  Taking any other point gives a lower level,
    so the level is the greatest over all points.
    """
    if not 0 < share <= most:
        raise ValueError("share must be above 0 and at most `most`")
    by_room = Window.orderBy(F.col("_limit") / F.col("weight"), "source")
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    limited = sizes.withColumn("_limit", F.col("source_size") * F.lit(float(most))).withColumn("_level", level)
    return limited.withColumn("target", F.least("_limit", F.max("_level").over(whole) * F.col("weight"))).drop("_limit", "_level")


def mix_sources(docs: DataFrame, size: Column, weights: list[float], share: float, most: float = 2.0, seed: int = 0, *,
                id_col: str = "doc_id", source_col: str = "source", tie: Column | None = None) -> DataFrame:
    """How many copies of each document a mix takes, so that every source meets its target size.

    Sources in code-point order, the missing source last, take the weights in
    turn.  Every document of a source is expected target / source size times.
    The documents of a source stand in order of size; their expected copies
    are added up from one random offset for each source, and a document is
    taken once for each whole number its part of the sum crosses.  Copies
    alternate among documents of like size, so any offset misses the target by
    less than the largest document.  Documents of equal size stand in the
    order of a hash of ``tie``, or of the id.  The same rows and seed give the
    same mix.

    Returns id, source, size, source_size, target and copies, one row for each
    row of ``docs``; a document may be taken 0 times.  Missing texts and sizes
    count as 0.  Repeated rows are separate documents.  An empty table gives
    an empty result.  A source may hold most of the rows: ranks come from many
    partitions' counts, never from one sorted source.
    """
    rows = docs.select(F.col(id_col), F.col(source_col).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.col(id_col) if tie is None else tie, F.lit(seed)).alias("_tie"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut_lineage(rows.repartitionByRange(parts, "source", "size", "_tie", id_col).withColumn("_part", F.spark_partition_id()))

    per_part = dealt.groupBy("source", "_part").agg(F.count("*").alias("_n"), F.sum("size").alias("_size"))
    in_source = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.select("source", "_part", F.coalesce(F.sum("_n").over(in_source), F.lit(0)).alias("_before"), "_size")
    sources = per_part.groupBy("source").agg(F.sum("_size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    targets = source_targets(sources.withColumn("weight", weight), share, most).select(
        F.col("source").alias("_source"), "source_size", "target")
    plan = per_part.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", F.col("_part").alias("_of"), "_before", "source_size", "target")

    rank = F.row_number().over(Window.partitionBy("source", "_part").orderBy("size", "_tie", id_col))
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    upto = F.col("_before") + F.col("_rank")
    return (dealt.withColumn("_rank", rank)
            .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of")))
            .select(id_col, "source", "size", "source_size", "target",
                    (F.floor(upto * rate + offset) - F.floor((upto - 1) * rate + offset)).alias("copies")))
