"""Join on keys of which some hold very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in this many is split, so fewer keys than this are.
SHARE = 1000


def spread(rows: DataFrame, lookup: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` and ``lookup``, which has one row for each key, with a column ``_slice`` to join them on beside the key.

    The rows of a frequent key are dealt to slices of a thousandth of all rows,
    and its row of ``lookup`` is repeated for each slice, so no task gets them
    all.  The frequent keys are a small table by construction, sent to every
    task.  ``rows`` is read twice and should be a written table.
    """
    total = rows.select(F.count("*")).scalar()
    often = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") * SHARE > total).select(
        key, F.ceil(F.col("_n") * SHARE / total).alias("_slices"))
    slices = F.coalesce("_slices", F.lit(1))
    dealt = rows.join(F.broadcast(often), key, "left").withColumn("_slice", F.pmod(F.xxhash64(*rows.columns), slices))
    repeated = lookup.join(F.broadcast(often), key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
    return dealt.drop("_slices"), repeated.drop("_slices")


def join_spread(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``lookup``, joined by ``spread``; rows without a match are left out."""
    dealt, repeated = spread(rows, lookup, key)
    return dealt.join(repeated, [key, "_slice"]).drop("_slice")
